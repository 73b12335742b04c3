"""Small source tables for tests. All names and values are synthetic, and the data quality issues are deliberate."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PANEL_SCHEMA = "state string, date date, division string, index double"
RELEASES_SCHEMA = (
    "release_id bigint, published_at timestamp_ntz, state string, date string, division string,"
    " index double, note string"
)
CATEGORIES_SCHEMA = "division string, group_code string, class_code string, digits bigint, desc_en string, desc_bm string"
STATES_SCHEMA = "state_code string, state_name string, region string"
LOAD_LOG_SCHEMA = (
    "load_id bigint, table_name string, load_timestamp timestamp_ntz, records_loaded bigint,"
    " load_status string, error_message string, source_file string"
)
HOUSEHOLDS_SCHEMA = "household_id bigint, state string, survey_date date, household_size int, monthly_income double"

SCHEMAS = {
    "cpi_data": PANEL_SCHEMA,
    "cpi_data_3d": PANEL_SCHEMA,
    "cpi_data_4d": PANEL_SCHEMA,
    "cpi_snapshots": f"snapshot_date date, {PANEL_SCHEMA}",
    "cpi_releases": RELEASES_SCHEMA,
    "categories": CATEGORIES_SCHEMA,
    "states": STATES_SCHEMA,
    "load_metadata": LOAD_LOG_SCHEMA,
    "household_income": HOUSEHOLDS_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two names sort in opposite order by code point and by UTF-16 code unit.
KNOWN_STATES = (
    "Alder",
    "Birch",
    "Cedar",
    "Élm's End",
    "Fir",
    "Gorse",
    "Hazel",
    "Ｚed",
    "\U0001d419ed",
)
UNMATCHED_STATES = ("National", None, "", " alder ", "ÉLM'S END", "Fir ", "x" * 101)
UNMATCHED_DIVISIONS = (None, "", "1", "04 ", "Overall", "far-too-long-code")
EDGE_CASE_VALUES = (
    None,
    math.nan,
    0.0,
    -1.0,
    135.0,
    1.005,
    999999.99995,
    999999.99994,
    1200.0,
    1.2e6,
)


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2022."""
    return date(2022 + offset // 12, offset % 12 + 1, 1)


def write_file(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in fields.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as a single Parquet file in ``folder``."""
    for table, rows in tables.items():
        write_file(folder / f"{table}.parquet", SCHEMAS[table], rows)
    return str(folder)


def append_file(folder: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a part file to a table directory, so a running stream never reads a partial file."""
    table_dir = folder / f"{table}.parquet"
    write_file(table_dir / "_incoming", SCHEMAS[table], rows)
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*'))):03d}.parquet"
    )


def make_clean_tables() -> dict[str, list[tuple]]:
    """Return lookup tables and 56 valid CPI rows: 14 months of headline and food series for two states."""
    series = [
        (state, division)
        for state in ("Alder", "Birch")
        for division in ("overall", "01")
    ]
    return {
        "cpi_data": [
            (state, month(offset), division, 100.0 + 10 * i + offset)
            for i, (state, division) in enumerate(series)
            for offset in range(14)
        ],
        "categories": [
            ("01", None, None, 2, "Food", "Makanan"),
            ("01", "011", None, 3, "Grain", None),
        ],
        "states": [("A", "Alder", "Midvale"), ("B", "Birch", "Uplands")],
    }


def _generate_panel(
    rng: random.Random, divisions: Sequence[str], months: range
) -> list[tuple]:
    rows = []
    for state in (*KNOWN_STATES, *UNMATCHED_STATES):
        for division in (*divisions, rng.choice(UNMATCHED_DIVISIONS)):
            index_level = rng.uniform(120, 140)
            for offset in months[
                rng.choice((0, 0, 5)) : rng.choice((None, None, None, None, -2))
            ]:
                index_level *= rng.uniform(0.99, 1.012)
                month_start = month(offset)
                for _ in range(rng.choices((0, 1, 2), (3, 94, 3))[0]):
                    row_date = rng.choices(
                        (month_start, month_start + timedelta(27), None), (97, 2, 1)
                    )[0]
                    value = (
                        rng.choice(EDGE_CASE_VALUES)
                        if rng.random() < 0.03
                        else round(index_level, 1)
                    )
                    rows.append(
                        (
                            state,
                            month_start if offset == months[-1] else row_date,
                            division,
                            value,
                        )
                    )
    return rows


def _generate_skewed_rows(rng: random.Random, months: range) -> list[tuple]:
    """Generate skew for one state: exact duplicates, conflicting values for one key and extra rows across months."""
    last_month = month(months[-1])
    return [
        *[("Birch", month(months[3]), "overall", 125.0)] * 150,
        *(
            ("Birch", last_month, "overall", round(rng.uniform(120, 140), 2))
            for _ in range(150)
        ),
        *(
            (
                "Birch",
                month(rng.choice(months)),
                "overall",
                rng.choice((None, 128.0, 129.5)),
            )
            for _ in range(150)
        ),
    ]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    panel = _generate_panel(rng, ("overall", "01"), range(20, 40))
    rows = []
    for snapshot_date in (
        date(2025, 10, 21),
        date(2025, 11, 20),
        date(2025, 12, 1),
        date(2026, 1, 20),
    ):
        for *key, value in panel:
            if rng.random() > 0.05:
                rows.append(
                    (
                        snapshot_date,
                        *key,
                        (
                            rng.choice((*EDGE_CASE_VALUES, 131.0))
                            if rng.random() < 0.1
                            else value
                        ),
                    )
                )
    return rows


def _generate_releases(rng: random.Random) -> list[tuple]:
    invalid_dates = (
        None,
        "",
        "2026-02-30",
        "0000-01-01",
        " 2026-01-01",
        "2026-1-1",
        "２０２６-01-01",
        "2026-01",
    )
    rows = []
    for release_id in rng.sample(range(10_000), 900):
        date_str = f"{month(rng.randrange(20, 46))}{rng.choice(('', ' 00:00:00', 'T00:00:00', 'x'))}"
        key = (
            rng.choice(("Alder", "Cedar", "National", "Newcomer", None)),
            rng.choice(invalid_dates) if rng.random() < 0.1 else date_str,
            rng.choice(("overall", "overall", "01", "14", None)),
        )
        if rng.random() < 1 / 3:
            key = ("National", "2025-03-01", "overall")
        published_at = datetime(2026, 3, 1) + timedelta(
            hours=8 * rng.randrange(200), minutes=150
        )
        value = rng.choice((None, math.nan, 0.0, 130.0, 130.0, 131.5, 133.25))
        rows += [
            (release_id, published_at, *key, value, rng.choice((None, 'a "note"\n')))
        ] * rng.choice((1, 1, 2))
    return rows


def _generate_load_log(rng: random.Random) -> list[tuple]:
    intervals = [timedelta(minutes=minutes) for minutes in (0, 5, 10, 600)] + [
        timedelta(0, 600, 1)
    ]
    rows = []
    load_ids = iter(rng.sample(range(10_000), 1000))
    for table, n_attempts in (
        ("cpi_data", 400),
        ("categories", 30),
        ("CPI_data", 30),
        ("stopped", 3),
    ):
        current_time = datetime(2026, 3, 7, 23, 50)
        for _ in range(n_attempts):
            current_time += rng.choice(intervals)
            status = rng.choice(
                ("SUCCESS", "FAILED", "FAILED", "FAILED", "failed", None)
            )
            load_timestamp = current_time if rng.random() > 0.01 else None
            rows.append(
                (
                    next(load_ids),
                    table,
                    load_timestamp,
                    rng.choice((None, 0, 7)),
                    status,
                    "two\nlines",
                    None,
                )
            )
    return [
        *rows,
        (
            next(load_ids),
            "never_loaded",
            datetime(2026, 3, 8, 2, 30),
            0,
            "FAILED",
            None,
            None,
        ),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return all nine tables with nulls, duplicates, gaps, ties, invalid values, spelling variants and a hot key."""
    rng, months = random.Random(7), range(40)
    ancient_date_rows = [
        ("Fir", date(1582, 10, 10), "overall", 3.5),
        ("Fir", date(1, 1, 1), "99", 1.0),
    ]
    incomes = (None, math.nan, math.inf, 0.0, -50.0, 3000.0, 3000.0, 4200.5, 9999999.0)
    return {
        "cpi_data": _generate_panel(
            rng, ("overall", "01", "02", "03", "04", "05", "07"), months
        )
        + _generate_skewed_rows(rng, months)
        + ancient_date_rows
        + [("Hazel", month(7), "05", math.inf), ("Hazel", month(9), "05", -math.inf)],
        "cpi_data_3d": _generate_panel(rng, ("011", "012", "041", "0"), months[20:]),
        "cpi_data_4d": _generate_panel(rng, ("0111", "0112", "0999"), months[22:]),
        "cpi_snapshots": _generate_snapshots(rng),
        "cpi_releases": _generate_releases(rng),
        "categories": [
            ("01", None, None, 2, "Food", "Makanan"),
            ("01", "011", None, 3, "Grain", None),
            ("01", "011", None, 3, "Bread", None),
            ("01", "012", None, 3, None, None),
            ("01", "011", "0111", 4, "Rice", None),
            ("02", None, None, 2, "Drink", None),
            ("02", None, None, 2, "Drink", None),
            ("03", None, None, 2, "Clothes", None),
            ("03", None, None, 2, "Attire", "y" * 201),
            ("04", None, None, 2, None, None),
            ("05", None, None, 2, "z" * 201, None),
            ("07", None, None, None, "Transport", None),
            (None, None, None, 2, "Uncoded", None),
        ],
        "states": [
            (f"S{i}", name, ("Midvale", "Uplands", None)[i % 3])
            for i, name in enumerate((*KNOWN_STATES, "ALDER", "Silent"))
        ],
        "load_metadata": _generate_load_log(rng),
        "household_income": [
            (
                household_id,
                rng.choice(("Alder", "Alder", "Alder", *KNOWN_STATES, None, "Nowhere")),
                (
                    date(2021, 10, 1) + timedelta(rng.randrange(1700))
                    if rng.random() > 0.02
                    else None
                ),
                rng.randrange(6),
                rng.choice((*incomes, round(rng.uniform(1000, 9000), 2))),
            )
            for household_id in range(600)
        ],
    }
