from datetime import datetime

from pricemill.jobs.incremental import incremental_refresh
from pricemill.operators.ordering import estimate_group_sizes
from pricemill.session import create_local_df
from pricemill.tables import (
    COMPARISON_MART,
    RAW_CATEGORIES,
    RAW_PANEL,
    STAGED_PANEL,
    STATES,
)
from tests.compare import assert_rows, capture_stages
from tests.large import (
    LARGE_SCALE_CONF,
    PANEL_ROWS,
    make_large_panel,
    make_sparse_releases,
)
from tests.made_up import PANEL_SCHEMA, RELEASES_SCHEMA, month


def test_refresh_shuffles_full_panel_only_once(spark, configure, source, warehouse):
    configure(LARGE_SCALE_CONF)
    for table, df in {
        RAW_PANEL: make_large_panel(spark),
        RAW_CATEGORIES: source.categories(),
    }.items():
        warehouse.write(table, df)
    warehouse.write(STATES, source.states())
    with capture_stages(spark) as stages:
        revised_count = incremental_refresh(warehouse, make_sparse_releases(spark))

    assert sum(stage.rows_shuffled > PANEL_ROWS / 2 for stage in stages) == 1
    value_counts = warehouse.read(STAGED_PANEL).groupBy("index_value").count()
    assert_rows(
        value_counts, [(100.0, PANEL_ROWS - revised_count), (101.0, revised_count)]
    )


def load_input_tables(warehouse, source, panel):
    for table, df in {
        RAW_PANEL: panel,
        RAW_CATEGORIES: source.categories(),
        STATES: source.states(),
    }.items():
        warehouse.write(table, df)


def test_refresh_does_not_rescan_history_for_sizes_latest_records_or_max_date(
    spark, configure, source, warehouse
):
    configure(LARGE_SCALE_CONF)
    load_input_tables(warehouse, source, make_large_panel(spark))
    releases = warehouse.store("raw.releases", make_sparse_releases(spark))
    with capture_stages(spark) as stages:
        incremental_refresh(warehouse, releases)
    # Seven full scans, plus seven for the headline or latest date, where data skipping prunes little on such small files.
    assert 0 < sum(stage.rows_read for stage in stages) < 14 * PANEL_ROWS


def test_estimate_group_sizes_handles_null_keys_duplicates_and_empty_input(spark):
    df = create_local_df(
        spark, [(None,), (None,), (None,), ("A",), ("A",)], "state string"
    )
    assert estimate_group_sizes(df, ["state"], 3) == (5, 3)
    assert estimate_group_sizes(df.limit(0), ["state"], 3) == (0, 0)


def test_comparison_mart_handles_late_duplicate_invalid_and_withdrawal_releases(
    spark, source, warehouse
):
    panel_rows = [
        ("A", month(0), "overall", 1.0),
        ("A", month(1), "overall", 2.0),
        (None, month(9), "overall", 9.0),
    ]
    load_input_tables(
        warehouse, source, create_local_df(spark, panel_rows * 2, PANEL_SCHEMA)
    )

    def refresh_and_assert(release_id, state, month_offset, level, expected):
        release = (
            release_id,
            datetime(2026, 1, release_id),
            state,
            str(month(month_offset)),
            "overall",
            level,
            None,
        )
        incremental_refresh(
            warehouse, create_local_df(spark, [release] * 2, RELEASES_SCHEMA)
        )
        assert_rows(
            warehouse.read(COMPARISON_MART).select("latest_date", "overall_cpi"),
            [expected],
        )

    refresh_and_assert(1, "A", 0, 5.0, (month(1), 2.0))
    refresh_and_assert(4, "A", 2, None, (month(2), None))
    refresh_and_assert(3, "A", 2, 7.0, (month(2), None))
    refresh_and_assert(5, None, 3, 8.0, (month(2), None))


def test_release_with_null_timestamp_and_id_is_staged_only_if_value_exceeds_panel(
    spark, source, warehouse
):
    load_input_tables(
        warehouse,
        source,
        create_local_df(
            spark, [(state, month(0), "overall", 5.0) for state in "AB"], PANEL_SCHEMA
        ),
    )
    releases = [
        (None, None, state, str(month(0)), "overall", level, None)
        for state, level in (("A", 4.0), ("B", 6.0))
    ]
    incremental_refresh(warehouse, create_local_df(spark, releases, RELEASES_SCHEMA))
    assert_rows(
        warehouse.read(STAGED_PANEL).select("state", "index_value"),
        [("A", 5.0), ("B", 6.0)],
    )
