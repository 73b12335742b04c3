import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from pricemill.functions.dates import (
    parse_iso_date,
    seconds_between,
    nanos_to_timestamp,
)
from pricemill.functions.numeric import (
    format_count,
    exceeds,
    is_valid_price,
    pct_change,
    format_percent,
    round_half_up,
)
from pricemill.session import create_local_df


def evaluate(spark, func, data_type, values):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(func(col("value"))).collect()]


def test_halves_round_away_from_zero_despite_floating_point_error(spark):
    values = [
        1.005,
        -1.005,
        2.675,
        -0.001,
        1.00499999999999,
        1.0049999,
        1e40,
        math.inf,
        None,
    ]
    expected = [1.01, -1.01, 2.68, 0.0, 1.01, 1.0, 1e40, math.inf, None]
    assert evaluate(spark, round_half_up, "double", values) == expected


def test_pct_change_is_null_for_zero_or_null_base(spark):
    changes = evaluate(
        spark, lambda base: pct_change(lit(5.0), base), "double", [4.0, 0.0, None, -5.0]
    )
    assert changes == [25.0, None, None, -200.0]


def test_strict_pct_change_raises_on_zero_base(spark):
    with pytest.raises(SparkRuntimeException, match="zero base"):
        evaluate(
            spark,
            lambda base: pct_change(lit(5.0), base, strict=True),
            "double",
            [4.0, 0.0],
        )


def test_only_positive_finite_values_are_valid_prices(spark):
    values = [0.1, 0.0, -1.0, math.nan, math.inf, None]
    assert evaluate(spark, is_valid_price, "double", values) == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_threshold_is_exclusive(spark):
    flags = evaluate(
        spark, lambda value: exceeds(value, 135), "double", [135.0, 135.1, None]
    )
    assert flags == [False, True, False]


def test_formats_percentages_and_counts(spark):
    formatted = evaluate(spark, format_percent, "double", [1234.0, 0.25, -0.04, None])
    assert formatted == ["1234.0%", "0.3%", "0.0%", None]
    assert evaluate(spark, format_count, "bigint", [0, 999, 12345678]) == [
        "0",
        "999",
        "12,345,678",
    ]


def test_parse_iso_date_uses_first_ten_characters(spark):
    values = [
        "2024-02-29",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00+14:00",
        "2024-02-299",
    ]
    assert evaluate(spark, parse_iso_date, "string", values) == [date(2024, 2, 29)] * 4


def test_parse_iso_date_returns_null_for_invalid_input(spark):
    values = [
        None,
        "",
        "2026-02-30",
        "2026-13-01",
        "0000-01-01",
        " 2026-01-01",
        "2026-1-1",
        "2026",
        "+2026-01-01",
    ]
    assert evaluate(spark, parse_iso_date, "string", values) == [None] * len(values)


def test_strict_parsing_accepts_null_but_not_malformed_text(spark):
    def parse_strict(text):
        return parse_iso_date(text, strict=True)

    assert evaluate(spark, parse_strict, "string", [None, "0001-01-01"]) == [
        None,
        date.min,
    ]
    with pytest.raises(SparkRuntimeException, match="Malformed date '2026-02-30'"):
        evaluate(spark, parse_strict, "string", ["2026-02-30"])


def test_nanos_to_timestamp_preserves_date_at_day_boundaries(spark):
    epoch_nanos = [-1, 0, 1_764_633_600 * 10**9 - 1]
    dates = evaluate(
        spark,
        lambda nanos: nanos_to_timestamp(nanos).cast("date"),
        "bigint",
        epoch_nanos,
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(2025, 12, 1)]


def test_seconds_between_ignores_daylight_saving_time(spark):
    rows = [(datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 3, 30, 0, 250))]
    df = create_local_df(spark, rows, "start timestamp_ntz, end timestamp_ntz")
    assert df.select(seconds_between(df.start, df.end)).first()[0] == 7200.00025
