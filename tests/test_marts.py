"""Test staging and core mart logic on datasets small enough to verify by hand."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, rand

from pricemill.operators import marts
from pricemill.operators.panel import normalize_panel
from pricemill.operators.quality import count_lag_errors
from pricemill.operators.raw_reports import compute_headline_figures
from pricemill.operators.staging import stage_panel, rename_to_staged_columns
from pricemill.session import create_local_df
from pricemill.sources.published import Source
from tests.compare import assert_rows, get_executed_plan
from tests.made_up import CATEGORIES_SCHEMA, PANEL_SCHEMA, STATES_SCHEMA, month

RISING_PANEL_ROWS = [
    ("A", month(offset), "overall", 100.0 + offset) for offset in range(14)
]


def make_panel(spark, rows):
    return normalize_panel(create_local_df(spark, rows, PANEL_SCHEMA))


def get_changes_by_date(spark, rows, **options):
    mart = marts.build_state_mart(
        rename_to_staged_columns(make_panel(spark, rows)), **options
    )
    return {row.date: (row.mom_change, row.yoy_change) for row in mart.collect()}


def test_mom_and_yoy_changes_lag_by_one_and_twelve_rows(spark):
    changes = get_changes_by_date(spark, RISING_PANEL_ROWS)
    assert changes[month(0)] == (None, None)
    assert changes[month(11)][1] is None
    assert changes[month(12)][1] == pytest.approx(12.0)
    assert changes[month(13)] == pytest.approx((0.8929, 11.8812), abs=1e-4)


def test_missing_month_shifts_lag_and_is_reported(spark):
    rows_with_gap = RISING_PANEL_ROWS[:4] + RISING_PANEL_ROWS[5:]
    changes = get_changes_by_date(spark, rows_with_gap)
    assert changes[month(5)][0] == pytest.approx(1.9417, abs=1e-4)
    assert changes[month(12)][1] is None
    assert changes[month(13)][1] == pytest.approx(13.0)
    assert_rows(
        count_lag_errors(make_panel(spark, rows_with_gap)), [("A", 13, 1, 1, month(5))]
    )
    assert_rows(
        count_lag_errors(make_panel(spark, RISING_PANEL_ROWS)), [("A", 14, 0, 0, None)]
    )


def test_zero_base_raises_only_in_strict_mode(spark):
    rows = [("A", month(0), "overall", 0.0), ("A", month(1), "overall", 5.0)]
    assert get_changes_by_date(spark, rows)[month(1)] == (None, None)
    with pytest.raises(SparkRuntimeException, match="zero base"):
        get_changes_by_date(spark, rows, strict=True)


def test_changes_are_invariant_to_scale_and_row_order(spark, awkward_dir):
    staged_df = rename_to_staged_columns(Source(spark, awkward_dir).panel())
    perturbed_df = (
        staged_df.withColumn("index_value", col("index_value") * 4)
        .orderBy(rand(1))
        .repartition(5)
    )
    expected, actual = (
        marts.build_state_mart(df).drop("index_value")
        for df in (staged_df, perturbed_df)
    )
    assert_rows(actual, expected)


def test_category_join_uses_only_division_entries_and_fans_out_on_duplicates(spark):
    panel = make_panel(
        spark,
        [
            ("A", month(0), code, 1.0)
            for code in ("overall", "01", "02", "04", "99", None)
        ],
    )
    entries = [
        ("01", 2, "Food"),
        ("01", 3, "Grain"),
        ("02", 2, "Wine"),
        ("02", 2, "Beer"),
        ("04", 2, None),
    ]
    category_rows = [
        (code, None, None, digits, name, None)
        for code, digits, name in (*entries, (None, 2, "None"))
    ]
    staged_df = stage_panel(
        panel, create_local_df(spark, category_rows, CATEGORIES_SCHEMA)
    )
    fallback_rows = [(code, "Overall") for code in ("overall", "04", "99", None)]
    named_rows = [("01", "Food"), ("02", "Wine"), ("02", "Beer")]
    assert_rows(
        staged_df.select("division", "category_name"), fallback_rows + named_rows
    )


def test_category_mean_includes_national_row_and_ignores_null_and_nan(spark):
    levels = {"A": 100.0, "B": 110.0, "National": 120.0, "C": None, "D": math.nan}
    panel = make_panel(
        spark, [(state, month(0), "01", level) for state, level in levels.items()]
    )
    mart = marts.build_category_mart(
        stage_panel(panel, create_local_df(spark, [], CATEGORIES_SCHEMA))
    )
    assert_rows(mart, [(month(0), "01", "Overall", 110.0, None, None)])


def test_comparison_mart_ranks_states_on_latest_date(spark):
    rows = [
        ("A", month(1), "overall", 150.0),
        ("B", month(1), "overall", 150.0),
        ("B", month(1), "overall", 149.0),
        ("C", month(1), "overall", 120.0),
        ("D", month(1), "02", 99.0),
        ("E", month(0), "overall", 90.0),
    ]
    states = create_local_df(
        spark, [("1", "A", "North"), ("2", "b", "South")], STATES_SCHEMA
    )
    mart = marts.build_comparison_mart(
        rename_to_staged_columns(make_panel(spark, rows)), states
    )
    expected = [
        ("D", 1, None, None),
        ("A", 2, "North", 25.0),
        ("B", 2, None, 25.0),
        ("C", 4, None, 0.0),
    ]
    assert_rows(
        mart.select("state", "rank_overall", "region", "pct_vs_cheapest"), expected
    )


def test_national_name_is_configurable(spark):
    rows = [("Realm", month(0), "overall", 300.0), ("A", month(0), "overall", 100.0)]
    figures = compute_headline_figures(
        make_panel(spark, rows), national="Realm"
    ).first()
    assert (figures.national_cpi, figures.highest_state, figures.gap_text) == (
        300.0,
        "A",
        "0.0%",
    )


def test_headline_filter_is_pushed_down_and_category_join_avoids_shuffle(
    source, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        marts.build_state_mart(stage_panel(source.panel(), source.categories()))
    )
    assert "EqualTo(division,overall)" in plan
    assert plan.count("Exchange hashpartitioning") == 1
