"""Tests for calendar-based time series analyses, using inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from pricemill.operators import series
from pricemill.operators.affordability import real_income
from pricemill.operators.cells import (
    get_headline_cells,
    aggregate_monthly_cells,
    with_calendar_changes,
)
from pricemill.operators.releases import build_release_history
from pricemill.session import create_local_df
from tests.compare import assert_rows
from tests.made_up import HOUSEHOLDS_SCHEMA, PANEL_SCHEMA, RELEASES_SCHEMA, month


def make_panel(spark, levels):
    return create_local_df(
        spark,
        [("A", month(offset), "overall", level) for offset, level in levels.items()],
        PANEL_SCHEMA,
    )


def run_analysis(spark, levels, analysis_fn, *args):
    return analysis_fn(aggregate_monthly_cells(make_panel(spark, levels)), *args).drop(
        "state", "division"
    )


def test_calendar_change_is_null_when_comparison_month_is_missing(spark):
    changes_df = run_analysis(
        spark, {0: 100.0, 12: 110.0, 13: 121.0}, with_calendar_changes
    )
    expected = [
        (month(0), None, None),
        (month(12), None, 10.0),
        (month(13), 10.0, None),
    ]
    assert_rows(changes_df.drop("index_value"), expected)


def test_invalid_value_is_treated_as_gap_and_forward_filled(spark):
    levels = {0: -1.0, 1: 100.0, 2: 0.0, 4: 104.0, 5: None}
    assert_rows(
        run_analysis(spark, levels, series.find_series_gaps), [(month(2), month(3), 2)]
    )
    filled_rows = [(month(offset), 100.0, month(1), offset > 1) for offset in (1, 2, 3)]
    assert_rows(
        run_analysis(spark, levels, series.fill_missing_months),
        [*filled_rows, (month(4), 104.0, month(4), False)],
    )


def test_seasonal_adjustment_flattens_purely_seasonal_series(spark):
    levels = {offset: 110.0 if offset % 12 < 6 else 90.0 for offset in range(24)}
    adjusted_rows = run_analysis(
        spark, levels, series.compute_seasonal_adjustment
    ).collect()
    assert [row.adjusted_index for row in adjusted_rows] == pytest.approx([100.0] * 24)
    assert sum(row.trend is not None for row in adjusted_rows) == 12


def test_zero_inflation_ends_deflation_spell(spark):
    levels = dict.fromkeys(range(12), 100.0) | {12: 99.0, 13: 98.0, 14: 100.0, 15: 97.0}
    spells_df = run_analysis(
        spark, levels, series.find_deflation_spells, lit(month(15))
    )
    assert_rows(
        spells_df,
        [(month(12), month(13), 2, -2.0, False), (month(15), month(15), 1, -3.0, True)],
    )


def test_real_income_uses_latest_index_as_of_survey_date(spark):
    survey_dates = [
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2022, 6, 30),
        date(2030, 1, 1),
    ]
    households_df = create_local_df(
        spark,
        [
            (household_id, "A", day, 1, 1000.0)
            for household_id, day in enumerate(survey_dates)
        ],
        HOUSEHOLDS_SCHEMA,
    )
    incomes_df = real_income(
        households_df, get_headline_cells(make_panel(spark, {0: 100.0, 6: 125.0}))
    )
    assert_rows(
        incomes_df.select("household_id", "real_income"),
        enumerate([None, 1000.0, 1000.0, 800.0]),
    )


def test_release_history_adds_version_only_when_value_changes(spark):
    timestamps = [datetime(2026, 1, day) for day in range(1, 5)]
    release_values = [
        (9, timestamps[0], None),
        (8, timestamps[1], None),
        (2, timestamps[2], 5.0),
        (3, timestamps[2], 6.0),
        (1, timestamps[3], 6.0),
    ]
    releases = [
        (release_id, released_at, "A", "2025-12-01", "01", level, None)
        for release_id, released_at, level in release_values
    ]
    history_df = build_release_history(
        create_local_df(spark, releases, RELEASES_SCHEMA)
    ).drop("state", "date", "division")
    assert_rows(
        history_df,
        [(1, 9, None, timestamps[0], timestamps[2]), (2, 3, 6.0, timestamps[2], None)],
    )
