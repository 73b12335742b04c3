"""Tests for upserts and the marts they update incrementally."""

from dataclasses import replace
from datetime import datetime

import pytest
from pricemill.jobs.merge import NULL_KEY_ROWS_TABLE, MergedPanel, compact_tables
from pricemill.operators import incremental, marts
from pricemill.operators.releases import with_merge_action, panel_to_figures
from pricemill.plans import revisions_sql
from pricemill.session import create_local_df
from pricemill.sources import replacing
from pricemill.sources.audit import load_log
from pricemill.sources.keyed import KeyedTable, get_table_stats
from pricemill.sources.published import Source
from pricemill.sources.warehouse import MissingTableError
from pricemill.tables import CURRENT_PANEL, STAGED_PANEL
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import PANEL_SCHEMA, RELEASES_SCHEMA, month
from tests.storage import SimulatedCrash, list_data_files, fail_after, reopen_warehouse


def make_levels(spark, levels_by_month):
    return create_local_df(
        spark,
        [(month(offset), level) for offset, level in levels_by_month.items()],
        "date date, level int",
    )


def make_release(release_id, day, level, raw_date="2022-01-01"):
    return (release_id, datetime(2026, 1, day), "A", raw_date, "overall", level, None)


def test_upsert_across_all_years_does_not_rewrite_existing_files(spark, warehouse):
    table = KeyedTable(warehouse, "mart.levels", ["date"])
    initial_levels = dict.fromkeys(range(48), 1)
    table.upsert(make_levels(spark, initial_levels))
    base_files = list_data_files(warehouse.folder(table.name))
    revised_levels = dict.fromkeys(range(0, 60, 12), 2)

    for changes in (revised_levels, {0: 3}, {}):
        table.upsert(make_levels(spark, changes))

    assert list_data_files(warehouse.folder(table.name)) > base_files
    assert get_table_stats(warehouse, table.name).rows == 48 + 5 + 1
    for df in (
        spark.sql(f"FROM {warehouse.catalog_name(table.name)}"),
        reopen_warehouse(warehouse).read(table.name),
    ):
        assert_rows(df, make_levels(spark, initial_levels | revised_levels | {0: 3}))


def test_interrupted_upsert_is_discarded_and_max_deltas_triggers_compaction(
    spark, warehouse, monkeypatch
):
    table = KeyedTable(warehouse, "mart.levels", ["date"], max_deltas=2)
    table.upsert(make_levels(spark, {0: 1, 1: 2}))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after(patch, replacing, "save_parquet", error=SimulatedCrash)
        table.upsert(make_levels(spark, {1: 20}))

    reopened_table = replace(table, warehouse=reopen_warehouse(warehouse))
    reopened_table.upsert(make_levels(spark, {0: 3}))
    reopened_table.upsert(make_levels(spark, {0: 4}))
    assert_rows(reopened_table.read(), make_levels(spark, {0: 4, 1: 2}))
    assert get_table_stats(reopened_table.warehouse, table.name).rows == 2


def test_compaction_recovers_from_crash_and_preserves_data(
    spark, warehouse, monkeypatch
):
    merged_panel = MergedPanel(warehouse)
    expected = [("A", month(0), "overall", 3.0, 2, "updated")]
    merged_panel.start_from(
        create_local_df(spark, [("A", month(0), "overall", 1.0)], PANEL_SCHEMA)
    )
    for release in (make_release(1, 5, 2.0), make_release(2, 6, 3.0)):
        merged_panel.merge(create_local_df(spark, [release], RELEASES_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after(patch, replacing, "sign", error=SimulatedCrash)
        compact_tables(warehouse, [CURRENT_PANEL])
    assert_rows(with_merge_action(merged_panel.figures.read()), expected)

    report_df = compact_tables(warehouse, [CURRENT_PANEL] * 2)
    assert_rows(
        report_df,
        [(CURRENT_PANEL, 3, 3, 1, 1), (CURRENT_PANEL, 1, 1, 1, 1)],
        ordered=True,
    )
    assert len(list_data_files(warehouse.folder(CURRENT_PANEL))) == 1
    merged_panel.merge(
        create_local_df(spark, [make_release(3, 4, 9.0)], RELEASES_SCHEMA)
    )
    assert_rows(with_merge_action(merged_panel.figures.read()), expected)


def test_merge_ignores_stale_releases_and_quarantines_invalid_rows(spark, warehouse):
    merged_panel = MergedPanel(warehouse)
    merged_panel.start_from(
        create_local_df(
            spark,
            [("A", month(0), "overall", 1.0), (None, month(0), "01", 9.0)],
            PANEL_SCHEMA,
        )
    )
    malformed = make_release(3, 9, 7.0, "2022-02-30")
    merged_panel.merge(
        create_local_df(spark, [make_release(1, 5, 2.0), malformed], RELEASES_SCHEMA)
    )
    merged_panel.merge(
        create_local_df(
            spark, [make_release(2, 4, 3.0), malformed, malformed], RELEASES_SCHEMA
        )
    )

    assert_rows(
        with_merge_action(merged_panel.figures.read()),
        [("A", month(0), "overall", 2.0, 1, "updated")],
    )
    assert_rows(merged_panel.invalid.read(), [(*malformed, "bad_date")])
    assert_rows(
        warehouse.read(NULL_KEY_ROWS_TABLE), [(None, month(0), "01", 9.0, "no_state")]
    )
    assert_rows(
        load_log(warehouse).select("table_name", "records_loaded"),
        [("cpi_current", 1)] * 2,
    )


def test_merge_requires_initial_panel(spark, warehouse):
    with pytest.raises(MissingTableError):
        MergedPanel(warehouse).merge(
            create_local_df(spark, [make_release(1, 5, 2.0)], RELEASES_SCHEMA)
        )
    assert_rows(load_log(warehouse).select("load_status"), [("FAILED",)])


def test_incremental_merges_with_crash_and_retry_match_full_rebuild(
    spark, warehouse, awkward_dir, monkeypatch
):
    source = Source(spark, awkward_dir)
    merged_panel = MergedPanel(warehouse)
    small_batch_df, large_batch_df = (
        source.releases().filter(f"release_id % 40 {op} 0") for op in ("=", "<>")
    )
    merged_panel.start_from(source.panel())
    merged_panel.keep_state_mart()
    merged_panel.keep_category_mart()
    merged_panel.merge(large_batch_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after(patch, incremental, "category_mart_updates", error=SimulatedCrash)
        merged_panel.merge(small_batch_df)

    reopened_panel = MergedPanel(reopen_warehouse(warehouse))
    reopened_panel.merge(small_batch_df)

    assert_matches_sql(
        with_merge_action(reopened_panel.figures.read()),
        awkward_dir,
        revisions_sql.MERGED_PANEL,
    )
    assert_matches_sql(
        reopened_panel.state_mart.read(), awkward_dir, revisions_sql.MERGED_STATE_MART
    )
    assert_matches_sql(
        reopened_panel.category_mart.read(),
        awkward_dir,
        revisions_sql.MERGED_CATEGORY_MART,
    )


def test_revision_updates_revised_month_and_next_twelve_months(spark):
    divisions = ("overall", "01", "02")
    rows = [
        (state, month(offset), division, 100.0 + offset)
        for state in "AB"
        for division in divisions
        for offset in range(30)
    ]
    figures_df = panel_to_figures(create_local_df(spark, rows, PANEL_SCHEMA))
    changed_df = figures_df.filter(
        (figures_df.state == "A")
        & (figures_df.date == month(5))
        & (figures_df.division != "02")
    )
    affected_months = [month(offset) for offset in range(5, 18)]

    state_updates_df = incremental.compute_state_mart_updates(figures_df, changed_df)
    category_updates_df = incremental.category_mart_updates(
        figures_df, changed_df, incremental.category_mart(figures_df)
    )

    assert_rows(
        state_updates_df.select("state", "date"),
        [("A", month_start) for month_start in affected_months],
    )
    assert_rows(
        category_updates_df.select("division", "date"),
        [("01", month_start) for month_start in affected_months],
    )
