from datetime import datetime

from pricemill.jobs.merge import MergedPanel, compact_tables
from pricemill.session import create_local_df
from pricemill.sources.keyed import compact, read_stored_rows
from pricemill.tables import CURRENT_PANEL
from tests.compare import assert_rows, capture_stages, collect_rows
from tests.large import (
    LARGE_SCALE_CONF,
    PANEL_ROWS,
    TASK_ROWS,
    make_large_panel,
    make_sparse_releases,
)
from tests.made_up import PANEL_SCHEMA, RELEASES_SCHEMA, month


def test_large_panel_compaction_bounds_rows_per_task(spark, configure, warehouse):
    configure(LARGE_SCALE_CONF)
    merged_panel = MergedPanel(warehouse)
    merged_panel.start_from(make_large_panel(spark))
    revised_count = merged_panel.merge(make_sparse_releases(spark))
    with capture_stages(spark) as stages:
        compact(warehouse, CURRENT_PANEL)

    assert (
        max(stage.rows_written / stage.tasks for stage in stages if stage.rows_written)
        <= TASK_ROWS
    )
    value_counts = (
        read_stored_rows(warehouse, CURRENT_PANEL).groupBy("index_value").count()
    )
    assert_rows(
        value_counts, [(100.0, PANEL_ROWS - revised_count), (101.0, revised_count)]
    )


def test_compaction_counts_stored_rows_only_once(spark, configure, warehouse):
    configure(LARGE_SCALE_CONF)
    merged_panel = MergedPanel(warehouse)
    merged_panel.start_from(make_large_panel(spark))
    stored_count = PANEL_ROWS + merged_panel.merge(make_sparse_releases(spark))
    with capture_stages(spark) as stages:
        report = compact_tables(warehouse, [CURRENT_PANEL])

    # Expect one scan for the row count and two to apply the deltas.
    assert sum(stage.rows_read for stage in stages) == 3 * stored_count
    assert_rows(
        report.select("rows_before", "rows_after"), [(stored_count, PANEL_ROWS)]
    )


def test_report_counts_null_duplicate_and_withdrawn_figures_as_stored(spark, warehouse):
    state_levels = [("A", 1.0), ("A", 2.0), ("B", None), ("", 3.0), (None, 4.0)]
    withdrawal = (1, datetime(2026, 1, 1), "A", str(month(0)), "01", None, None)
    merged_panel = MergedPanel(warehouse)
    merged_panel.start_from(
        create_local_df(
            spark,
            [(state, month(0), "01", level) for state, level in state_levels],
            PANEL_SCHEMA,
        )
    )
    merged_panel.merge(create_local_df(spark, [withdrawal] * 2, RELEASES_SCHEMA))
    expected = collect_rows(merged_panel.figures.read())

    report = compact_tables(warehouse, [CURRENT_PANEL] * 2)
    assert_rows(
        report.select("rows_before", "rows_after"), [(4, 3), (3, 3)], ordered=True
    )
    assert_rows(read_stored_rows(warehouse, CURRENT_PANEL), expected)
