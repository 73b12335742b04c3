from pricemill.jobs.series_marts import CELLS_TABLE, build_series_marts, write_cells
from pricemill.models.smoothing import smooth_trend
from pricemill.operators import series
from pricemill.operators.cells import with_calendar_changes
from pricemill.plans import analytics_sql
from pricemill.sources.published import Source
from tests.compare import assert_matches_sql, get_executed_plan, capture_stages
from tests.large import LARGE_SCALE_CONF, PANEL_ROWS, TASK_ROWS, make_large_panel


def test_stored_series_marts_match_reference_sql(spark, warehouse, awkward_dir):
    row_counts = build_series_marts(warehouse, Source(spark, awkward_dir).panel())
    assert row_counts.keys() == analytics_sql.SERIES_TABLES.keys()
    for table, sql in analytics_sql.SERIES_TABLES.items():
        assert_matches_sql(warehouse.read(table), awkward_dir, sql)


def test_analyses_of_stored_cells_do_not_shuffle(source, warehouse):
    write_cells(warehouse, source.panel())
    cells_df = warehouse.read(CELLS_TABLE)
    for analysis_fn in (
        with_calendar_changes,
        series.compute_annual_inflation,
        series.compute_seasonal_adjustment,
        smooth_trend,
    ):
        assert "Exchange" not in get_executed_plan(analysis_fn(cells_df))


def test_large_panel_is_shuffled_once_into_buckets_of_bounded_size(
    spark, configure, warehouse
):
    configure(LARGE_SCALE_CONF)
    with capture_stages(spark) as stages:
        assert write_cells(warehouse, make_large_panel(spark)) == PANEL_ROWS
    assert sum(stage.rows_shuffled > PANEL_ROWS / 2 for stage in stages) == 1
    assert len(warehouse.read(CELLS_TABLE).inputFiles()) >= PANEL_ROWS / TASK_ROWS
    assert "Exchange" not in get_executed_plan(
        series.compute_annual_inflation(warehouse.read(CELLS_TABLE))
    )
