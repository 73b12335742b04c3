import pytest

from pricemill.operators.spreading import ROWS_PER_TASK_CONF
from pricemill.plans import analytics, analytics_sql
from tests.compare import assert_matches_sql, capture_stages
from tests.large import PANEL_ROWS, make_large_panel


@pytest.mark.parametrize(
    "repeats", [0, PANEL_ROWS // 4], ids=["even series", "a hot series"]
)
def test_seasonal_adjustment_shuffles_large_panel_once(
    spark, configure, tmp_path, repeats
):
    configure({ROWS_PER_TASK_CONF: str(PANEL_ROWS // 3)})
    hot_key_df = spark.range(repeats).selectExpr(
        "md5('0')", "DATE '2022-01-15'", "'overall'", "1d + id % 100"
    )
    make_large_panel(spark).union(hot_key_df).write.parquet(
        str(tmp_path / "cpi_data.parquet")
    )
    with capture_stages(spark) as stages:
        adjusted = analytics.seasonal_adjustment(spark, str(tmp_path)).toArrow()

    assert PANEL_ROWS <= sum(stage.rows_shuffled for stage in stages) < 1.1 * PANEL_ROWS
    assert adjusted["adjusted_index"].to_pylist() == pytest.approx([100.0] * PANEL_ROWS)


def test_edge_case_and_empty_panels_match_sql_when_repartitioned_by_series(
    spark, configure, awkward_dir, empty_dir
):
    configure({ROWS_PER_TASK_CONF: "200"})
    for data_dir in (awkward_dir, empty_dir):
        assert_matches_sql(
            analytics.seasonal_adjustment(spark, data_dir),
            data_dir,
            analytics_sql.SEASONAL_ADJUSTMENT,
        )
