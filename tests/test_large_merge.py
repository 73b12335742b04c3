from pricemill.jobs.merge import MergedPanel
from pricemill.operators import sieve
from pricemill.sources.keyed import KeyedTable
from tests.compare import assert_rows, capture_stages
from tests.large import (
    LARGE_SCALE_CONF,
    PANEL_ROWS,
    make_large_panel,
    make_sparse_releases,
)


def test_reading_merged_panel_avoids_full_shuffle(spark, configure, warehouse):
    configure(LARGE_SCALE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    merged_panel = MergedPanel(warehouse)
    merged_panel.start_from(make_large_panel(spark))
    revised_count = merged_panel.merge(make_sparse_releases(spark))
    with capture_stages(spark) as stages:
        value_counts = merged_panel.figures.read().groupBy("index_value").count()
        assert_rows(
            value_counts, [(100.0, PANEL_ROWS - revised_count), (101.0, revised_count)]
        )
    assert 0 < sum(stage.rows_shuffled for stage in stages) < PANEL_ROWS / 10


def test_upsert_is_correct_with_saturated_bloom_filter_and_narrower_key_type(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", 4)
    table = KeyedTable(warehouse, "mart.levels", ["id"])
    table.upsert(spark.range(300).selectExpr("nullif(id, 0) AS id", "1 AS level"))
    table.upsert(spark.range(250, 350).selectExpr("int(id) AS id", "2 AS level"))
    assert_rows(
        table.read(), [(key or None, 1 if key < 250 else 2) for key in range(350)]
    )
