from pyspark.sql.functions import expr, lit

from pricemill.operators.constraints import count_constraint_violations
from pricemill.operators.staging import rename_to_staged_columns
from pricemill.tables import TABLE_DEFINITIONS, STAGED_PANEL
from tests.compare import assert_rows, capture_stages
from tests.large import LARGE_SCALE_CONF, PANEL_ROWS, TASK_ROWS, make_large_panel


def run_duplicate_check(spark, panel, expected_duplicates):
    staged_df = rename_to_staged_columns(panel).withColumn("category_name", lit("Food"))
    with capture_stages(spark) as stages:
        violations_df = count_constraint_violations(
            staged_df, TABLE_DEFINITIONS[STAGED_PANEL]
        ).filter("violations > 0")
        assert_rows(violations_df, [("repeated_key", expected_duplicates)])
    return stages


def test_duplicate_check_bounds_rows_per_task(spark, configure):
    configure(LARGE_SCALE_CONF)
    stages = run_duplicate_check(
        spark, make_large_panel(spark).union(make_large_panel(spark)), PANEL_ROWS
    )
    assert (
        max(stage.rows_fetched / stage.tasks for stage in stages if stage.rows_fetched)
        <= TASK_ROWS
    )


def test_hot_key_is_pre_aggregated_before_shuffle(spark, configure):
    configure(LARGE_SCALE_CONF)
    hot_key = {
        "state": lit("A"),
        "date": expr("DATE '2022-01-01'"),
        "division": lit("01"),
    }
    stages = run_duplicate_check(
        spark, make_large_panel(spark).withColumns(hot_key), PANEL_ROWS - 1
    )
    assert 0 < sum(stage.rows_shuffled for stage in stages) < 100
