"""A synthetic panel and release feed, with config that makes them behave like tables too large to broadcast."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.operators.spreading import ROWS_PER_TASK_CONF

PANEL_ROWS, TASK_ROWS = 60_000, 3000
LARGE_SCALE_CONF = {
    ROWS_PER_TASK_CONF: str(TASK_ROWS),
    "spark.sql.autoBroadcastJoinThreshold": "4k",
}


def make_large_panel(spark: SparkSession) -> DataFrame:
    """Build a panel of 100 states, 20 divisions and 30 months, with every index set to 100."""
    return spark.range(0, PANEL_ROWS, 1, 2).selectExpr(
        "md5(string(id % 100)) AS state",
        "add_months(DATE '2022-01-01', int(id div 2000)) AS date",
        "if(id div 100 % 20 = 0, 'overall', lpad(string(id div 100 % 20), 2, '0')) AS division",
        "100d AS index",
    )


def make_sparse_releases(spark: SparkSession) -> DataFrame:
    """Build releases that revise the index to 101 for about 1% of the panel rows, spread across all months."""
    sampled_df = make_large_panel(spark).filter(
        "pmod(hash(state, date, division), 100) = 0"
    )
    return sampled_df.selectExpr(
        "xxhash64(state, date, division) AS release_id",
        "TIMESTAMP_NTZ '2026-01-01' AS published_at",
        "state",
        "string(date) AS date",
        "division",
        "101d AS index",
        "string(NULL) AS note",
    )
