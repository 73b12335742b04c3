"""Reports on the audit log of raw table loads."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.operators import load_log
from pricemill.sources.published import Source


def load_history(spark: SparkSession, data_dir: str, last: int = 10) -> DataFrame:
    """Return the most recent load attempts with all audit columns."""
    return load_log.get_load_history(Source(spark, data_dir).load_log(), last)


def recent_loads(spark: SparkSession, data_dir: str, last: int = 5) -> DataFrame:
    """Return the table name, timestamp, record count and status of the most recent load attempts."""
    return load_log.get_recent_loads(Source(spark, data_dir).load_log(), last)


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw tables not loaded in the log's last 24 hours and count each table's failures since its last success."""
    return load_log.compute_load_freshness(Source(spark, data_dir).load_log())


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize load attempts and their retries into runs, each with an ID, duration and final status."""
    return load_log.sessionize_load_attempts(Source(spark, data_dir).load_log())
