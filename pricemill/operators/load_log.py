"""Reports on the audit log of raw data loads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    struct,
    when,
    zeroifnull,
)

from pricemill.conventions import FAILED, SUCCESS
from pricemill.functions.dates import seconds_between
from pricemill.operators.joins import join_lookup
from pricemill.operators.ordering import Ordering, apply_in_group_order
from pricemill.operators.panel import latest_date

_ATTEMPT_ORDER = ("load_timestamp", "load_id")


def _filter_timestamped(log: DataFrame) -> DataFrame:
    return log.filter(col("load_timestamp").isNotNull())


def get_load_history(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent load attempts with all columns; null timestamps sort first."""
    return log.orderBy(desc_nulls_first("load_timestamp"), desc("load_id")).limit(limit)


def get_recent_loads(log: DataFrame, limit: int = 5) -> DataFrame:
    """Return the summary columns of ``get_load_history``."""
    return get_load_history(log, limit).select(
        "table_name", "load_timestamp", "records_loaded", "load_status"
    )


def compute_load_freshness(
    log: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each table's last success, the failure count since, and whether it is older than ``max_age``.

    Age is measured against the latest attempt in the log, so the result does not depend on wall-clock time.
    """
    attempts = _filter_timestamped(log)
    success = when(
        col("load_status") == SUCCESS, struct(*_ATTEMPT_ORDER, "records_loaded")
    )
    last_successes = attempts.groupBy("table_name").agg(F.max(success).alias("success"))
    succeeded_at = col("success.load_timestamp")
    is_after_success = struct(*_ATTEMPT_ORDER) > struct(succeeded_at, "success.load_id")
    failure_counts = (
        join_lookup(
            attempts.filter(col("load_status") == FAILED),
            last_successes,
            ["table_name"],
        )
        .filter(succeeded_at.isNull() | is_after_success)
        .groupBy("table_name")
        .count()
    )
    return last_successes.join(failure_counts, "table_name", "left").select(
        "table_name",
        succeeded_at.alias("last_success_at"),
        col("success.records_loaded").alias("last_records"),
        zeroifnull("count").alias("failures_since"),
        (
            succeeded_at.isNull()
            | (latest_date(log, "load_timestamp") - succeeded_at > max_age)
        ).alias("stale"),
    )


def sessionize_load_attempts(
    log: DataFrame, retry_window: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Group attempts into runs; an attempt within ``retry_window`` of a failure is a retry in the same run."""

    def assign_run_numbers(attempts: DataFrame, ordering: Ordering) -> DataFrame:
        lagged = ordering.lag(
            attempts,
            {"last_status": ("load_status", 1), "last_at": ("load_timestamp", 1)},
        )
        elapsed = col("load_timestamp") - col("last_at")
        is_retry = (col("last_status") == FAILED) & (elapsed <= retry_window)
        return ordering.running_total(lagged, "run", when(is_retry, 0).otherwise(1))

    attempts = _filter_timestamped(log).select(
        "table_name", *_ATTEMPT_ORDER, "load_status", "records_loaded"
    )
    numbered = apply_in_group_order(
        attempts,
        ["table_name"],
        [col(name) for name in _ATTEMPT_ORDER],
        assign_run_numbers,
    )
    runs = numbered.groupBy("table_name", "run").agg(
        F.min(struct(*_ATTEMPT_ORDER)).alias("first"),
        F.max(struct(*_ATTEMPT_ORDER, "load_status", "records_loaded")).alias("last"),
        count("*").alias("attempts"),
    )
    started_at = col("first.load_timestamp")
    ended_at = col("last.load_timestamp")
    return runs.select(
        col("first.load_id").alias("run_id"),
        "table_name",
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        seconds_between(started_at, ended_at).alias("duration_seconds"),
        "attempts",
        col("last.load_status").alias("final_status"),
        "last.records_loaded",
    )


def compute_daily_load_totals(log: DataFrame) -> DataFrame:
    """Aggregate attempts, outcomes and loaded records per table and day. ``log`` may be a streaming DataFrame."""
    is_success = col("load_status") == SUCCESS
    grouped = _filter_timestamped(log).groupBy(
        "table_name", col("load_timestamp").cast("date").alias("load_date")
    )
    return grouped.agg(
        count("*").alias("attempts"),
        count_if(is_success).alias("successes"),
        count_if(col("load_status") == FAILED).alias("failures"),
        zeroifnull(F.sum(when(is_success, col("records_loaded")))).alias(
            "records_loaded"
        ),
        F.max("load_timestamp").alias("last_attempt_at"),
    )
