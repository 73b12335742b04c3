"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return conn.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of every query in the block, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    initial_count = status_store.executionsCount()
    plans = []
    yield plans
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList(
        initial_count, status_store.executionsCount() - initial_count
    )
    plans.extend(
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )


class StageMetrics(NamedTuple):
    tasks: int
    rows_shuffled: int
    rows_fetched: int
    rows_written: int
    rows_read: int


@contextmanager
def capture_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is filled on exit with the metrics of every stage that ran in the block."""
    sc, stages = spark.sparkContext._jsc.sc(), []
    tag = f"recorded-{uuid.uuid4().hex}"
    spark.sparkContext.addJobTag(tag)
    try:
        yield stages
    finally:
        spark.sparkContext.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForTag(tag)
        for sid in tracker.getJobInfo(job_id).get().stageIds()
    }:
        if tracker.getStageInfo(stage_id).isDefined():
            attempt = sc.statusStore().lastStageAttempt(stage_id)
            row_counts = (
                attempt.shuffleWriteRecords(),
                attempt.shuffleReadRecords(),
                attempt.outputRecords(),
                attempt.inputRecords(),
            )
            stages.append(StageMetrics(attempt.numCompleteTasks(), *row_counts))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values, then by floats rounded to six digits, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{round(value, 6) + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that both sides have the same rows, including duplicates; doubles get a tolerance for summation order."""
    actual_rows = collect_rows(actual)
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else [tuple(row) for row in expected]
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of ``sql`` in DuckDB."""
    duckdb_schema = run_sql(folder, f"DESCRIBE {sql}")
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_rows(actual, run_sql(folder, sql), ordered)
