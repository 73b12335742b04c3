"""Test helpers for inspecting data files and simulating failures and restarts."""

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricemill.sources.files import Location
from pricemill.sources.warehouse import Warehouse


class SimulatedCrash(BaseException):
    """Simulates a killed application by bypassing ``except Exception`` handlers."""


def local_path(location: Location) -> Path:
    return Path(location.uri.removeprefix("file:"))


def list_data_files(location: Location) -> set[str]:
    """List Parquet files recursively. Spark never reuses file names, so equal sets mean no files were rewritten."""
    root = local_path(location)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new prefix to simulate an application restart without a metastore."""
    return Warehouse(
        warehouse.spark, warehouse.root.uri, f"again_{uuid.uuid4().hex[:12]}_"
    )


def make_failing_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame whose last task fails after other tasks have written their output."""
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('stopped by the test'), id) AS id"
    )


def fail_after(
    monkeypatch,
    target,
    method_name: str,
    calls: int = 1,
    error: type[BaseException] = RuntimeError,
) -> None:
    """Patch ``method_name`` on ``target`` to run normally, then raise ``error`` after its ``calls``-th call."""
    original = getattr(target, method_name)
    completed_calls = []

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        completed_calls.append(method_name)
        if len(completed_calls) == calls:
            raise error("stopped by the test")
        return result

    monkeypatch.setattr(target, method_name, failing_wrapper)
