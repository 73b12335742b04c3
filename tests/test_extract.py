import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pricemill.plans import ingest
from pricemill.sources.audit import load_log
from pricemill.sources.published import Source
from tests.compare import assert_rows
from tests.made_up import month


def write_panel(directory, **overrides):
    defaults = {
        "state": ["A"],
        "date": [date(2025, 12, 1)],
        "division": ["01"],
        "index": [132.5],
    }
    columns = {
        name: values
        for name, values in (defaults | overrides).items()
        if values is not None
    }
    pq.write_table(pa.table(columns), directory / "cpi_data.parquet")


def test_rejects_numeric_date_column_alongside_nanosecond_timestamps(landing, source):
    write_panel(
        landing,
        date=[20240101],
        fetched_at=pa.array([datetime(2024, 1, 1)], pa.timestamp("ns")),
    )
    with pytest.raises(ValueError, match="holds numbers"):
        source.panel()


def test_extract_load_returns_audit_rows(spark, landing):
    audit_df = ingest.run_extract_load(spark, str(landing))
    expected = [
        ("cpi_data", 56, "SUCCESS", None, None),
        ("categories", 2, "SUCCESS", None, None),
    ]
    recent_df = audit_df.filter(
        "localtimestamp() - load_timestamp BETWEEN INTERVAL 0 MINUTES AND INTERVAL 10 MINUTES"
    )
    assert_rows(recent_df.drop("load_id", "load_timestamp"), expected, ordered=True)


def test_missing_file_and_unknown_granularity_raise(source):
    with pytest.raises(AnalysisException):
        source.panel("3d")
    with pytest.raises(ValueError, match="Unknown granularity"):
        source.panel("5d")


def test_source_file_paths_can_be_overridden(spark, tmp_path, landing):
    assert (
        Source(spark, tmp_path, {"cpi_data_3d": "landing/cpi_data.parquet"})
        .panel("3d")
        .count()
        == 56
    )


def test_strict_date_parsing_raises_on_malformed_feed(spark, awkward_dir):
    with pytest.raises(SparkRuntimeException, match="Malformed date"):
        ingest.parse_dates(spark, awkward_dir, strict=True).collect()
