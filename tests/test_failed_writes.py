"""Test that a failed or interrupted overwrite never loses the existing data."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pricemill.sources import replacing
from pricemill.sources.audit import load_log, load_raw
from pricemill.tables import RAW_PANEL
from tests.compare import assert_rows
from tests.storage import list_data_files, make_failing_df, reopen_warehouse

DAY = date(2026, 3, 26)


def test_table_is_preserved_when_overwrite_fails_mid_write(spark, warehouse):
    load_raw(warehouse, RAW_PANEL, spark.range(2))
    with pytest.raises(SparkRuntimeException, match="stopped by the test"):
        load_raw(warehouse, RAW_PANEL, make_failing_df(spark))
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert_rows(instance.read(RAW_PANEL), [(0,), (1,)])

    load_raw(warehouse, RAW_PANEL, spark.range(7, 8))
    assert_rows(warehouse.read(RAW_PANEL), [(7,)])
    audit_df = (
        load_log(warehouse).orderBy("load_id").select("load_status", "records_loaded")
    )
    assert_rows(audit_df, [("SUCCESS", 2), ("FAILED", 0), ("SUCCESS", 1)], ordered=True)


def test_overwrite_backs_up_externally_written_table_even_after_append(
    spark, warehouse
):
    table_dir = warehouse.folder(RAW_PANEL)
    spark.range(1).write.parquet(table_dir.uri)
    external_files = list_data_files(table_dir)
    for mode in ("append", "replace"):
        warehouse.write(RAW_PANEL, spark.range(1), mode)
    assert {
        name.rpartition("/")[2]
        for name in list_data_files(table_dir.parent / replacing.REPLACED_DIR)
    } > external_files


def test_overwrite_deletes_only_versions_written_by_current_run(
    spark, warehouse, monkeypatch
):
    backup_dir = warehouse.folder(RAW_PANEL).parent / replacing.REPLACED_DIR
    for _ in range(2):
        warehouse.write(RAW_PANEL, spark.range(1))
    assert list_data_files(backup_dir) == set()

    previous_files = list_data_files(warehouse.folder(RAW_PANEL))
    monkeypatch.setattr(replacing, "_THIS_RUN", "another")
    warehouse.write(RAW_PANEL, spark.range(1))
    assert {
        name.rpartition("/")[2] for name in list_data_files(backup_dir)
    } == previous_files
