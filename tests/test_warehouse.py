import math
from contextlib import nullcontext
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pricemill.plans import drills
from pricemill.session import run_concurrently, create_local_df
from pricemill.sources import audit
from pricemill.sources.audit import load_log, load_raw
from pricemill.sources.warehouse import MissingTableError, Warehouse
from pricemill.tables import LOAD_LOG, RAW_PANEL, STAGED_PANEL
from tests.compare import assert_rows, collect_rows
from tests.storage import local_path, reopen_warehouse


def make_values_df(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "value double")


def test_load_raw_supports_fail_replace_and_append_modes(spark, warehouse):
    assert (
        load_raw(
            warehouse,
            RAW_PANEL,
            create_local_df(spark, [("old", 1)], "a string, b int"),
            "fail",
        )
        == 1
    )
    assert (
        load_raw(warehouse, RAW_PANEL, make_values_df(spark, 1.0, math.nan), "replace")
        == 2
    )
    assert load_raw(warehouse, RAW_PANEL, make_values_df(spark, 1.0), "append") == 1
    with pytest.raises(AnalysisException, match="already exists"):
        load_raw(warehouse, RAW_PANEL, make_values_df(spark, 9.0), "fail")

    assert_rows(warehouse.read(RAW_PANEL), [(1.0,), (None,), (1.0,)])
    audit_df = (
        load_log(warehouse)
        .orderBy("load_id")
        .selectExpr("load_status", "records_loaded", "error_message IS NULL")
    )
    success_rows = [("SUCCESS", 1, True), ("SUCCESS", 2, True), ("SUCCESS", 1, True)]
    assert_rows(audit_df, [*success_rows, ("FAILED", 0, False)], ordered=True)


def test_concurrent_applications_each_write_one_audit_row(
    spark, warehouse, monkeypatch
):
    # Disable the in-process lock, since separate Spark applications would not share it.
    monkeypatch.setattr(audit, "_APPENDING", nullcontext())
    tables = [f"feed_{i}" for i in range(8)]
    run_concurrently(
        spark,
        [
            partial(
                load_raw, reopen_warehouse(warehouse), f"raw.{table}", spark.range(1)
            )
            for table in tables
        ],
    )
    assert_rows(
        load_log(warehouse).select("table_name"), [(table,) for table in tables]
    )
    assert load_log(warehouse).select("load_id").distinct().count() == 8


def test_load_fail_if_exists_reports_both_attempts(spark, awkward_dir):
    first_attempt, second_attempt = sorted(
        collect_rows(drills.load_fail_if_exists(spark, awkward_dir))
    )
    row_count = spark.read.parquet(f"{awkward_dir}/cpi_data.parquet").count()
    assert first_attempt == (1, "SUCCESS", row_count, None, row_count)
    assert second_attempt[:3] + second_attempt[4:] == (2, "FAILED", 0, row_count)
    assert "already exists" in second_attempt[3]


def test_audit_log_failure_warns_without_failing_load(spark, warehouse, caplog):
    warehouse.write(LOAD_LOG, make_values_df(spark, 1.0))
    assert load_raw(warehouse, RAW_PANEL, make_values_df(spark, 2.0)) == 1
    assert "could not be entered in the audit log" in caplog.text


def test_audit_rows_default_to_current_timestamp_and_success_status(spark, warehouse):
    warehouse.create(LOAD_LOG)
    for app_warehouse in (warehouse, reopen_warehouse(warehouse)):
        assert app_warehouse.exists(LOAD_LOG)
        spark.sql(
            f"INSERT INTO {app_warehouse.catalog_name(LOAD_LOG)} (load_id, table_name) VALUES (1, 'by_hand')"
        )
    audit_df = app_warehouse.read(LOAD_LOG).selectExpr(
        "load_status", "load_timestamp IS NOT NULL"
    )
    assert_rows(audit_df, [("SUCCESS", True)] * 2)


def test_incomplete_initial_load_does_not_block_retry(spark, warehouse):
    (local_path(warehouse.folder(RAW_PANEL)) / "_temporary").mkdir(parents=True)
    assert warehouse.write(RAW_PANEL, make_values_df(spark, 1.0), "fail") == 1


def test_reopened_warehouse_discovers_only_committed_tables(spark, warehouse):
    warehouse.write(
        "raw.whole",
        create_local_df(spark, [("01", 2025)], "code string, year int"),
        partition_by=["year"],
    )
    warehouse.write("raw.torn", make_values_df(spark, 1.0))
    (local_path(warehouse.folder("raw.torn")) / "_SUCCESS").unlink()

    reopened_warehouse = reopen_warehouse(warehouse)
    assert reopened_warehouse.tables("raw") == ["raw.whole"]
    assert_rows(reopened_warehouse.read("raw.whole"), [("01", 2025)])
    with pytest.raises(MissingTableError):
        reopened_warehouse.read("raw.torn")
    with pytest.raises(AnalysisException, match="already exists"):
        reopen_warehouse(reopened_warehouse).write(
            "raw.whole", make_values_df(spark, 1.0), "fail"
        )


def test_root_path_supports_spaces_and_quotes(spark, tmp_path, warehouse):
    root = tmp_path / "the team's 100% data"
    Warehouse(spark, root, warehouse.prefix).write(
        RAW_PANEL, make_values_df(spark, 1.0)
    )
    same_catalog_warehouse = Warehouse(spark, root, warehouse.prefix)
    same_catalog_warehouse.write(RAW_PANEL, make_values_df(spark, 2.0), "append")
    assert_rows(
        reopen_warehouse(same_catalog_warehouse).read(RAW_PANEL), [(1.0,), (2.0,)]
    )


@pytest.mark.parametrize(
    "table", ["cpi_data", "raw.", "raw.../elsewhere", "other.table", "raw.a; DROP"]
)
def test_write_rejects_invalid_table_names(spark, warehouse, table):
    with pytest.raises(ValueError, match="Not a <layer>.<table> name"):
        warehouse.write(table, make_values_df(spark, 1.0))
