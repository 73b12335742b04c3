"""Failure and recovery drills, run against the real source files in a scratch warehouse."""

import logging
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pricemill.jobs.backup import back_up_snapshots, manifest
from pricemill.jobs.daily import TASKS, DailyRun
from pricemill.jobs.extract import snapshot_categories, snapshot_panel
from pricemill.jobs.layers import initialize, reset_marts, reset_staging, row_counts
from pricemill.jobs.refresh import Refresh
from pricemill.jobs.transform import build_marts, build_staging
from pricemill.operators.panel import union_with_label
from pricemill.session import checkpoint, create_local_df
from pricemill.sources.audit import load_log, load_raw
from pricemill.sources.backups import BackupStore
from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import TABLE_DEFINITIONS, RAW_CATEGORIES, RAW_PANEL, STATE_MART

logger = logging.getLogger(__name__)

DRILL_DAY = date(2026, 3, 26)


class _SimulatedCrash(SystemExit):
    """Simulates a killed process: the run ends with no retry and no log entry."""


def _crash_after_first_mart(refresh: Refresh) -> int:
    build_marts(refresh.warehouse, (STATE_MART,))
    raise _SimulatedCrash


def run_scheduled_refresh(
    spark: SparkSession, data_dir: str, day: date = DRILL_DAY
) -> DataFrame:
    """Crash the daily run partway through the mart build, restart it and return each task's outcome."""
    refresh = Refresh(
        Source(spark, data_dir),
        Warehouse.scratch(spark),
        BackupStore.scratch(spark),
        day,
    )
    crashing_tasks = TASKS | {
        "transform_mart": replace(TASKS["transform_mart"], work=_crash_after_first_mart)
    }
    daily_run = DailyRun(refresh, retry_delay=timedelta(0))
    with suppress(_SimulatedCrash):
        replace(daily_run, tasks=crashing_tasks).run()
    return daily_run.run()


def run_backup(spark: SparkSession, data_dir: str, day: date = DRILL_DAY) -> DataFrame:
    """Run the backup three times: disabled, with the categories snapshot missing, and with both snapshots."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store = BackupStore.scratch(spark)
    snapshot_panel(source, warehouse)
    runs = [
        back_up_snapshots(warehouse, day=day),
        back_up_snapshots(warehouse, store, day),
    ]
    snapshot_categories(source, warehouse)
    runs.append(back_up_snapshots(warehouse, store, day))
    return union_with_label(
        {
            run_number: manifest(spark, uploads)
            for run_number, uploads in enumerate(runs, 1)
        },
        "run",
    )


def reset_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse, reset the marts and then staging, and return all table row counts after each reset."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    states = source.states()
    tables = [RAW_PANEL, RAW_CATEGORIES, *TABLE_DEFINITIONS]
    initialize(warehouse, states)
    load_raw(warehouse, RAW_PANEL, source.panel())
    load_raw(warehouse, RAW_CATEGORIES, source.categories())
    build_staging(warehouse)
    build_marts(warehouse)

    reset_marts(warehouse)
    counts_after_mart_reset = checkpoint(row_counts(warehouse, tables))
    reset_staging(warehouse, states)
    return union_with_label(
        {"mart": counts_after_mart_reset, "staging": row_counts(warehouse, tables)},
        "after_reset",
    )


def load_fail_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two panels into one table in ``fail`` mode; return the audit row and table row count after each load."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    outcomes = []
    for attempt, panel in enumerate([source.panel("2d"), source.panel("3d")], 1):
        try:
            load_raw(warehouse, RAW_PANEL, panel, "fail")
        except AnalysisException as exc:
            logger.info("Attempt %d was refused: %s", attempt, exc.getCondition())
        audit_row = load_log(warehouse).orderBy(desc("load_id")).first()
        row_count = warehouse.read(RAW_PANEL).count()
        outcomes.append(
            (
                attempt,
                audit_row.load_status,
                audit_row.records_loaded,
                audit_row.error_message,
                row_count,
            )
        )
    schema = "attempt int, load_status string, records_loaded bigint, error_message string, table_rows bigint"
    return create_local_df(spark, outcomes, schema)
