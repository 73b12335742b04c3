"""Queries that back up the dated snapshots, list the backup store and restore from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from pricemill.jobs.backup import back_up_archive, restore_panel
from pricemill.jobs.extract import PANEL_DATASET
from pricemill.jobs.reports import write_reports
from pricemill.session import make_scratch_path
from pricemill.sources.backups import BackupStore, dated_folders
from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import RAW_PANEL


def backup_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up snapshots by date, overwrite the latest partition with the panel and return control totals."""
    source = Source(spark, data_dir)
    store = BackupStore.scratch(spark)
    backup_df = snapshots = source.snapshots()
    if snapshot_dates := back_up_archive(store, snapshots):
        store.save(PANEL_DATASET, snapshot_dates[-1], source.panel())
        backup_df = store.read_all(PANEL_DATASET)
    grouped = backup_df.groupBy("snapshot_date", "date")
    return grouped.agg(count("*").alias("row_count"), F.sum("index").alias("index_sum"))


def list_backup_objects(
    spark: SparkSession, data_dir: str, prefix: str = "raw/cpi/"
) -> DataFrame:
    """Back up each snapshot with the category lookup, export the keys under ``prefix`` and aggregate them by folder."""
    source = Source(spark, data_dir)
    store = BackupStore.scratch(spark)
    back_up_archive(store, source.snapshots(), source.categories())
    return dated_folders(
        write_reports(
            {"objects": store.objects(prefix)}, make_scratch_path(spark, "reports")
        )
    )


def restore_backup(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 1)
) -> DataFrame:
    """Back up each snapshot, then restore the raw panel to ``as_of``; return no rows if that predates all backups."""
    snapshots = Source(spark, data_dir).snapshots()
    store = BackupStore.scratch(spark)
    back_up_archive(store, snapshots)
    warehouse = Warehouse.scratch(spark)
    snapshot_date = restore_panel(warehouse, store, as_of)
    restored_df = (
        warehouse.read(RAW_PANEL)
        if snapshot_date
        else snapshots.drop("snapshot_date").filter(lit(False))
    )
    return restored_df.select(
        lit(snapshot_date).cast("date").alias("snapshot_date"), "*"
    )
