"""Queries that read the published files and load them into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricemill.conventions import SUCCESS
from pricemill.jobs.extract import (
    PANEL_DATASET,
    extract_and_load,
    read_snapshot,
    snapshot_panel,
)
from pricemill.operators.releases import parse_release_dates
from pricemill.operators.snapshots import split_by_day
from pricemill.session import create_local_df
from pricemill.sources.audit import load_log, load_raw
from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import RAW_PANEL


def scan_index_panel(
    spark: SparkSession, data_dir: str, granularity: str = "2d"
) -> DataFrame:
    """Return the validated, typed panel at the given granularity."""
    return Source(spark, data_dir).panel(granularity)


def scan_index_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the two-, three- and four-digit panels as one typed table."""
    return Source(spark, data_dir).all_panels()


def parse_dates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the raw and parsed dates of the release feed, with malformed values flagged."""
    return parse_release_dates(Source(spark, data_dir).releases(), strict)


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the published panel, save it as the latest snapshot and read it back."""
    warehouse = Warehouse.scratch(spark)
    snapshot_panel(Source(spark, data_dir), warehouse)
    return read_snapshot(warehouse, PANEL_DATASET)


def run_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the panel and the category lookup, overwrite both raw tables and return the audit rows."""
    warehouse = Warehouse.scratch(spark)
    extract_and_load(Source(spark, data_dir), warehouse)
    return load_log(warehouse).orderBy("load_id")


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest snapshot, overwrite it with the latest, which has one column fewer, and return the table."""
    snapshots = Source(spark, data_dir).snapshots()
    warehouse = Warehouse.scratch(spark)
    snapshot_date = col("snapshot_date")
    earliest_date, latest_date = snapshots.select(
        F.min(snapshot_date), F.max(snapshot_date)
    ).first()
    load_raw(warehouse, RAW_PANEL, snapshots.filter(snapshot_date == earliest_date))
    load_raw(
        warehouse,
        RAW_PANEL,
        snapshots.filter(snapshot_date == latest_date).drop("snapshot_date"),
        "replace",
    )
    return warehouse.read(RAW_PANEL)


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot to one raw table, oldest first; return the loaded and total row counts per load."""
    warehouse = Warehouse.scratch(spark)
    load_results = []
    for snapshot_date, snapshot in split_by_day(
        Source(spark, data_dir).snapshots()
    ).items():
        records_loaded = load_raw(
            warehouse,
            RAW_PANEL,
            snapshot.withColumn("snapshot_date", lit(snapshot_date)),
            "append",
        )
        load_results.append(
            (snapshot_date, records_loaded, warehouse.read(RAW_PANEL).count(), SUCCESS)
        )
    schema = "snapshot_date date, records_loaded bigint, table_rows bigint, load_status string"
    return create_local_df(spark, load_results, schema)
