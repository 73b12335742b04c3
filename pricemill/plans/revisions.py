"""Queries on new and revised observations: release feed upserts and snapshot comparisons."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trunc

from pricemill.jobs.merge import MergedPanel, compact_tables
from pricemill.operators import releases, snapshots
from pricemill.operators.panel import filter_headline_rows
from pricemill.sources.keyed import read_stored_rows
from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import CURRENT_PANEL


def merge_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel, upsert the releases into it and return the result with each key's merge action."""
    source = Source(spark, data_dir)
    merged_panel = MergedPanel(Warehouse.scratch(spark))
    merged_panel.start_from(source.panel())
    merged_panel.merge(source.releases())
    return releases.with_merge_action(merged_panel.figures.read())


def incremental_state_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state mart, then update it incrementally from the headline releases."""
    source = Source(spark, data_dir)
    merged_panel = MergedPanel(Warehouse.scratch(spark))
    merged_panel.start_from(filter_headline_rows(source.panel()))
    merged_panel.keep_state_mart()
    merged_panel.merge(filter_headline_rows(source.releases()))
    return merged_panel.state_mart.read()


def incremental_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category means, then update them incrementally from the releases."""
    source = Source(spark, data_dir)
    merged_panel = MergedPanel(Warehouse.scratch(spark))
    merged_panel.start_from(source.panel())
    merged_panel.keep_category_mart()
    merged_panel.merge(source.releases())
    return merged_panel.category_mart.read()


def compact_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the releases in monthly batches, compact the panel and aggregate all rows in its data files by date."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merged_panel = MergedPanel(warehouse)
    merged_panel.start_from(source.panel())
    releases_df = source.releases().withColumn("month", trunc("published_at", "month"))
    for batch_df in snapshots.split_by_day(releases_df, "month").values():
        merged_panel.merge(batch_df)
    compact_tables(warehouse, [CURRENT_PANEL])
    grouped_by_date = read_stored_rows(warehouse, CURRENT_PANEL).groupBy("date")
    return grouped_by_date.agg(
        count("*").alias("row_count"),
        count("release_id").alias("released_rows"),
        F.max("published_at").alias("last_published_at"),
        F.sum("index_value").alias("index_sum"),
    )


def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published version of each observation with its validity interval (SCD Type 2)."""
    history_df = releases.build_release_history(Source(spark, data_dir).releases())
    return Warehouse.scratch(spark).store("staging.release_history", history_df)


def figures_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 4, 1)
) -> DataFrame:
    """Return the released observations as of ``moment``, for point-in-time reporting."""
    as_of = lit(moment.isoformat()).cast("timestamp_ntz")
    return releases.get_versions_as_of(release_history(spark, data_dir), as_of)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations added, removed or revised between consecutive snapshots."""
    return snapshots.diff_snapshots(Source(spark, data_dir).snapshots())


def inflation_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first published and latest vintages of each YoY inflation rate."""
    return snapshots.compute_inflation_vintages(Source(spark, data_dir).snapshots())
