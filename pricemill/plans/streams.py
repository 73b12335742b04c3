"""Streaming jobs, each of which runs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.monitor import stream_daily_loads
from pricemill.streaming.releases import (
    stream_released_figures,
    stream_inflation_board,
    ingest_releases,
)
from pricemill.streaming.snapshots import stream_snapshots


def refresh_on_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the marts from the latest available snapshot and return the state mart."""
    return stream_snapshots(Source(spark, data_dir), Warehouse.scratch(spark))


def stream_load_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each release exactly once into the raw or quarantine table and return the rows of both."""
    return ingest_releases(Source(spark, data_dir), Warehouse.scratch(spark))


def stream_merge_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of each released observation, handling late and duplicate releases."""
    return stream_released_figures(Source(spark, data_dir), Warehouse.scratch(spark))


def stream_state_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest headline index and inflation from the panel and subsequent releases."""
    return stream_inflation_board(Source(spark, data_dir), Warehouse.scratch(spark))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and count attempts, failures and loaded records per table and day."""
    return stream_daily_loads(Source(spark, data_dir), Warehouse.scratch(spark))
