"""Rebuild staging and the marts whenever a newer full snapshot is complete.

A publisher marks a snapshot as complete by writing its ``snapshot_date`` to the ``COMPLETION_MARKERS`` table after
all of its rows. A feed without that table must be fully delivered before the job starts.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from pricemill.jobs.layers import sync_states
from pricemill.jobs.transform import build_marts, store_staging
from pricemill.operators.marts import build_state_mart
from pricemill.operators.staging import rename_to_staged_columns
from pricemill.session import create_local_df
from pricemill.sources.published import STREAM_SCHEMAS, Source
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from pricemill.tables import MARTS, STAGED_PANEL, STATE_MART

logger = logging.getLogger(__name__)

SOURCE_TABLE = "cpi_snapshots"
COMPLETION_MARKERS = "cpi_snapshot_marks"

SNAPSHOT_BUILDS = "mart.snapshot_builds"

_BUILT_TABLES = (STAGED_PANEL, *MARTS)


class SnapshotBuild(NamedTuple):
    """The snapshot version used to build the marts. Versions are ordered by date, then by row count."""

    snapshot_date: date
    row_count: int

    @property
    def mark(self) -> str:
        return f"snapshot-{self.snapshot_date}-{self.row_count}"


def get_last_build(warehouse: Warehouse) -> SnapshotBuild | None:
    """Return the snapshot that the marts were last built from, or ``None`` if no build is recorded."""
    if not warehouse.exists(SNAPSHOT_BUILDS):
        return None
    return SnapshotBuild(
        *warehouse.read(SNAPSHOT_BUILDS)
        .orderBy(*(desc(name) for name in SnapshotBuild._fields))
        .first()
    )


def stream_snapshots(
    source: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Sync staging and the marts to the latest complete snapshot; return the state mart with its ``snapshot_date``.

    A batch only triggers the rebuild, which reads all rows for the snapshot date. If another job has overwritten
    any table since the last build, the tables are first rebuilt from that build's snapshot. Running at an
    interval requires completion markers.
    """
    has_markers = source.has(COMPLETION_MARKERS)
    if pace.interval and not has_markers:
        raise ValueError(
            f"Without the table {COMPLETION_MARKERS}, a running stream cannot tell a whole snapshot from a piece"
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        max_batch_date = batch_df.select(F.max("snapshot_date")).first()[0]
        last_build = get_last_build(warehouse)
        if max_batch_date is None or (
            last_build and max_batch_date < last_build.snapshot_date
        ):
            return
        latest_snapshot = _find_latest_complete_snapshot(
            source, max_batch_date, has_markers
        )
        if last_build is None or latest_snapshot > last_build:
            _rebuild_tables(source, warehouse, latest_snapshot)
            # Record the build last, so that an interrupted build is retried when its batch is replayed.
            build_df = create_local_df(
                warehouse.spark,
                [latest_snapshot],
                "snapshot_date date, row_count bigint",
            )
            warehouse.write(SNAPSHOT_BUILDS, build_df, "append")

    recorded_build = get_last_build(warehouse)
    if recorded_build and any(
        recorded_build.mark not in warehouse.marks(table) for table in _BUILT_TABLES
    ):
        _rebuild_tables(source, warehouse, recorded_build)
    trigger_table = COMPLETION_MARKERS if has_markers else SOURCE_TABLE
    stream_df = source.stream(trigger_table, pace.files_per_batch).select(
        "snapshot_date"
    )
    run_stream(stream_df, warehouse, f"mart.{trigger_table}", process_batch, pace)
    return _read_current_state_mart(warehouse)


def _find_latest_complete_snapshot(
    source: Source, min_date: date, has_markers: bool
) -> SnapshotBuild:
    dates_df = source.read(COMPLETION_MARKERS) if has_markers else source.snapshots()
    latest_date = (
        dates_df.filter(col("snapshot_date") >= min_date)
        .select(F.max("snapshot_date"))
        .first()[0]
    )
    return SnapshotBuild(latest_date, _read_snapshot(source, latest_date).count())


def _read_snapshot(source: Source, day: date) -> DataFrame:
    return source.snapshots().filter(col("snapshot_date") == day)


def _rebuild_tables(source: Source, warehouse: Warehouse, build: SnapshotBuild) -> None:
    logger.info("Rebuilding from the snapshot of %s", build.snapshot_date)
    store_staging(
        warehouse, _read_snapshot(source, build.snapshot_date), source.categories()
    )
    sync_states(warehouse, source)
    build_marts(warehouse)
    for table in _BUILT_TABLES:
        warehouse.mark(table, build.mark)


def _read_current_state_mart(warehouse: Warehouse) -> DataFrame:
    if last_build := get_last_build(warehouse):
        snapshot_date = last_build.snapshot_date
        mart_df = warehouse.read(STATE_MART)
    else:
        snapshot_date = None
        mart_df = build_state_mart(
            rename_to_staged_columns(
                create_local_df(warehouse.spark, [], STREAM_SCHEMAS[SOURCE_TABLE])
            )
        )
    return mart_df.select(lit(snapshot_date).cast("date").alias("snapshot_date"), "*")
