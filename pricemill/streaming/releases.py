"""Streaming jobs for the release feed: ingest releases, upsert figures and maintain the latest inflation by state."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from pricemill.conventions import OBSERVATION_KEY, SUCCESS
from pricemill.operators.incremental import inflation_board
from pricemill.operators.panel import filter_headline_rows, filter_by_states
from pricemill.operators.releases import (
    filter_invalid_releases,
    panel_to_figures,
    releases_to_figures,
    normalize_releases,
    filter_valid_releases,
)
from pricemill.session import run_concurrently, materialize, create_local_df
from pricemill.sources.audit import run_with_audit, load_log
from pricemill.sources.keyed import KeyedTable
from pricemill.sources.published import STREAM_SCHEMAS, Source
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from pricemill.tables import get_short_name

SOURCE_TABLE = "cpi_releases"

RAW_RELEASES = "raw.cpi_releases"
QUARANTINE = "raw.cpi_releases_quarantine"
RELEASED_FIGURES = "raw.cpi_released_figures"
INFLATION_BOARD = "mart.inflation_board"
INFLATION_BOARD_FIGURES = "mart.inflation_board_figures"

# Broadcast a batch's ids up to this count; larger batches use a shuffle join.
_MAX_BROADCAST_IDS = 2_000_000


def _create_empty_releases(warehouse: Warehouse) -> DataFrame:
    return create_local_df(warehouse.spark, [], STREAM_SCHEMAS[SOURCE_TABLE])


def ingest_releases(
    source: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Ingest each release exactly once: typed into ``RAW_RELEASES`` or, if invalid, unchanged into ``QUARANTINE``.

    Each batch writes its own partition of both tables, which a replay overwrites. Deduplication uses the stored
    ids, so no streaming state accumulates. Returns the union of both tables with each row's ``outcome``.
    """
    filters_by_table = {
        RAW_RELEASES: filter_valid_releases,
        QUARANTINE: filter_invalid_releases,
    }
    is_first_batch = True

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        new_releases_df = materialize(_deduplicate_batch(batch_df, batch_id, warehouse))
        writes = [
            partial(
                warehouse.replace_partition,
                table,
                filter_fn(new_releases_df),
                "batch_id",
                batch_id,
            )
            for table, filter_fn in filters_by_table.items()
        ]
        loaded_count, _ = run_concurrently(warehouse.spark, writes)
        return loaded_count

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only the first batch after a start can be a replay, so later batches skip the audit log lookup.
        nonlocal is_first_batch
        source_file = f"stream batch {batch_id}"
        is_replay, is_first_batch = (
            is_first_batch and _has_audit_row(warehouse, source_file),
            False,
        )
        if is_replay:
            write_batch(batch_df, batch_id)
        else:
            run_with_audit(
                warehouse,
                RAW_RELEASES,
                partial(write_batch, batch_df, batch_id),
                source_file,
            )

    for table, filter_fn in filters_by_table.items():
        if not warehouse.exists(table):
            empty_df = filter_fn(_create_empty_releases(warehouse)).withColumn(
                "batch_id", lit(0)
            )
            warehouse.write(table, empty_df, partition_by=["batch_id"])
    run_stream(
        source.stream(SOURCE_TABLE, pace.files_per_batch),
        warehouse,
        RAW_RELEASES,
        process_batch,
        pace,
    )

    loaded_df = warehouse.read(RAW_RELEASES).withColumn("reason", lit("loaded"))
    return loaded_df.unionByName(normalize_releases(warehouse.read(QUARANTINE))).select(
        "release_id",
        "published_at",
        *OBSERVATION_KEY,
        "index_value",
        col("reason").alias("outcome"),
    )


def _has_audit_row(warehouse: Warehouse, source_file: str) -> bool:
    """Return whether the batch was logged as successful before the stream stopped."""
    log_df = load_log(warehouse).filter(
        col("table_name") == get_short_name(RAW_RELEASES)
    )
    return not log_df.filter(
        (col("source_file") == source_file) & (col("load_status") == SUCCESS)
    ).isEmpty()


def _deduplicate_batch(
    batch_df: DataFrame, batch_id: int, warehouse: Warehouse
) -> DataFrame:
    """Deduplicate the batch by ``release_id`` and drop releases already stored by another batch.

    Files outside the batch's id range are skipped, and the rest are filtered with a broadcast semi join on the
    batch's ids, so history is never shuffled for a batch of typical size.
    """
    ids_df = batch_df.select("release_id")
    min_id, max_id, row_count = ids_df.agg(
        F.min("release_id"), F.max("release_id"), count("*")
    ).first()
    history_filter = (col("batch_id") != batch_id) & col("release_id").between(
        lit(min_id), lit(max_id)
    )
    loaded_ids_df, quarantined_ids_df = (
        warehouse.read(table).filter(history_filter).select("release_id")
        for table in (RAW_RELEASES, QUARANTINE)
    )
    lookup_df = broadcast(ids_df) if row_count <= _MAX_BROADCAST_IDS else ids_df
    existing_ids_df = loaded_ids_df.union(quarantined_ids_df).join(
        lookup_df, "release_id", "left_semi"
    )
    return batch_df.dropDuplicates(["release_id"]).join(
        existing_ids_df, "release_id", "left_anti"
    )


def stream_released_figures(
    source: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the highest-precedence release for each key into ``RELEASED_FIGURES`` and return that table."""
    figures_table = KeyedTable(
        warehouse, RELEASED_FIGURES, OBSERVATION_KEY, of_figures=True
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        figures_table.upsert(releases_to_figures(batch_df))

    run_stream(
        source.stream(SOURCE_TABLE, pace.files_per_batch),
        warehouse,
        RELEASED_FIGURES,
        process_batch,
        pace,
    )
    figures_table.open(lambda: releases_to_figures(_create_empty_releases(warehouse)))
    return figures_table.read().drop("in_panel")


def stream_inflation_board(
    source: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each state's latest headline index and inflation in ``INFLATION_BOARD`` and return that table.

    Headline history is stored in a separate table, seeded from the source panel. Each batch is upserted into
    it and only the states in that batch are recomputed, so late revisions also update the board.
    """
    history_table = KeyedTable(
        warehouse, INFLATION_BOARD_FIGURES, OBSERVATION_KEY, of_figures=True
    )
    board_table = KeyedTable(warehouse, INFLATION_BOARD, ["state"])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialize(releases_to_figures(filter_headline_rows(batch_df)))
        history_table.upsert(updates_df)
        board_table.upsert(
            inflation_board(filter_by_states(history_table.read(), updates_df))
        )

    history_table.open(lambda: panel_to_figures(filter_headline_rows(source.panel())))
    board_table.open(lambda: inflation_board(history_table.read()))
    run_stream(
        source.stream(SOURCE_TABLE, pace.files_per_batch),
        warehouse,
        INFLATION_BOARD,
        process_batch,
        pace,
    )
    return board_table.read()
