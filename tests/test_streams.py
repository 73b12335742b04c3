"""Tests that streams produce the same tables regardless of batching, duplicate input or interruptions."""

import random
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pricemill.plans import streams_sql
from pricemill.sources import audit
from pricemill.sources.keyed import KeyedTable
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming import snapshots
from pricemill.streaming.monitor import DAILY_LOADS, stream_daily_loads
from pricemill.streaming.releases import (
    RAW_RELEASES,
    QUARANTINE,
    stream_released_figures,
    stream_inflation_board,
    ingest_releases,
)
from pricemill.streaming.runner import TriggerConfig
from pricemill.tables import CATEGORY_MART, COMPARISON_MART
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import (
    make_edge_case_tables,
    append_file,
    month,
    write_tables,
    write_file,
)
from tests.storage import list_data_files, fail_after, local_path, reopen_warehouse

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def split_into_thirds(table):
    rows = make_edge_case_tables()[table]
    random.Random(3).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


def run_until_stopped(stream_fn, source, warehouse):
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_fn(source, warehouse, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("follow", "feed", "sql"),
    [
        pytest.param(
            stream_released_figures,
            "cpi_releases",
            streams_sql.RELEASED_FIGURES,
            id="figures",
        ),
        pytest.param(
            stream_inflation_board,
            "cpi_releases",
            streams_sql.LATEST_STATE_INFLATION,
            id="inflation",
        ),
        pytest.param(
            stream_daily_loads, "load_metadata", streams_sql.DAILY_LOADS, id="loads"
        ),
    ],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    landing, source, warehouse, monkeypatch, follow, feed, sql
):
    write_tables(landing, cpi_data=make_edge_case_tables()["cpi_data"])
    first_rows, second_rows, late_rows = split_into_thirds(feed)
    append_file(landing, feed, first_rows)
    follow(source, warehouse)

    append_file(landing, feed, second_rows)
    fail_after(monkeypatch, KeyedTable, "upsert")
    run_until_stopped(follow, source, warehouse)

    append_file(landing, feed, late_rows)
    assert_matches_sql(
        follow(source, reopen_warehouse(warehouse), ONE_FILE_PER_BATCH), landing, sql
    )


def test_releases_are_ingested_exactly_once_with_one_audit_row_per_batch(
    landing, source, warehouse, monkeypatch
):
    first_rows, second_rows, late_rows = split_into_thirds("cpi_releases")
    for rows in (first_rows, second_rows, late_rows + first_rows):
        append_file(landing, "cpi_releases", rows)
    fail_after(monkeypatch, Warehouse, "replace_partition", calls=3)
    run_until_stopped(ingest_releases, source, warehouse)
    fail_after(monkeypatch, audit, "log_load")
    run_until_stopped(ingest_releases, source, warehouse)

    reopened_warehouse = reopen_warehouse(warehouse)
    assert_matches_sql(
        ingest_releases(source, reopened_warehouse, ONE_FILE_PER_BATCH),
        landing,
        streams_sql.LANDED_RELEASES,
    )

    successful_loads = (
        audit.load_log(reopened_warehouse).filter("load_status = 'SUCCESS'").collect()
    )
    assert sorted(entry.source_file for entry in successful_loads) == [
        f"stream batch {batch_id}" for batch_id in range(3)
    ]
    assert (
        sum(entry.records_loaded for entry in successful_loads)
        == reopened_warehouse.read(RAW_RELEASES).count()
    )
    assert (
        not reopened_warehouse.read(QUARANTINE)
        .filter("date = '2026-02-30' AND reason = 'bad_date'")
        .isEmpty()
    )


def test_stream_with_interval_trigger_keeps_ingesting_new_files(
    spark, landing, source, warehouse
):
    first_rows, *later_batches = split_into_thirds("load_metadata")
    append_file(landing, "load_metadata", first_rows)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_daily_loads, source, warehouse, TriggerConfig(interval="1 second")
        )
        while not spark.streams.active:
            assert not wait([stream_future], timeout=0.1).done, stream_future.result()
        (query,) = spark.streams.active
        try:
            for rows in later_batches:
                append_file(landing, "load_metadata", rows)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(stream_future.result(), landing, streams_sql.DAILY_LOADS)
    assert (
        "RocksDB"
        in (
            local_path(warehouse.side_folder(DAILY_LOADS, "progress")) / "offsets/0"
        ).read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def make_snapshot_rows(day, state, level):
    return [
        (date(2026, 1, day), state, month(offset), division, level + offset)
        for offset in range(2)
        for division in ("overall", "01")
    ]


def test_marts_reflect_latest_complete_snapshot(
    landing, source, warehouse, monkeypatch
):
    for rows in (
        make_snapshot_rows(1, "Gone", 90.0),
        make_snapshot_rows(3, "Alder", 100.0),
        make_snapshot_rows(3, "Birch", 200.0),
    ):
        append_file(landing, "cpi_snapshots", rows)
    fail_after(monkeypatch, snapshots, "store_staging")
    run_until_stopped(snapshots.stream_snapshots, source, warehouse)

    mart_df = snapshots.stream_snapshots(source, warehouse, ONE_FILE_PER_BATCH)
    assert_matches_sql(mart_df, landing, streams_sql.NEWEST_STATE_MART)
    assert_rows(warehouse.read(CATEGORY_MART).select("avg_index"), [(150.0,), (151.0,)])
    assert_rows(
        warehouse.read(COMPARISON_MART).select("state", "rank_overall"),
        [("Birch", 1), ("Alder", 2)],
    )
    assert_rows(warehouse.read(snapshots.SNAPSHOT_BUILDS), [(date(2026, 1, 3), 8)])

    files_before = list_data_files(warehouse.root)
    snapshots.stream_snapshots(source, warehouse)
    append_file(landing, "cpi_snapshots", make_snapshot_rows(2, "Late", 50.0) * 5)
    snapshots.stream_snapshots(source, warehouse)
    assert list_data_files(warehouse.root) == files_before

    append_file(landing, "cpi_snapshots", make_snapshot_rows(4, "Cedar", 300.0))
    mart_df = snapshots.stream_snapshots(source, reopen_warehouse(warehouse))
    assert_matches_sql(mart_df, landing, streams_sql.NEWEST_STATE_MART)


def mark_complete(landing, day):
    write_file(
        landing / f"{snapshots.COMPLETION_MARKERS}.parquet/{day}.parquet",
        "snapshot_date date",
        [(date(2026, 1, day),)],
    )


def test_partial_snapshot_is_ignored_when_feed_has_completion_markers(
    landing, source, warehouse
):
    append_file(
        landing,
        "cpi_snapshots",
        make_snapshot_rows(1, "Alder", 90.0) + make_snapshot_rows(1, "Birch", 95.0),
    )
    mark_complete(landing, 1)
    append_file(landing, "cpi_snapshots", make_snapshot_rows(2, "Alder", 100.0))
    for _ in range(2):
        levels_df = snapshots.stream_snapshots(source, warehouse).select("index_value")
        assert_rows(levels_df, [(90.0,), (91.0,), (95.0,), (96.0,)])

    append_file(landing, "cpi_snapshots", make_snapshot_rows(2, "Birch", 200.0))
    mark_complete(landing, 2)
    for _ in range(2):
        assert_matches_sql(
            snapshots.stream_snapshots(source, warehouse),
            landing,
            streams_sql.NEWEST_STATE_MART,
        )
    assert_rows(
        warehouse.read(snapshots.SNAPSHOT_BUILDS),
        [(date(2026, 1, 1), 8), (date(2026, 1, 2), 8)],
    )


def test_snapshot_stream_with_interval_trigger_requires_completion_markers(
    source, warehouse
):
    with pytest.raises(ValueError, match="cannot tell a whole snapshot"):
        snapshots.stream_snapshots(
            source, warehouse, TriggerConfig(interval="1 minute")
        )
