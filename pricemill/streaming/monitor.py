"""Streaming aggregation of the audit log for load monitoring."""

from pyspark.sql import DataFrame

from pricemill.operators.load_log import compute_daily_load_totals
from pricemill.session import create_local_df
from pricemill.sources.keyed import KeyedTable
from pricemill.sources.published import STREAM_SCHEMAS, Source
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

SOURCE_TABLE = "load_metadata"

DAILY_LOADS = "mart.daily_loads"


def stream_daily_loads(
    source: Source, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the load totals per table and day in ``DAILY_LOADS`` and return that table.

    The running totals are held in streaming state, one entry per table and day. Each micro-batch emits the
    full totals for the days it affects, so the upsert is idempotent.
    """
    totals_table = KeyedTable(warehouse, DAILY_LOADS, ["table_name", "load_date"])

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        totals_table.upsert(batch_df)

    stream_df = compute_daily_load_totals(
        source.stream(SOURCE_TABLE, pace.files_per_batch)
    )
    run_stream(stream_df, warehouse, DAILY_LOADS, upsert_batch, pace)
    totals_table.open(
        lambda: compute_daily_load_totals(
            create_local_df(warehouse.spark, [], STREAM_SCHEMAS[SOURCE_TABLE])
        )
    )
    return totals_table.read()
