"""Run a streaming query that writes to a warehouse table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    By default the stream processes all available files in one batch and stops. With an ``interval`` such as
    ``"5 minutes"`` it keeps polling for new files.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each batch's new or updated rows and id, resuming from the checkpoint of ``table``.

    State grows unbounded without a watermark, so it is kept off-heap in RocksDB. A query copies the session
    config when it starts, so the previous state store provider is restored right afterwards.
    """
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.side_folder(table, "progress").uri)
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    conf = stream_df.sparkSession.conf
    previous_provider = conf.get(_STATE_STORE_SETTING)
    conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE)
    try:
        query = writer.start()
    finally:
        conf.set(_STATE_STORE_SETTING, previous_provider)
    try:
        query.awaitTermination()
    finally:
        query.stop()
