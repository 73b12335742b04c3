"""Upserts and compaction for Parquet tables. The cost of an upsert is proportional to the size of the change."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricemill.operators.spreading import estimate_partition_count
from pricemill.sources.deltas import DeltaStore, MergeRule
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import SERIES_COLUMNS


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table that supports upserts on the non-null columns ``keys``.

    An upsert appends a delta without rewriting existing files. A stream runs indefinitely as its table's only
    writer, so the table is also compacted automatically once it reaches ``max_deltas``.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    of_figures: bool = False
    max_deltas: int = 200

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def open(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Create the table from ``build_initial_df()`` if it does not exist."""
        if not self.exists():
            self.warehouse.write(self.name, build_initial_df())

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.warehouse.read(self.name)

    def upsert(self, changes_df: DataFrame) -> int:
        """Upsert ``changes_df`` by key according to ``MergeRule`` and return the number of rows written."""
        if not self.exists():
            return self.warehouse.write(self.name, changes_df)
        row_count = self.warehouse.append_delta(
            self.name, changes_df, MergeRule(self.keys, self.of_figures)
        )
        if len(DeltaStore(self.warehouse.folder(self.name))) >= self.max_deltas:
            compact(self.warehouse, self.name)
        return row_count


class TableStats(NamedTuple):
    """A table's data file count and physical row count, including superseded rows."""

    files: int
    rows: int


def read_stored_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Read all rows in a table's base and delta files, including superseded rows."""
    reader = warehouse.spark.read.schema(warehouse.read(table).schema)
    folder = warehouse.folder(table)
    base_df = reader.parquet(folder.uri)
    deltas = DeltaStore(folder)
    return (
        base_df.union(reader.parquet(deltas.folder.uri).drop("delta"))
        if deltas
        else base_df
    )


def get_table_stats(
    warehouse: Warehouse, table: str, row_count: int | None = None
) -> TableStats:
    """Return a table's file and physical row counts. Pass ``row_count``, if known, to skip counting the rows."""
    stored_df = read_stored_rows(warehouse, table)
    return TableStats(
        len(stored_df.inputFiles()),
        stored_df.count() if row_count is None else row_count,
    )


def compact(
    warehouse: Warehouse, table: str, row_count: int | None = None
) -> int | None:
    """Merge a table's deltas, if any, and rewrite it as evenly sized files. Query results are unchanged.

    ``row_count`` is the physical row count, if known. Return the physical row count after compaction, if known.
    """
    if DeltaStore(warehouse.folder(table)):
        markers = warehouse.marks(table)
        row_count = warehouse.write(
            table, _repartition_evenly(warehouse, table, row_count)
        )
        for marker in markers:
            warehouse.mark(table, marker)
    return row_count


def _repartition_evenly(
    warehouse: Warehouse, table: str, row_count: int | None
) -> DataFrame:
    """Repartition a large table by series, so each stays nearly sorted and compresses well; otherwise rebalance."""
    df = warehouse.read(table)
    series_columns = SERIES_COLUMNS.get(table)
    if series_columns and (
        num_partitions := estimate_partition_count(
            read_stored_rows(warehouse, table), row_count
        )
    ):
        return df.repartition(num_partitions, *series_columns)
    return df.hint("rebalance")
