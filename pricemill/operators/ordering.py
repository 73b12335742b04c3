"""Skew-aware lags, running totals and ranks over ordered groups.

A window function sorts each group in a single task. That is fine for a series of a few hundred months,
but not when a faulty feed puts a third of the table under one key. Such skewed groups are range-partitioned
into chunks by their sort order. Each chunk is windowed independently, and only a few rows per chunk are
combined to carry results across chunk boundaries. The result is identical to that of a plain window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    rand,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pricemill.operators.joins import join_lookup
from pricemill.session import checkpoint, materialize, get_shuffle_partitions

# Groups with roughly this many rows or more are treated as skewed and split into chunks.
SKEW_THRESHOLD_CONF = "spark.pricemill.hotGroupRows"
_DEFAULT_SKEW_THRESHOLD_ROWS = 20_000

_SAMPLED_ROWS_PER_SKEWED_GROUP = 50

# The target chunk size is a quarter of the skew threshold, subject to a cap on chunks per task. Chunks
# are hash-partitioned across tasks, so each task needs several to balance the load.
_CHUNKS_PER_SKEW_THRESHOLD = 4
_MAX_CHUNKS_PER_TASK = 16

CHUNK_COLUMN = "_piece"

# Output column -> (input column, lag offset). A negative offset acts as a lead.
LagSpecs = Mapping[str, tuple[str, int]]


@dataclass(frozen=True)
class Ordering:
    """Window operations partitioned by ``keys`` and sorted by ``order``, for groups that fit in one task."""

    keys: Sequence[str]
    order: Sequence[Column]

    def lag(self, df: DataFrame, lags: LagSpecs) -> DataFrame:
        """Add lag or lead columns, which are null where the offset falls outside the group."""
        window = self._window()
        return df.withColumns(
            {name: F.lag(*spec).over(window) for name, spec in lags.items()}
        )

    def running_total(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Add the cumulative sum of ``amount`` per group, including the current row. ``amount`` must not be null."""
        cumulative_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(output_col, F.sum(amount).over(cumulative_window))

    def rank(self, df: DataFrame, output_col: str, value_col: str) -> DataFrame:
        """Add each row's rank within its group. ``value_col`` must be the sort column; ties share the lowest rank."""
        return df.withColumn(output_col, F.rank().over(self._window()).cast("bigint"))

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *self.keys).orderBy(*self.order)


class ChunkedOrdering(Ordering):
    """Window operations for chunked groups. ``CHUNK_COLUMN`` must be non-decreasing in each group's sort order."""

    def lag(self, df: DataFrame, lags: LagSpecs) -> DataFrame:
        """Compute lags within each chunk, then resolve cross-chunk lags from the boundary rows."""
        max_offset = max(abs(offset) for _, offset in lags.values())
        chunk_window = self._window(CHUNK_COLUMN)
        position = row_number().over(chunk_window)
        is_interior = (position > max_offset) & lead(lit(True), max_offset, False).over(
            chunk_window
        )

        # Wrap the value in a struct to distinguish a null value from a missing row.
        def lag_as_struct(column: str, offset: int) -> Column:
            return F.lag(struct(col(column).alias("value")), offset)

        chunk_lags_df = df.withColumns(
            {
                name: lag_as_struct(*spec).over(chunk_window)
                for name, spec in lags.items()
            }
            | {"_position": position, "_inside": when(is_interior, col(CHUNK_COLUMN))}
        )
        # A group's boundary rows (null ``_inside``) share one window partition; interior rows stay with their chunk.
        boundary_window = Window.partitionBy("_inside", *self.keys).orderBy(
            CHUNK_COLUMN, "_position"
        )
        return chunk_lags_df.withColumns(
            {
                name: coalesce(name, lag_as_struct(*spec).over(boundary_window))[
                    "value"
                ]
                for name, spec in lags.items()
            }
        ).drop("_position", "_inside")

    def running_total(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Compute the cumulative sum within each chunk and add the totals of the preceding chunks."""
        preceding_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(CHUNK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        chunk_offsets_df = (
            df.groupBy(*self.keys, CHUNK_COLUMN)
            .agg(F.sum(amount).alias("_total"))
            .select(
                *self.keys,
                CHUNK_COLUMN,
                zeroifnull(F.sum("_total").over(preceding_chunks)).alias("_carried"),
            )
        )
        chunk_sums_df = Ordering([CHUNK_COLUMN, *self.keys], self.order).running_total(
            df, output_col, amount
        )
        return (
            join_lookup(chunk_sums_df, chunk_offsets_df, [*self.keys, CHUNK_COLUMN])
            .withColumn(output_col, col(output_col) + col("_carried"))
            .drop("_carried")
        )

    def rank(self, df: DataFrame, output_col: str, value_col: str) -> DataFrame:
        """Rank each value by its minimum row number in the group, since ties may span chunks."""
        rank_keys = [*self.keys, value_col]
        ranks_df = (
            self.running_total(df, output_col, lit(1))
            .groupBy(*rank_keys)
            .agg(F.min(output_col).alias(output_col))
        )
        return join_lookup(df, ranks_df, rank_keys)


def apply_in_group_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply ``transform`` using ``ChunkedOrdering`` for skewed groups and ``Ordering`` for the rest.

    Skew detection eagerly scans the key columns once. If no group is skewed, the plan uses
    a plain window.
    """
    skew_threshold = int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_CONF, str(_DEFAULT_SKEW_THRESHOLD_ROWS))
    )
    hashed_df = _with_group_hash(df, keys)
    sizes_df = _find_large_groups(hashed_df, skew_threshold)
    if sizes_df.isEmpty():
        return transform(df, Ordering(keys, order))
    sizes_df = materialize(sizes_df)
    num_chunks = max(
        1,
        math.ceil(
            _CHUNKS_PER_SKEW_THRESHOLD
            * (sizes_df.agg(F.sum("size")).first()[0] or 0)
            / skew_threshold
        ),
    )
    regular_df, skewed_df = (
        join_lookup(hashed_df, sizes_df, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    chunked_df = transform(
        _assign_range_chunks(skewed_df, [*keys, *order], num_chunks),
        ChunkedOrdering(keys, order),
    )
    return transform(regular_df, Ordering(keys, order)).unionByName(
        chunked_df.drop(CHUNK_COLUMN)
    )


class GroupSizes(NamedTuple):
    """The exact total row count and the estimated row count of the largest group."""

    total: int
    largest: float


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> GroupSizes:
    """Estimate group sizes in one scan of the key columns, sampling enough to detect a group of ``min_rows``."""
    fraction = _get_sample_fraction(min_rows)
    # Unsampled rows are counted under a null key, which keeps the total exact.
    sampled_group = when(rand(seed=0) < fraction, col("_group")).alias("_group")
    counts_df = (
        _with_group_hash(df, keys).select(sampled_group).groupBy("_group").count()
    )
    total, largest = counts_df.agg(
        F.sum("count"), F.max(when(isnotnull("_group"), col("count")))
    ).first()
    return GroupSizes(total or 0, (largest or 0) / fraction)


def has_large_group(sizes: GroupSizes, min_rows: int) -> bool:
    """Return whether any group has an estimated size of at least ``min_rows``."""
    return sizes.largest >= min_rows


def split_large_groups(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular groups and skewed groups, whose estimated size is at least ``min_rows``."""
    hashed_df = _with_group_hash(df, keys)
    sizes_df = materialize(_find_large_groups(hashed_df, min_rows))
    regular_df, skewed_df = (
        join_lookup(hashed_df, sizes_df, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return regular_df, skewed_df


def _get_sample_fraction(min_rows: int) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_SKEWED_GROUP / min_rows)


def _with_group_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_group", xxhash64(*(f"`{key}`" for key in keys)))


def _find_large_groups(hashed_df: DataFrame, min_rows: int) -> DataFrame:
    """Return the estimated sizes of large groups. Estimates affect only the execution strategy, not results."""
    fraction = _get_sample_fraction(min_rows)
    sizes_df = (
        hashed_df.sample(fraction, seed=0)
        .groupBy("_group")
        .agg((count("*") / fraction).alias("size"))
    )
    return sizes_df.filter(col("size") >= min_rows)


def _assign_range_chunks(
    df: DataFrame, order: Sequence[Column | str], num_chunks: int
) -> DataFrame:
    """Assign chunk IDs by range-partitioning the rows on ``order`` into similarly sized chunks.

    The input partition ID breaks ties, so even exact duplicates are distributed. Range boundaries are
    nondeterministic across evaluations, so the result is checkpointed.
    """
    max_chunks = _MAX_CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.withColumn(
        CHUNK_COLUMN, spark_partition_id()
    ).repartitionByRange(min(num_chunks, max_chunks), *order, CHUNK_COLUMN)
    return checkpoint(partitioned_df.withColumn(CHUNK_COLUMN, spark_partition_id()))


def sort_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Globally sort a DataFrame that is expensive to compute and may contain duplicates.

    ``orderBy`` alone would evaluate the input twice, once to sample range boundaries, and would send all
    duplicates of a row to one task. To avoid both, shuffle first and break ties by partition ID.
    """
    return (
        df.hint("rebalance")
        .withColumn(CHUNK_COLUMN, spark_partition_id())
        .orderBy(*order, CHUNK_COLUMN)
        .drop(CHUNK_COLUMN)
    )
