"""Repartition large tables based on their row count.

A panel row takes about four bytes in Parquet and well over a hundred in a hash table or a sort. Spark sizes its
tasks by the former, so on a large panel they run out of memory and spill. These helpers size tasks by row count.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pricemill.operators.ordering import (
    estimate_group_sizes,
    has_large_group,
    split_large_groups,
)

# Target number of rows per task.
ROWS_PER_TASK_CONF = "spark.pricemill.taskRows"
_DEFAULT_ROWS_PER_TASK = 1_000_000

# Above this many partitions a shuffle buffers its writes, so first let tasks grow to a few times the target size.
_BYPASS_MERGE_THRESHOLD = 200
_MAX_GROWTH_FACTOR = 4


def _get_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))
    )


def estimate_partition_count(df: DataFrame, row_count: int | None = None) -> int | None:
    """Return the partition count for ``df``, or None if it fits in one task. Pass ``row_count`` to avoid a scan."""
    target_partitions = (
        df.count() if row_count is None else row_count
    ) / _get_rows_per_task(df)
    if target_partitions <= _MAX_GROWTH_FACTOR:
        return None
    cores = df.sparkSession.sparkContext.defaultParallelism
    core_aligned_partitions = cores * math.ceil(target_partitions / cores)
    return max(
        min(core_aligned_partitions, _BYPASS_MERGE_THRESHOLD),
        math.ceil(target_partitions / _MAX_GROWTH_FACTOR),
        cores,
    )


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys`` into bounded partitions, for an aggregation with mostly single-row groups.

    An aggregation that groups by ``keys`` then needs no further shuffle. If a skewed key would fill a task on its
    own, ``df`` is returned unchanged so that partial aggregation reduces that key before the shuffle.
    """
    group_sizes = estimate_group_sizes(df, keys, _get_rows_per_task(df))
    num_partitions = estimate_partition_count(df, group_sizes.total)
    if num_partitions is None or has_large_group(group_sizes, _get_rows_per_task(df)):
        return df
    return df.repartition(num_partitions, *keys)


def repartition_with_preaggregation(
    df: DataFrame,
    keys: Sequence[str],
    preaggregate: Callable[[DataFrame], DataFrame],
    copies_per_row: int,
) -> DataFrame:
    """Like ``repartition_by_size``, with smaller partitions for tasks that hold ``copies_per_row`` copies of each row.

    Skewed keys that would fill a task go through ``preaggregate`` first, so all other keys are still shuffled only once.
    """
    rows_per_task = math.ceil(_get_rows_per_task(df) / copies_per_row)
    group_sizes = estimate_group_sizes(df, keys, rows_per_task)
    num_partitions = estimate_partition_count(df, group_sizes.total * copies_per_row)
    if num_partitions is None:
        return df
    if has_large_group(group_sizes, rows_per_task):
        non_skewed_df, skewed_df = split_large_groups(df, keys, rows_per_task)
        df = non_skewed_df.unionByName(preaggregate(skewed_df))
    return df.repartition(num_partitions, *keys)
