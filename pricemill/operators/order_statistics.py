"""Exact ranks and medians for unbounded groups, without processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    greatest,
    isnotnull,
    least,
    percentile_approx,
    when,
)

from pricemill.operators.joins import join_lookup
from pricemill.operators.ordering import Ordering, apply_in_group_order
from pricemill.session import materialize

# The sketch's relative rank error is at most 1/accuracy, a tenth of the bracket's margin.
_SKETCH_ACCURACY = 10_000
_MEDIAN_BRACKET = (0.499, 0.501)


def with_rank(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Rank rows within each group by ``value`` descending, nulls first; ties share a rank and leave a gap.

    Large groups are split into equal-sized ranges, regardless of how their values are distributed.
    """
    with_value = df.withColumn("_value", value)
    sort_order = [desc_nulls_first("_value")]
    ranked = apply_in_group_order(
        with_value,
        keys,
        sort_order,
        lambda group_df, ordering: ordering.rank(group_df, output_col, "_value"),
    )
    return ranked.drop("_value")


def summarize_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, *aggs: Column
) -> DataFrame:
    """Compute ``aggs`` and the exact median as ``output_col`` per group, skipping rows with a null ``value_col``.

    Spark's built-in ``median`` holds a whole group in one task's memory. Here a quantile sketch first brackets
    the median. Clamping values to that bracket preserves the median while reducing the distinct values to
    a few per thousand rows; the median is then read from their cumulative counts.

    The sketch depends on input order, so the brackets are materialized to keep them consistent across
    task retries.
    """
    non_null_rows = df.filter(isnotnull(value_col))
    bracket = percentile_approx(value_col, _MEDIAN_BRACKET, _SKETCH_ACCURACY).alias(
        "_bracket"
    )
    summary = materialize(non_null_rows.groupBy(*keys).agg(*aggs, bracket))
    clamped = least(greatest(value_col, col("_bracket")[0]), col("_bracket")[1])
    value_counts = (
        join_lookup(non_null_rows, summary.select(*keys, "_bracket"), keys)
        .groupBy(*keys, clamped.alias("_value"))
        .agg(count("*").alias("_ties"))
    )
    cumulative_counts = (
        Ordering(keys, [col("_value")])
        .running_total(value_counts, "_reached", col("_ties"))
        .withColumn("_size", F.sum("_ties").over(Window.partitionBy(*keys)))
    )
    lower_median = F.min(when(col("_reached") * 2 >= col("_size"), col("_value")))
    upper_median = F.min(when(col("_reached") * 2 > col("_size"), col("_value")))
    medians = cumulative_counts.groupBy(*keys).agg(
        (lower_median / 2 + upper_median / 2).alias(output_col)
    )
    return join_lookup(summary.drop("_bracket"), medians, keys)
