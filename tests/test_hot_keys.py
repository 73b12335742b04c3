"""Test that skew-aware operators match naive implementations and distribute work across tasks."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)

from pricemill.operators.joins import join_lookup
from pricemill.operators.order_statistics import summarize_with_median, with_rank
from pricemill.operators.ordering import (
    SKEW_THRESHOLD_CONF,
    CHUNK_COLUMN,
    ChunkedOrdering,
    apply_in_group_order,
    sort_rows,
)
from pricemill.session import create_local_df
from tests.compare import assert_rows, get_executed_plan, collect_rows


@pytest.mark.parametrize("seed", range(3))
def test_lags_and_running_totals_span_chunks_of_any_size(spark, seed):
    rng, rows, expected = random.Random(seed), [], []
    for key in ("a", "b", None):
        chunk_ids = [
            chunk_id
            for chunk_id in range(15)
            for _ in range(rng.choice((0, 1, 2, 11, 12, 13, 24, 25, 40)))
        ]
        values = [rng.choice((None, rng.randrange(100))) for _ in chunk_ids]
        for i, chunk_id in enumerate(chunk_ids):
            lagged_values = (
                values[i - offset] if 0 <= i - offset < len(values) else None
                for offset in (1, 12, -3)
            )
            rows.append((key, i, chunk_id, values[i]))
            expected.append(
                (
                    *rows[-1],
                    *lagged_values,
                    sum(value or 0 for value in values[: i + 1]),
                )
            )
    rng.shuffle(rows)

    ordering = ChunkedOrdering(["key"], [col("at")])
    df = create_local_df(
        spark, rows, f"key string, at int, {CHUNK_COLUMN} int, value int"
    )
    lagged_df = ordering.lag(
        df, {"last": ("value", 1), "twelfth": ("value", 12), "ahead": ("value", -3)}
    )
    assert_rows(
        ordering.running_total(lagged_df, "total", zeroifnull("value")), expected
    )


@pytest.mark.parametrize(
    "value", ["id", "0"], ids=["distinct rows", "identical copies"]
)
def test_only_skewed_groups_are_chunked(spark, value):
    df = spark.range(0, 150_000, 1, 10).selectExpr(
        "if(id % 3 = 0, null, id % 1000) AS key", f"{value} AS value"
    )
    inputs_by_ordering = {}

    def add_row_number(subset_df, ordering):
        inputs_by_ordering[type(ordering)] = subset_df
        return ordering.running_total(subset_df, "number", lit(1))

    numbered_df = apply_in_group_order(df, ["key"], [col("value")], add_row_number)

    chunk_sizes = Counter(
        chunk_id
        for (chunk_id,) in collect_rows(
            inputs_by_ordering[ChunkedOrdering].select(CHUNK_COLUMN)
        )
    )
    assert chunk_sizes.total() == 50_000
    assert max(chunk_sizes.values()) <= 10_000
    assert sorted(collect_rows(numbered_df.filter("key IS NULL").select("number"))) == [
        (n,) for n in range(1, 50_001)
    ]


def test_all_skewed_groups_are_chunked_regardless_of_group_count(spark, configure):
    configure({SKEW_THRESHOLD_CONF: "2"})
    df = spark.range(24_001).selectExpr("id div 2 AS key", "id")
    inputs_by_ordering = {}
    apply_in_group_order(
        df,
        ["key"],
        [col("id")],
        lambda subset_df, ordering: inputs_by_ordering.setdefault(
            type(ordering), subset_df
        ),
    )
    assert inputs_by_ordering[ChunkedOrdering].count() == 24_000


def test_unskewed_input_uses_single_shuffle(spark, configure):
    configure({SKEW_THRESHOLD_CONF: "50"})
    df = spark.range(490).selectExpr("id % 10 AS key", "id")
    lagged_df = apply_in_group_order(
        df,
        ["key"],
        [col("id")],
        lambda subset_df, ordering: ordering.lag(subset_df, {"last": ("id", 1)}),
    )
    assert get_executed_plan(lagged_df).count("Exchange") == 1


def test_sort_distributes_duplicate_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 8000, 1, 16).selectExpr("if(id % 2 = 0, 4000, id) AS value")
    rows = collect_rows(sort_rows(df, "value").withColumn("task", spark_partition_id()))
    assert rows == sorted(rows)
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 2000


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "hash(id) AS value"
    )
    max_by_key = df.groupBy("key").agg(F.max("value").alias("highest"))
    below_max_counts = (
        join_lookup(df, max_by_key, ["key"])
        .groupBy("key")
        .agg(count_if(expr("value < highest")))
    )
    assert dict(below_max_counts.collect())[-1] == 29_999
    assert "skew=true" in get_executed_plan(below_max_counts)


@pytest.mark.parametrize(
    "hot_rows", ["20000", "20"], ids=["whole groups", "groups in pieces"]
)
def test_rank_is_equal_for_ties_and_orders_nulls_first(spark, configure, hot_rows):
    configure({SKEW_THRESHOLD_CONF: hot_rows})
    rng = random.Random(1)
    edge_values = (
        None,
        0.0,
        -0.0,
        -1.0,
        1e-300,
        1e300,
        math.inf,
        -math.inf,
        130.0,
        130.00000001,
    )
    rows = [
        (rng.choice("ab"), rng.choice((*edge_values, round(rng.uniform(129, 131), 2))))
        for _ in range(300)
    ]
    rows += [(None, rng.uniform(129, 131)) for _ in range(300)]

    def ranks_before(other, value):
        return value is not None and (other is None or other > value)

    expected = [
        (key, value, 1 + sum(k == key and ranks_before(v, value) for k, v in rows))
        for key, value in rows
    ]
    df = create_local_df(spark, rows, "key string, value double")
    assert_rows(with_rank(df, ["key"], col("value"), "rank"), expected)


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng, groups = random.Random(2), defaultdict(list)
    for size in (*range(1, 40), 499, 500, 501, 999, 1000, 1001, 1002, 60_000, 60_001):
        groups[f"spread {size}"] = [rng.lognormvariate(8, 1) for _ in range(size)]
        groups[f"two values {size}"] = [float(i % 2) for i in range(size)]
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = create_local_df(
        spark, [*rows, ("no values", None)], "key string, value double"
    ).repartition(5)
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(summarize_with_median(df, ["key"], "value", "median"), expected)
