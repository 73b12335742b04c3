"""Split an archive of full panel snapshots by date and compare the snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    equal_null,
    inline,
    isnull,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from pricemill.conventions import OBSERVATION_KEY
from pricemill.operators.cells import aggregate_monthly_cells, compute_yoy_rates
from pricemill.operators.panel import all_not_null, filter_headline_rows
from pricemill.session import make_scratch_path


def split_by_day(
    archive: DataFrame, column: str = "snapshot_date"
) -> dict[date, DataFrame]:
    """Return one DataFrame per date in ``column``, oldest first and without that column.

    The archive is written to date-partitioned Parquet in a single pass, regardless of the number of dates.
    """
    spark = archive.sparkSession
    scratch_path = make_scratch_path(spark, "archive")
    observation = Observation()
    observed_df = archive.observe(
        observation,
        concat_ws(" ", collect_set(column).cast("array<string>")).alias("days"),
    )
    observed_df.write.parquet(scratch_path, partitionBy=column)
    reader = spark.read.schema(archive.drop("snapshot_date").schema)
    days = sorted(observation.get["days"].split())
    return {
        date.fromisoformat(day): reader.parquet(f"{scratch_path}/{column}={day}")
        for day in days
    }


def _pair_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    """Pair each ``snapshot_date`` after the first with its ``previous_date``, giving at most one row per day."""
    days = col("days")
    pairs = arrays_zip(F.slice(days, 2, size(days)), days)
    return (
        snapshots.select("snapshot_date")
        .distinct()
        .agg(sort_array(collect_list("snapshot_date")).alias("days"))
        .select(inline(pairs).alias("snapshot_date", "previous_date"))
        .dropna()
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the figures ``added``, ``removed`` or ``revised`` in each snapshot relative to the previous one."""
    # There is at most one row per calendar day, so this is safe to broadcast.
    date_pairs_df = broadcast(_pair_consecutive_snapshots(snapshots))
    keys = ["snapshot_date", *OBSERVATION_KEY]
    # Wrap the index in a struct to distinguish a null value from a missing row.
    new_df = (
        snapshots.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(struct(F.max("index").alias("index")).alias("new"))
    )
    old_df = new_df.withColumnsRenamed(
        {"snapshot_date": "previous_date", "new": "old"}
    ).join(date_pairs_df, "previous_date")
    changed_df = new_df.join(old_df.drop("previous_date"), keys, "full").filter(
        ~equal_null("old", "new")
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("revised")
    )
    return changed_df.join(date_pairs_df, "snapshot_date").select(
        "snapshot_date",
        "previous_date",
        *OBSERVATION_KEY,
        change_type.alias("change"),
        col("old.index").alias("old_index"),
        col("new.index").alias("new_index"),
    )


def compute_inflation_vintages(snapshots: DataFrame) -> DataFrame:
    """Compare each state's first and last published year-over-year rates, each computed within one snapshot."""
    vintage_keys = ["snapshot_date", "state"]
    rates_df = compute_yoy_rates(
        aggregate_monthly_cells(filter_headline_rows(snapshots), vintage_keys),
        vintage_keys,
    )
    return (
        rates_df.groupBy("state", "month")
        .agg(
            count("*").alias("vintages"),
            F.min("snapshot_date").alias("first_snapshot"),
            min_by("yoy_change", "snapshot_date").alias("first_rate"),
            F.max("snapshot_date").alias("last_snapshot"),
            max_by("yoy_change", "snapshot_date").alias("last_rate"),
        )
        .withColumn("revision", col("last_rate") - col("first_rate"))
    )
