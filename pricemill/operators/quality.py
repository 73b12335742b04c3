"""Data quality checks for the panel. Results are DataFrames; the caller decides whether to fail the run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    lower,
    trim,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from pricemill.conventions import (
    HEADLINE_DIVISION,
    NATIONAL,
    OBSERVATION_KEY,
    PANEL_COLUMNS,
    SERIES_KEY,
)
from pricemill.functions.dates import month_number
from pricemill.operators.joins import join_lookup
from pricemill.operators.marts import LAG_OFFSETS, order_by_date
from pricemill.operators.panel import (
    all_not_null,
    filter_headline_rows,
    filter_non_null_keys,
    latest_date,
    require_columns,
    union_with_label,
)
from pricemill.operators.staging import filter_division_entries
from pricemill.session import create_local_df

SUMMARY_COLUMNS = (
    "total_records",
    "earliest_date",
    "latest_date",
    "num_states",
    "num_divisions",
)

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
_HLL_LG_CONFIG_K = 15


def profile_panel(panel: DataFrame) -> DataFrame:
    """Compute one row with ``SUMMARY_COLUMNS`` and a ``null_<column>`` count per required column in a single pass.

    Rows are pre-aggregated by series to keep the exact distinct counts cheap.
    """
    series_stats_df = panel.groupBy(*SERIES_KEY).agg(
        count("*").alias("rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in PANEL_COLUMNS),
    )
    return series_stats_df.agg(
        zeroifnull(F.sum("rows")).alias("total_records"),
        F.min("first").alias("earliest_date"),
        F.max("last").alias("latest_date"),
        count_distinct("state").alias("num_states"),
        count_distinct("division").alias("num_divisions"),
        *(
            zeroifnull(F.sum(f"null_{name}")).alias(f"null_{name}")
            for name in PANEL_COLUMNS
        ),
    )


def summarize_dataset(panel: DataFrame) -> DataFrame:
    """Return one row with the panel's row count, date range and exact distinct state and division counts."""
    return profile_panel(panel).select(*SUMMARY_COLUMNS)


def estimate_coverage(panel: DataFrame) -> DataFrame:
    """Return exact row counts and approximate state and series counts per year, plus a total with a null year.

    Only small HLL sketches are shuffled per task and year, and the total merges the yearly sketches.
    """

    def build_hll_sketch(*columns: str) -> Column:
        return hll_sketch_agg(
            when(all_not_null(columns), xxhash64(*columns)), _HLL_LG_CONFIG_K
        )

    yearly_df = (
        panel.filter(col("date").isNotNull())
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("rows"),
            build_hll_sketch("state").alias("states"),
            build_hll_sketch(*SERIES_KEY).alias("series"),
        )
    )
    return yearly_df.rollup("year").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("states")).alias("approx_states"),
        hll_sketch_estimate(hll_union_agg("series")).alias("approx_series"),
    )


def profile_nulls(panel: DataFrame) -> DataFrame:
    """Return one row per required column with its null count."""
    null_counts = (count_if(isnull(name)).alias(name) for name in PANEL_COLUMNS)
    counts_df = require_columns(panel).agg(count("*").alias("total_rows"), *null_counts)
    return counts_df.unpivot(
        "total_rows", list(PANEL_COLUMNS), "column_name", "null_count"
    ).select(
        "column_name", "null_count", "total_rows", (col("null_count") > 0).alias("warn")
    )


def build_staging_metrics() -> list[Column]:
    """Build aggregate expressions for the staged panel's row count and null counts in critical columns."""
    return [
        count("*").alias("staging_count"),
        count_if(isnull("state")).alias("null_state"),
        count_if(isnull("date")).alias("null_date"),
        count_if(isnull("index_value")).alias("null_index"),
    ]


def check_staging(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return one row that reconciles raw and staged row counts and reports nulls in critical columns."""
    return evaluate_staging_metrics(
        staged_df.agg(*build_staging_metrics()), raw_df.select(count("*")).scalar()
    )


def evaluate_staging_metrics(metrics_df: DataFrame, raw_count: Column) -> DataFrame:
    """Derive the ``check_staging`` result from a single row of ``build_staging_metrics`` aggregates."""
    return metrics_df.withColumn("raw_count", raw_count.cast("bigint")).select(
        "raw_count",
        "staging_count",
        (col("raw_count") == col("staging_count")).alias("counts_match"),
        "null_state",
        "null_date",
        "null_index",
        (greatest("null_state", "null_date", "null_index") > 0).alias("has_nulls"),
    )


def find_duplicate_keys(panel: DataFrame) -> DataFrame:
    """Return duplicate observation keys, flagged as ``conflicting`` if their index values differ."""
    value_counts_df = filter_non_null_keys(panel).groupBy(*PANEL_COLUMNS).count()
    key_stats_df = value_counts_df.groupBy(*OBSERVATION_KEY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("distinct_values"),
        F.min("index").alias("min_index"),
        F.max("index").alias("max_index"),
    )
    return key_stats_df.filter(col("copies") > 1).withColumn(
        "conflicting", col("distinct_values") > 1
    )


def find_unmatched_keys(
    panel: DataFrame, states: DataFrame, categories: DataFrame, national: str = NATIONAL
) -> DataFrame:
    """Return states and divisions missing from their dimension table, which would have no region or label.

    ``suggestion`` is the known value that matches when ignoring case and surrounding spaces, if any.
    """
    unmatched_by_field = {
        "state": _find_unmatched_values(
            panel, "state", states.select("state_name"), national
        ),
        "division": _find_unmatched_values(
            panel,
            "division",
            filter_division_entries(categories).select("division"),
            HEADLINE_DIVISION,
        ),
    }
    return union_with_label(unmatched_by_field, "field")


def _find_unmatched_values(
    panel: DataFrame, column: str, dimension_df: DataFrame, reserved_value: str
) -> DataFrame:
    known_df = create_local_df(
        panel.sparkSession, [(reserved_value,)], "value string"
    ).union(dimension_df)
    normalized_value = lower(trim("value")).alias("folded")
    suggestions_df = known_df.groupBy(normalized_value).agg(
        F.min("value").alias("suggestion")
    )
    value_counts_df = (
        panel.filter(col(column).isNotNull())
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("row_count"))
    )
    unmatched_df = value_counts_df.join(known_df, "value", "left_anti").select(
        "*", normalized_value
    )
    return join_lookup(unmatched_df, suggestions_df, ["folded"]).drop("folded")


def count_lag_errors(panel: DataFrame) -> DataFrame:
    """Count, per state, the state mart's changes whose row-based lag refers to the wrong month.

    Uses per-date counts to avoid sorting individual rows. Each date occupies a range of row positions
    in the series, as does its expected comparison month. The number of correct comparisons is the
    overlap of the two ranges after shifting the second by the lag offset.
    """
    date_counts_df = (
        filter_headline_rows(panel)
        .groupBy("state", "date")
        .agg(count("*").alias("rows"))
    )
    row_ranges_df = (
        order_by_date("state")
        .running_total(date_counts_df, "last", col("rows"))
        .withColumns(
            {"before": col("last") - col("rows"), "month_number": month_number("date")}
        )
    )

    def count_mismatches(offset: int) -> Column:
        expected_window = (
            Window.partitionBy("state")
            .orderBy("month_number")
            .rangeBetween(-offset, -offset)
        )
        expected_start = F.min("before").over(expected_window) + offset
        expected_end = F.max("last").over(expected_window) + offset
        overlap = least("last", expected_end) - greatest("before", expected_start)
        correct_count = when(
            col("date").isNotNull() & expected_end.isNotNull() & (overlap > 0), overlap
        ).otherwise(0)
        comparison_count = greatest(
            col("last") - greatest("before", lit(offset)), lit(0)
        )
        return comparison_count - correct_count

    error_counts_df = row_ranges_df.withColumns(
        {name: count_mismatches(offset) for name, offset in LAG_OFFSETS.items()}
    )
    return error_counts_df.groupBy("state").agg(
        F.sum("rows").alias("mart_rows"),
        F.sum("mom_change").alias("wrong_mom"),
        F.sum("yoy_change").alias("wrong_yoy"),
        F.min(when(greatest(*LAG_OFFSETS) > 0, col("date"))).alias("first_wrong_date"),
    )


def compute_state_freshness(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Compute how many months each known state's headline lags the panel. Latest-date reports omit late states."""
    reported_df = filter_headline_rows(panel).filter(col("index").isNotNull())
    last_dates_df = reported_df.groupBy("state").agg(F.max("date").alias("last_date"))
    months_behind = col("months_behind")
    return (
        states.select(col("state_name").alias("state"), "region")
        .join(last_dates_df, "state", "left")
        .withColumn(
            "months_behind",
            month_number(latest_date(panel)) - month_number("last_date"),
        )
        .withColumn(
            "status",
            when(months_behind == 0, "current")
            .when(months_behind > 0, "late")
            .otherwise("never"),
        )
    )
