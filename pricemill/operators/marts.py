"""The core marts: inflation by state, inflation by category and the latest comparison of states.

Changes use row-based rather than calendar-based lags: YoY compares against 12 rows earlier, regardless of
gaps or duplicates. ``quality.count_lag_errors`` counts the cases where this selects the wrong month.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, avg, col, equal_null, lit

from pricemill.conventions import ESSENTIAL_DIVISIONS, HEADLINE_DIVISION
from pricemill.functions.numeric import pct_change
from pricemill.operators.joins import join_lookup
from pricemill.operators.order_statistics import with_rank
from pricemill.operators.ordering import Ordering, apply_in_group_order
from pricemill.operators.panel import (
    filter_component_rows,
    filter_headline_rows,
    filter_latest_rows,
    pivot_divisions,
)
from pricemill.operators.staging import get_category_names, with_labels
from pricemill.session import checkpoint

# Lag offset, in rows, for each change column.
LAG_OFFSETS = {"mom_change": 1, "yoy_change": 12}


def order_by_date(*keys: str) -> Ordering:
    """Return the ordering for series with one row per date, whose size is bounded by the number of dates."""
    return Ordering(keys, [asc_nulls_last("date")])


def order_by_date_and_label() -> Ordering:
    """Return the category mart's ordering: by date and category name within each division."""
    return Ordering(["division"], [asc_nulls_last("date"), asc("category_name")])


def with_lag_changes(
    df: DataFrame, ordering: Ordering, value_col: str, strict: bool = False
) -> DataFrame:
    """Add ``mom_change`` and ``yoy_change`` of ``value_col`` using lags of 1 and 12 rows."""
    lagged = ordering.lag(
        df, {name: (value_col, offset) for name, offset in LAG_OFFSETS.items()}
    )
    return lagged.withColumns(
        {name: pct_change(col(value_col), col(name), strict) for name in LAG_OFFSETS}
    )


def with_inflation(
    headline: DataFrame, ordering: Ordering, strict: bool = False
) -> DataFrame:
    """Add the state mart's measures to headline rows; ``inflation_rate`` is the YoY change."""
    changes = with_lag_changes(headline, ordering, "index_value", strict)
    return changes.withColumn("inflation_rate", col("yoy_change"))


def build_state_mart(
    staged: DataFrame,
    keys: Sequence[str] = ("state",),
    headline: str = HEADLINE_DIVISION,
    strict: bool = False,
) -> DataFrame:
    """Compute MoM and YoY inflation for every headline row, including duplicates.

    Rows with the same date are ordered by index value, so the result does not depend on input order.
    ``keys`` identify a series, e.g. ``("state", "outlet")``. With ``strict``, a zero base value raises an error.
    """
    series = filter_headline_rows(staged, headline).select(*keys, "date", "index_value")
    return _apply_in_series_order(
        series, keys, lambda df, ordering: with_inflation(df, ordering, strict)
    )


def with_first_duplicate_flag(state_mart: DataFrame, flag_col: str) -> DataFrame:
    """Flag the first state mart row among those with the same state, date and index value.

    Duplicates differ only in their change columns, so the first is identified by recomputing its changes.
    """
    join_keys = ["state", "date", "index_value", *LAG_OFFSETS]
    lag_specs = {"_date": ("date", 1), "_index": ("index_value", 1)}

    def keep_first_rows(df: DataFrame, ordering: Ordering) -> DataFrame:
        lagged = ordering.lag(with_lag_changes(df, ordering, "index_value"), lag_specs)
        return lagged.filter(
            ~(equal_null("date", "_date") & equal_null("index_value", "_index"))
        )

    first_rows = _apply_in_series_order(
        state_mart.select(*join_keys[:3]), ["state"], keep_first_rows
    )
    return join_lookup(
        state_mart, first_rows.select(*join_keys, lit(True).alias(flag_col)), join_keys
    ).fillna(False, flag_col)


def _apply_in_series_order(
    series: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    return apply_in_group_order(
        series, keys, [asc_nulls_last("date"), asc_nulls_last("index_value")], transform
    )


def compute_category_average(
    staged: DataFrame, headline: str = HEADLINE_DIVISION
) -> DataFrame:
    """Compute the unweighted mean index across states for each date, component division and label."""
    grouped = filter_component_rows(staged, headline).groupBy(
        "date", "division", "category_name"
    )
    return grouped.agg(avg("index_value").alias("avg_index"))


def build_category_mart(
    staged: DataFrame, headline: str = HEADLINE_DIVISION, strict: bool = False
) -> DataFrame:
    """Compute each division's mean index and the changes in that mean (not the mean of the state-level changes)."""
    return with_lag_changes(
        compute_category_average(staged, headline),
        order_by_date_and_label(),
        "avg_index",
        strict,
    )


def build_category_mart_from_panel(
    panel: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the category mart directly from an unstaged panel.

    Labels depend only on the division, so the panel is aggregated before they are joined.
    """
    means = panel.groupBy("date", "division").agg(avg("index").alias("index_value"))
    return build_category_mart(with_labels(means, categories))


def build_subcategory_mart(
    panel: DataFrame, categories: DataFrame, digits: int
) -> DataFrame:
    """Build the category mart for a three- or four-digit panel; ``category_name`` is null for unknown codes."""
    means = (
        panel.filter(col("division").isNotNull() & col("date").isNotNull())
        .groupBy(col("division").alias("code"), "date")
        .agg(avg("index").alias("avg_index"))
    )
    labelled = join_lookup(means, get_category_names(categories, digits), ["code"])
    projected = labelled.select("code", "date", "category_name", "avg_index")
    return with_lag_changes(projected, order_by_date("code"), "avg_index")


def attach_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``region`` by exact match on the state name; null for an unknown state."""
    return join_lookup(
        df, states.select(col("state_name").alias("state"), "region"), ["state"]
    )


def get_latest_levels(
    staged: DataFrame, headline: str = HEADLINE_DIVISION, latest: Column | None = None
) -> DataFrame:
    """Pivot the headline and essential divisions to one row per state that reported on the latest date."""
    latest_rows = filter_latest_rows(staged, latest).withColumnRenamed(
        "date", "latest_date"
    )
    return pivot_divisions(
        latest_rows,
        ["state", "latest_date"],
        {"overall_cpi": headline, **ESSENTIAL_DIVISIONS},
    )


def build_comparison_mart(
    staged: DataFrame,
    states: DataFrame,
    headline: str = HEADLINE_DIVISION,
    latest: Column | None = None,
) -> DataFrame:
    """Extend ``get_latest_levels`` with each state's rank, region and premium over the cheapest state.

    Rank 1 is the most expensive, but states with a null headline index rank first. The levels are reused for
    the rank, the minimum and the output, so they are checkpointed to avoid rescanning the panel.
    """
    levels = checkpoint(get_latest_levels(staged, headline, latest))
    ranked = with_rank(levels, ["latest_date"], col("overall_cpi"), "rank_overall")
    premium = pct_change(
        col("overall_cpi"), levels.select(F.min("overall_cpi")).scalar()
    )
    return attach_region(ranked, states).withColumn("pct_vs_cheapest", premium)
