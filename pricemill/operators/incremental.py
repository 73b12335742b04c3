"""Incremental mart updates: find and recompute the rows affected by changed index values.

``figures`` is the updated panel with one row per key, or its staged form. ``changed_keys`` holds the
keys that changed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dense_rank, isnull, lit, when

from pricemill.operators.joins import join_lookup
from pricemill.operators.marts import (
    LAG_OFFSETS,
    order_by_date,
    order_by_date_and_label,
    compute_category_average,
    with_inflation,
    with_lag_changes,
)
from pricemill.operators.ordering import Ordering
from pricemill.operators.panel import (
    filter_component_rows,
    filter_headline_rows,
    filter_by_states,
)
from pricemill.session import materialize

_MAX_LAG_ROWS = max(LAG_OFFSETS.values())


def state_mart(figures: DataFrame, *carried: str) -> DataFrame:
    """Build the state mart from a deduplicated panel, passing through the ``carried`` columns."""
    return with_inflation(
        filter_headline_rows(figures).select("state", "date", "index_value", *carried),
        order_by_date("state"),
    )


def _compute_category_means(figures: DataFrame) -> DataFrame:
    grouped = filter_component_rows(figures).groupBy("date", "division")
    return grouped.agg(
        count("index_value").alias("n_values"), avg("index_value").alias("avg_index")
    )


def category_mart(figures: DataFrame) -> DataFrame:
    """Build the unlabelled category mart, including the number of values in each mean."""
    return with_lag_changes(
        _compute_category_means(figures), order_by_date("division"), "avg_index"
    )


def _flag_changed_rows(rows: DataFrame, key: str, changed_keys: DataFrame) -> DataFrame:
    """Add a ``_changed`` flag. Joining it early lets all subsequent windows share one shuffle."""
    flags = changed_keys.select(key, "date", lit(True).alias("_changed"))
    return rows.join(flags, [key, "date"], "left").select(*rows.columns, "_changed")


def _filter_affected_rows(flagged: DataFrame, key: str) -> DataFrame:
    """Keep each series' rows for a changed date and the next 12 dates, whose lagged values it can affect."""
    series_window = Window.partitionBy(key).orderBy("date")
    ranked = flagged.withColumn("_place", dense_rank().over(series_window))
    dates_since_change = col("_place") - F.max(
        when(col("_changed"), col("_place"))
    ).over(series_window)
    affected = ranked.withColumn("_since", dates_since_change).filter(
        col("_since") <= _MAX_LAG_ROWS
    )
    return affected.drop("_changed", "_place", "_since")


def compute_state_mart_updates(
    figures: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the state mart. Only the series of changed states are recomputed."""
    headline_keys = filter_headline_rows(changed_keys)
    flagged = _flag_changed_rows(
        filter_by_states(figures, headline_keys), "state", headline_keys
    )
    return _filter_affected_rows(state_mart(flagged, "_changed"), "state")


def category_mart_updates(
    figures: DataFrame, changed_keys: DataFrame, stored_mart: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the category mart. ``figures`` only needs to cover the changed dates.

    Changed means are recomputed from their source values. Adjusting a stored sum would be cheaper, but it
    would not be idempotent on replay, and a corrected outlier would leave a residual rounding error.
    """
    return _compute_mean_updates(
        figures,
        changed_keys,
        stored_mart,
        _compute_category_means,
        order_by_date("division"),
    )


def compute_labelled_mart_updates(
    staged: DataFrame, changed_keys: DataFrame, stored_mart: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the labelled category mart, which is built from staging."""
    return _compute_mean_updates(
        staged,
        changed_keys,
        stored_mart,
        compute_category_average,
        order_by_date_and_label(),
    )


def _compute_mean_updates(
    figures: DataFrame,
    changed_keys: DataFrame,
    stored_mart: DataFrame,
    compute_means: Callable[[DataFrame], DataFrame],
    ordering: Ordering,
) -> DataFrame:
    keys = ["date", "division"]
    # Materialize so the planner knows this side is small; otherwise it shuffles all of `figures` first.
    changed_groups = materialize(
        filter_component_rows(changed_keys).select(*keys).distinct()
    )
    recomputed = compute_means(join_lookup(figures, changed_groups, keys, "left_semi"))
    means = (
        stored_mart.join(changed_groups, keys, "left_anti")
        .select(*recomputed.columns)
        .unionByName(recomputed)
    )
    flagged = _flag_changed_rows(means, "division", changed_groups)
    return _filter_affected_rows(
        with_lag_changes(flagged, ordering, "avg_index"), "division"
    )


def inflation_board(figures: DataFrame) -> DataFrame:
    """Return the latest state mart row for each state."""
    with_next_date = order_by_date("state").lag(
        state_mart(figures), {"_next_date": ("date", -1)}
    )
    return with_next_date.filter(isnull("_next_date")).drop(
        "_next_date", "inflation_rate"
    )
