"""Composition-adjusted trend across states, robust to states entering, leaving or missing months."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_repeat,
    avg,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exp,
    flatten,
    get,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    transform,
    zeroifnull,
)

from pricemill.functions.dates import month_number
from pricemill.models.regression import compute_gram_matrix
from pricemill.session import create_local_df

_SCHEMA = "month date, n_states bigint, avg_index double, month_effect double"


def fit_composition_adjusted_trend(headline: DataFrame) -> DataFrame:
    """Fit ``ln(cell) = state effect + month effect`` by least squares; the trend is ``exp(month effect)``.

    This is a two-way fixed effects model. State effects average zero within each connected component of
    states linked by shared months. Given the month effects, a state's effect is its mean residual, so the
    states drop out of the normal equations. That leaves one equation per calendar month; Spark aggregates
    the terms, and the small system is solved exactly on the driver.
    """
    state_window = Window.partitionBy("state")
    log_index = log("index_value")
    cells = headline.withColumns(
        {
            "share": 1 / count("*").over(state_window),
            "centred": log_index - avg(log_index).over(state_window),
        }
    ).persist()
    try:
        month_stats = sorted(
            cells.groupBy(month_number("month").alias("number"), "month")
            .agg(
                count("*").alias("n_states"),
                avg("index_value").alias("avg_index"),
                F.sum("centred").alias("centred"),
                F.sum("share").alias("share"),
                F.sum(log_index * col("share")).alias("shared_log"),
            )
            .collect()
        )
        effects = (
            _solve_month_effects(
                month_stats, _compute_month_adjacency(cells, month_stats)
            ).tolist()
            if month_stats
            else []
        )
    finally:
        cells.unpersist()
    rows = [
        (m.month, m.n_states, m.avg_index, effect)
        for m, effect in zip(month_stats, effects, strict=True)
    ]
    trend_df = create_local_df(headline.sparkSession, rows, _SCHEMA)
    return trend_df.withColumn("adjusted_index", exp("month_effect")).drop(
        "month_effect"
    )


def _compute_month_adjacency(cells: DataFrame, month_stats: list[Row]) -> np.ndarray:
    """For each pair of months, sum 1/(the state's cell count) over the states that report both."""
    month_position = array_position(
        lit(np.array([row.number for row in month_stats])), month_number("month")
    )
    indexed_df = cells.withColumn("place", month_position.cast("int"))
    states_df = indexed_df.groupBy("state").agg(
        sort_array(collect_list("place")).alias("places")
    )

    def zero_padded_weight(position: Column, i: Column) -> Column:
        gap = position - zeroifnull(get("places", i - 1)) - 1
        return array_append(array_repeat(lit(0.0), gap), 1 / sqrt(size("places")))

    trailing_zeros = array_repeat(lit(0.0), len(month_stats) - element_at("places", -1))
    return compute_gram_matrix(
        states_df,
        concat(flatten(transform("places", zero_padded_weight)), trailing_zeros),
        len(month_stats),
    )


def _solve_month_effects(month_stats: list[Row], adjacency: np.ndarray) -> np.ndarray:
    n_states, demeaned_log, weights, weighted_log = (
        np.array([row[name] for row in month_stats])
        for name in ("n_states", "centred", "share", "shared_log")
    )
    laplacian = np.diag(n_states) - adjacency
    effects = np.empty(len(month_stats))
    for component in _iter_connected_components(adjacency):
        # A component's effects are identified only up to a constant. Constraining its state effects
        # to sum to zero, weights @ effects == sum(weighted_log), makes the solution unique.
        normalized_weights = weights[component] / weights[component].sum()
        effects[component] = np.linalg.solve(
            laplacian[np.ix_(component, component)]
            + np.outer(normalized_weights, weights[component]),
            demeaned_log[component]
            + normalized_weights * weighted_log[component].sum(),
        )
    return effects


def _iter_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a boolean mask for each connected component of months."""
    unvisited = np.ones(len(adjacency), dtype=bool)
    while unvisited.any():
        component = frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        unvisited &= ~component
        yield component
