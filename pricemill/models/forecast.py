"""Twelve-month forecasts, with a separate model fitted to each series.

The model is a random walk with drift and seasonality on the log scale:

drift   the mean monthly change
season  the mean change for each calendar month, minus the drift
start   the last value, or the median of the last three if the last is an outlier

Outlier jumps, such as those from a misplaced decimal point, are excluded from the means. Seasonal means
have only one observation per year and are noisy, so they are shrunk toward zero, more so for short series.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    col,
    count,
    element_at,
    exp,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    month,
    sequence,
    when,
    zeroifnull,
)

from pricemill.conventions import SERIES_KEY
from pricemill.functions.dates import month_number
from pricemill.functions.numeric import pct_change
from pricemill.operators.cells import monthly_window
from pricemill.operators.panel import latest_date

HORIZON = 12
MIN_CELLS = 24

# Series length at which the seasonal component gets a weight of 0.5.
_SEASONAL_SHRINKAGE_CELLS = 240

# A larger log change between consecutive cells is treated as a data error.
_MAX_LOG_JUMP = math.log(1.5)

# Clamp log values to this magnitude so that exp() stays positive and finite.
_MAX_LOG = 700.0


def _fit_series(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with its last month (``origin``), length (``cells``) and model parameters."""
    window = monthly_window(keys)
    log_index = col("log")
    log_diff = col("move")
    diffs_df = history.withColumns(
        {"log": log("index_value"), "season": month("month")}
    ).withColumns(
        {
            "move": log_index - lag(log_index).over(window),
            "months": month_number("month") - month_number(lag("month").over(window)),
            "usual": _median_of_three(
                log_index, lag(log_index).over(window), lag(log_index, 2).over(window)
            ),
        }
    )
    is_plausible = F.abs(log_diff) <= _MAX_LOG_JUMP
    monthly_diff = when(is_plausible & (col("months") == 1), log_diff)
    cleaned_log = when(
        F.abs(log_index - col("usual")) > _MAX_LOG_JUMP, col("usual")
    ).otherwise(log_index)
    drift = F.sum(when(is_plausible, log_diff)) / F.sum(
        when(is_plausible, col("months"))
    )
    return diffs_df.groupBy(*keys).agg(
        F.max("month").alias("origin"),
        count("*").alias("cells"),
        max_by("index_value", "month").alias("baseline"),
        max_by(cleaned_log, "month").alias("start"),
        zeroifnull(drift).alias("drift"),
        array(
            *(
                avg(when(col("season") == season, monthly_diff))
                for season in range(1, 13)
            )
        ).alias("steps"),
    )


def _median_of_three(first: Column, second: Column, third: Column) -> Column:
    return greatest(least(first, second), least(greatest(first, second), third))


def _forecast_log_index(horizon: Column) -> Column:
    def add_seasonal_effect(acc: Column, months_ahead: Column) -> Column:
        mean_diff = element_at("steps", month(add_months("origin", months_ahead)))
        return acc + zeroifnull(mean_diff - col("drift"))

    seasonal_effect = aggregate(
        sequence(lit(1), horizon), lit(0.0), add_seasonal_effect
    )
    seasonal_weight = col("cells") / (col("cells") + _SEASONAL_SHRINKAGE_CELLS)
    return col("start") + col("drift") * horizon + seasonal_weight * seasonal_effect


def forecast(cells: DataFrame, keys: Sequence[str], origin: Column) -> DataFrame:
    """Forecast the twelve months after ``origin`` using the cells up to and including it.

    Only series with a cell at the origin and at least ``MIN_CELLS`` of history are included. The result has
    ``keys``, ``month``, ``horizon``, ``baseline`` (the value at the origin) and ``predicted``.
    """
    models_df = _fit_series(cells.filter(col("month") <= origin), keys)
    eligible_df = models_df.filter(
        (col("origin") == origin) & (col("cells") >= MIN_CELLS)
    )
    clamped_log = least(
        greatest(_forecast_log_index(col("horizon")), lit(-_MAX_LOG)), lit(_MAX_LOG)
    )
    return eligible_df.withColumn(
        "horizon", explode(sequence(lit(1), lit(HORIZON)))
    ).select(
        *keys,
        add_months("origin", "horizon").alias("month"),
        "horizon",
        "baseline",
        exp(clamped_log).alias("predicted"),
    )


def forecast_inflation(headline: DataFrame) -> DataFrame:
    """Forecast each state's headline index and year-over-year inflation for the next twelve months."""
    latest_month = latest_date(headline, "month")
    prior_year_df = headline.filter(
        col("month") > add_months(latest_month, -12)
    ).withColumn("month", add_months("month", 12))
    predicted = col("predicted")
    return (
        forecast(headline, ["state"], latest_month)
        .join(prior_year_df, ["state", "month"], "left")
        .select(
            "state",
            "month",
            "horizon",
            predicted.alias("forecast_index"),
            pct_change(predicted, col("index_value")).alias("forecast_yoy"),
        )
    )


def backtest(cells: DataFrame) -> DataFrame:
    """Hold out the last twelve months and return each actual value with its forecast and baseline."""
    cutoff = add_months(latest_date(cells, "month"), -HORIZON)
    holdout_df = cells.filter(col("month") > cutoff).withColumnRenamed(
        "index_value", "actual"
    )
    scored_df = forecast(cells, SERIES_KEY, cutoff).join(
        holdout_df, [*SERIES_KEY, "month"]
    )
    return scored_df.select(
        *SERIES_KEY, "month", "horizon", "actual", "baseline", "predicted"
    )
