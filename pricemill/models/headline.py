"""Regression models of the headline index on its divisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, lag, lit, when

from pricemill.conventions import (
    BASKET_DIVISIONS,
    ESSENTIAL_DIVISIONS,
    HEADLINE_DIVISION,
)
from pricemill.functions.numeric import is_finite, pct_change
from pricemill.models.regression import (
    fit_robust_regression,
    solve_ols,
    solve_on_simplex,
    weighted_sum,
)
from pricemill.operators.cells import (
    monthly_window,
    filter_valid_observations,
    pivot_cells,
)
from pricemill.operators.panel import all_not_null, latest_date
from pricemill.session import checkpoint, create_local_df

# A division index that more than doubles or halves in one month is treated as a data error.
_PLAUSIBLE_CHANGE_RANGE = (-50.0, 100.0)


def fit_basket_weights(
    panel: DataFrame, divisions: Sequence[str] = BASKET_DIVISIONS
) -> DataFrame:
    """Estimate each division's weight in the headline index from state-months with complete data.

    The weights are non-negative and sum to 1. The result is empty if there are no complete observations.
    """
    division_cols = {f"part_{i}": code for i, code in enumerate(divisions)}
    complete_df = pivot_cells(
        panel, {"headline": HEADLINE_DIVISION, **division_cols}
    ).dropna()
    # Because the weights sum to 1, the weighted sum of these differences is the headline residual.
    fit = fit_robust_regression(
        complete_df,
        [col(name) - col("headline") for name in division_cols],
        solve_on_simplex,
    )
    weights = zip(divisions, fit.coefficients.tolist(), strict=True)
    rows = [
        (code, weight, fit.observations) for code, weight in weights if fit.observations
    ]
    return create_local_df(
        panel.sparkSession, rows, "division string, weight double, observations bigint"
    )


def _compute_monthly_changes(panel: DataFrame) -> DataFrame:
    """Compute month-over-month headline and essential division changes, dropping rows missing an essential."""
    columns = {"actual_mom": HEADLINE_DIVISION, **ESSENTIAL_DIVISIONS}
    window = monthly_window(["state"])
    is_consecutive = add_months(lag("month").over(window), 1) == col("month")
    changes = {
        name: when(is_consecutive, pct_change(col(name), lag(name).over(window)))
        for name in columns
    }
    return (
        pivot_cells(panel, columns)
        .withColumns(changes)
        .filter(all_not_null(list(ESSENTIAL_DIVISIONS)))
    )


def _zero_if_implausible(change: Column) -> Column:
    return when(change.between(*_PLAUSIBLE_CHANGE_RANGE), change).otherwise(0.0)


def nowcast(panel: DataFrame, test_months: int = 12) -> DataFrame:
    """Estimate monthly headline inflation from the food, housing and transport changes of the same month.

    A single linear model, pooled across states, is trained on the months before the last ``test_months``
    and predicts the held-out months. Implausible feature values are replaced with zero.
    """
    train_cutoff = add_months(
        latest_date(filter_valid_observations(panel), "month"), -test_months
    )
    changes_df = checkpoint(
        _compute_monthly_changes(panel).withColumn(
            "is_test", col("month") > train_cutoff
        )
    )
    features = [
        lit(1.0),
        *(_zero_if_implausible(col(name)) for name in ESSENTIAL_DIVISIONS),
    ]
    actual = col("actual_mom")
    fit = fit_robust_regression(
        changes_df.filter(~col("is_test") & is_finite(actual)),
        [*features, actual],
        solve_ols,
    )
    predicted = weighted_sum(features, fit.coefficients[:-1]).alias("predicted_mom")
    return changes_df.filter(col("is_test")).select("state", "month", actual, predicted)
