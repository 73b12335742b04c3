"""Distributed linear regression, solved on the driver from a small Gram matrix."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, sqrt

from pricemill.models import ConvergenceError

# Lower bound on residuals, relative to a row's largest term, so an exact fit does not get infinite weight.
_RESIDUAL_FLOOR = 1e-3

# Ridge penalty, relative to the mean of the diagonal, that keeps the system solvable with collinear terms.
_RIDGE = 1e-10


class RegressionFit(NamedTuple):
    """Fitted coefficients, one per term, and the number of training rows."""

    coefficients: np.ndarray
    observations: int


def compute_gram_matrix(df: DataFrame, vector: Column, n_cols: int) -> np.ndarray:
    """Sum the outer products of an array column with itself. ``df`` must not be empty."""
    vectors_df = MLUtils.convertVectorColumnsFromML(
        df.select(array_to_vector(vector).alias("vector"))
    )
    return RowMatrix(vectors_df, numCols=n_cols).computeGramianMatrix().toArray()


def weighted_sum(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the dot product of ``terms`` and ``weights``."""
    return sum(
        (term * float(weight) for term, weight in zip(terms, weights, strict=True)),
        lit(0.0),
    )


def fit_robust_regression(
    df: DataFrame,
    terms: Sequence[Column],
    solver: Callable[[np.ndarray], np.ndarray],
    tolerance: float = 1e-3,
    max_passes: int = 200,
) -> RegressionFit:
    """Fit coefficients that minimize the absolute weighted sum of ``terms``, which must be finite.

    ``solver`` maps a Gram matrix to least-squares coefficients under the model's constraint. The fit is
    robust to outliers in two ways: each row is scaled by its largest absolute term, which bounds its
    leverage, and iteratively reweighted least squares (IRLS) minimizes absolute rather than squared
    residuals. Raises ``ConvergenceError`` if the fit does not converge within ``max_passes`` iterations.
    """
    n_terms = len(terms)
    term_cols = [col(f"term_{i}") for i in range(n_terms)]
    scaled_df = (
        df.select(*(term.alias(f"term_{i}") for i, term in enumerate(terms)))
        .withColumn(
            "scale",
            greatest(
                *(F.abs(term) for term in term_cols), lit(np.finfo(float).tiny.item())
            ),
        )
        .select(
            *(
                (term / col("scale")).alias(f"term_{i}")
                for i, term in enumerate(term_cols)
            )
        )
        .persist()
    )

    def solve_weighted(weight: Column) -> np.ndarray:
        weighted_df = scaled_df.withColumn("root", sqrt(weight))
        gram = compute_gram_matrix(
            weighted_df, array(*(term * col("root") for term in term_cols)), n_terms
        )
        return solver(gram + np.eye(n_terms) * _RIDGE * (gram.trace() / n_terms or 1.0))

    try:
        n_observations = scaled_df.count()
        if n_observations == 0:
            return RegressionFit(solver(np.eye(n_terms)), 0)
        coefficients = solve_weighted(lit(1.0))
        for _ in range(max_passes):
            residual = F.abs(weighted_sum(term_cols, coefficients))
            previous, coefficients = coefficients, solve_weighted(
                1 / greatest(residual, lit(_RESIDUAL_FLOOR))
            )
            if np.abs(coefficients - previous).max() < tolerance:
                return RegressionFit(coefficients, n_observations)
        raise ConvergenceError(f"The fit has not settled after {max_passes} passes")
    finally:
        scaled_df.unpersist()


def solve_ols(gram: np.ndarray) -> np.ndarray:
    """Regress the last term on the others by OLS and return their coefficients, followed by -1."""
    return np.append(np.linalg.solve(gram[:-1, :-1], gram[:-1, -1]), -1.0)


def solve_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimize ``w @ gram @ w``.

    They are proportional to the non-negative minimizer of ``v @ gram @ v / 2 - sum(v)``, which is
    computed with the Lawson-Hanson active-set method.
    """
    n_terms = len(gram)
    solution = np.zeros(n_terms)
    is_free = np.zeros(n_terms, dtype=bool)
    for _ in range(10 * n_terms):
        neg_gradient = np.where(is_free, 0.0, 1 - gram @ solution)
        if neg_gradient.max() < 1e-9:
            return solution / solution.sum()
        is_free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(n_terms)
            candidate[is_free] = np.linalg.solve(
                gram[np.ix_(is_free, is_free)], np.ones(is_free.sum())
            )
            negative_idx = np.flatnonzero(candidate < 0)
            if negative_idx.size == 0:
                break
            step_sizes = solution[negative_idx] / (
                solution[negative_idx] - candidate[negative_idx]
            )
            solution += step_sizes.min() * (candidate - solution)
            is_free[negative_idx[step_sizes.argmin()]] = False
        solution = candidate
    raise ConvergenceError("The search for non-negative weights goes round in circles")
