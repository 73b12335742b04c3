"""Per-group robust Mahalanobis distances using the minimum covariance determinant (MCD) estimator.

Each group is hash-partitioned into blocks of bounded size, so large groups spread across many tasks. Each block
finds the half of its vectors with the smallest covariance determinant, using concentration steps from several
initial subsets (Rousseeuw and Van Driessen, 1999), and emits the moments of all inliers under that fit.
Spark aggregates the moments into the group's mean and covariance. No vectors are dropped by sampling.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    lit,
    max_by,
    pmod,
    posexplode,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from pricemill.llm.batches import configure_python_workers
from pricemill.operators.joins import join_lookup
from pricemill.session import materialize

_BLOCK_ROWS = 1000
_RANDOM_STARTS = 4
_INLIER_QUANTILE = 0.975


def mahalanobis_quantile(probability: float, n_features: int) -> float:
    """Return a quantile of the Mahalanobis distance for Gaussian data (Wilson-Hilferty approximation)."""
    variance = 2 / (9 * n_features)
    return math.sqrt(
        n_features
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def find_mcd_support(vectors: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Return the indices of just over half the vectors, chosen to roughly minimize ``det(covariance + ridge)``."""
    n_samples, n_features = vectors.shape
    support_size = min(n_samples, (n_samples + n_features + 1) // 2)
    distances_to_median = _squared_mahalanobis(
        vectors, np.median(vectors, axis=0), ridge
    )
    rng = np.random.default_rng(0)
    initial_subsets = [
        np.argsort(distances_to_median)[:support_size],
        *(rng.choice(n_samples, n_features + 1) for _ in range(_RANDOM_STARTS)),
    ]
    best_subset = initial_subsets[0]
    best_log_det = math.inf
    for subset in initial_subsets:
        prev_log_det = math.inf
        while True:
            subset = np.argsort(
                _squared_mahalanobis(
                    vectors, *_estimate_mean_and_covariance(vectors[subset], ridge)
                )
            )[:support_size]
            log_det = np.linalg.slogdet(
                _estimate_mean_and_covariance(vectors[subset], ridge)[1]
            )[1]
            if log_det < best_log_det:
                best_subset, best_log_det = subset, log_det
            if log_det >= prev_log_det:
                break
            prev_log_det = log_det
    return best_subset


def fit_robust_covariance(
    df: DataFrame, keys: Sequence[str], min_stddevs: Sequence[float], least_rows: int
) -> DataFrame:
    """Estimate the ``centre`` and ``whitening`` matrix of the ``vector`` column for each group of ``keys``.

    Null is a valid key value. Vectors are deduplicated so that copies cannot dominate a group. The squares of
    ``min_stddevs`` are added to the covariance diagonal, because a feature may be constant in half of a group.
    A group with fewer than ``least_rows`` vectors falls back to pooling all groups that share all but its last
    key, then all but the last two, and so on. If the whole dataset is too small, no estimate is returned.
    """
    ridge = np.diag(np.square(min_stddevs))

    def compute_block_moments(block_pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = np.unique(np.stack(block_pdf["vector"]), axis=0)
        augmented = np.insert(vectors[_get_inlier_mask(vectors, ridge)], 0, 1, axis=1)
        moments = (augmented.T @ augmented).ravel()
        return pd.DataFrame(
            {
                "scope": block_pdf["scope"].iloc[0],
                "cell": range(len(moments)),
                "moment": moments,
            }
        )

    def estimate_from_moments(moments_pdf: pd.DataFrame) -> pd.DataFrame:
        moments = (
            moments_pdf.sort_values("cell")["moment"]
            .to_numpy()
            .reshape(len(ridge) + 1, -1)
        )
        mean = moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean) + ridge
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        return pd.DataFrame(
            {
                "scope": moments_pdf["scope"].iloc[0],
                "centre": [mean],
                "whitening": [whitening.ravel()],
            }
        )

    # Scopes are rollup levels, from the whole dataset (depth 0) down to the individual group.
    scopes = array(
        *(to_json(struct(lit(depth), *keys[:depth])) for depth in range(len(keys) + 1))
    )
    vectors = df.select(*keys, "vector").distinct()
    scoped_vectors = vectors.select("*", posexplode(scopes).alias("depth", "scope"))
    group_sizes = scoped_vectors.groupBy(*keys, "depth", "scope").agg(
        count("vector").alias("size")
    )
    eligible_scopes = (
        group_sizes.groupBy("scope")
        .agg(F.sum("size").alias("size"))
        .where(col("size") >= least_rows)
    )
    narrowest_scope = max_by(struct("scope", "size"), "depth").alias("chosen")
    group_scopes = (
        join_lookup(group_sizes.drop("size"), eligible_scopes, ["scope"], "inner")
        .groupBy(*keys)
        .agg(narrowest_scope)
    )
    group_scopes = materialize(group_scopes.select(*keys, "chosen.*"))

    configure_python_workers(df.sparkSession)
    estimates = (
        join_lookup(
            scoped_vectors.dropna(subset="vector"),
            group_scopes.select("scope", "size").distinct(),
            ["scope"],
            "inner",
        )
        .select(
            "scope",
            pmod(xxhash64("vector"), ceil(col("size") / _BLOCK_ROWS)).alias("block"),
            "vector",
        )
        .groupBy("scope", "block")
        .applyInPandas(compute_block_moments, "scope string, cell int, moment double")
        .groupBy("scope", "cell")
        .agg(F.sum("moment").alias("moment"))
        .groupBy("scope")
        .applyInPandas(
            estimate_from_moments,
            "scope string, centre array<double>, whitening array<double>",
        )
    )
    return materialize(
        join_lookup(group_scopes, estimates, ["scope"]).select(
            *keys, "centre", "whitening"
        )
    )


def robust_distance(n_features: int) -> Column:
    """Return the Mahalanobis distance of ``vector`` under a ``fit_robust_covariance`` row, or null if either is missing."""
    centered_terms = [f"(vector[{j}] - centre[{j}])" for j in range(n_features)]
    whitened_terms = (
        " + ".join(
            f"whitening[{i * n_features + j}] * {centered_terms[j]}"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return sqrt(expr(" + ".join(f"pow({term}, 2)" for term in whitened_terms)))


def _estimate_mean_and_covariance(
    vectors: np.ndarray, ridge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mean = vectors.mean(axis=0)
    return mean, (vectors - mean).T @ (vectors - mean) / len(vectors) + ridge


def _squared_mahalanobis(
    vectors: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    centered = vectors - mean
    return (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)


def _get_inlier_mask(vectors: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Flag inliers, rescaling distances to the Gaussian median because the MCD support underestimates variance."""
    support = vectors[find_mcd_support(vectors, ridge)]
    distances = np.sqrt(
        _squared_mahalanobis(vectors, *_estimate_mean_and_covariance(support, ridge))
    )
    scale = max(1.0, np.median(distances) / mahalanobis_quantile(0.5, len(ridge)))
    return distances <= scale * mahalanobis_quantile(_INLIER_QUANTILE, len(ridge))
