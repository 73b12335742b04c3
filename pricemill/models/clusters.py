"""Cost-of-living clusters: k-means on state price profiles.

MLlib's ``KMeans`` samples initial centroids with probability proportional to squared distance. A single
outlier, such as a misplaced decimal point, can then dominate the sampling and leave fewer clusters than
requested. Farthest-first initialization is deterministic and leaves no cluster empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
)

from pricemill.conventions import ESSENTIAL_DIVISIONS
from pricemill.models import ConvergenceError
from pricemill.session import checkpoint

Centroid = tuple[float, ...]


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return the squared distance to each centroid. SQL text is much faster to rebuild on every iteration."""
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - double('{value!r}'), 2)"
            for name, value in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _add_farthest_centroids(
    points: DataFrame, features: Sequence[str], centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Add the point farthest from its nearest centroid until there are ``k`` or no distinct points remain."""
    while len(centroids) < k:
        distance = (
            array_min(_squared_distances(features, centroids))
            if centroids
            else lit(1.0)
        )
        farthest = (
            points.filter(distance > 0)
            .orderBy(distance.desc(), *features)
            .select(*features)
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, tuple(farthest)]
    return centroids


def cluster_profiles(
    profiles: DataFrame,
    k: int = 5,
    features: Sequence[str] = tuple(ESSENTIAL_DIVISIONS),
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> DataFrame:
    """Assign each profile a zero-based ``cluster_id`` using k-means with unscaled Euclidean distance.

    No cluster is empty, so there are fewer than ``k`` only if there are fewer distinct profiles. Lloyd's
    algorithm stops once the fraction of rows that would change cluster is at most ``tolerance``,
    and raises ``ConvergenceError`` if that takes more than ``max_passes`` iterations.
    """
    points = checkpoint(profiles)
    centroids = _add_farthest_centroids(points, features, [], k)
    if not centroids:
        return points.withColumn("cluster_id", lit(0))

    prev_centroids: list[Centroid] = []
    for _ in range(max_passes):
        cluster_id = _nearest_centroid(features, centroids)
        is_reassigned = (
            cluster_id != _nearest_centroid(features, prev_centroids)
            if prev_centroids
            else lit(True)
        )
        means = array(*(avg(name) for name in features)).alias("mean")
        counts = (count("*").alias("size"), count_if(is_reassigned).alias("moved"))
        cluster_stats = sorted(points.groupBy(cluster_id).agg(means, *counts).collect())
        if sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        ):
            return points.withColumn(
                "cluster_id", _nearest_centroid(features, prev_centroids or centroids)
            )
        prev_centroids = centroids if len(cluster_stats) == len(centroids) else []
        centroids = _add_farthest_centroids(
            points, features, [tuple(row.mean) for row in cluster_stats], len(centroids)
        )
    raise ConvergenceError(f"The groups have not settled after {max_passes} passes")
