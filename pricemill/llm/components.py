"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, posexplode, when

from pricemill.operators.joins import join_lookup
from pricemill.session import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``root``. Roots get no row of their own.

    Each input edge must point from a ``node`` to a smaller ``root``. Every step aggregates before joining, so the
    neighbors of a high-degree node are never collected in a single task.
    """
    edges_df = materialize(edges_df.select("node", "root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that each node has exactly one root and that no root has a root of its own."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("side", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        bool_or(col("side") == 0).alias("has_root"), count("*").alias("degree")
    )
    return degrees_df.filter(col("has_root") & (col("degree") > 1)).isEmpty()


def _with_min_neighbor(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a ``least`` column with the minimum of each edge's ``endpoint_col`` node and that node's neighbors."""
    min_neighbors_df = edges_df.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("root").alias("least")
    )
    return join_lookup(edges_df, min_neighbors_df, [endpoint_col]).withColumn(
        "least", coalesce("least", endpoint_col)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges_df, "root").select(
        "node", col("least").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return _with_min_neighbor(edges_df, "node").select(
        relinked_node.alias("node"), col("least").alias("root")
    )
