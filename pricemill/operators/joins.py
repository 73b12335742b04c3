"""Skew-tolerant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on the shared ``keys`` using null-safe equality.

    There is no broadcast hint, because most lookups here grow with the number of states. Spark
    broadcasts the lookup if its size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
    otherwise, in which case adaptive query execution (AQE) splits skewed partitions across tasks. AQE does
    so only if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning. Null-safe join keys ensure both, since no aggregation is ever partitioned by them.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
