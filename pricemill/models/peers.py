"""Exact k-nearest-neighbor search over state price profiles, without a cross join.

Profiles are sorted along a Z-order curve, which largely preserves locality, and indexed in a tree of
bounding boxes. Every 16 consecutive profiles form a leaf box, every 16 boxes a parent box, and so on. A
profile's neighbors on the curve give an upper bound on its search radius. The search then descends from
the root to individual profiles, with one equi-join per level, pruning boxes outside that radius.

Boxes are split by point count rather than extent, so dense regions and outliers cost about the same, and
the work per state is logarithmic in the number of states.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    conv,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from pricemill.conventions import BASE_LEVEL, ESSENTIAL_DIVISIONS
from pricemill.functions.numeric import euclidean_norm
from pricemill.operators.joins import join_lookup
from pricemill.session import checkpoint

_FEATURES = tuple(ESSENTIAL_DIVISIONS)
_Z_ORDER_BITS = 20
_LEVEL_BITS = 4

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_ID_BITS = 33


def find_nearest_peers(profiles: DataFrame, n_peers: int = 5) -> DataFrame:
    """Return each state's ``n_peers`` nearest other states by Euclidean ``distance``, ranked by ``place``.

    States with identical profiles share one query, which fetches ``n_peers + 1`` neighbors because the
    results may include the state itself. At most that many duplicates can be returned, so the rest are
    not indexed.
    """
    k = n_peers + 1
    points = checkpoint(profiles.select("state", struct(*_FEATURES).alias("point")))
    duplicate_rank = row_number().over(Window.partitionBy("point").orderBy("state"))
    indexed_df, position_bits = _with_position(
        _sort_by_z_order(
            points.withColumn("copy", duplicate_rank).filter(col("copy") <= k)
        )
    )

    n_levels = math.ceil(position_bits / _LEVEL_BITS)
    queries = _init_searches(indexed_df, k, n_levels)
    for level in range(n_levels - 1, 0, -1):
        queries = _prune_boxes(queries, _compute_bounding_boxes(indexed_df, level), k)

    peers = F.slice(
        F.filter("nearest", lambda neighbor: neighbor["peer_state"] != col("state")),
        1,
        n_peers,
    )
    return (
        join_lookup(
            points, _select_nearest_neighbors(queries, indexed_df, k), ["point"]
        )
        .select("state", posexplode(peers).alias("offset", "found"))
        .select(
            "state",
            (col("offset") + 1).alias("place"),
            "found.peer_state",
            "found.distance",
        )
    )


def _coordinates(point_col: str) -> list[Column]:
    return [col(point_col)[name] for name in _FEATURES]


def _distance(other: Column) -> Column:
    return euclidean_norm(col("point")[name] - other[name] for name in _FEATURES)


def _sort_by_z_order(points: DataFrame) -> DataFrame:
    """Sort the points by Morton code (the interleaved bits of their coordinates)."""

    def spread_bits(coord: Column) -> Column:
        # Quantize any positive value onto the grid, with BASE_LEVEL at the midpoint. Parsing the binary
        # digits in base 2**axes spaces them out so the bits of the other axes can be interleaved.
        quantized = floor(coord / (coord + BASE_LEVEL) * (2**_Z_ORDER_BITS - 1))
        return conv(F.bin(quantized), 2 ** len(_FEATURES), 10).cast("bigint")

    morton_code = sum(
        shiftleft(spread_bits(coord), axis)
        for axis, coord in enumerate(_coordinates("point"))
    )
    return (
        points.withColumn("code", morton_code)
        .orderBy("code", "point", "copy")
        .drop("code")
    )


def _with_position(sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a monotonically increasing ``position`` column and return the DataFrame and the column's bit width.

    Rows are numbered per partition. The resulting gaps are harmless and only leave some boxes underfilled.
    """
    checkpointed_df = checkpoint(
        sorted_df.withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_ID_BITS)
    row_id = col("position") % 2**_ROW_ID_BITS
    partition_bits, row_bits = (
        (max_id or 0).bit_length()
        for max_id in checkpointed_df.agg(F.max(partition_id), F.max(row_id)).first()
    )
    return (
        checkpointed_df.withColumn(
            "position", shiftleft(partition_id, row_bits) + row_id
        ),
        partition_bits + row_bits,
    )


def _box_id(level: int) -> Column:
    """Return the id of a point's box at ``level``, where each box holds up to 16**level points."""
    return shiftright("position", level * _LEVEL_BITS)


def _init_searches(indexed_df: DataFrame, k: int, root_level: int) -> DataFrame:
    """Create one query per distinct point, with an initial ``radius`` and ``inside`` set to the root box."""
    neighbor_window = (
        Window.partitionBy(_box_id(2)).orderBy("position").rowsBetween(-k, k)
    )
    neighbors_df = indexed_df.withColumn(
        "around", collect_list("point").over(neighbor_window)
    )
    radius = get(sort_array(transform("around", _distance)), k - 1)
    return neighbors_df.filter(col("copy") == 1).select(
        col("position").alias("search"),
        "point",
        coalesce(radius, lit(math.inf)).alias("radius"),
        _box_id(root_level).alias("inside"),
    )


def _compute_bounding_boxes(indexed_df: DataFrame, level: int) -> DataFrame:
    """Return each box at ``level`` with its point count, ``low`` and ``high`` corners and parent (``inside``)."""

    def corner(agg_func: Callable[[Column], Column]) -> Column:
        return struct(*(agg_func(col("point")[name]).alias(name) for name in _FEATURES))

    grouped = indexed_df.groupBy(
        _box_id(level + 1).alias("inside"), _box_id(level).alias("box")
    )
    return grouped.agg(
        count("*").alias("size"),
        corner(F.min).alias("low"),
        corner(F.max).alias("high"),
    )


def _prune_boxes(queries: DataFrame, boxes: DataFrame, k: int) -> DataFrame:
    """Descend one level and prune. The farthest corner of a box with at least ``k`` points can tighten the radius."""
    axis_bounds = list(
        zip(
            _coordinates("point"),
            _coordinates("low"),
            _coordinates("high"),
            strict=True,
        )
    )
    min_distance = euclidean_norm(
        greatest(low - coord, coord - high, lit(0.0))
        for coord, low, high in axis_bounds
    )
    max_distance = euclidean_norm(
        greatest(coord - low, high - coord) for coord, low, high in axis_bounds
    )
    radius_bound = F.min(when(col("size") >= k, max_distance)).over(
        Window.partitionBy("search")
    )
    within_radius = col("near") <= col("radius")
    return (
        join_lookup(queries, boxes, ["inside"], "inner")
        .withColumn("near", min_distance)
        .filter(within_radius)
        .withColumn("radius", least("radius", radius_bound))
        .filter(within_radius)
        .select("search", "point", "radius", col("box").alias("inside"))
    )


def _select_nearest_neighbors(
    queries: DataFrame, indexed_df: DataFrame, k: int
) -> DataFrame:
    """Collect each query's ``k`` nearest states from its remaining boxes, breaking ties by state name."""
    candidates = indexed_df.select(
        _box_id(1).alias("inside"),
        col("state").alias("peer_state"),
        col("point").alias("peer"),
    )
    rank = row_number().over(
        Window.partitionBy("search").orderBy("distance", "peer_state")
    )
    neighbor = struct("distance", "peer_state")
    return (
        join_lookup(queries, candidates, ["inside"], "inner")
        .withColumn("distance", _distance(col("peer")))
        .filter(col("distance") <= col("radius"))
        .withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy("search", "point")
        .agg(sort_array(collect_list(neighbor)).alias("nearest"))
        .drop("search")
    )
