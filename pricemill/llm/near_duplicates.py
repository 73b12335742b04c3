"""Near-duplicate clustering via a Jaccard similarity self-join on word shingles.

1. Exact duplicates are collapsed to one text, so a million copies cost no more to compare than one.
2. An LSH forest assigns potentially similar texts to shared nodes.
3. Each text is bucketed by the minimum text id across its nodes (its ``home``), and large buckets are split into
   blocks of bounded size. Two blocks that share a node form a tile, which receives the texts of those nodes.
4. A task computes a tile's exact Jaccard similarities as a matrix product. It emits per-text link counts and a
   spanning forest rather than all pairs. Each pair belongs to only one tile, so no link is counted twice.
5. The connected components of those forests are the clusters.

The row count therefore scales with the number of texts and the tiles they belong to. Counting links in a group of
distinct but mutually similar texts requires all of its tiles, which is quadratic. Clustering alone needs only a
linear number of tiles, because texts that are already connected do not have to be compared.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pricemill.llm.batches import map_texts
from pricemill.llm.components import find_connected_components
from pricemill.llm.corpus import (
    DOC_KEY_COL,
    ROW_COL,
    select_keyed_rows,
    select_keyed_texts,
    extract_words,
)
from pricemill.llm.lsh_forest import LSHForest
from pricemill.llm.shingles import Shingles
from pricemill.llm.sieve import split_by_bloom_filter
from pricemill.operators.joins import join_lookup
from pricemill.session import materialize

# A block holds about ``block_texts`` texts. Longer texts are weighted as one text per this many bytes.
_BYTES_PER_TEXT = 4096


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForest | None = None,
    block_texts: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per input row: ``doc_id, doc_key, class_id, n_links, is_representative``.

    Two rows are linked if their texts are identical, or if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``threshold``, ignoring case and punctuation. There are no false positives, and
    each link is found with at least the recall of ``forest``. Clusters are the connected components of the links.
    The document with the lowest id is the cluster's representative, and its id is the ``class_id``. If
    ``count_links`` is false, ``n_links`` is omitted and large clusters need far fewer comparisons.

    A text shorter than ``shingle_words`` is a single shingle, and a text without words is linked only to identical
    texts. Null text is treated as empty. Duplicate rows are linked to each other and get the same result. Ties on
    id are broken by text hash, and null ids sort last. Empty input gives empty output. Other columns are ignored.
    """
    forest = forest or LSHForest()
    texts = select_keyed_texts(docs)
    weight = greatest(octet_length("text") / _BYTES_PER_TEXT, lit(1.0))
    hashed_texts = texts.withColumns(
        {"digest": unhex(sha2("text", 256)), "weight": weight}
    )
    signatures = materialize(
        map_texts(
            hashed_texts,
            lambda batch: [forest.signatures(Shingles.of(batch, shingle_words))],
            "signature binary",
        )
    )
    first_aggs = (first(name).alias(name) for name in ("weight", "signature"))
    unique_texts = signatures.groupBy("digest").agg(
        F.min(DOC_KEY_COL).alias(DOC_KEY_COL), count("*").alias("copies"), *first_aggs
    )
    unique_texts = materialize(
        unique_texts.withColumn("text_id", monotonically_increasing_id())
    )

    def verify_candidates(blocked_members: DataFrame) -> DataFrame:
        return materialize(_verify(texts, blocked_members, threshold, shingle_words))

    members = _get_bucket_members(
        materialize(
            forest.nodes(unique_texts.select("text_id", "signature"), threshold)
        ),
        unique_texts,
    )
    edges = (
        verify_candidates(_assign_blocks(members, block_texts))
        if count_links
        else _find_spanning_edges(members, block_texts, verify_candidates)
    )
    clusters = _assign_representatives(unique_texts, edges)
    return join_lookup(
        signatures.select(DOC_KEY_COL, "digest"), clusters, ["digest"]
    ).select(
        f"{DOC_KEY_COL}.doc_id",
        DOC_KEY_COL,
        col("representative.doc_id").alias("class_id"),
        *(["n_links"] if count_links else []),
        (col(DOC_KEY_COL) == col("representative")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one representative row per cluster from ``cluster_near_duplicates``, with all columns of ``docs``."""
    clusters = cluster_near_duplicates(
        docs, threshold, shingle_words, count_links=False
    )
    key_counts = clusters.groupBy(DOC_KEY_COL, "is_representative").count()
    duplicate_keys = materialize(
        key_counts.filter(~col("is_representative") | (col("count") > 1))
    )
    candidate_rows, unique_rows = split_by_bloom_filter(
        select_keyed_rows(docs), duplicate_keys, DOC_KEY_COL
    )
    deduplicated = candidate_rows.dropDuplicates([DOC_KEY_COL]).join(
        duplicate_keys.filter(~col("is_representative")), DOC_KEY_COL, "left_anti"
    )
    return unique_rows.union(deduplicated).select(f"{ROW_COL}.*")


def _get_bucket_members(nodes: DataFrame, unique_texts: DataFrame) -> DataFrame:
    """Return each text that has candidate matches, with its bucket (``home``) and the LSH ``nodes`` they share."""
    node_stats = nodes.groupBy("node").agg(
        F.min("text_id").alias("first"), count("*").alias("leaves")
    )
    bucket_assignments = (
        join_lookup(nodes, node_stats.filter(col("leaves") > 1), ["node"], "inner")
        .groupBy("text_id")
        .agg(F.min("first").alias("home"), collect_list("node").alias("nodes"))
    )
    return materialize(
        bucket_assignments.join(
            unique_texts.select("text_id", DOC_KEY_COL, "copies", "weight"), "text_id"
        )
    )


def _assign_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Assign each member a ``block`` and list the buckets (``homes``) whose blocks it must be compared with."""
    block_counts = members.groupBy("home").agg(
        ceil(F.sum("weight") / block_texts).alias("blocks")
    )
    with_block_counts = join_lookup(members, block_counts, ["home"])
    leaves = with_block_counts.select(
        "text_id",
        struct("home", "blocks").alias("home"),
        explode("nodes").alias("node"),
    )
    candidate_buckets = (
        join_lookup(
            leaves.drop("home"),
            leaves.select("node", "home").distinct(),
            ["node"],
            "inner",
        )
        .groupBy("text_id")
        .agg(collect_set("home").alias("homes"))
    )
    block = _block_key(col("home"), pmod(xxhash64("text_id"), "blocks")).alias("block")
    return materialize(
        with_block_counts.join(candidate_buckets, "text_id").select(
            "text_id", DOC_KEY_COL, "copies", block, "homes"
        )
    )


def _block_key(bucket: Column, block_index: Column) -> Column:
    return struct(bucket.alias("home"), block_index.alias("part"))


def _find_spanning_edges(
    members: DataFrame,
    block_texts: int,
    verify_candidates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find enough edges to connect every cluster, skipping only candidate pairs that are already connected.

    The first pass compares texts with only the first block of each bucket, which connects nearly all of a large
    cluster. The second pass compares the remaining blocks' texts with each other, except within such a cluster.
    """
    blocked_members = _assign_blocks(members, block_texts)
    is_first_block = col("block.part") == 0
    first_blocks = transform(
        "homes", lambda bucket: bucket.withField("blocks", lit(1).cast("long"))
    )
    first_pass_edges = verify_candidates(
        blocked_members.withColumn(
            "homes", when(is_first_block, col("homes")).otherwise(first_blocks)
        )
    )
    pending_ids = blocked_members.filter(~is_first_block).select("text_id")
    if pending_ids.isEmpty():
        return first_pass_edges

    roots = _find_component_roots(first_pass_edges)
    blocked_members = _assign_blocks(
        _rebucket_large_clusters(
            members.join(pending_ids, "text_id"), roots, block_texts
        ),
        block_texts,
    )
    buckets_to_compare = F.filter(
        "homes", lambda bucket: (bucket.home >= 0) | (bucket.home != col("block.home"))
    )
    second_pass_edges = verify_candidates(
        blocked_members.withColumn("homes", buckets_to_compare).filter(
            size("homes") > 0
        )
    )
    return second_pass_edges.unionByName(roots, allowMissingColumns=True)


def _rebucket_large_clusters(
    members: DataFrame, roots: DataFrame, block_texts: int
) -> DataFrame:
    """Move each cluster larger than one block into its own bucket. Only these buckets have negative ids."""
    with_roots = members.join(roots, "text_id", "left")
    cluster_weights = (
        with_roots.dropna(subset="root")
        .groupBy("root")
        .agg(F.sum("weight").alias("class_weight"))
    )
    bucket = when(col("class_weight") > block_texts, -1 - col("root")).otherwise(
        col("home")
    )
    return materialize(
        join_lookup(with_roots, cluster_weights, ["root"])
        .withColumn("home", bucket)
        .select(members.columns)
    )


def _verify(
    texts: DataFrame, members: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    Returns one row per tile and linked text, with its linked row count and minimum reachable text id in that tile.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_right", "ascending"), ("text_id", "ascending")])
        text_ids = tile.column("text_id").to_numpy()
        copies = tile.column("copies").to_numpy()
        n_left = len(tile) - tile.column("is_right").combine_chunks().true_count
        left = slice(0, n_left)
        right = slice(0 if tile.column("is_diagonal")[0].as_py() else n_left, len(tile))
        adjacency = np.zeros((len(tile), len(tile)), bool)
        shingles = Shingles.of_words(
            tile.column("text").cast(pa.large_string()).combine_chunks(), width
        )
        adjacency[left, right] = shingles.jaccard(left, right) >= threshold
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        result = {
            "text_id": text_ids,
            "links": adjacency @ copies,
            "root": _propagate_min_labels(adjacency, text_ids),
        }
        return pa.table(result).filter(result["links"] > 0)

    block = col("block")
    other_block = _block_key(col("home"), col("part"))
    candidates, _ = split_by_bloom_filter(texts, members, DOC_KEY_COL)
    return (
        candidates.withColumn("text", array_join(extract_words(col("text")), " "))
        .dropDuplicates([DOC_KEY_COL])
        .join(members, DOC_KEY_COL)
        .select("text_id", "copies", "text", "block", inline("homes"))
        .withColumn("part", explode(sequence(lit(0).cast("long"), col("blocks") - 1)))
        .select(
            to_json(
                array(least(block, other_block), greatest(block, other_block))
            ).alias("tile"),
            (block == other_block).alias("is_diagonal"),
            (block > other_block).alias("is_right"),
            "text_id",
            "copies",
            "text",
        )
        .groupBy("tile")
        .applyInArrow(compare_tile, "text_id long, links long, root long")
    )


def _propagate_min_labels(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    while True:
        min_ids = np.where(adjacency, ids, ids[:, None]).min(axis=1)
        if (min_ids == ids).all():
            return ids
        ids = min_ids


def _find_component_roots(verified_edges: DataFrame) -> DataFrame:
    """Map each non-root text to its ``root``, the minimum text id in its connected component."""
    edges = verified_edges.filter(col("text_id") != col("root")).withColumnRenamed(
        "text_id", "node"
    )
    return find_connected_components(edges).withColumnRenamed("node", "text_id")


def _assign_representatives(
    unique_texts: DataFrame, verified_edges: DataFrame
) -> DataFrame:
    """Return the key of the cluster representative and the per-row link count for each text digest."""
    link_counts = verified_edges.groupBy("text_id").agg(F.sum("links").alias("links"))
    n_links = zeroifnull("links") + col("copies") - 1
    with_roots = materialize(
        unique_texts.join(_find_component_roots(verified_edges), "text_id", "left")
        .join(link_counts, "text_id", "left")
        .select(
            "digest",
            DOC_KEY_COL,
            coalesce("root", "text_id").alias("root"),
            n_links.alias("n_links"),
        )
    )
    representatives = with_roots.groupBy("root").agg(
        F.min(DOC_KEY_COL).alias("representative")
    )
    return join_lookup(with_roots.drop(DOC_KEY_COL), representatives, ["root"])
