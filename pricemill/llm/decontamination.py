"""Detect benchmark items in documents using MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles that occur in the
document. Unlike Jaccard similarity, it does not decrease with document length. An item's MinHash sketch (its
smallest shingle hashes) is a random sample of its shingles, so a document that contains the item matches about
the same fraction of the sketch.

Items are partitioned by size, in powers of two. Each partition has its own sketch length and maximum hash value
(``ceiling``). A document probes only the partitions whose items it is long enough to contain, and only with hashes
up to that maximum. Documents with enough sketch hits become candidates, which are then verified against the item
by exact string comparison of their shingles.

Items with too few words to form a shingle are searched separately: each character of a script written without
spaces counts as a word, and if there are still too few words, the whole item is treated as one shingle.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from pricemill.llm.corpus import (
    DOC_KEY_COL,
    bind_once,
    doc_key,
    select_keyed_texts,
    array_indices,
    text_or_empty,
    exclude_documents,
    extract_words,
)
from pricemill.llm.sieve import split_by_bloom_filter
from pricemill.session import materialize

# False negative probability. It is 0 for items so short that any match must include part of the sketch.
_MISS_PROBABILITY = 1e-9
_EXPECTED_HITS = 32

# Broadcast the benchmark if its shingles total at most this many bytes; otherwise use a shuffle join.
_BROADCAST_BYTES = 32 << 20

# Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_CHARACTERS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    shingle_size: int = 5,
) -> DataFrame:
    """Return one row per pair of document and ``benchmark`` item with a containment of at least ``threshold``.

    The output columns are ``doc_id, doc_key, item_id, containment``. Case and punctuation are ignored. An item with
    fewer than ``shingle_size`` words must occur in full. Documents and items with no words, including null or empty
    texts, never match. On both sides, rows with the same id and text count once, and null ids are preserved. If
    either input is empty, the result is empty. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must lie above 0 and at most at 1")
    texts = select_keyed_texts(docs_df)
    items_df = benchmark.select("item_id", "text").distinct()
    spaced_text = regexp_replace("text", f"[{UNSPACED_CHARACTERS}]", " $0 ")
    effective_size = least(F.size(extract_words(text_or_empty())), lit(shingle_size))
    short_items_df = items_df.filter(
        effective_size.between(1, shingle_size - 1)
    ).withColumn("text", spaced_text)
    match_dfs = [_find_matches(texts, items_df, threshold, shingle_size)]
    for (size,) in short_items_df.select(effective_size).distinct().collect():
        match_dfs.append(
            _find_matches(
                texts.withColumn("text", spaced_text),
                short_items_df.filter(effective_size == size),
                threshold,
                size,
            )
        )
    return reduce(lambda acc, df: acc.union(df), match_dfs)


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Find matches for the benchmark items that have at least ``shingle_size`` words."""
    items_df = materialize(_build_item_sketches(benchmark, threshold, shingle_size))
    partition_stats = (
        items_df.groupBy("partition")
        .agg(
            F.min("least_shared").alias("least_shared"),
            F.max(array_max("sketch")).alias("ceiling"),
            F.sum(octet_length(array_join("shingles", ""))).alias("bytes"),
        )
        .collect()
    )
    can_broadcast = (
        sum(partition.bytes for partition in partition_stats) <= _BROADCAST_BYTES
    )
    lookup = broadcast if can_broadcast else lambda df: df
    candidates_df = materialize(
        _find_candidates(texts, items_df, partition_stats, shingle_size, lookup)
    )
    return _verify_candidates(texts, items_df, candidates_df, shingle_size, lookup)


def flag_contamination(
    docs_df: DataFrame, benchmark: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched item count and the maximum containment for each input row."""
    matches_by_doc = find_benchmark_items(docs_df, benchmark, threshold).groupBy(
        DOC_KEY_COL
    )
    stats_df = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    joined_df = (
        docs_df.select(doc_key().alias(DOC_KEY_COL))
        .join(stats_df, DOC_KEY_COL, "left")
        .fillna(0)
    )
    return joined_df.select(
        f"{DOC_KEY_COL}.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Drop the documents that contain a benchmark item, preserving all columns of ``docs_df``."""
    return exclude_documents(
        docs_df, find_benchmark_items(docs_df, benchmark, threshold)
    )


def _build_item_sketches(
    benchmark: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Compute each item's shingles and MinHash sketch, and the minimum number of each that a document must match."""

    def build_shingles(words: Column) -> Column:
        starts = F.filter(
            array_indices(words), lambda start: start + shingle_size <= F.size(words)
        )
        shingles = transform(
            starts,
            lambda start: concat_ws(" ", F.slice(words, start + 1, shingle_size)),
        )
        return array_distinct(shingles)

    num_shingles = F.size("shingles")
    sketch_length = F.size("sketch")
    max_shingles = F.pow(2, col("partition") + 1)
    max_sketch_length = least(
        floor((1 - threshold) * max_shingles) + 1,
        lit(math.ceil(_EXPECTED_HITS / threshold)),
    )
    sorted_hashes = sort_array(
        transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    )
    guaranteed_hits = sketch_length - (num_shingles - col("least_shared"))
    # Hoeffding's bound, which also holds for sampling without replacement.
    probable_hits = ceil(
        sketch_length * threshold
        - sqrt(sketch_length * -math.log(_MISS_PROBABILITY) / 2)
    )
    return (
        benchmark.select(
            "item_id",
            bind_once(extract_words(col("text")), build_shingles).alias("shingles"),
        )
        .filter(num_shingles > 0)
        .withColumn("item", monotonically_increasing_id())
        .withColumns(
            {
                "partition": floor(log2(num_shingles)),
                "least_shared": ceil(F.round(num_shingles * threshold, 9)),
            }
        )
        .withColumn("sketch", F.slice(sorted_hashes, 1, max_sketch_length.cast("int")))
        .withColumn("least_hits", greatest(guaranteed_hits, probable_hits))
    )


def _explode_word_windows(
    texts: DataFrame, shingle_size: int
) -> tuple[DataFrame, list[Column]]:
    """Return one row per shingle position, plus its word columns, so codegen can iterate without building shingles."""
    num_shingles = F.size("words") - (shingle_size - 1)
    starts = explode(when(num_shingles > 0, sequence(lit(0), num_shingles - 1)))
    tokenized_df = texts.select(DOC_KEY_COL, extract_words(col("text")).alias("words"))
    windows_df = tokenized_df.select(
        "*", num_shingles.alias("n_shingles"), starts.alias("at")
    )
    return windows_df, [
        col("words")[col("at") + offset] for offset in range(shingle_size)
    ]


def _find_candidates(
    texts: DataFrame,
    items_df: DataFrame,
    partition_stats: list[Row],
    shingle_size: int,
    lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    windows_df, word_cols = _explode_word_windows(texts, shingle_size)
    probe_condition = lit(False)
    for partition in partition_stats:
        probe_condition |= (col("n_shingles") >= partition.least_shared) & (
            col("hash") <= partition.ceiling
        )
    return (
        windows_df.withColumn("hash", xxhash64(*word_cols))
        .filter(probe_condition)
        .join(
            lookup(
                items_df.select("item", "least_hits", explode("sketch").alias("hash"))
            ),
            "hash",
        )
        .groupBy(DOC_KEY_COL, "item", "least_hits")
        .agg(F.size(collect_set("hash")).alias("hits"))
        .filter(col("hits") >= col("least_hits"))
        .select(DOC_KEY_COL, "item")
    )


def _verify_candidates(
    texts: DataFrame,
    items_df: DataFrame,
    candidates_df: DataFrame,
    shingle_size: int,
    lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    candidate_texts_df, _ = split_by_bloom_filter(texts, candidates_df, DOC_KEY_COL)
    windows_df, word_cols = _explode_word_windows(candidate_texts_df, shingle_size)
    item_shingles_df = items_df.select(
        "item",
        "item_id",
        "least_shared",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    doc_shingles_df = windows_df.select(
        DOC_KEY_COL, concat_ws(" ", *word_cols).alias("shingle")
    )
    matched_shingles_df = doc_shingles_df.join(
        lookup(item_shingles_df.select("shingle")), "shingle", "left_semi"
    ).distinct()
    return (
        candidates_df.join(lookup(item_shingles_df), "item")
        .join(matched_shingles_df, [DOC_KEY_COL, "shingle"], "left_semi")
        .groupBy(DOC_KEY_COL, "item", "item_id", "least_shared", "size")
        .count()
        .filter(col("count") >= col("least_shared"))
        .select(
            f"{DOC_KEY_COL}.doc_id",
            DOC_KEY_COL,
            "item_id",
            (col("count") / col("size")).alias("containment"),
        )
    )
