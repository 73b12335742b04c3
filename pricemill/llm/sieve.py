"""Bloom filter pre-filtering to avoid shuffling texts that have no match in a join.

The join keys of the other side are hashed into a Bloom filter, stored as a table of 64-bit words. Its size is
bounded regardless of the number of keys, so it can be broadcast and applied map-side. There are no false negatives.
The false positive rate grows with the number of keys, which only adds cost to the subsequent exact join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Maximum number of 64-bit words in the filter. Each word handles about ten keys with few false positives.
BLOOM_FILTER_WORDS_SETTING = "spark.pricemill.sieveWords"
_DEFAULT_BLOOM_FILTER_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not."""
    n_words = int(
        df.sparkSession.conf.get(
            BLOOM_FILTER_WORDS_SETTING, str(_DEFAULT_BLOOM_FILTER_WORDS)
        )
    )
    word_index = pmod(xxhash64(key), lit(n_words))
    # shiftleft uses only the low six bits of the shift amount, so each term sets one pseudorandom bit.
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash({key}, {salt}))" for salt in range(3))
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )
