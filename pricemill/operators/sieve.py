"""Bloom filter pruning to find the rows of a large table that may match changed keys, without shuffling it.

The changed keys are hashed into a Bloom filter stored as a table of 64-bit words. Its size is bounded regardless
of the number of keys, so it can be broadcast. There are no false negatives; false positives only add work
for the exact match that follows.

Releases are skewed towards a few dates. Each date is therefore limited to a subset of the words, so that a busy
month cannot saturate the filter and cause false positives across all other dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

_WORDS = 1 << 19
_BLOOM_WORDS_PER_DATE = 1 << 11

# Each key sets three bits in its word, with each position taken from six bits of its hash.
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 40, 48)
)
_MIGHT_CONTAIN_EXPR = f"(({_BLOOM_MASK_EXPR}) & ~_bits) = 0"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _hash(schema: StructType, keys: Sequence[str]) -> str:
    """Build the SQL key hash. Hashes are type-sensitive, so keys on both sides are cast to the table's types."""
    cast_exprs = (
        f"try_cast({quote_identifier(key)} AS {schema[key].dataType.simpleString()})"
        for key in keys
    )
    return f"xxhash64({', '.join(cast_exprs)}) AS _hash"


def _word(keys: Sequence[str]) -> str:
    word_hash = (
        f"xxhash64(try_cast(`date` AS date), _hash & {_BLOOM_WORDS_PER_DATE - 1})"
        if "date" in keys
        else "_hash"
    )
    return f"{word_hash} & {_WORDS - 1} AS _word"


def build_bloom_filter_queries(
    table: str, changes: str, schema: StructType, keys: Sequence[str]
) -> tuple[str, str]:
    """Build two queries: rows of ``table`` whose ``keys`` may be in ``changes``, and rows that cannot match."""
    hashed_table_sql, hashed_changes_sql = (
        f"(SELECT *, {_word(keys)} FROM (SELECT *, {_hash(schema, keys)} FROM {relation}))"
        for relation in (table, changes)
    )
    bloom_filter_sql = f"SELECT _word, bit_or({_BLOOM_MASK_EXPR}) AS _bits FROM {hashed_changes_sql} GROUP BY _word"
    select_list = ", ".join(map(quote_identifier, schema.names))
    probe_sql = f"SELECT /*+ BROADCAST(sieve) */ {select_list} FROM {hashed_table_sql} LEFT JOIN ({bloom_filter_sql}) AS sieve USING (_word)"
    return (
        f"{probe_sql} WHERE {_MIGHT_CONTAIN_EXPR}",
        f"{probe_sql} WHERE ({_MIGHT_CONTAIN_EXPR}) IS NOT TRUE",
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` appear in ``keys_df``. A Bloom filter drops most other rows before any shuffle."""
    hashed_rows_df, hashed_keys_df = (
        df.selectExpr("*", _hash(rows.schema, keys)).selectExpr("*", _word(keys))
        for df in (rows, keys_df)
    )
    bloom_filter_df = hashed_keys_df.groupBy("_word").agg(
        expr(f"bit_or({_BLOOM_MASK_EXPR}) AS _bits")
    )
    candidates_df = hashed_rows_df.join(broadcast(bloom_filter_df), "_word").filter(
        _MIGHT_CONTAIN_EXPR
    )
    # Use an inner join because the optimizer would push a semi join below the Bloom filter.
    return candidates_df.join(keys_df.select(*keys).distinct(), list(keys)).select(
        *map(quote_identifier, rows.columns)
    )
