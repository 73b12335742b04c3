"""Shared helpers for corpus operators: table loading, document keys and word tokenization."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from pricemill.llm.sieve import split_by_bloom_filter
from pricemill.session import materialize

DOC_KEY_COL = "doc_key"
ROW_COL = "row"

# For text comparison, a word is a lowercased run of Unicode letters, marks and digits.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def doc_key() -> Column:
    """Build the composite document key from the document id and a hash of its text.

    Rows are the same document only if both parts match; a shared or null id alone is not enough. The key is
    never null, and it sorts by id with null ids last.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``text``, with null texts replaced by empty strings."""
    return docs_df.select(doc_key().alias(DOC_KEY_COL), text_or_empty().alias("text"))


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest all input columns in a ``row`` struct to avoid clashes with temporary columns."""
    return docs_df.select(doc_key().alias(DOC_KEY_COL), struct("*").alias(ROW_COL))


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``excluded_df`` on ``doc_key``. A Bloom filter lets most rows skip the shuffle."""
    keys_df = materialize(excluded_df.select(DOC_KEY_COL))
    candidates_df, unmatched_df = split_by_bloom_filter(
        select_keyed_rows(docs_df), keys_df, DOC_KEY_COL
    )
    return unmatched_df.union(
        candidates_df.join(keys_df, DOC_KEY_COL, "left_anti")
    ).select(f"{ROW_COL}.*")


def extract_words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase words, so that comparisons ignore case and punctuation."""
    return regexp_extract_all(lower(text), lit(f"[{WORD_CHARACTERS}]+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this: the optimizer may inline it into a higher-order function, which then
    re-evaluates it for every array element.
    """
    return transform(F.array(value), lambda bound_value: func(bound_value))[0]


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(array, lambda _, index: index)
