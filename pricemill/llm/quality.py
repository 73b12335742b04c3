"""Document quality filtering with two fixed rules and outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, log, try_divide, when

from pricemill.llm.corpus import DOC_KEY_COL, doc_key, exclude_documents
from pricemill.llm.outliers import (
    mahalanobis_quantile,
    fit_robust_covariance,
    robust_distance,
)
from pricemill.llm.text_statistics import STATISTICS, with_text_statistics
from pricemill.operators.joins import join_lookup
from pricemill.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_GROUP_KEYS = ["lang", "source"]

# Features as (numerator, denominator, minimum standard deviation), each computed as log(offset + ratio).
# The offset limits the impact of a single digit or symbol. Documents have few lines, so the line ratio is coarse.
_RATIO_OFFSET = 0.1
_RATIOS = (
    ("word_chars", "n_words", 0.05),
    ("n_short_words", "n_words", 0.1),
    ("n_letterless_words", "n_words", 0.15),
    ("n_symbols", "word_chars", 0.15),
    ("n_capitals", "word_chars", 0.15),
    ("n_digits", "word_chars", 0.2),
    ("n_punctuation", "word_chars", 0.15),
    ("n_dup_lines", "n_lines", 0.35),
    ("n_repeat_words", "n_words", 0.35),
)


def assess_quality(
    docs: DataFrame, tail_probability: float = 1e-6, min_group_size: int = 100
) -> DataFrame:
    """Evaluate each document against the base rules and the outlier model for its language and source.

    Returns one row per input row: ``doc_id, doc_key``, the text statistics, ``base_failed, distance, kept``.

    A text fails the base rules if it has fewer than 50 words or more than half of its words are in repeated
    trigrams. Null and empty texts have no words. Any other text is kept unless the robust Mahalanobis distance
    of its features within its language and source exceeds the ``1 - tail_probability`` quantile for Gaussian data.

    A null language or source forms its own group. A group with fewer than ``min_group_size`` distinct texts falls
    back to its whole language, then to the whole corpus. If that is also too small, ``distance`` is null and only
    the base rules apply. Duplicates within a group count once in its estimates and get the same result.
    Null ids pass through, empty input gives empty output, and other columns are ignored.
    """
    stats_df = materialize(
        with_text_statistics(
            docs.select(doc_key().alias(DOC_KEY_COL), *_GROUP_KEYS, "text")
        )
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    features_df = stats_df.withColumns(
        {
            "base_failed": base_failed,
            "vector": when(~base_failed, _build_feature_vector()),
        }
    )
    estimates = fit_robust_covariance(
        features_df,
        _GROUP_KEYS,
        [min_stddev for *_, min_stddev in _RATIOS],
        min_group_size,
    )
    is_outlier = coalesce(
        col("distance") > mahalanobis_quantile(1 - tail_probability, len(_RATIOS)),
        lit(False),
    )
    return (
        join_lookup(features_df, estimates, _GROUP_KEYS)
        .select(
            f"{DOC_KEY_COL}.doc_id",
            DOC_KEY_COL,
            *STATISTICS,
            "base_failed",
            robust_distance(len(_RATIOS)).alias("distance"),
        )
        .withColumn("kept", ~col("base_failed") & ~is_outlier)
    )


def drop_low_quality(
    docs: DataFrame, tail_probability: float = 1e-6, min_group_size: int = 100
) -> DataFrame:
    """Filter out the documents rejected by ``assess_quality``, preserving all columns of ``docs``."""
    return exclude_documents(
        docs,
        assess_quality(docs, tail_probability, min_group_size).filter(~col("kept")),
    )


def _build_feature_vector() -> Column:
    return array(
        *(
            log(try_divide(numerator, denominator) + _RATIO_OFFSET)
            for numerator, denominator, _ in _RATIOS
        )
    )
