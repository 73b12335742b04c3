"""Word, character and line counts per text, with words delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricemill.llm.batches import Words, factorize, map_texts

# Statistic name -> regex for the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}
_SHORT_WORD_LETTERS = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_letterless_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def with_text_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``STATISTICS`` columns, which are all 0 for a null or empty text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    """
    return map_texts(
        df, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.LargeStringArray) -> list[np.ndarray]:
    words = Words.of(texts)
    word_stats = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_short_words": pc.match_substring_regex(
            words.vocabulary, rf"^\p{{L}}{{1,{_SHORT_WORD_LETTERS}}}\p{{P}}?$"
        ),
        "n_letterless_words": pc.invert(
            pc.match_substring_regex(words.vocabulary, r"\p{L}")
        ),
        **{
            name: pc.count_substring_regex(words.vocabulary, pattern)
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    text_offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(
            np.append(0, np.cumsum(word_values, dtype=np.int64))[text_offsets]
        )

    totals = {
        name: sum_per_text(values.to_numpy(zero_copy_only=False)[words.codes])
        for name, values in word_stats.items()
    }
    totals["n_words"] = np.diff(text_offsets)
    totals["n_repeat_words"] = sum_per_text(_in_repeated_window(words))
    totals["n_lines"], totals["n_dup_lines"] = _count_lines(texts)
    return [totals[name] for name in STATISTICS]


def _in_repeated_window(words: Words) -> np.ndarray:
    is_covered = np.zeros(len(words.codes), bool)
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    ngram_ids = words.rows[starts] * len(words.vocabulary) + words.codes[starts]
    for offset in (1, 2):
        ngram_ids = factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered


def _count_lines(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines_per_text.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    line_codes = (
        lines_per_text.flatten()
        .filter(has_word)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    distinct_counts = np.bincount(
        np.unique(line_codes * len(texts) + text_indices) % len(texts),
        minlength=len(texts),
    )
    return line_counts, line_counts - distinct_counts
