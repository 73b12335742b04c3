"""Word shingles for a batch of texts, hashed for signatures or integer-encoded for exact comparison."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pricemill.llm.batches import Words, factorize
from pricemill.llm.corpus import WORD_CHARACTERS

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Shingles:
    """Sliding windows of ``width`` words. A shorter text has one padded shingle; a text without words has none."""

    vocabulary: pa.LargeStringArray
    padded_codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    width: int
    n_texts: int

    @classmethod
    def of(cls, texts: pa.LargeStringArray, width: int) -> "Shingles":
        """Build shingles from raw texts, lowercasing them and replacing non-word characters with spaces."""
        return cls.of_words(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), f"[^{WORD_CHARACTERS} ]+", " "
            ),
            width,
        )

    @classmethod
    def of_words(cls, texts: pa.LargeStringArray, width: int) -> "Shingles":
        """Build shingles from texts that are already normalized to space-separated words."""
        words = Words.of(texts)
        pad_code = len(words.vocabulary)
        positions = np.arange(len(words.codes)) + words.rows * (width - 1)
        padded_codes = np.full(len(words.codes) + len(texts) * (width - 1), pad_code)
        padded_codes[positions] = words.codes
        is_start = (padded_codes[positions + width - 1] != pad_code) | (
            np.diff(words.rows, prepend=-1) != 0
        )
        return cls(
            words.vocabulary,
            padded_codes,
            positions[is_start],
            words.rows[is_start],
            width,
            len(texts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash per shingle that is deterministic across tasks."""
        vocabulary_hashes = pd.util.hash_array(
            np.append(self.vocabulary.to_numpy(zero_copy_only=False), ""),
            categorize=False,
        )
        hashes = np.zeros(len(self.starts), np.uint64)
        for word_hashes in self._columns(vocabulary_hashes[self.padded_codes]):
            hashes += word_hashes
            hashes *= _HASH_MULTIPLIER
        return (hashes >> np.uint64(32)).astype(np.uint32)

    def jaccard(self, left: slice, right: slice) -> np.ndarray:
        """Compute the exact Jaccard similarity matrix between two slices of the texts, without using shingle hashes."""
        shingle_ids = np.zeros(len(self.starts), np.int64)
        for codes in self._columns(self.padded_codes):
            shingle_ids = factorize(shingle_ids * (len(self.vocabulary) + 1) + codes)
        shingle_ids, rows = np.divmod(
            np.sort(pd.unique(shingle_ids * self.n_texts + self.rows)), self.n_texts
        )
        set_sizes = np.bincount(rows, minlength=self.n_texts)

        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        columns = factorize(shingle_ids[is_shared])
        rows = rows[is_shared]
        intersections = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
        for start_col in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
            chunk = slice(
                *np.searchsorted(columns, [start_col, start_col + _MATRIX_COLUMNS])
            )
            incidence = np.zeros(
                (self.n_texts, columns[chunk][-1] - start_col + 1), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start_col] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections / np.maximum(
            1, set_sizes[left, None] + set_sizes[None, right] - intersections
        )

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        return (values[offset:][self.starts] for offset in range(self.width))
