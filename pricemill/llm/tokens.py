"""Tokenize documents using a vocabulary file from the ``tokenizers`` library.

In Spark, each text's token ids are stored as one binary value of little-endian unsigned 32-bit integers.
"""

import os
from array import array
from collections.abc import Iterable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from pricemill.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    get_data_and_offsets,
    map_texts,
)

ID_TYPE = np.dtype("<u4")

# Each distinct word is looked up once per slice, so pass full batches to the encoder.
ENCODER_SLICE_BYTES = BATCH_BYTES

# About 45 MB per Python worker.
_CACHED_WORDS = 1_000_000

# The tokenizer's Encoding objects are large, so limit how many are in memory at once.
_TEXTS_PER_CALL = 100

_SPACE = ord(" ")
_CLAUSE_PUNCTUATION = b",.:;!?"
_PROBE_TEXTS = [
    "The  cat's\tmat,\r\n Élan: 3.14!? Yes...\x0bNo;\x0cit's I. ",
    " Á 'tis 日本語, X-ray\n",
    "Z",
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file. ``folder`` defaults to ``TOKENIZER_DIR``, shared by all nodes."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


class Encoder:
    """Produces the same ids as the underlying tokenizer, without special tokens, truncation or padding.

    A tokenizer that ignores case and whitespace encodes a word the same way in any context. Each distinct
    word can then be encoded once and cached, which is several times faster. Other tokenizers fail the
    check against the probe texts and fall back to encoding full texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added_token_probes = (
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array([*_PROBE_TEXTS, *added_token_probes], pa.large_string())
        self._by_words = self._word_by_word(probes).equals(self._whole(probes))

    def encode(
        self, texts: pa.LargeStringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        data, offsets = get_data_and_offsets(
            self._word_by_word(texts) if self._by_words else self._whole(texts)
        )
        offsets //= ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        chunks = (
            texts[start : start + _TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return _pack_token_ids(
            encoding.ids for chunk in chunks for encoding in encode_batch(chunk)
        )

    def _new_words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode uncached words. Lowercase ASCII words bypass normalization and pre-tokenization."""
        is_plain = pc.match_substring_regex(words, "^ [a-z]+$").to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        plain_ids = _pack_token_ids(
            [token.id for token in tokenize(word[1:])]
            for word in words.filter(is_plain).to_pylist()
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, self._whole(words.filter(~is_plain))]).take(
            indices
        )

    def _word_by_word(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        words, text_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        data, offsets = get_data_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(data, offsets[text_offsets])

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of distinct words. On overflow, reset the cache to just these words."""
        indices = pc.index_in(self._known["word"], value_set=words)
        cache_hits = self._known.append_column("place", indices).drop_null()
        is_new = np.ones(len(words), bool)
        is_new[cache_hits["place"].to_numpy()] = False
        new_words = words.filter(is_new)
        new_entries = pa.table(
            {
                "word": new_words,
                "ids": self._new_words(new_words.cast(pa.large_string())),
            }
        )
        entries = pa.concat_tables(
            [
                cache_hits,
                new_entries.append_column(
                    "place", pa.array(np.flatnonzero(is_new), pa.int32())
                ),
            ]
        )
        ids = entries["ids"].take(pc.sort_indices(entries["place"])).combine_chunks()
        has_capacity = len(self._known) + len(new_entries) <= _CACHED_WORDS
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if has_capacity
            else pa.table({"word": words, "ids": ids})
        )
        return ids


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.LargeBinaryArray:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, ID_TYPE), np.array(offsets))


def _pretokenize(texts: pa.LargeStringArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split before whitespace and trailing punctuation; return the words and each text's word offset.

    Whitespace is normalized to spaces and initial capitals are lowercased to reduce the variants of a word.
    """
    raw_bytes, offsets = get_data_and_offsets(texts)
    data = np.where(
        (raw_bytes >= ord("\t")) & (raw_bytes <= ord("\r")), _SPACE, raw_bytes
    )
    is_boundary = np.append(data == _SPACE, True)

    capital_idx = (
        np.flatnonzero(
            is_boundary[:-3] & (data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))
        )
        + 1
    )
    # Combining marks start at UTF-8 lead byte 0xCC, and some compose with only one case of a letter.
    data[capital_idx[data[capital_idx + 1] < 0xCC]] += ord("a") - ord("A")

    punct_idx = (
        np.concatenate(
            [np.flatnonzero(data[1:] == punct) for punct in _CLAUSE_PUNCTUATION]
        )
        + 1
    )
    is_boundary[
        punct_idx[(data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))]
    ] = True

    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_starts), np.searchsorted(word_starts, offsets)


@lru_cache(maxsize=1)
def get_encoder(path: str) -> Encoder:
    """Return this worker's encoder, whose word cache persists across tasks. Parallelism is left to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row. A null or empty text produces only ``end_id``."""

    def encode(texts: pa.LargeStringArray) -> list[pa.Array]:
        return [
            to_binary_array(*get_encoder(tokenizer_path).encode(texts, end_id)).cast(
                pa.binary()
            )
        ]

    return map_texts(
        docs.select("doc_id", "text"), encode, "ids binary", ENCODER_SLICE_BYTES
    )
