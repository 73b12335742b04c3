import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pricemill.llm import queries, tokens
from pricemill.llm.token_files import (
    ShardReader,
    read_documents,
    read_sequences,
    write_token_files,
)
from pricemill.llm.tokens import Encoder, get_encoder, get_tokenizer_path
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZJ.,!?:;' \n\t\r\x0b\x1c\x85 ́̌éÉΣİ9<",
    "'s",
    "'ll",
    "Word",
    "<|endoftext|>",
    "日本",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.large_string()), end_id=2)
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=1000, deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, ids_of, texts):
    assert encode_texts(get_encoder(vocabulary), texts) == [
        [*ids_of(text), 2] for text in texts
    ]


def test_word_cache_overflow_does_not_change_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 100)
    encoder = Encoder(vocabulary)
    for seed in range(8):
        assert encode_texts(encoder, [generate_text(seed)]) == [
            [*ids_of(generate_text(seed)), 2]
        ]


def test_case_and_whitespace_sensitive_tokenizer_encodes_full_text():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  Lines,\n\tand A tab."
    assert encode_texts(Encoder(path), [text]) == [
        [*Tokenizer.from_file(path).encode(text).ids, 2]
    ]


def test_edge_case_documents_round_trip_in_order(spark, tmp_path, ids_of):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id) + " # #") for doc_id in range(40, 0, -1)
    ]
    data_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(make_documents(spark, rows))
    )
    stored_rows = queries.token_files(spark, data_dir).orderBy("start").collect()

    expected = [(doc_id, np.array([*ids_of(text), 2], "<u4")) for doc_id, text in rows]
    checksums = Counter(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in expected
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows)
        == checksums
    )
    assert [row.doc_id for row in stored_rows] == [
        -3,
        *range(1, 41),
        *range(900, 906),
        905,
        905,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()


def test_shard_reader_supports_zero_copy_random_access(
    spark, tmp_path, vocabulary, ids_of
):
    text = make_edge_case_rows()[-1][1]
    output_dir = str(tmp_path / "100% token files")
    (manifest_entry,) = write_token_files(
        make_documents(spark, [(7, text)]),
        output_dir,
        vocabulary,
        2,
        sequence_length=100,
    ).collect()
    token_ids = [*ids_of(text), 2]
    shard = ShardReader(manifest_entry.uri)
    assert len(list(shard.batches())) > 1
    assert len(shard) == manifest_entry.n_sequences == -(-len(token_ids) // 100)

    allocated_bytes = pa.total_allocated_bytes()
    views = {index: shard[index] for index in (0, len(shard) - 2, 17, len(shard) - 1)}
    assert pa.total_allocated_bytes() == allocated_bytes
    for index, view in views.items():
        assert {
            len(view[name]) for name in ("input_ids", "attention_mask", "end_mask")
        } == {100}
        assert (
            view["input_ids"].filter(view["attention_mask"]).to_pylist()
            == token_ids[index * 100 : (index + 1) * 100]
        )
        assert view["doc_ids"].to_pylist() == ([7] if index == len(shard) - 1 else [])
    with pytest.raises(IndexError):
        shard[len(shard)]


def test_shards_are_contiguous_and_orphan_files_are_ignored(
    spark, configure, tmp_path, vocabulary, ids_of
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = make_documents(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(30)]
    )
    end_id = 70_000
    assert (
        write_token_files(
            docs_df, str(tmp_path), vocabulary, end_id, sequence_length=64
        ).count()
        == 8
    )
    # Simulate an orphan file left by a lost task attempt.
    shutil.copy(
        next((tmp_path / "shards").iterdir()), tmp_path / "shards/000000-lost.arrow"
    )

    sequences = read_sequences(spark, str(tmp_path)).orderBy("sequence").collect()
    token_stream = np.concatenate(
        [np.array(row.input_ids)[row.attention_mask] for row in sequences]
    ).tolist()
    assert [row.sequence for row in sequences] == list(range(len(sequences)))
    assert token_stream == [
        token
        for doc_id in range(30)
        for token in (*ids_of(generate_text(doc_id)), end_id)
    ]
    for row in read_documents(spark, str(tmp_path)).collect():
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == token_stream[row.start : token_stream.index(end_id, row.start) + 1]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), vocabulary, end_id)


def test_empty_input_returns_no_documents(spark, tmp_path):
    assert queries.token_files(
        spark, write_tables(tmp_path, documents=make_documents(spark, []))
    ).isEmpty()
