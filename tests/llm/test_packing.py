import bisect
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pricemill.llm import queries
from pricemill.llm.packing import assemble_sequences, pack_documents, pack_pieces
from pricemill.session import create_local_df
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
    with_conflicting_columns,
)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces(spark, lengths):
    return create_local_df(spark, [(length,) for length in lengths], "length long")


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param([70, 60, 55, 45, 40, 30], id="exact pairs"),
        pytest.param([51] * 40, id="all just over half"),
        pytest.param([34] * 41 + [1] * 2000, id="ties and tiny pieces"),
        pytest.param(
            [
                min(100, int(random.Random(n).lognormvariate(2.8, 0.9)) + 1)
                for n in range(3000)
            ],
            id="skewed",
        ),
    ],
)
def test_packing_efficiency_matches_sequential_best_fit_decreasing(
    spark, configure, lengths
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    pieces_df = with_conflicting_columns(make_pieces(spark, lengths)).selectExpr(
        "*", "'old' AS offset"
    )
    rows = pack_pieces(pieces_df, 100).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert {row.size for row in rows} == {"clash"}
    assert count_valid_sequences(rows, 100) <= 1.005 * sequential_best_fit(lengths, 100)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_pieces(make_pieces(spark, [5, length]), 100)


def test_splits_only_long_documents_and_preserves_all_tokens(spark, tmp_path, ids_of):
    rows = [*make_edge_case_rows(), (1, "a " * 4095), (2, "a " * 4096)]
    data_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(make_documents(spark, rows))
    )
    packed_rows = queries.best_fit_packing(spark, data_dir).collect()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*ids_of(text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected[doc_id, piece_index, start, len(piece), zlib.crc32(piece)] += 1
    assert Counter(row[:5] for row in packed_rows) == expected
    assert count_valid_sequences(packed_rows, 4096) == sequential_best_fit(
        [row.length for row in packed_rows], 4096
    )


def test_assembled_sequences_contain_each_document_at_its_offset(
    spark, vocabulary, ids_of
):
    docs_df = make_documents(
        spark, [(doc_id, generate_text(doc_id, 5 + doc_id)) for doc_id in range(8)]
    )
    sequences = assemble_sequences(
        pack_documents(docs_df, vocabulary, 1, capacity=64)
    ).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(8)
    )
    for row in sequences:
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        assert [piece.tolist() for piece in pieces] == [
            [*ids_of(generate_text(doc_id, 5 + doc_id)), 1] for doc_id in row.doc_ids
        ]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents(spark, []), vocabulary, 1).isEmpty()
