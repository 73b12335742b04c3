import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pricemill.llm import queries
from pricemill.llm.corpus import read_table
from pricemill.llm.language_id import train_language_identifier
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ALPHABET_SIZE = 1 << 16


def get_ngrams(text, order):
    padded = "^" * (order - 1) + re.sub(r"[\W\d_]+", " ", text.lower() + " ")
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_cross_entropy(training_texts, text, order):
    counts_by_order = {
        order: Counter(
            ngram for example in training_texts for ngram in get_ngrams(example, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts_by_order[length] = Counter(
            ngram[1:] for ngram in counts_by_order[length + 1]
        )

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        counts = counts_by_order[len(ngram)]
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return np.mean(
        [-math.log2(probability(ngram)) for ngram in get_ngrams(text, order)]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    labelled_rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed in range(300)
        for lang in ("north", "south")
    ]
    invalid_rows = [
        (1, None, "void"),
        (2, "12 34", "digits"),
        (3, generate_text(3, 60, "east"), None),
    ]
    return train_language_identifier(
        with_conflicting_columns(make_documents(spark, labelled_rows + invalid_rows))
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    training_texts = [generate_text(seed, 30, "south") for seed in range(12)]
    texts = [generate_text(50, 12, "south"), generate_text(51, 12, "north"), "Z"]
    trigram_identifier = train_language_identifier(
        make_documents(spark, [(0, text, "south") for text in training_texts]), order=3
    )
    predictions = (
        trigram_identifier.predict(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [reference_cross_entropy(training_texts, text, 3) for text in texts]
    assert [row.cross_entropy for row in predictions] == pytest.approx(expected)


def test_retains_all_ngrams_for_large_alphabet(spark):
    # Synthetic text of random CJK ideographs.
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x5E00, 180_000)))
    padded = f"^^^{text} "
    ngrams = {
        padded[end - length : end]
        for end in range(4, len(padded) + 1)
        for length in range(1, 5)
    }
    model = train_language_identifier(
        make_documents(spark, [(1, text, "wide")])
    ).models["wide"]
    assert len(model.grams.keys) == len(ngrams) > 500_000


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    labelled_df = make_documents(
        spark, [(seed, generate_text(seed), "north") for seed in range(20)]
    )
    model = train_language_identifier(labelled_df, max_grams=150).models["north"]
    assert 120 < len(model.grams.keys) <= 150
    for context in ("sto", " ka", "???"):
        ngrams = np.column_stack(
            [
                np.tile([*map(ord, context)], (ALPHABET_SIZE, 1)),
                np.arange(ALPHABET_SIZE),
            ]
        )
        assert model.probabilities(ngrams.astype(np.uint32)).sum() == pytest.approx(1)


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    languages = ["north", "south", "east"] * 30
    docs_df = make_documents(
        spark,
        [
            (n, generate_text(5000 + n, 60, lang), "misleading")
            for n, lang in enumerate(languages)
        ],
    )
    rows = identifier.predict(docs_df).orderBy("doc_id").collect()
    known_lang_results = [
        (row, lang) for row, lang in zip(rows, languages, strict=True) if lang != "east"
    ]
    assert list(identifier.models) == ["north", "south"]
    assert all(
        row.lang_pred == lang and 0.99 < row.score <= 1
        for row, lang in known_lang_results
    )
    assert sum(row.rejected for row, _ in known_lang_results) <= 4
    assert all(row.rejected for row in rows[2::3])


def test_returns_one_prediction_per_edge_case_row(spark, identifier):
    rows = identifier.predict(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    undetermined = {tuple(row) for row in rows if row.lang_pred == "und"}
    assert undetermined == {
        (doc_id, "und", 0.0, None, True) for doc_id in (900, 901, 902, 903, None)
    }
    assert {row.lang_pred for row in rows if row.doc_id in (905, -3)} == {"north"}
    assert identifier.predict(make_documents(spark, [])).isEmpty()


def test_breaks_ties_alphabetically_by_language(spark):
    same_text_df = make_documents(
        spark, [(1, generate_text(1), "b"), (1, generate_text(1), "a")]
    )
    row = train_language_identifier(same_text_df).predict(same_text_df).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = train_language_identifier(make_documents(spark, [])).predict(
        make_documents(spark, [(1, generate_text(1))])
    )
    assert predictions_df.collect() == [(1, "und", 0.0, None, True)]


def test_accuracy_on_held_out_split(spark, medium_dir):
    rows = (
        queries.language_id(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
