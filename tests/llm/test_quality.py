import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pricemill.llm import queries
from pricemill.llm.corpus import read_table
from pricemill.llm.outliers import (
    mahalanobis_quantile,
    fit_robust_covariance,
    find_mcd_support,
    robust_distance,
)
from pricemill.llm.quality import assess_quality, drop_low_quality
from pricemill.session import create_local_df
from tests.compare import assert_rows
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
    with_conflicting_columns,
)


def reference_quality_metrics(doc_id, text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def make_numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_base_metrics_and_rules_match_reference_on_edge_cases(spark, tmp_path):
    texts = [
        make_numbered_words(49),
        make_numbered_words(50),
        f"{make_numbered_words(45)} {make_numbered_words(15)}",
        f"{make_numbered_words(44)} {make_numbered_words(15)}",
        "a a a",
        "a a a a",
        "x y\nx y\n \n \nx y\r\n<#|&>$%*",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    data_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(make_documents(spark, rows))
    )
    assert_rows(
        queries.quality_rules(spark, data_dir),
        [(*reference_quality_metrics(*row), None) for row in rows],
    )
    assert [reference_quality_metrics(*row)[-1] for row in rows[:4]] == [
        False,
        True,
        True,
        False,
    ]


def test_mcd_support_matches_exhaustive_search():
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.normal(size=(9, 2)), rng.normal(6, 3, size=(4, 2))])
    ridge = np.eye(2) * 1e-6

    def covariance_determinant(subset):
        return np.linalg.det(np.cov(vectors[list(subset)].T, bias=True) + ridge)

    assert sorted(find_mcd_support(vectors, ridge)) == list(
        min(combinations(range(13), 8), key=covariance_determinant)
    )


def test_multi_block_fit_is_robust_to_one_third_outliers_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.9], [0.9, 1]], 3000)
    vectors = np.vstack(
        [inliers, rng.normal(12, 1, (1500, 2)), np.full((9000, 2), -20.0)]
    )
    vectors_df = create_local_df(
        spark,
        [(None, vector) for vector in vectors.tolist()],
        "key string, vector array<double>",
    )
    estimates_df = fit_robust_covariance(
        vectors_df, ["key"], [0.01, 0.01], least_rows=10
    )
    assert estimates_df.first().centre == pytest.approx([1, 2], abs=0.1)

    major_axis_distance, minor_axis_distance = (
        estimates_df.selectExpr("*", f"array(3D, {y}D) AS vector")
        .select(robust_distance(2))
        .first()[0]
        for y in (4, 0)
    )
    assert (
        major_axis_distance
        < mahalanobis_quantile(0.99, 2)
        < mahalanobis_quantile(1 - 1e-6, 2)
        < minor_axis_distance
    )


def test_detects_outliers_per_source_with_language_fallback(spark):
    book_rows = [(seed, generate_text(seed), "north", "books") for seed in range(300)]
    uppercase_rows = [
        (seed, generate_text(seed).upper(), "north", "telegrams")
        for seed in range(300, 420)
    ]
    outlier_rows = [
        (501, generate_text(501).upper(), "north", "books"),
        (502, generate_text(502), "north", "telegrams"),
        (503, generate_text(503).replace(" ", " | "), "north", "rare"),
        (504, generate_text(504).replace(" ", "$$$ "), None, None),
    ]
    valid_rows = [
        (505, generate_text(505), "north", "rare"),
        (None, generate_text(506), None, None),
        book_rows[0],
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, book_rows + uppercase_rows + outlier_rows + valid_rows)
    )
    assert_rows(
        drop_low_quality(docs_df),
        with_conflicting_columns(
            make_documents(spark, book_rows + uppercase_rows + valid_rows)
        ),
    )


def test_quality_filter_matches_sample_labels(spark, medium_dir):
    assessed_df = queries.quality_rules(spark, medium_dir).filter("NOT base_failed")
    rows = assessed_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert {(row.quality, row.kept) for row in rows} == {(0, False), (1, True)}


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents(spark, [])).isEmpty()
