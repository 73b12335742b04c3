import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricemill.llm import near_duplicates
from pricemill.llm.components import find_connected_components
from pricemill.llm.lsh_forest import LSHForest
from pricemill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from pricemill.llm.shingles import Shingles
from pricemill.session import create_local_df
from tests.compare import assert_rows
from tests.llm.made_up import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)


def brute_force_clusters(texts):
    shingles = [get_shingles(text, whole_if_short=True) for text in texts]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if (
            texts[i] == texts[j]
            or len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j]) >= 0.8
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            root_id, merged_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                root_id if label == merged_id else label for label in cluster_ids
            ]
    return [
        (
            doc_id,
            cluster_ids[doc_id],
            link_counts[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


def make_near_duplicate_texts():
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [replace_words(generate_text(0, 200), seed, seed % 5) for seed in range(70)]
    texts += [
        replace_words(generate_text(seed // 3, 150), seed, seed % 4)
        for seed in range(3, 90)
    ]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 200, 8)
    ]
    texts += [" ".join(numbered_words[300:stop]) for stop in (343, 344, 354)]
    texts += [
        f"{generate_text(500, 60)} {generate_text(seed, 20)}"
        for seed in range(600, 630)
    ]
    texts += ["Two words", "two, WORDS!", "two words more"]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("block_texts", "batch_rows"), [(512, "10000"), (7, "50")], ids=["whole", "split"]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, configure, block_texts, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    texts = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        make_documents(spark, enumerate(texts)), block_texts=block_texts
    )
    assert_rows(clusters_df.drop("doc_key"), brute_force_clusters(texts))


def test_clusters_without_link_counts_match_brute_force(spark):
    # These near-duplicate pairs share an LSH bucket with a large cluster but match only each other,
    # so most are not compared in the bucket's first block.
    outliers = [
        replace_words(generate_text(0, 200), seed, 6) for seed in range(700, 730)
    ]
    texts = [
        *make_near_duplicate_texts(),
        *outliers,
        *(f"{outlier} twin" for outlier in outliers),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, enumerate(texts)), block_texts=7, count_links=False
    )
    expected = [
        (doc_id, cluster_id, is_first)
        for doc_id, cluster_id, _, is_first in brute_force_clusters(texts)
    ]
    assert_rows(clusters_df.drop("doc_key"), expected)


def test_large_cluster_replicates_each_text_to_few_tiles(spark, monkeypatch):
    original_verify = near_duplicates._verify
    block_counts = []

    def verify_spy(texts_df, members_df, *args):
        block_counts.extend(
            bucket.blocks for member in members_df.collect() for bucket in member.homes
        )
        return original_verify(texts_df, members_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [replace_words(generate_text(0, 200), seed, 1) for seed in range(600)]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, enumerate(texts)), block_texts=20, count_links=False
    )
    assert_rows(clusters_df.groupBy("class_id").count(), [(0, len(texts))])
    assert sum(block_counts) < 3 * len(texts)


def test_lsh_forest_meets_target_recall_at_similarity_threshold():
    forest = LSHForest(recall=0.99)
    texts = [
        " ".join(f"p{pair}w{word}" for word in range(length))
        for pair in range(2000)
        for length in (84, 104)
    ]
    signatures = forest.signatures(
        Shingles.of(pa.array(texts, pa.large_string()), 5)
    ).to_pylist()
    hashes = np.frombuffer(b"".join(signatures), np.uint16).reshape(
        2000, 2, forest.trees, forest.depth
    )
    matches = hashes[:, 0] == hashes[:, 1]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert (
        matches[:, :, : forest.prefix_length(0.8)].all(axis=2).any(axis=1).mean()
        >= forest.recall
    )


def test_prefix_length_decreases_with_lower_threshold_or_higher_recall():
    assert [
        LSHForest().prefix_length(threshold) for threshold in (0.95, 0.8, 0.6, 0.5)
    ] == [8, 6, 2, 1]
    assert LSHForest(recall=0.99999).prefix_length(0.8) == 4
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).prefix_length(0.8)


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(60), 60)
    pairs = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 150)),
    ]
    edges_df = create_local_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in (*range(101, 150), 999)),
    ]
    assert_rows(find_connected_components(edges_df), expected)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (-2, replace_words(make_edge_case_rows()[-1][1], 1, 500)),
        (None, generate_text(906)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    expected = [
        (900, 900, 2),
        (901, 900, 2),
        (None, 900, 2),
        (902, 902, 0),
        (903, 903, 0),
        (904, 904, 0),
    ]
    expected += [
        *[(905, 905, 1)] * 3,
        (None, 905, 1),
        (None, None, 0),
        (-3, -3, 1),
        (-2, -3, 1),
    ]
    assert_rows(
        cluster_near_duplicates(docs_df).select("doc_id", "class_id", "n_links"),
        expected,
    )

    deduplicated_rows = set(make_edge_case_rows()) - {(901, ""), (None, None)}
    assert_rows(
        drop_near_duplicates(docs_df),
        with_conflicting_columns(make_documents(spark, deduplicated_rows)),
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
