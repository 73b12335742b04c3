import pytest

from pricemill.llm.sieve import BLOOM_FILTER_WORDS_SETTING, split_by_bloom_filter


@pytest.mark.parametrize(
    ("words", "most_passing"),
    [("1000", 1100), ("1", 10_000)],
    ids=["roomy", "saturated"],
)
def test_bloom_filter_splits_all_rows_without_false_negatives(
    spark, configure, words, most_passing
):
    configure({BLOOM_FILTER_WORDS_SETTING: words})
    split_dfs = split_by_bloom_filter(
        spark.range(10_000), spark.range(0, 10_000, 10), "id"
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert set(range(0, 10_000, 10)) <= set(candidate_ids)
    assert len(candidate_ids) <= most_passing
