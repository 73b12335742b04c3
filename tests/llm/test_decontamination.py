import random

import duckdb
import pytest

from pricemill.llm import decontamination, queries, queries_sql
from pricemill.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contamination,
)
from pricemill.session import create_local_df
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.made_up import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    write_tables,
    get_shingles,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [(0.5, 1 << 20), (0.8, 0), (0.1, 1 << 20)]
)
def test_matches_brute_force_comparison(
    spark, configure, monkeypatch, threshold, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", broadcast_bytes)
    items = [
        (item_id, generate_text(item_id, num_words, "south"))
        for item_id, num_words in enumerate([4, 5, 6, 14, 20, 37, 70, 300, 900])
    ]
    rows = []
    for seed in range(120):
        rng = random.Random(seed)
        item = rng.choice(items)[1]
        edited_item = replace_words(item, seed, rng.randrange(item.count(" ") // 4 + 1))
        rows.append(
            (
                seed,
                f"{generate_text(seed, rng.choice([0, 30, 3000]))} {edited_item}\n{generate_text(-seed, rng.randrange(3))}",
            )
        )

    expected = []
    for doc_id, text in rows:
        doc_shingles = get_shingles(text) | get_shingles(text, 4)
        for item_id, item_shingles in (
            (item_id, get_shingles(item, whole_if_short=True))
            for item_id, item in items
        ):
            if (
                item_shingles
                and (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                )
                >= threshold
            ):
                expected.append((doc_id, item_id, containment))
    actual_df = find_benchmark_items(
        make_documents(spark, rows), make_benchmark(spark, items), threshold
    )
    assert len(expected) > 30
    assert_rows(actual_df.drop("doc_key"), expected)


def test_query_matches_sql_on_sample_data(spark, medium_dir):
    flagged_df = queries.benchmark_contamination(spark, medium_dir)
    assert_matches_sql(flagged_df, medium_dir, queries_sql.CONTAMINATED_DOCUMENTS_SQL)


def test_detects_short_benchmark_items(spark, tmp_path):
    # Synthetic benchmark items, and documents that either quote them or are near misses.
    items = [(1, "Name three moons."), (2, "哪一条河流最长？"), (3, "?!")]
    rows = [
        (1, "Now name THREE moons, please"),
        (2, "three moons name"),
        (3, "请问哪一条河流最长呢"),
        (4, "河流 ?!"),
    ]
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    folder = write_tables(
        tmp_path, documents=make_documents(spark, rows), benchmark=benchmark_df
    )
    expected = [
        (1, True, 1, 1.0),
        (2, False, 0, 0.0),
        (3, True, 1, 1.0),
        (4, False, 0, 0.0),
    ]
    assert_rows(queries.benchmark_contamination(spark, folder), expected)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table}.parquet/*.parquet").create_view(table)
        assert (
            sorted(conn.sql(queries_sql.CONTAMINATED_DOCUMENTS_SQL).fetchall())
            == expected
        )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    excerpt = " ".join(generate_text(905).split()[10:30])
    long_doc_excerpt = " ".join(generate_text(1400, 500).split()[:14])
    items = [
        (1, excerpt.upper().replace(" ", " | ")),
        (2, long_doc_excerpt),
        (2, long_doc_excerpt),
        (None, generate_text(907)),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    benchmark_df = make_benchmark(spark, items)
    expected_contaminated = [(doc_id, True, 1, 1.0) for doc_id in (905, 905, None, -3)]
    expected_clean = [
        (doc_id, False, 0, 0.0) for doc_id in (900, 901, 902, 903, 904, 905, None)
    ]
    assert_rows(
        flag_contamination(docs_df, benchmark_df),
        expected_contaminated + expected_clean,
    )

    clean_rows = [*make_edge_case_rows()[:5], (905, generate_text(906)), (None, None)]
    assert_rows(
        drop_contaminated(docs_df, benchmark_df),
        with_conflicting_columns(make_documents(spark, clean_rows)),
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1))]
    assert find_benchmark_items(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()
    assert_rows(
        flag_contamination(make_documents(spark, rows), make_benchmark(spark, [])),
        [(1, False, 0, 0.0)],
    )
