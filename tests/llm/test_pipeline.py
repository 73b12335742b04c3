import numpy as np
import pytest

import corpus_pipeline
from pricemill.session import materialize, create_local_df
from tests.llm.made_up import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    write_tables,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(77, 30)


@pytest.fixture
def benchmark(spark):
    return create_local_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")


def test_each_stage_removes_only_its_target_documents(
    spark, tmp_path, benchmark, ids_of
):
    clean_rows = [(doc_id, generate_text(doc_id + 2000, 120)) for doc_id in range(120)]
    bad_rows = [
        (201, generate_text(201).replace(" ", "### ")),
        (202, clean_rows[0][1]),
        (203, f"{generate_text(203)}\n{clean_rows[1][1]}"),
        (204, replace_words(clean_rows[2][1], 1, 1)),
        (205, f"{generate_text(205)} {BENCHMARK_ITEM} {generate_text(206)}"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, clean_rows + bad_rows + make_edge_case_rows())
    )
    data_dir = write_tables(tmp_path, benchmark=benchmark)
    expected_dtypes = docs_df.dtypes
    texts = dict(clean_rows + bad_rows + make_edge_case_rows())
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        assert all(row.n_chars == len(row.text) for row in rows)
        removed_by_stage[name], texts = texts.keys() - {row.doc_id for row in rows}, {
            row.doc_id: row.text for row in rows
        }

    assert removed_by_stage == {
        "quality_rules": {201, 900, 901, 902, 903, 904},
        "line_dedup": {202},
        "near_duplicates": {204},
        "decontamination": {205},
    }
    assert texts.items() >= {*clean_rows, (203, generate_text(203))}
    assert sorted(row.text for row in rows if row.doc_id == 905) == sorted(
        [generate_text(905), generate_text(906)]
    )

    pieces = corpus_pipeline.packing(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in pieces} == texts.keys()
    (token_bytes,) = (row.ids for row in pieces if row.doc_id == 203)
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        *ids_of(generate_text(203)),
        1,
    ]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, benchmark):
    packed_df = corpus_pipeline.run(
        spark,
        write_tables(
            tmp_path, documents=make_documents(spark, []), benchmark=benchmark
        ),
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
