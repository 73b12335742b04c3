import random
from itertools import pairwise

from pyspark.sql.functions import lit, transform

from pricemill.llm import line_dedup
from pricemill.llm.line_dedup import remove_repeated_lines
from tests.compare import assert_rows
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_short_lines(start_seed, count):
    return [generate_text(seed, 6) for seed in range(start_seed, start_seed + count)]


def run_line_dedup(spark, texts, **kwargs):
    rows = (
        remove_repeated_lines(make_documents(spark, enumerate(texts)), **kwargs)
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows]


def test_removes_duplicate_passage_at_any_line_offset(spark):
    passage = make_short_lines(0, 40)
    contexts = [
        (
            make_short_lines(100 * shift + 100, shift),
            make_short_lines(100 * shift + 150, 2),
        )
        for shift in range(7)
    ]
    texts = ["\n".join(before + passage + after) for before, after in contexts]
    first, *rest = run_line_dedup(spark, texts)
    assert first == texts[0]
    for text, (before, after) in zip(rest, contexts[1:], strict=True):
        assert text.split("\n") == before + after


def test_fully_removes_duplicate_passages_over_fifty_words_at_any_line_width(spark):
    originals, duplicates, expected = [], [], []
    for seed in range(90):
        rng, words = random.Random(seed), generate_text(seed, 54).split()
        width = rng.choice([3, 6, 9, 14, 18, 27, 45, 54])
        passage = [
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        ]
        context = [
            generate_text(1000 + 4 * seed + i, rng.choice([5, 12, 80]))
            for i in range(4)
        ]
        originals.append("\n".join([context[0], *passage, context[1]]))
        duplicates.append("\n".join([context[2], *passage, context[3]]))
        expected.append("\n".join(context[2:]))
    assert run_line_dedup(spark, originals + duplicates) == originals + expected


def test_removes_short_line_only_when_repeated_with_same_neighbour(spark):
    pool = [generate_text(seed, 3) for seed in range(20)]
    texts = [random.Random(doc_id).sample(pool, 8) for doc_id in range(40)]
    deduplicated = run_line_dedup(spark, map("\n".join, texts))
    seen_pairs = set()
    n_removed = 0
    for lines, text in zip(texts, deduplicated, strict=True):
        removed = set(lines) - set(text.split("\n"))
        assert removed <= {
            line for pair in seen_pairs.intersection(pairwise(lines)) for line in pair
        }
        seen_pairs.update(pairwise(lines))
        n_removed += len(removed)
    assert n_removed > 50


def test_detects_duplicate_passage_across_blank_lines(spark):
    passage = make_short_lines(0, 12)
    texts = ["\n".join(passage), "\n\n".join(["Before", *passage, "After"])]
    assert run_line_dedup(spark, texts) == [texts[0], "Before\n\n\nAfter"]


def test_keeps_heavily_repeated_line_only_in_first_document(spark):
    texts = ["\n".join([letter] * 5000) for letter in "abcdef"]
    deduplicated = run_line_dedup(spark, texts + texts)
    assert [text[:1] for text in deduplicated] == [*"abcdef", *[""] * 6]


def test_removes_duplicate_documents_and_paragraphs_but_keeps_isolated_short_lines(
    spark,
):
    paragraph = generate_text(1, 51)
    document = "\n".join(
        [*make_short_lines(10, 3), generate_text(2), "Short.", generate_text(3)]
    )
    with_footer = [f"{generate_text(seed)}\nBack to top" for seed in (4, 5)]
    with_blanks = [f"{generate_text(seed)}\n\n\n\n\n" for seed in (6, 7)]
    texts = [
        document,
        document,
        f"One\n{paragraph}\nTwo\n{paragraph}",
        f"Three\n{paragraph}\nFour",
        *with_footer,
        *with_blanks,
    ]
    assert run_line_dedup(spark, texts) == [
        document,
        "",
        f"One\n{paragraph}\nTwo",
        "Three\nFour",
        *with_footer,
        *with_blanks,
    ]


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    original_chunks = line_dedup._chunks

    def colliding_chunks(*args):
        return transform(
            original_chunks(*args), lambda chunk: chunk.withField("hash", lit(0))
        )

    monkeypatch.setattr(line_dedup, "_chunks", colliding_chunks)
    texts = [
        generate_text(1),
        generate_text(1).upper(),
        generate_text(1) + " ",
        generate_text(2),
        generate_text(2),
    ]
    assert run_line_dedup(spark, texts) == [*texts[:4], ""]


def test_matches_naive_dedup_when_every_line_is_a_paragraph(spark):
    pool = make_short_lines(0, 50)
    texts = [
        "\n".join(pool[(doc_id * step * 7) % 50] for step in range(1, 9))
        for doc_id in range(30)
    ]
    seen = set()
    expected = [
        "\n".join(
            line for line in text.split("\n") if not (line in seen or seen.add(line))
        )
        for text in texts
    ]
    assert run_line_dedup(spark, texts, paragraph_chars=1) == expected


def test_preserves_edge_case_rows_and_extra_columns(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unchanged_df = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows())
    )
    duplicates_df = with_conflicting_columns(
        make_documents(
            spark,
            [
                (None, generate_text(905)),
                (906, generate_text(906)),
                (906, generate_text(906)),
            ],
        )
    )
    result_df = remove_repeated_lines(
        unchanged_df.union(duplicates_df).withColumn("n_removed_lines", lit("old"))
    )
    emptied_df = duplicates_df.withColumn("text", lit(""))
    assert_rows(
        result_df,
        unchanged_df.select("*", lit(0)).union(emptied_df.select("*", lit(1))),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
