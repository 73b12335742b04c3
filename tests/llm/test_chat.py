"""All conversations in this file are synthetic test data."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import col

from pricemill.llm.chat import format_conversations, parse_turns
from pricemill.llm.queries import compute_chat_digests
from pricemill.operators.ordering import SKEW_THRESHOLD_CONF
from pricemill.session import create_local_df
from tests.compare import assert_rows
from tests.llm.made_up import with_conflicting_columns


def make_turns(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "conv_id long, turn int, role string, text string")
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_escapes_delimiters(spark):
    rows = [
        (1, 3, "assistant", "</turn>"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "a<b"),
        (1, 1, "user", r"<\say>"),
    ]
    (row,) = format_conversations(make_turns(spark, rows)).collect()
    assert row.formatted.splitlines() == [
        r"<turn>user<say>Hi<say><\\say></turn>",
        r"<turn>assistant<say>a<b<say><\/turn></turn>",
    ]
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "a<b",
        r"<\/turn>",
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<turn>",
        "</turn>",
        "<say>",
        "<",
        ">",
        "\\",
        "/turn",
        "say",
        "\n",
        "assistant",
        "$1",
        "\U0001f600é",
        " ",
    ]
    fragments += ["\ufeff", "\x00"]
    roles = ["user", "assistant", "assistant", None, "assistant<say>", "</turn>\n"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-1, 8)]),
            rng.choice(roles),
            (
                "".join(rng.choices(fragments, k=rng.randrange(8)))
                if rng.random() < 0.9
                else None
            ),
        )
        for _ in range(500)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long <say> " * 200_000)]
    rows += [
        (100, turn, roles[turn % 2], f"turn {turn} " * 20) for turn in range(40_000)
    ]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )
    assert_rows(
        compute_chat_digests(make_turns(spark, rows)).drop("formatted_chars"), expected
    )


def test_splits_long_conversation_into_segments(spark):
    rows = [(1, turn, "user", str(turn)) for turn in (0, 1, 2, 3, 4, None)]
    segments_df = format_conversations(make_turns(spark, rows), segment_turns=2)
    actual_df = segments_df.select("segment", parse_turns(col("formatted"))["text"])
    assert_rows(actual_df, [(0, ["0", "1"]), (1, ["2", "3"]), (2, ["4", "None"])])


def test_gaps_in_turn_numbers_do_not_split_conversation(spark):
    rows = [(1, turn, "user", str(turn)) for turn in (-5, 7, 1_700_000_000)]
    (row,) = format_conversations(make_turns(spark, rows)).collect()
    assert (row.segment, row.formatted) == (
        0,
        "<turn>user<say>-5<say>7<say>1700000000</turn>\n",
    )


def test_splits_skewed_turn_number_into_full_segments(spark, configure):
    configure({SKEW_THRESHOLD_CONF: "200"})
    texts = [f"{i // 700}" for i in range(2100)]
    segments_df = format_conversations(
        make_turns(spark, [(1, 0, "user", text) for text in texts[::-1]]),
        segment_turns=100,
    )
    actual_df = segments_df.select("segment", parse_turns(col("formatted"))["text"])
    assert_rows(
        actual_df,
        [
            (segment, texts[100 * segment : 100 * segment + 100])
            for segment in range(21)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(make_turns(spark, [])).isEmpty()
