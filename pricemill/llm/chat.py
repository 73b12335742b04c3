"""Format conversations as training text, with the spans that make up the loss mask.

Consecutive turns with the same role share a block, in which each turn has its own ``<say>`` tag:

    <turn>user<say>Hello<say>Anyone there?</turn>
    <turn>assistant<say>Yes.</turn>

A tag inside a role or text is escaped by inserting a backslash after its ``<``, even if it already has backslashes
there. This prevents text from injecting a turn, leaves all other text unchanged, and is reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    floor,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from pricemill.llm.corpus import bind_once, array_indices, text_or_empty
from pricemill.llm.sieve import split_by_bloom_filter
from pricemill.operators.ordering import Ordering, apply_in_group_order
from pricemill.session import materialize

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"

LOSS_ROLE = "assistant"
SEGMENT_TURNS = 1024

_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|say)>)"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


def format_conversations(
    turns: DataFrame, loss_role: str = LOSS_ROLE, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``conv_id, segment, formatted, loss_spans``.

    ``loss_spans`` cover exactly the texts of ``loss_role``, as zero-based, end-exclusive code point offsets.
    Segments are numbered from 0 and hold up to ``segment_turns`` turns, regardless of turn numbers, so a very long
    conversation is split across rows and tasks. Its concatenated segments are also a valid formatted conversation.

    A null text or role is treated as empty. Null turn numbers sort last. Ties are broken by role, then text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input gives
    empty output, and other columns are ignored.
    """
    segmented_df, unsegmented_df = format_by_length(turns, loss_role, segment_turns)
    return segmented_df.unionByName(unsegmented_df)


def format_by_length(
    turns: DataFrame, loss_role: str = LOSS_ROLE, segment_turns: int = SEGMENT_TURNS
) -> tuple[DataFrame, DataFrame]:
    """Return ``format_conversations`` output in two parts: possibly multi-segment conversations, and the rest.

    Only the former need their turns numbered. Identifying them takes one scan of ``conv_id``.
    """

    def with_segment(df: DataFrame, ordering: Ordering) -> DataFrame:
        numbered_df = ordering.running_total(df, "segment", lit(1))
        return numbered_df.withColumn(
            "segment", floor((col("segment") - 1) / segment_turns)
        )

    role = coalesce("role", lit("")).alias("role")
    text = text_or_empty().alias("text")
    messages_df = turns.select(
        "conv_id",
        struct(isnull("turn").alias("no_turn"), "turn", role, text).alias("said"),
    )
    long_ids_df = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > segment_turns)
    )
    maybe_long_df, short_df = split_by_bloom_filter(messages_df, long_ids_df, "conv_id")
    segmented_df = apply_in_group_order(
        maybe_long_df, ["conv_id"], [col("said")], with_segment
    )
    return _format_segments(segmented_df, loss_role), _format_segments(
        short_df.withColumn("segment", lit(0).cast("long")), loss_role
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of unescaped ``role`` and ``text`` structs."""

    def parse_block(fields: Column) -> Column:
        role = unescape(fields[0])
        texts = F.slice(fields, 2, size(fields))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    blocks = regexp_extract_all(formatted, lit(f"(?s){OPEN}(.*?){CLOSE}"), 1)
    return flatten(
        transform(blocks, lambda block: bind_once(split(block, SAY), parse_block))
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask."""

    def extract_spans(utf32_bytes: Column) -> Column:
        # Decode with the preceding character so the span's first character is not mistaken for a byte order mark.
        def decode_span(span: Column) -> Column:
            encoded = substring(
                utf32_bytes, 4 * (span.start - 1) + 1, 4 * (span.end - span.start + 1)
            )
            return unescape(substr(decode(encoded, "UTF-32"), lit(2)))

        return transform(loss_spans, decode_span)

    # UTF-32 is fixed-width. With UTF-8, every span would need a scan from the start of the conversation.
    return bind_once(encode(formatted, "UTF-32"), extract_spans)


def _format_segments(df: DataFrame, loss_role: str) -> DataFrame:
    escaped_turns = transform(
        sort_array(collect_list("said")),
        lambda turn: struct(
            escape(turn["role"]).alias("role"), escape(turn["text"]).alias("text")
        ),
    )
    grouped_df = df.groupBy("conv_id", "segment").agg(escaped_turns.alias("turns"))
    return grouped_df.select(
        "conv_id",
        "segment",
        bind_once(col("turns"), _group_turns_by_role).alias("blocks"),
    ).select(
        "conv_id",
        "segment",
        array_join(transform("blocks", _render_block), "").alias("formatted"),
        _compute_loss_spans(col("blocks"), loss_role).alias("loss_spans"),
    )


def _group_turns_by_role(turns: Column) -> Column:
    """Group consecutive turns with the same role into blocks of ``role`` and ``texts``.

    The accumulator holds only the start index of each run, to avoid copying text at every step.
    """

    def append_run_start(run_starts: Column, index: Column) -> Column:
        is_same_role = turns[index]["role"] == get(turns, index - 1)["role"]
        return when(is_same_role, run_starts).otherwise(array_append(run_starts, index))

    def build_block(start: Column, stop: Column) -> Column:
        run = F.slice(turns, start + 1, coalesce(stop, size(turns)) - start)
        return struct(turns[start]["role"].alias("role"), run["text"].alias("texts"))

    def build_blocks(run_starts: Column) -> Column:
        return zip_with(
            run_starts, F.slice(run_starts, 2, size(run_starts)), build_block
        )

    return aggregate(
        array_indices(turns), array().cast("array<int>"), append_run_start, build_blocks
    )


def _render_block(block: Column) -> Column:
    return concat(lit(OPEN), concat_ws(SAY, block["role"], block["texts"]), lit(CLOSE))


def _compute_loss_spans(blocks: Column, loss_role: str) -> Column:
    def make_cursor(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def consume_block(acc: Column, block: Column) -> Column:
        def consume_text(cursor: Column, text: Column) -> Column:
            start = cursor["offset"] + len(SAY)
            span = struct(start.alias("start"), (start + length(text)).alias("end"))
            spans = when(
                block["role"] == loss_role, array_append(cursor["spans"], span)
            ).otherwise(cursor["spans"])
            return make_cursor(span["end"], spans)

        def consume_close_tag(cursor: Column) -> Column:
            return make_cursor(cursor["offset"] + len(CLOSE), cursor["spans"])

        initial_cursor = make_cursor(
            acc["offset"] + len(OPEN) + length(block["role"]), acc["spans"]
        )
        return aggregate(
            block["texts"], initial_cursor, consume_text, consume_close_tag
        )

    return aggregate(
        blocks, make_cursor(lit(0), array().cast(_SPANS_TYPE)), consume_block
    )["spans"]
