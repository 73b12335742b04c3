"""Passage-level deduplication across a corpus, using content-defined chunking of lines.

Chunk boundaries are chosen by a rolling hash of the previous two line hashes, and are more likely after longer
lines. They depend on local content rather than line numbers, so a passage is split the same way wherever it occurs.
A paragraph-length line forms its own chunk.

A repeated passage rarely starts or ends at a boundary, so the lines between two boundaries produce several chunks:
the full span, its prefixes together with the preceding line, and its suffixes. A single boundary inside a passage
is then enough to match it from its first line to its last.

Only chunk hashes are counted across the corpus. Chunks with a duplicate hash are then compared byte by byte, and
all but the first occurrence of identical chunks are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pricemill.llm.corpus import (
    DOC_KEY_COL,
    ROW_COL,
    bind_once,
    select_keyed_rows,
    select_keyed_texts,
    array_indices,
)
from pricemill.llm.sieve import split_by_bloom_filter
from pricemill.operators.joins import join_lookup
from pricemill.session import materialize

# Partial chunks extend at most this many mean chunk lengths from a boundary, keeping their size linear in the text.
_MAX_EDGE_LINES = 8


def remove_repeated_lines(
    docs: DataFrame, mean_lines: int = 2, paragraph_chars: int = 200
) -> DataFrame:
    """Remove later occurrences of duplicate chunks from ``text`` and add an ``n_removed_lines`` column.

    For very short lines, boundaries are about ``mean_lines`` apart. The occurrence with the lowest ``doc_id``,
    then the earliest position, is kept. A line is removed only if it has at least ``paragraph_chars`` characters or
    repeats together with an adjacent line; a short line that repeats on its own is kept. Whitespace-only lines are
    not compared, and are removed only from the interior of a chunk.

    The output has one row per input row, and a text may end up empty. Null and empty texts are unchanged. Rows
    with the same id and text count as one document and get the same result; other rows that share an id are ordered
    by a hash of their text, and null ids sort last. Empty input gives empty output. All other columns pass
    through, except that an existing ``n_removed_lines`` is replaced.
    """
    chunks = select_keyed_texts(docs).select(
        DOC_KEY_COL, inline(_chunks(col("text"), mean_lines, paragraph_chars))
    )
    chunk_hashes = materialize(chunks.drop("content"))
    duplicate_hashes = materialize(
        chunk_hashes.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = join_lookup(
        split_by_bloom_filter(chunk_hashes, duplicate_hashes, "hash")[0],
        duplicate_hashes,
        ["hash"],
        "left_semi",
    ).distinct()
    duplicates = candidates.join(
        _find_first_occurrences(
            split_by_bloom_filter(chunks, duplicate_hashes, "hash")[0]
        ),
        chunk_hashes.columns,
        "left_anti",
    )
    line_numbers = flatten(collect_list(sequence("first", "last")))
    removals = materialize(
        duplicates.groupBy(DOC_KEY_COL).agg(
            array_distinct(line_numbers).alias("removed")
        )
    )

    candidate_docs, unchanged_docs = split_by_bloom_filter(
        select_keyed_rows(docs.drop("n_removed_lines")), removals, DOC_KEY_COL
    )
    text = col(f"{ROW_COL}.text")
    removed_lines = col("removed")
    deduplicated_text = when(removed_lines.isNull(), text).otherwise(
        _remove_lines(text, removed_lines)
    )
    # The removals grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    return (
        candidate_docs.join(removals.hint("shuffle_hash"), DOC_KEY_COL, "left")
        .select(
            col(ROW_COL).withField("text", deduplicated_text).alias(ROW_COL), "removed"
        )
        .unionByName(unchanged_docs.select(ROW_COL), allowMissingColumns=True)
        .select(
            f"{ROW_COL}.*",
            zeroifnull(array_size(removed_lines)).cast("long").alias("n_removed_lines"),
        )
    )


def _chunks(text: Column, mean_lines: int, paragraph_chars: int) -> Column:
    """Split a text into chunks, each with its ``first`` and ``last`` line number, ``content`` and ``hash``."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        fields = {
            "number": line_number,
            "text": line,
            "hash": xxhash64(line),
            "chars": F.length(line),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def split_into_chunks(lines: Column) -> Column:
        def build_span_chunks(first: Column, next_boundary: Column) -> Column:
            stop = coalesce(next_boundary, size(lines))
            runs = _anchored_line_runs(
                lines, first, stop, _MAX_EDGE_LINES * mean_lines, paragraph_chars
            )
            chunks = transform(runs, lambda run: _run_to_chunk(run, paragraph_chars))
            line = lines[first]
            paragraph = _make_chunk(
                line["number"], line["number"], line["text"], line["hash"]
            )
            return when(line["chars"] >= paragraph_chars, array(paragraph)).otherwise(
                chunks
            )

        return bind_once(
            F.filter(
                array_indices(lines),
                lambda index: _is_boundary(lines, index, mean_lines, paragraph_chars),
            ),
            lambda boundaries: flatten(
                zip_with(
                    boundaries,
                    F.slice(boundaries, 2, size(boundaries)),
                    build_span_chunks,
                )
            ),
        )

    return bind_once(
        F.filter(
            transform(split(text, "\n"), to_line_struct),
            lambda line: line["text"].rlike(r"\S"),
        ),
        split_into_chunks,
    )


def _is_boundary(
    lines: Column, index: Column, mean_lines: int, paragraph_chars: int
) -> Column:
    """Return whether a chunk starts at ``index``. Always true if the previous two lines reach ``paragraph_chars``."""
    prev_line = get(lines, index - 1)
    second_prev_line = get(lines, index - 2)
    rolling_hash = prev_line["hash"].bitwiseXOR(
        shiftrightunsigned(zeroifnull(second_prev_line["hash"]), 1)
    )
    window_chars = prev_line["chars"] + zeroifnull(second_prev_line["chars"])
    is_hash_boundary = (rolling_hash % mean_lines == 0) | (
        shiftrightunsigned(rolling_hash, 32) % paragraph_chars < window_chars
    )
    return (index == 0) | (lines[index]["chars"] >= paragraph_chars) | is_hash_boundary


def _anchored_line_runs(
    lines: Column,
    first: Column,
    stop: Column,
    max_edge_lines: int,
    paragraph_chars: int,
) -> Column:
    """Return the multi-line runs anchored at the boundaries ``first`` and ``stop``."""

    def build_runs(length: Column) -> Column:
        suffix_start = stop - length + 1
        return array(
            when(first > 0, F.slice(lines, first, length + 1)),
            when((first == 0) & length.between(2, stop - 1), F.slice(lines, 1, length)),
            when(length > 1, F.slice(lines, suffix_start, length)),
            when(
                get(lines, stop)["chars"] >= paragraph_chars,
                F.slice(lines, suffix_start, length + 1),
            ),
        )

    lengths = F.filter(
        sequence(lit(1), stop - first),
        lambda length: (length <= max_edge_lines) | (length == stop - first),
    )
    return array_compact(flatten(transform(lengths, build_runs)))


def _run_to_chunk(run: Column, paragraph_chars: int) -> Column:
    """Convert a run of lines to a chunk.

    A paragraph-length line at either end contributes to the hash, but is compared and removed as its own chunk.
    """

    def build_chunk(short_lines: Column) -> Column:
        first = short_lines[0]["number"]
        last = element_at(short_lines, -1)["number"]
        return _make_chunk(
            first, last, array_join(short_lines["text"], "\n"), xxhash64(run["hash"])
        )

    return bind_once(
        F.filter(run, lambda line: line["chars"] < paragraph_chars), build_chunk
    )


def _make_chunk(
    first: Column, last: Column, content: Column, chunk_hash: Column
) -> Column:
    fields = {
        "first": first,
        "last": last,
        "content": content.cast("binary"),
        "hash": chunk_hash,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_first_occurrences(chunks: DataFrame) -> DataFrame:
    """Find the first occurrence of each distinct chunk. Grouping by content keeps chunks whose hashes merely collide."""
    first_occurrence = F.min(struct(DOC_KEY_COL, "first", "last")).alias("place")
    return (
        chunks.groupBy("hash", "content")
        .agg(first_occurrence)
        .select("place.*", "hash")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(array_indices(lines), line_numbers),
                lambda index: lines[index],
            ),
            "\n",
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
