"""Pack documents into as few training sequences as possible using bulk-synchronous best-fit bin packing.

Each iteration places many pieces at once:

1. Pending pieces and gaps (the free space in open sequences) are range-sorted together by descending size.
2. New sequences are opened according to a lower bound on how many the pending pieces need.
3. A scan in that order pushes gaps onto a stack, and each piece pops the top one: the smallest gap that fits it.
   When pieces compete for a gap, the first by rank takes it and the others take the next larger gaps. The stack
   height is a prefix sum, and each piece matches the last gap pushed at its own height, so the scan runs in
   parallel as a window partitioned by height.
4. Gaps shrink by the size of their assigned pieces, and unmatched pieces carry over to the next iteration.

A gap that fits the longest pending piece several times is pushed that many times, so about ten iterations are
enough even for short documents. Iterations shuffle only numeric metadata; token ids are joined back at the end.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    zeroifnull,
)

from pricemill.llm.corpus import ROW_COL
from pricemill.llm.tokens import ID_TYPE, encode_documents, token_count
from pricemill.session import checkpoint, materialize

SEQUENCE_TOKENS = 4096

# Row kinds in the iteration state. Gaps sort before pieces of the same size, which allows exact fits.
_GAP, _WAITING, _PLACED = range(3)

# Range partition id for sequences opened in the current iteration. They precede all other rows.
_NEW_RANGE = -1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and assign the pieces to sequences with ``pack_pieces``."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, end_id, capacity), capacity
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Every piece except a document's last has ``capacity`` tokens.
    A null or empty text yields a single one-token piece. Rows with null or duplicate ids are kept, and other
    columns are ignored.
    """
    encoded = encode_documents(docs, tokenizer_path, end_id)
    piece_starts = sequence(lit(0).cast("long"), token_count("ids") - 1, lit(capacity))
    token_ids = substring(
        "ids",
        (col("start") * ID_TYPE.itemsize + 1).cast("int"),
        capacity * ID_TYPE.itemsize,
    )
    return (
        encoded.select("*", posexplode(piece_starts).alias("piece", "start"))
        .withColumn("ids", token_ids)
        .select("doc_id", "piece", "start", token_count("ids").alias("length"), "ids")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it so that no sequence exceeds ``capacity``.

    Pieces are contiguous from offset 0. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    others pass through. Duplicate rows are placed separately, ties in ``length`` are broken by input order, and
    empty input gives empty output. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = materialize(
        input_df.select(
            monotonically_increasing_id().alias("id"), struct("*").alias(ROW_COL)
        )
    )
    state = _sort_by_range(
        indexed_df.select(
            *_state_columns(lit(_WAITING), "id", col(f"{ROW_COL}.length"))
        )
    )
    runs = _collect_size_runs(state)
    states = [state]
    n_sequences = 0
    if not runs["size"].between(1, capacity).all():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    while (runs["kind"] == _WAITING).any():
        new_sequence_ids = range(
            n_sequences, n_sequences + _estimate_min_new_sequences(runs, capacity)
        )
        stack_df = _with_stack_heights(state, runs, new_sequence_ids, capacity)
        state = _sort_by_range(_update_gaps(stack_df, _match_pieces_to_gaps(stack_df)))
        runs = _collect_size_runs(state)
        n_sequences = new_sequence_ids.stop
        states.append(state)

    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("size"), "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed_df = reduce(DataFrame.unionByName, states).where(col("kind") == _PLACED)
    assignments = placed_df.select(
        "id",
        "sequence_id",
        zeroifnull(F.sum("size").over(preceding_window)).alias("offset"),
    )
    return indexed_df.join(assignments, "id").select(
        f"{ROW_COL}.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with binary ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id")))
    return packed_df.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _state_columns(
    kind: Column, id_col: str, size: Column, sequence_id: Column | None = None
) -> list[Column]:
    """Build the columns of a state row. ``id`` is the piece id for a piece and the sequence id for a gap."""
    return [
        kind.alias("kind"),
        col(id_col).alias("id"),
        size.cast("long").alias("size"),
        lit(sequence_id).cast("long").alias("sequence_id"),
    ]


def _sort_by_range(state: DataFrame) -> DataFrame:
    """Range-partition and sort the state, adding the partition id (``range``) and a consecutive ``rank`` within it.

    The result is checkpointed because range boundaries can change between evaluations.
    """
    sort_cols = [desc("size"), "kind", "id"]
    sorted_df = state.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )


def _collect_size_runs(state: DataFrame) -> pd.DataFrame:
    """Collect the runs of equal-sized gaps or pieces in sort order: at most two per size, plus one per partition."""
    grouped = state.where(col("kind") != _PLACED).groupBy("range", "kind", "size")
    runs = grouped.agg(F.min("rank").alias("first_rank"), F.count("*").alias("members"))
    return runs.toArrow().to_pandas().sort_values("first_rank")


def _estimate_min_new_sequences(runs: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed.

    For each size, all pieces of at least that size must fit, both by total token count and by piece count.
    """
    gaps = runs[runs["kind"] == _GAP]
    gap_sizes = gaps["size"].to_numpy()
    gap_counts = gaps["members"].to_numpy()
    lower_bound = total_pieces = total_tokens = 0
    for size, count in runs.loc[
        runs["kind"] == _WAITING, ["size", "members"]
    ].itertuples(index=False):
        total_pieces = total_pieces + count
        total_tokens = total_tokens + size * count
        spare_slots = int(gap_sizes // size @ gap_counts) - total_pieces
        spare_tokens = (
            int(np.where(gap_sizes >= size, gap_sizes, 0) @ gap_counts) - total_tokens
        )
        lower_bound = max(
            lower_bound,
            -(spare_slots // (capacity // size)),
            -(spare_tokens // capacity),
        )
    return lower_bound


def _with_stack_heights(
    state: DataFrame, runs: pd.DataFrame, new_sequence_ids: range, capacity: int
) -> DataFrame:
    """Return the pending pieces and the gaps that can still fit one, with the stack ``height`` before each row.

    ``change`` is the row's effect on the stack height, and ``lowest`` is the minimum height after any pop.
    """
    spark = state.sparkSession
    new_gaps = spark.range(new_sequence_ids.start, new_sequence_ids.stop).select(
        *_state_columns(lit(_GAP), "id", lit(capacity)),
        lit(_NEW_RANGE).alias("range"),
        col("id").alias("rank"),
    )
    new_run = pd.DataFrame(
        [(_NEW_RANGE, _GAP, capacity, new_sequence_ids.start, len(new_sequence_ids))],
        columns=list(runs),
    )
    pending_sizes = runs.loc[runs["kind"] == _WAITING, "size"]
    runs = pd.concat(
        [new_run, runs[runs["size"] >= pending_sizes.min()]], ignore_index=True
    )
    runs["change"] = np.where(
        runs["kind"] == _GAP, np.maximum(1, runs["size"] // pending_sizes.max()), -1
    )
    height_after = (runs["change"] * runs["members"]).cumsum()
    runs["height"] = height_after.shift(fill_value=0)
    runs["lowest"] = height_after[runs["kind"] == _WAITING].min()
    run_offsets = broadcast(
        spark.createDataFrame(pa.Table.from_pandas(runs, preserve_index=False))
    )
    height = col("height") + (col("rank") - col("first_rank")) * col("change")
    return (
        state.unionByName(new_gaps)
        .join(run_offsets, ["range", "kind", "size"])
        .withColumn("height", height)
    )


def _match_pieces_to_gaps(stack_df: DataFrame) -> DataFrame:
    """Return the pending pieces with their matched ``sequence_id``, or null if unmatched.

    Each window partition (one stack height) has at most two rows per size.
    """
    is_gap = col("kind") == _GAP
    height = col("height")
    height_after = height + col("change")
    reachable_heights = when(
        height_after > col("lowest"),
        sequence(greatest(height, "lowest") + 1, height_after),
    )
    slots = stack_df.select(
        "kind",
        "id",
        "size",
        explode(when(is_gap, reachable_heights).otherwise(array(height))),
    )
    prev_gap_id = lag(when(is_gap, col("id"))).over(
        Window.partitionBy("col").orderBy(desc("size"), "kind")
    )
    return slots.withColumn("sequence_id", prev_gap_id).where(~is_gap)


def _update_gaps(stack_df: DataFrame, matched_df: DataFrame) -> DataFrame:
    """Build the next state: mark pieces as placed or pending, and shrink each gap by its assigned pieces."""
    is_placed = col("sequence_id").isNotNull()
    kind = when(is_placed, _PLACED).otherwise(_WAITING)
    piece = struct(*_state_columns(kind, "id", col("size"), col("sequence_id")))
    gap_delta = struct(*_state_columns(lit(_GAP), "sequence_id", -col("size")))
    updates = matched_df.select(
        inline(when(is_placed, array(piece, gap_delta)).otherwise(array(piece)))
    )
    gaps = stack_df.where(col("kind") == _GAP).select(*updates.columns)
    return (
        updates.unionByName(gaps)
        .groupBy("kind", "id", "sequence_id")
        .agg(F.sum("size").alias("size"))
    )
