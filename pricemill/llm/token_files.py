"""Store a tokenized corpus as Arrow IPC files of fixed-length sequences.

Documents are range-partitioned by id, and each task streams its partition into one shard. Each row of a
shard is one sequence, and documents are packed across row boundaries:

``input_ids``       fixed-size list of uint16, or of uint32 for a large vocabulary
``attention_mask``  fixed-size list of booleans; false for the padding at the end of a shard
``end_mask``        fixed-size list of booleans; true for the last token of a document
``doc_ids``         the documents that end in this row

Every record batch in a shard except the last has the same row count, and the file footer stores the batch
offsets, so a trainer can memory-map a shard and access any sequence without copying or scanning.

Each task attempt writes to a unique file name. The Parquet table ``manifest``, which Spark commits last,
lists the valid shards, so a failed or retried task cannot corrupt or duplicate data.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from pricemill.llm.batches import (
    to_binary_array,
    configure_python_workers,
    iter_text_slices,
)
from pricemill.llm.tokens import ENCODER_SLICE_BYTES, ID_TYPE, get_encoder
from pricemill.session import get_shuffle_partitions
from pricemill.sources.files import Location

_MANIFEST_SCHEMA = (
    "shard long, file string, n_documents long, n_tokens long, n_sequences long"
)
_BATCH_TOKENS = 1 << 19


class ShardReader:
    """Random-access reader for the sequences in one shard. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(path))
        self._batch_rows = self._reader.get_batch(0).num_rows

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return (
            last_batch_idx * self._batch_rows
            + self._reader.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return a sequence's token ids, masks and ``doc_ids`` as zero-copy views."""
        if not 0 <= index < len(self):
            raise IndexError(f"No sequence {index} among {len(self)}")
        batch_idx, row_idx = divmod(index, self._batch_rows)
        batch = self._reader.get_batch(batch_idx)
        return {name: batch.column(name)[row_idx].values for name in batch.schema.names}

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the shards in ``doc_id`` order and return the manifest.

    ``output_dir`` must be accessible to all executors, and the write fails if it already has a manifest.
    A null or empty text produces only the end id, and a long text spans multiple sequences. Rows are not
    deduplicated; rows with the same id are ordered by a hash of their text, and null ids sort last. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    root_uri = Location.of(spark, output_dir).uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(tokenizer_path)
        id_type = (
            np.uint16
            if max(encoder.vocabulary_size - 1, end_id) < 1 << 16
            else np.uint32
        )
        slices = iter_text_slices(batches, ENCODER_SLICE_BYTES)
        encoded = (
            (metadata.column("doc_id"), *encoder.encode(texts, end_id))
            for metadata, texts in slices
        )
        yield from _write_shard(
            _iter_sequence_batches(encoded, id_type, sequence_length), root_uri
        )

    # Use the input partition id as a tiebreaker so that even identical rows spread across shards.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    input_df = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    )
    sorted_df = (
        input_df.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    configure_python_workers(spark)
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{root_uri}/manifest"
    )
    return read_manifest(spark, root_uri)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per shard with its ``uri``, counts, and global token and sequence offsets.

    The unpartitioned window is safe because there is at most one shard per shuffle partition.
    """
    root_uri = Location.of(spark, corpus_dir).uri
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{root_uri}/manifest")
        .withColumn("uri", concat(lit(f"{root_uri}/"), "file"))
        .withColumn("first_token", zeroifnull(F.sum("n_tokens").over(preceding_shards)))
        .withColumn(
            "first_sequence", zeroifnull(F.sum("n_sequences").over(preceding_shards))
        )
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset, excluding padding) and binary ``ids``."""
    return _read_shards(
        spark, corpus_dir, _iter_shard_documents, "doc_id long, start long, ids binary"
    )


def read_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read sequences, numbered globally across shards, with their token ids and masks as arrays."""
    fields = "input_ids array<long>, attention_mask array<boolean>, end_mask array<boolean>, doc_ids array<long>"
    return _read_shards(
        spark, corpus_dir, _iter_shard_sequences, f"sequence long, {fields}"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _iter_sequence_batches(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    id_type: type,
    sequence_length: int,
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of encoded documents into record batches with a fixed number of sequences."""
    batch_tokens = max(1, _BATCH_TOKENS // sequence_length) * sequence_length
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, id_type)
    doc_ends = np.empty(0, np.int64)
    for chunk_doc_ids, chunk_ids, offsets in encoded:
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        doc_ends = np.concatenate([doc_ends, offsets[1:] + len(ids)])
        ids = np.concatenate([ids, chunk_ids.astype(id_type)])
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(doc_ends, batch_tokens, side="right")
            yield _build_record_batch(
                doc_ids[:n_docs], ids[:batch_tokens], doc_ends[:n_docs], sequence_length
            )
            doc_ids = doc_ids[n_docs:]
            ids = ids[batch_tokens:]
            doc_ends = doc_ends[n_docs:] - batch_tokens
    if len(ids):
        yield _build_record_batch(doc_ids, ids, doc_ends, sequence_length)


def _build_record_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padded_ids = np.pad(ids, (0, -len(ids) % sequence_length))
    attention_mask, end_mask = np.zeros((2, len(padded_ids)), bool)
    attention_mask[: len(ids)] = True
    end_mask[doc_ends - 1] = True
    flat_columns = {
        "input_ids": padded_ids,
        "attention_mask": attention_mask,
        "end_mask": end_mask,
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(values, sequence_length)
        for name, values in flat_columns.items()
    }
    doc_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded_ids) + 1, sequence_length), side="right"
    )
    return pa.record_batch(
        {
            **columns,
            "doc_ids": pa.ListArray.from_arrays(doc_offsets.astype(np.int32), doc_ids),
        }
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write this task's shard and yield its manifest entry. Empty partitions are skipped."""
    batch = next(batches, None)
    if batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    shard_file = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.arrow"
    entry = {
        "shard": shard_id,
        "file": shard_file,
        "n_documents": 0,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    filesystem, root_dir = _resolve_filesystem(root_uri)
    filesystem.create_dir(f"{root_dir}/shards")
    with filesystem.open_output_stream(
        f"{root_dir}/{shard_file}"
    ) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        while batch is not None:
            writer.write_batch(batch)
            entry["n_documents"] += batch.column("end_mask").flatten().true_count
            entry["n_tokens"] += batch.column("attention_mask").flatten().true_count
            entry["n_sequences"] += batch.num_rows
            batch = next(batches, None)
    yield pa.RecordBatch.from_pylist([entry])


def _read_shards(
    spark: SparkSession,
    corpus_dir: str,
    read_shard: Callable[[dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_shard(entry)

    configure_python_workers(spark)
    return (
        read_manifest(spark, corpus_dir)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_partition, schema)
    )


def _iter_shard_documents(entry: dict) -> Iterator[pa.RecordBatch]:
    start = entry["first_token"]
    pending_ids = np.empty(0, ID_TYPE)
    for batch in ShardReader(entry["uri"]).batches():
        doc_ends = (
            np.flatnonzero(
                batch.column("end_mask").flatten().to_numpy(zero_copy_only=False)
            )
            + 1
        )
        offsets = np.concatenate([[0], doc_ends + len(pending_ids)])
        ids = np.concatenate(
            [pending_ids, batch.column("input_ids").flatten().to_numpy()], dtype=ID_TYPE
        )
        columns = [
            batch.column("doc_ids").flatten(),
            start + offsets[:-1],
            to_binary_array(ids, offsets).cast("binary"),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "ids"])
        start = start + offsets[-1]
        pending_ids = ids[offsets[-1] :]


def _iter_shard_sequences(entry: dict) -> Iterator[pa.RecordBatch]:
    int_list = pa.list_(pa.int64())
    bool_list = pa.list_(pa.bool_())
    schema = pa.schema(
        {
            "input_ids": int_list,
            "attention_mask": bool_list,
            "end_mask": bool_list,
            "doc_ids": int_list,
        }
    )
    sequence_offset = entry["first_sequence"]
    for batch in ShardReader(entry["uri"]).batches():
        yield batch.cast(schema).add_column(
            0, "sequence", pa.array(sequence_offset + np.arange(batch.num_rows))
        )
        sequence_offset += batch.num_rows
