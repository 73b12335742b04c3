"""Helpers for processing text inside Spark tasks in batches of a few megabytes, using Arrow and NumPy."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricemill.session import make_scratch_path
from pricemill.sources.files import Location

SLICE_BYTES = 1 << 20

# Keep batches small: the executor and its Python worker hold several copies of each one, all off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_LIBRARY = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_LIBRARY.name}-tasks.zip"
_ADD_PY_FILE_LOCK = threading.Lock()


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit the Arrow batch size, unless the session already sets one.

    The library is not shipped if it was submitted as an archive, because it is then already importable.
    """
    sc = spark.sparkContext
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    with _ADD_PY_FILE_LOCK:
        if _LIBRARY.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            archive_path = (
                Location.of(spark, make_scratch_path(spark, "library")) / _ARCHIVE
            )
            archive_path.write_bytes(_zip_library())
            sc.addPyFile(archive_path.uri)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_LIBRARY.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_LIBRARY.parent))
    return buffer.getvalue()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Yield ``(other columns, texts)`` for slices of consecutive rows with about ``slice_bytes`` of text.

    Null texts become empty strings. A text is never split, so a task's memory usage depends on the slice size or
    its longest text. Unused Arrow memory is released to the OS after each slice, because workers outlive their tasks.
    """
    for batch in batches:
        if batch.num_rows:
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            other_columns = batch.drop_columns(["text"])
            _, offsets = get_data_and_offsets(texts)
            split_points = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
            for start, stop in pairwise([0, *split_points, len(texts)]):
                yield other_columns[start:stop], texts[start:stop]
                pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.LargeStringArray], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of texts, replacing the ``text`` column with the columns in ``output_ddl``."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other_columns, texts in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch(
                [*other_columns.columns, *func(texts)], names=schema.names
            )

    configure_python_workers(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def get_data_and_offsets(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``values``, and each value's offset into it."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order: each word's ``vocabulary`` index and source row."""

    vocabulary: pa.LargeStringArray
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            pc.list_parent_indices(word_lists).to_numpy()[is_word],
        )
