"""Near-duplicate candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree, a text is a leaf whose path is a sequence of its MinHash labels. Two texts with similarity ``s`` share
a prefix of ``k`` labels with probability ``s ** k``. The tries are never built explicitly: once the paths are
sorted, a node is a run of adjacent rows with a common prefix, so any number of tasks can traverse them in parallel.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lpad,
    sequence,
    substring,
    unhex,
)

from pricemill.llm.batches import (
    to_binary_array,
    get_data_and_offsets,
    configure_python_workers,
)
from pricemill.llm.shingles import Shingles

_LABEL_DTYPE = np.dtype(np.uint16)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` tries with ``depth`` levels that finds a pair at the threshold with probability ``recall``.

    Each leaf's prefix is shortened one level at a time until the forest reaches the target recall. In sparse regions
    of a trie it is shortened by up to ``spare_levels`` more, as long as the node has at most ``sparse_leaves``
    leaves. This adds few candidates and greatly reduces false negatives.
    """

    trees: int = 24
    depth: int = 8
    recall: float = 0.999
    spare_levels: int = 1
    sparse_leaves: int = 8

    def recall_at(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two texts share a prefix of ``prefix_length`` labels in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def prefix_length(self, threshold: float) -> int:
        """Return the longest prefix length that achieves the target recall at ``threshold``."""
        for length in range(self.depth, 0, -1):
            if self.recall_at(threshold, length) >= self.recall:
                return length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at similarity {threshold}"
        )

    def signatures(self, shingles: Shingles) -> pa.BinaryArray:
        """Return each text's MinHash signature: its paths in all trees concatenated, or empty if it has no shingles."""
        hashes = shingles.hashes()
        text_starts = np.flatnonzero(np.diff(shingles.rows, prepend=-1))
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=self.trees * self.depth, dtype=np.uint32
            )
            | 1
        )
        labels = np.empty((len(text_starts), len(multipliers)), _LABEL_DTYPE)
        permuted = np.empty_like(hashes)
        for column, multiplier in enumerate(multipliers):
            labels[:, column] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), text_starts
            )
        offsets = np.searchsorted(
            shingles.rows[text_starts], np.arange(shingles.n_texts + 1)
        ) * len(multipliers)
        return to_binary_array(labels.ravel(), offsets).cast(pa.binary())

    def nodes(self, signatures_df: DataFrame, threshold: float) -> DataFrame:
        """Assign each row of ``text_id`` and ``signature`` to a ``node`` in every tree, dropping known singleton nodes."""
        max_prefix_length = self.prefix_length(threshold)
        path_bytes = self.depth * _LABEL_DTYPE.itemsize
        tree = explode(sequence(lit(0), lit(self.trees - 1))).alias("tree")
        tree_prefix = unhex(lpad(F.hex("tree"), 2 * _LABEL_DTYPE.itemsize, "0"))
        path = concat(
            tree_prefix,
            substring("signature", col("tree") * path_bytes + 1, path_bytes),
        )
        leaves = (
            signatures_df.filter(F.length("signature") > 0)
            .select("*", tree)
            .select(path.alias("path"), "text_id")
        )

        def assign_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, _ = get_data_and_offsets(
                    batch.column("path").cast(pa.large_binary())
                )
                nodes, is_shared = self._climb(
                    data.view(_LABEL_DTYPE).reshape(batch.num_rows, -1),
                    max_prefix_length,
                )
                yield pa.record_batch(
                    [nodes, batch.column("text_id")], names=["node", "text_id"]
                ).filter(is_shared)

        configure_python_workers(signatures_df.sparkSession)
        sorted_leaves = leaves.repartitionByRange(
            "path", "text_id"
        ).sortWithinPartitions("path")
        return sorted_leaves.mapInArrow(assign_nodes, "node long, text_id long")

    def _climb(
        self, paths: np.ndarray, max_prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each leaf's final prefix, and whether other leaves may share that prefix.

        ``paths`` is a contiguous batch of sorted leaf paths, each prefixed with its tree id. A node at either end of
        the batch may continue in the adjacent batch, so both batches treat it as dense.
        """
        common_prefix_lengths = (
            np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        lengths = np.full(len(paths), self.depth)
        is_shared = np.zeros(len(paths), bool)
        for length in range(
            self.depth, max(1, max_prefix_length - self.spare_levels) - 1, -1
        ):
            node_ids = np.append(0, np.cumsum(common_prefix_lengths < length))
            leaf_counts = np.where(
                (node_ids == 0) | (node_ids == node_ids[-1]),
                np.inf,
                np.bincount(node_ids)[node_ids],
            )
            should_shorten = (length >= max_prefix_length) | (
                leaf_counts <= self.sparse_leaves
            )
            lengths[should_shorten], is_shared[should_shorten] = (
                length,
                leaf_counts[should_shorten] > 1,
            )
        hashes = lengths.astype(np.uint64)
        for level in range(max_prefix_length + 1):
            hashes = np.where(
                level <= lengths,
                (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
                + paths[:, level],
                hashes,
            )
        return hashes.view(np.int64), is_shared
