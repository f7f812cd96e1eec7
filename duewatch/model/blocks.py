"""Training data as cached blocks of binned columns, and histogram aggregation over them in Spark.

Each tree is fitted to the residuals of the previous trees. Residuals are summed as fixed-point
integers, so the sums are exact and independent of how the blocks are partitioned.

A block is a plain tuple holding rows that share a label:

- ``bins``: one array of bin indices per feature, followed by the label.
- ``sample_masks``: one packed bitmask per upcoming tree, marking the rows sampled for that tree.
- ``margins``: each row's log-odds from the preceding trees.

In most rows, most features are either missing or equal to their mode (e.g. no missed payments).
Rows with the same sparsity pattern are grouped into blocks, where a constant column is stored as a
scalar. Such a column has no per-row cost in serialization, tree traversal or aggregation.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
import threading
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftleft, spark_partition_id

from duewatch.model.trees import SplitCondition, Leaf, Tree, predict_leaf_values
from duewatch.session import override_settings
from duewatch.workspace import materialize

Block = tuple[Sequence[np.ndarray], np.ndarray, np.ndarray]

# Within a block, one 64-bit word packs a bin's row count (high bits) and residual sum (low bits).
COUNT_BITS = 16
SUM_BITS = 64 - COUNT_BITS
ROWS_PER_BLOCK = (1 << COUNT_BITS) - 1
MAX_RESIDUAL = 4.0

# Each task sorts at most this many full blocks of rows at a time, to bound memory usage.
BLOCKS_PER_SORT = 16
# A sparsity pattern with fewer rows than this is not worth the call overhead of a separate block.
MIN_ROWS_OF_A_KIND = 4_000

MAX_ROWS_PER_TASK = 4_000_000
# Above this many tasks, partial histograms are merged on the executors before being collected.
MAX_FETCHED_SUMS = 64

# Sample masks are generated for this many trees at once and persisted to disk with the bins.
TREES_PER_DRAW = 512
# Masks are loaded into memory for this many trees, which bounds cached block size and lineage.
TREES_PER_LOAD = 64
# Cached margins are refreshed at this interval; in between, each pass applies the latest trees.
TREES_PER_UPDATE = 4

# Hundreds of sampling expressions in one generated method would be too large for the JVM to
# compile, while with very small methods the call overhead exceeds the cost of sampling.
SMALL_CODEGEN_METHOD_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.methodSplitThreshold": "2048",
}
# Concurrent fits override these settings one at a time, so the original session conf is restored.
_conf_lock = threading.Lock()

# Only library imports push a worker above this object count; a pass allocates far fewer.
GC_FREEZE_THRESHOLD = 20_000


class BinnedBatch:
    """Evaluates splits whose thresholds are bin indices. Bin 0 holds missing values."""

    def __init__(self, bins: Sequence[np.ndarray]) -> None:
        self._bins = bins

    def goes_right(self, condition: SplitCondition) -> np.ndarray:
        """Return a boolean mask of the rows routed to the right child."""
        bins = self._bins[condition.feature]
        right_mask = bins >= condition.threshold
        return right_mask if condition.missing_left else right_mask | (bins == 0)


class TrainingDataset:
    """The training data for one fit, cached on the executors.

    Args:
        train_df: Materialized DataFrame of feature columns followed by the label.
        num_rows: Number of rows in ``train_df``.
        cuts: Upper bin edges for each feature, starting at bin 1.
        sample_masks: One boolean column per tree, true for the rows sampled for that tree.
    """

    def __init__(
        self,
        train_df: DataFrame,
        num_rows: int,
        cuts: Sequence[np.ndarray],
        sample_masks: Sequence[Column],
    ) -> None:
        self._examples = train_df
        self._cuts = cuts
        self._samples = sample_masks
        num_cores = train_df.sparkSession.sparkContext.defaultParallelism
        self._tasks = num_cores * math.ceil(num_rows / num_cores / MAX_ROWS_PER_TASK)
        self._stored: RDD[Block] | None = None
        self._cached: RDD[Block] | None = None
        self._outdated: list[RDD[Block]] = []
        self._trees: Sequence[Tree] = ()
        self.unit = MAX_RESIDUAL / 2 ** min(
            SUM_BITS - COUNT_BITS, 63 - num_rows.bit_length()
        )

    def follow(self, trees: Sequence[Tree]) -> None:
        """Prepare to fit the next tree after ``trees``. Must be called once per tree, in order."""
        self._trees, num_trees = trees, len(trees)
        if num_trees % TREES_PER_DRAW == 0:
            self.close()
            sample_masks = self._samples[num_trees : num_trees + TREES_PER_DRAW]
            self._stored = self._binned(sample_masks).persist(StorageLevel.DISK_ONLY)
        if num_trees % TREES_PER_LOAD == 0:
            mask_slice = slice(
                num_trees % TREES_PER_DRAW, num_trees % TREES_PER_DRAW + TREES_PER_LOAD
            )
            # Broadcast the trees to keep them out of the task closures of every later pass.
            pickled_fn = cloudpickle.dumps(partial(_advance_block, trees, mask_slice))
            broadcast_fn = self._stored.context.broadcast(pickled_fn)
            self._cache(
                self._stored.mapPartitions(
                    lambda blocks: map(pickle.loads(broadcast_fn.value), blocks)
                )
            )
        elif num_trees % TREES_PER_UPDATE == 0:
            recent_trees = trees[-TREES_PER_UPDATE:]
            mask_slice = slice(TREES_PER_UPDATE, None)
            self._cache(
                self._cached.map(partial(_advance_block, recent_trees, mask_slice))
            )

    def histograms(self, router: Tree, nodes: int) -> np.ndarray:
        """Return each node's sampled row counts and absolute residual sums by label, feature and bin.

        Each leaf of ``router`` holds a node index, or -1 for rows to skip. The amount of data
        collected to the driver depends on the histogram size, not the table size.
        """
        num_trees = len(self._trees)
        recent_trees = (
            self._trees[num_trees - num_trees % TREES_PER_UPDATE :]
            if num_trees
            else None
        )
        shape = len(self._cuts), nodes, max(map(len, self._cuts)) + 2
        hist_rdd = self._cached.mapPartitions(
            partial(
                _compute_partition_histograms, recent_trees, router, shape, self.unit
            )
        )
        merge_on_driver = self._tasks <= MAX_FETCHED_SUMS
        hist = (
            sum(hist_rdd.collect())
            if merge_on_driver
            else hist_rdd.treeReduce(operator.add)
        )
        while self._outdated:
            self._outdated.pop().unpersist()
        return hist.transpose(3, 0, 1, 2, 4)

    def close(self) -> None:
        """Unpersist all RDDs held by this dataset."""
        for rdd in (*self._outdated, self._cached, self._stored):
            if rdd is not None:
                rdd.unpersist()

    def _cache(self, blocks: RDD[Block]) -> None:
        """Persist ``blocks`` lazily, keeping the previous cache until the next pass materializes them."""
        if self._cached is not None:
            self._outdated.append(self._cached)
        self._cached = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def _binned(self, sample_masks: Sequence[Column]) -> RDD[Block]:
        bits = [
            shiftleft(mask.cast("long"), i % 64) for i, mask in enumerate(sample_masks)
        ]
        mask_cols = {
            f"_drawn_{i}": _combine_bits(bits[i : i + 64])
            for i in range(0, len(bits), 64)
        }
        df = self._examples.withColumns({"_part": spark_partition_id(), **mask_cols})
        packed_df = df.mapInArrow(
            partial(_bin_and_pack_rows, self._cuts), "part int, piece binary"
        )
        with _conf_lock, override_settings(df.sparkSession, SMALL_CODEGEN_METHOD_CONF):
            packed_df = materialize(packed_df)
        repartitioned_rdd = packed_df.repartitionById(self._tasks, "part").rdd
        chunks_rdd = repartitioned_rdd.map(lambda row: pickle.loads(row.piece))
        return chunks_rdd.mapPartitions(partial(_build_blocks, len(sample_masks)))


def _combine_bits(bits: Sequence[Column]) -> Column:
    """Combine bits with a balanced tree of ORs, as a chain would generate deeply nested calls."""
    mid = len(bits) // 2
    return (
        _combine_bits(bits[:mid]).bitwiseOR(_combine_bits(bits[mid:]))
        if mid
        else bits[0]
    )


def _bin_and_pack_rows(
    cuts: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield serialized chunks of bin indices, labels and sample masks, ready to repartition."""
    for chunk_idx, table in enumerate(_coalesce_batches(batches)):
        columns = [column.to_numpy() for column in table.columns]
        labels, partition_ids, *mask_words = columns[len(cuts) :]
        binned = [
            np.where(np.isnan(v), 0, c.searchsorted(v) + 1)
            for v, c in zip(columns, cuts)
        ]
        bins = np.array([*binned, labels], np.min_scalar_type(max(map(len, cuts)) + 1))
        mask_bytes = np.stack(mask_words, axis=1).astype("<i8").view(np.uint8).T.copy()
        yield pa.record_batch(
            {
                "part": partition_ids[:1] + chunk_idx,
                "piece": [pickle.dumps((bins, mask_bytes))],
            }
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > ROWS_PER_BLOCK:
            yield table.slice(0, ROWS_PER_BLOCK)
            table = table.slice(ROWS_PER_BLOCK)
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_blocks(
    trees: int, pieces: Iterator[tuple[np.ndarray, np.ndarray]]
) -> Iterator[Block]:
    while merged := [
        np.hstack(arrays) for arrays in zip(*islice(pieces, BLOCKS_PER_SORT))
    ]:
        bins, mask_bytes = merged
        for group in _group_similar_rows(bins):
            for indices in np.array_split(
                group, math.ceil(len(group) / ROWS_PER_BLOCK)
            ):
                block_bytes = mask_bytes.take(indices, axis=1)
                sample_masks = np.array(
                    [
                        np.packbits(block_bytes[i // 8] & 1 << i % 8)
                        for i in range(trees)
                    ]
                )
                columns = [_downcast_bins(column.take(indices)) for column in bins]
                yield columns, sample_masks, np.zeros(len(indices))


def _group_similar_rows(bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row indices grouped by label and sparsity pattern. Rare patterns share one group.

    A row's sparsity pattern records which features are missing and which equal their mode.
    Grouping is only an optimization, so key collisions caused by overflow are harmless.
    """
    pattern_keys = np.zeros(bins.shape[1], np.uint64)
    for column in bins[:-1]:
        mode_bin = np.bincount(column, minlength=2)[1:].argmax() + 1
        pattern_keys = 3 * pattern_keys + (column != 0) + (column == mode_bin)
    for label in (0, 1):
        indices = np.flatnonzero(bins[-1] == label)
        indices = indices[pattern_keys[indices].argsort(kind="stable")]
        sizes = np.unique(pattern_keys[indices], return_counts=True)[1]
        is_common = sizes >= MIN_ROWS_OF_A_KIND
        for end, size in zip(sizes.cumsum()[is_common], sizes[is_common]):
            yield indices[end - size : end]
        if not is_common.all():
            yield indices[~is_common.repeat(sizes)]


def _downcast_bins(column: np.ndarray) -> np.ndarray:
    max_bin = column.max()
    return (
        max_bin
        if column.min() == max_bin
        else column.astype(np.min_scalar_type(max_bin))
    )


def _advance_block(trees: Sequence[Tree], ahead: slice, block: Block) -> Block:
    bins, sample_masks, margins = block
    return bins, sample_masks[ahead], _add_tree_margins(margins, trees, bins)


def _add_tree_margins(
    margins: np.ndarray, trees: Sequence[Tree], bins: Sequence[np.ndarray]
) -> np.ndarray:
    return sum(
        (predict_leaf_values(tree, BinnedBatch(bins)) for tree in trees), margins
    )


def _compute_partition_histograms(
    recent: Sequence[Tree] | None,
    router: Tree,
    shape: tuple[int, ...],
    unit: float,
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    """Yield one partition's histograms. ``recent`` is None for the first tree, which fits the labels."""
    _freeze_gc_objects()
    hist = np.zeros((2, 2, *shape), np.uint64)
    for (*bins, label), sample_masks, margins in blocks:
        in_sample = np.unpackbits(
            sample_masks[len(recent or ())], count=len(margins)
        ).view(bool)
        node_idx = predict_leaf_values(router, BinnedBatch(bins))
        if node_idx.ndim:
            indices = np.flatnonzero(in_sample & (node_idx >= 0))
            node_idx, in_sample, margins, *bins = (
                column.take(indices, mode="wrap") if column.ndim else column
                for column in (node_idx, in_sample, margins, *bins)
            )
        if not in_sample.any() or node_idx.max() < 0:
            continue

        residuals = 1.0
        if recent is not None:
            margins = _add_tree_margins(margins, recent, bins)
            residuals = MAX_RESIDUAL / (1 + np.exp(margins if label else -margins))
        packed_stats = (
            np.rint(residuals / unit).astype(np.int64).view(np.uint64) | 1 << SUM_BITS
        ) * in_sample
        block_hist = _compute_block_histogram(packed_stats, node_idx, bins, shape)
        hist[0, label] += block_hist >> SUM_BITS
        hist[1, label] += block_hist & (1 << SUM_BITS) - 1
    yield hist.view(np.int64)


def _compute_block_histogram(
    packed_stats: np.ndarray,
    node: np.ndarray,
    bins: Sequence[np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum one block's packed counts and residuals by feature, node and bin."""
    hist = np.zeros(shape, np.uint64)
    node_totals = np.zeros(shape[1], np.uint64)
    min_node = node.min()
    if min_node == node.max():
        node_totals[min_node], offsets = packed_stats.sum(), None
    else:
        np.add.at(node_totals, node, packed_stats)
        offsets = node * shape[-1]
    for feature_hist, column in zip(hist, bins):
        if not column.ndim:
            feature_hist[:, column] = node_totals
        elif offsets is None:
            np.add.at(feature_hist[min_node], column, packed_stats)
        else:
            np.add.at(feature_hist.ravel(), offsets + column, packed_stats)
    return hist


def _freeze_gc_objects() -> None:
    """Exclude imported objects from the worker's per-task GC, which is otherwise slower than most passes."""
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
