"""Boosted trees over binned columns, with all cross-validation folds grown in step.

MLlib fits one booster at a time and starts several jobs for every tree level.
Here one aggregation per level serves all models at once: one model for each
fold, trained on the other folds, and one trained on all rows. Each partition
is a block of numpy arrays that sums gradients by model, tree node and bin;
only these sums reach the driver, and their size depends on depth, bins and
columns, not on the rows. Blocks are cached and every few rounds written to the checkpoint
folder, so a lost executor costs a few rounds of adding up margins.

That still takes a job for each level, thousands in all. Up to :data:`TASK_ROWS`
rows they would mostly wait for tasks to start, so there each model grows within
a task of its own, side by side with the others.

The loss is logistic. A leaf holds ``-G / (H + penalty)`` for the sums of first
and second derivatives, and a split needs ``least_weight`` of the latter on both sides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pickled by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64
BLOCK_ROWS = 50_000
TASK_ROWS = 1_000_000
CHECKPOINT_ROUNDS = 10


@dataclass
class Block:
    """The rows of one partition; margins hold one row for each model."""

    binned: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    fold: np.ndarray
    margins: np.ndarray


@dataclass
class Tree:
    """One round: for each model and node the column to test (-1: leaf), the last bin to the left, and the value.

    The children of node i are 2i + 1 and 2i + 2.
    """

    column: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def leaves(cls, models: int, depth: int) -> Tree:
        shape = models, 2 ** (depth + 1) - 1
        return cls(np.full(shape, -1, np.int8), np.zeros(shape, np.uint8), np.zeros(shape))

    def nodes(self, binned: np.ndarray) -> np.ndarray:
        """Where each row stands, for each model."""
        model, row = np.arange(len(self.column))[:, None], np.arange(len(binned))
        node = np.zeros((len(self.column), len(binned)), np.int64)
        while True:
            column = self.column[model, node]
            if (column < 0).all():
                return node
            below = 2 * node + 1 + (binned[row, column] > self.cut[model, node])
            node = np.where(column < 0, node, below)


@dataclass
class BoostedTrees:
    """A fitted model: quantile cuts of each column and the trees of one of the models grown together."""

    columns: list[str]
    cuts: list[np.ndarray]
    trees: list[Tree]

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability`` of label 1 and ``prediction`` (1 if it is over a half)."""
        model = rows.sparkSession.sparkContext.broadcast(self)  # its size depends on rounds and depth only

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                binned = bin_columns(batch, model.value.columns, model.value.cuts)
                margin = np.zeros(len(binned))
                for tree in model.value.trees:
                    margin += tree.value[0, tree.nodes(binned)[0]]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_probability(margin))],
                                                 [*batch.schema.names, "probability"])

        schema = T.StructType([*rows.schema.fields, T.StructField("probability", T.DoubleType())])
        return (rows.mapInArrow(add, schema)
                .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def quantile_cuts(rows: DataFrame, columns: list[str], bins: int = BINS) -> list[np.ndarray]:
    """Distinct quantiles of each column: upper ends of all bins but the last."""
    shares = [k / bins for k in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]).first()
    return [np.unique(np.array(found[c] or [], float)) for c in columns]


def bin_columns(batch: pa.RecordBatch | pa.Table, columns: list[str], cuts: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(cut, batch.column(c).to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch)
                                            else batch.column(c).to_numpy()).astype(np.uint8)
                            for c, cut in zip(columns, cuts)])


def to_blocks(rows: DataFrame, columns: list[str], cuts: list[np.ndarray], models: int) -> RDD:
    """Rows (``columns``, label, weight, fold) as one :class:`Block` for each partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            table = pa.Table.from_batches(held)
            label, weight, fold = (table.column(c).to_numpy() for c in ("label", "weight", "fold"))
            block = Block(bin_columns(table, columns, cuts), label, weight, fold, np.zeros((models, len(label))))
            yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(block)], pa.binary())], ["block"])

    packed = rows.select(*columns, "label", "weight", "fold").mapInArrow(pack, "block binary")
    return packed.rdd.map(lambda row: cloudpickle.loads(bytes(row.block)))


def gradient_sums(block: Block, tree: Tree, slots: np.ndarray, n_slots: int, bins: int) -> np.ndarray:
    """(2, columns, slots, bins): sums of both derivatives over the rows that each model learns from.

    ``slots`` numbers the open nodes of each model; it is -1 for others.
    """
    slot = slots[np.arange(len(slots))[:, None], tree.nodes(block.binned)]
    model, row = np.nonzero((slot >= 0) & (block.fold != np.arange(len(slots))[:, None]))
    p = _probability(block.margins[model, row])
    weight = block.weight[row]
    first, second = weight * (p - block.label[row]), weight * p * (1 - p)
    at = slot[model, row] * bins
    sums = np.empty((2, block.binned.shape[1], n_slots * bins))
    for column in range(block.binned.shape[1]):
        cell = at + block.binned[row, column]
        sums[0, column] = np.bincount(cell, first, n_slots * bins)
        sums[1, column] = np.bincount(cell, second, n_slots * bins)
    return sums.reshape(2, -1, n_slots, bins)


def split_nodes(tree: Tree, open_: np.ndarray, sums: np.ndarray, rate: float, penalty: float,
                least_weight: float) -> np.ndarray:
    """Split the nodes of ``open_`` (model, node) where that gains most; returns their children."""
    total = sums[:, 0].sum(axis=-1)                                    # (2, slots)
    left = sums.cumsum(axis=-1)[..., :-1]                              # (2, columns, slots, bins - 1)
    right = total[:, None, :, None] - left

    def worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + penalty)

    gain = worth(*left) + worth(*right) - worth(*total)[:, None]
    gain[(left[1] < least_weight) | (right[1] < least_weight)] = 0
    flat = gain.transpose(1, 0, 2).reshape(len(open_), -1)
    best = flat.argmax(axis=1)
    splits = flat[np.arange(len(open_)), best] > 1e-9
    column, cut = np.divmod(best, gain.shape[-1])
    model, node = open_.T
    if node[0] == 0:
        tree.value[model, node] = -rate * total[0] / (total[1] + penalty)
    model, node, column, cut, slot = model[splits], node[splits], column[splits], cut[splits], np.flatnonzero(splits)
    tree.column[model, node], tree.cut[model, node] = column, cut
    for side, child in ((left, 2 * node + 1), (right, 2 * node + 2)):
        g, h = side[:, column, slot, cut]
        tree.value[model, child] = -rate * g / (h + penalty)
    return np.concatenate([np.column_stack([model, 2 * node + k]) for k in (1, 2)])


def advance(block: Block, tree: Tree) -> Block:
    """The block with the tree's values added to its margins."""
    added = tree.value[np.arange(len(tree.value))[:, None], tree.nodes(block.binned)]
    return Block(block.binned, block.label, block.weight, block.fold, block.margins + added)


def held_out_counts(block: Block, folds: int) -> np.ndarray:
    """(folds, 3): true positives, false positives and false negatives of each fold under the model that left it out."""
    out = np.zeros((folds, 3), np.int64)
    for k in range(folds):
        here = block.fold == k
        label, predicted = block.label[here] == 1, block.margins[k, here] > 0
        out[k] = (label & predicted).sum(), (~label & predicted).sum(), (label & ~predicted).sum()
    return out


def grow(blocks: RDD, models: int, rounds: int, depth: int, rate: float, bins: int = BINS,
         penalty: float = 1.0, least_weight: float = 1.0) -> tuple[list[Tree], RDD]:
    """The trees of all rounds, and the blocks with their margins after the last one (cached)."""
    levels = 1 if blocks.getNumPartitions() <= 32 else 2  # of the sum over partitions
    state, before, trees = blocks.persist(StorageLevel.MEMORY_AND_DISK), None, []
    for turn in range(1, rounds + 1):
        tree = Tree.leaves(models, depth)
        open_ = np.column_stack([np.arange(models), np.zeros(models, np.int64)])
        for _ in range(depth):
            slots = np.full(tree.column.shape, -1, np.int32)
            slots[tuple(open_.T)] = np.arange(len(open_))
            sums = state.map(partial(gradient_sums, tree=tree, slots=slots, n_slots=len(open_), bins=bins)) \
                .treeReduce(np.add, levels)
            if before is not None:
                before.unpersist()
                before = None
            open_ = split_nodes(tree, open_, sums, rate, penalty, least_weight)
            if not len(open_):
                break
        trees.append(tree)
        before, state = state, state.map(partial(advance, tree=tree)).persist(StorageLevel.MEMORY_AND_DISK)
        if turn % CHECKPOINT_ROUNDS == 0:
            state.checkpoint()
    return trees, state


def grow_alone(block: Block, model: int, rounds: int, depth: int, rate: float, bins: int = BINS,
               penalty: float = 1.0, least_weight: float = 1.0) -> tuple[list[Tree], np.ndarray]:
    """The trees of one model, and its margins of all rows of the block, which has every row."""
    columns = [np.ascontiguousarray(column) for column in block.binned.T]
    weight = np.where(block.fold == model, 0.0, block.weight)  # held out
    margin, trees = np.zeros(len(weight)), []
    for _ in range(rounds):
        p = _probability(margin)
        derivatives = weight * (p - block.label), weight * p * (1 - p)
        tree, open_, places = Tree.leaves(1, depth), np.zeros((1, 2), np.int64), {0: np.arange(len(weight), dtype=np.int32)}
        for _ in range(depth):
            sums = np.empty((2, len(columns), len(open_), bins))
            for slot, node in enumerate(open_[:, 1].tolist()):
                first, second = (d.take(places[node]) for d in derivatives)
                for at, column in enumerate(columns):
                    binned = column.take(places[node])
                    sums[0, at, slot] = np.bincount(binned, first, bins)
                    sums[1, at, slot] = np.bincount(binned, second, bins)
            open_ = split_nodes(tree, open_, sums, rate, penalty, least_weight)
            if not len(open_):
                break
            for left in open_[:len(open_) // 2, 1].tolist():
                node = left // 2
                rows = places.pop(node)
                right = columns[tree.column[0, node]].take(rows) > tree.cut[0, node]
                places[left], places[left + 1] = rows[~right], rows[right]
        for node, rows in places.items():
            margin[rows] += tree.value[0, node]
        trees.append(tree)
    return trees, margin


def grow_side_by_side(blocks: RDD, folds: int, **settings) -> tuple[list[Tree], np.ndarray]:
    """The trees of the model of all rows, and the counts of :func:`held_out_counts`; each model in its own task."""

    def fitted(part: Iterator[tuple[int, tuple]]) -> Iterator[tuple]:
        held = list(part)
        for model in {model for model, _ in held}:
            arrays = [np.concatenate(parts) for parts in zip(*(block for m, block in held if m == model))]
            block = Block(*arrays, np.zeros((0, len(arrays[1]))))
            trees, margin = grow_alone(block, model, **settings)
            if model == folds:
                yield model, [(t.column, t.cut, t.value) for t in trees]
            else:
                block.margins = np.broadcast_to(margin, (folds, len(margin)))
                yield model, held_out_counts(block, folds)[model]

    plain = blocks.map(lambda b: (b.binned, b.label, b.weight, b.fold))
    found = dict(plain.flatMap(lambda block: [(model, block) for model in range(folds + 1)])
                 .partitionBy(folds + 1, int).mapPartitions(fitted).collect())  # one row a model
    return [Tree(*parts) for parts in found[folds]], np.array([found[k] for k in range(folds)])


def cross_validated_boosting(rows: DataFrame, columns: list[str], folds: int, rounds: int, depth: int, rate: float,
                             key: str = "event_id", bins: int = BINS) -> tuple[BoostedTrees, list[float]]:
    """A model of all ``rows`` and the F1 of label 1 on each fold under a model of the other folds.

    ``rows``: ``columns`` (numbers, never null), label (0 or 1), weight, fold
    (0 to ``folds`` - 1) and a unique ``key``, which alone decides how rows are
    dealt into blocks. At least one row is needed.
    """
    cuts = quantile_cuts(rows, columns, bins)
    n_rows = rows.count()
    parts = min(-(-n_rows // BLOCK_ROWS), 1000)
    dealt = rows.repartition(parts, F.xxhash64(key)).sortWithinPartitions(key)
    if n_rows <= TASK_ROWS:
        refit, counts = grow_side_by_side(to_blocks(dealt, columns, cuts, 0), folds, rounds=rounds, depth=depth, rate=rate, bins=bins)
        return BoostedTrees(columns, cuts, refit), _f1(counts)
    trees, state = grow(to_blocks(dealt, columns, cuts, folds + 1), folds + 1, rounds, depth, rate, bins)
    try:
        counts = state.map(partial(held_out_counts, folds=folds)).reduce(np.add)
    finally:
        state.unpersist()
    refit = [Tree(t.column[-1:], t.cut[-1:], t.value[-1:]) for t in trees]
    return BoostedTrees(columns, cuts, refit), _f1(counts)


def _f1(counts: np.ndarray) -> list[float]:
    tp, fp, fn = counts.T
    return [float(x) for x in 2 * tp / np.maximum(2 * tp + fp + fn, 1)]
