"""Decision trees of unlimited depth, several of them grown together.

A tree that grows until its leaves are pure has tens of levels, and a job for
each level of each tree takes far longer than the adding up. So only nodes with
more than :data:`TASK_ROWS` rows are split by jobs over all rows, one job for a
level of all trees. The rows of every smaller node then move to a task that
grows the rest of the tree below it.

Trees differ by criterion and by the fold held out. Held-out rows move along
with the others, so they are judged where their part of the tree is; of the
trees only the one that is to be kept reaches the driver. Columns are cut into
:data:`BINS` bins, and splits are chosen from exact counts, so that neither the
order of rows nor their partitions make a difference.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.operators.boosting import quantile_cuts

# Pickled by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
TASK_ROWS = 1_000_000  # at about ten bytes each
COUNTED_NODES = 2_000  # at once, so that the counts by bin stay small

# Bins by column and row, labels (0 or 1) and folds.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Tree:
    """By node: the column to test (-1: leaf), the highest value to the left, the left child and the label.

    The right child comes right after the left one.
    """

    column: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    label: np.ndarray

    @classmethod
    def leaves(cls, label: np.ndarray) -> Tree:
        return cls(np.full(len(label), -1, np.int16), np.zeros(len(label)), np.zeros(len(label), np.int64), label)

    def append(self, other: Tree) -> None:
        for name, values in vars(other).items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))

    def split(self, nodes: np.ndarray, column: np.ndarray, cut: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Give ``nodes`` two children each and return these; ``sides`` has their rows by node, side and label."""
        children = len(self.column) + np.arange(2 * len(nodes))
        self.column[nodes], self.cut[nodes], self.child[nodes] = column, cut, children[::2]
        self.append(Tree.leaves((sides[..., 1] > sides[..., 0]).ravel().astype(np.int8)))
        return children

    def nodes(self, values: np.ndarray) -> np.ndarray:
        """The leaf of each row; ``values`` by column and row."""
        at, rows = np.zeros(values.shape[1], np.int64), np.arange(values.shape[1])
        while len(rows):
            rows = rows[self.column[at[rows]] >= 0]
            node = at[rows]
            at[rows] = self.child[node] + (values[self.column[node], rows] > self.cut[node])
        return at


def label_counts(binned: np.ndarray, label: np.ndarray, slot: np.ndarray, slots: int) -> np.ndarray:
    """(slots, columns, bins, labels): number of rows."""
    cell = 2 * BINS * slot + label
    return np.stack([np.bincount(cell + 2 * column.astype(np.int64), minlength=2 * BINS * slots).reshape(slots, BINS, 2)
                     for column in binned], axis=1)


def impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Gini impurity or entropy of counts by label, times their sum."""
    total = np.maximum(counts.sum(axis=-1), 1)
    if criterion == "gini":
        return 2.0 * counts[..., 0] * counts[..., 1] / total
    return total * np.log(total) - (counts * np.log(np.maximum(counts, 1))).sum(axis=-1)


def best_splits(counts: np.ndarray, criterion: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each slot the column (-1: none separates the labels), the last bin to the left, and (sides, labels) rows."""
    left = counts.cumsum(axis=2)[:, :, :-1]
    right = counts[:, :1].sum(axis=2, keepdims=True) - left
    apart = left[..., 0] * right[..., 1] != left[..., 1] * right[..., 0]
    worth = np.where(apart, impurity(left, criterion) + impurity(right, criterion), np.inf)
    worth = worth.reshape(len(counts), counts.shape[1] * (BINS - 1))
    best, slot = worth.argmin(axis=1), np.arange(len(counts))
    column, cut = np.divmod(best, BINS - 1)
    sides = np.stack([left[slot, column, cut], right[slot, column, cut]], axis=1)
    return np.where(np.isfinite(worth[slot, best]), column, -1), cut, sides


def grow_within(binned: np.ndarray, label: np.ndarray, criterion: str) -> Tree:
    """A whole tree, level by level; rows stay in order of their nodes."""
    tree = Tree.leaves(np.array([2 * label.sum() > len(label)], np.int8))
    open_, slot = np.zeros(1, np.int64), np.zeros(len(label), np.int64)
    while len(open_):
        found = []
        for first in range(0, len(open_), COUNTED_NODES):
            last = min(first + COUNTED_NODES, len(open_))
            here = slice(*np.searchsorted(slot, [first, last]))
            found.append(best_splits(label_counts(binned[:, here], label[here], slot[here] - first, last - first), criterion))
        column, cut, sides = map(np.concatenate, zip(*found))
        splits = column >= 0
        open_ = tree.split(open_[splits], column[splits], cut[splits], sides[splits])
        rows = np.flatnonzero(splits[slot])
        slot = slot[rows]
        below = 2 * (splits.cumsum() - 1)[slot] + (binned[column[slot], rows] > cut[slot])
        order = below.argsort(kind="stable")
        rows, slot = rows[order], below[order]
        binned, label = binned[:, rows], label[rows]
    return tree


def verdicts(label: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """True negatives, false positives, false negatives and true positives."""
    return np.bincount(2 * label + predicted, minlength=4)


class Growth:
    """Trees that grow over the same blocks, each without one fold (-1: on all rows)."""

    def __init__(self, blocks: RDD, rows: dict[int, int], models: list[tuple[str, int]], task_rows: int):
        self.blocks, self.models, self.task_rows = blocks, models, task_rows
        self.trees = [Tree.leaves(np.zeros(1, np.int8)) for _ in models]
        # Nodes still to be split, with their number of rows.
        self.waiting = [{0: sum(rows.values()) - rows.get(held, 0)} for _, held in models]

    def split_large(self) -> None:
        while sum(map(len, large := [np.array([node for node, n in waiting.items() if n > self.task_rows], np.int64)
                                     for waiting in self.waiting])):
            counts = self.blocks.map(partial(_level_counts, self.trees, large, self.models)).treeReduce(np.add)
            parts = np.split(counts, np.cumsum([len(nodes) for nodes in large])[:-1])
            for tree, waiting, nodes, part, (criterion, _) in zip(self.trees, self.waiting, large, parts, self.models):
                column, cut, sides = best_splits(part, criterion)
                splits = column >= 0
                tree.label[nodes] = sides[..., 1].sum(axis=1) > sides[..., 0].sum(axis=1)
                children = tree.split(nodes[splits], column[splits], cut[splits], sides[splits])
                for node in nodes.tolist():
                    del waiting[node]
                waiting.update(zip(children.tolist(), sides[splits].sum(axis=-1).ravel().tolist()))

    def finish(self) -> np.ndarray:
        """Grow what is left, complete the trees of all rows, and return the others' :func:`verdicts` on held-out rows."""
        sizes = {(model, node): n for model, waiting in enumerate(self.waiting) for node, n in waiting.items()}
        room = min(self.task_rows, sum(sizes.values()) // (4 * self.blocks.context.defaultParallelism) + 1)
        starts = np.cumsum([0, *sizes.values()])
        task = dict(zip(sizes, (starts[:-1] // room).tolist()))
        counts = self.blocks.map(partial(_settled_verdicts, self.trees, self.waiting, self.models)).fold(
            np.zeros((len(self.models), 4), np.int64), np.add)
        grown = (self.blocks.flatMap(partial(_parts, self.trees, self.waiting, self.models))
                 .partitionBy(max(task.values(), default=0) + 1, task.__getitem__)
                 .mapPartitions(partial(_grown, self.models)).collect())  # counts, and the trees of all rows
        for (model, node), found, below in grown:
            counts[model] += found
            if below is not None:
                tree, shift = self.trees[model], len(self.trees[model].column) - 1
                below = Tree(*below)
                below.child += shift
                for name, values in vars(below).items():
                    getattr(tree, name)[node] = values[0]
                tree.append(Tree(*(values[1:] for values in vars(below).values())))
        return counts


def leaf_rows(tree: Tree, binned: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf of a small tree with those of ``rows`` that reach it."""
    parts = [(0, rows)]
    while parts:
        node, rows = parts.pop()
        if tree.column[node] < 0:
            yield node, rows
        else:
            right = binned[tree.column[node]].take(rows) > tree.cut[node]
            child = int(tree.child[node])
            parts += [(child, rows[~right]), (child + 1, rows[right])]


def _level_counts(trees: list[Tree], large: list[np.ndarray], models: list[tuple[str, int]], block: Block) -> np.ndarray:
    binned, label, fold = block
    counts = []
    for tree, nodes, (_, held) in zip(trees, large, models):
        slots = {node: slot for slot, node in enumerate(nodes.tolist())}
        found = np.zeros((len(nodes), len(binned), BINS, 2), np.int64)
        for node, rows in leaf_rows(tree, binned, np.flatnonzero(fold != held)) if slots else ():
            if node in slots:
                found[slots[node]] = label_counts(binned.take(rows, axis=1), label[rows], 0, 1)[0]
        counts.append(found)
    return np.concatenate(counts)


def _settled_verdicts(trees: list[Tree], waiting: list[dict], models: list[tuple[str, int]], block: Block) -> np.ndarray:
    """Verdicts on the held-out rows in leaves that grow no further."""
    binned, label, fold = block
    found = np.zeros((len(models), 4), np.int64)
    for model, (tree, open_, (_, held)) in enumerate(zip(trees, waiting, models)):
        for node, rows in leaf_rows(tree, binned, np.flatnonzero(fold == held)):
            if node not in open_:
                found[model] += verdicts(label[rows], tree.label[node])
    return found


def _parts(trees: list[Tree], waiting: list[dict], models: list[tuple[str, int]], block: Block) -> Iterator[tuple]:
    """The block's rows by model and node that waits."""
    binned, label, fold = block
    for model, (tree, open_, (_, held)) in enumerate(zip(trees, waiting, models)):
        for node, rows in leaf_rows(tree, binned, np.arange(len(label))):
            if node in open_ and len(rows):
                yield (model, node), (binned.take(rows, axis=1), label[rows], fold[rows] == held)


def _grown(models: list[tuple[str, int]], parts: Iterator[tuple]) -> Iterator[tuple]:
    held_parts = defaultdict(list)
    for key, part in parts:
        held_parts[key].append(part)
    while held_parts:
        key, found = held_parts.popitem()
        binned, label, out = (np.concatenate(arrays, axis=-1) for arrays in zip(*found))
        criterion, fold = models[key[0]]
        tree = grow_within(binned[:, ~out], label[~out], criterion)
        yield key, verdicts(label[out], tree.label[tree.nodes(binned[:, out])]), tuple(vars(tree).values()) if fold < 0 else None


def bin_ends(rows: DataFrame, columns: list[str]) -> list[np.ndarray]:
    """Upper ends of all bins but the last: every rank if they fit into the bins, else quantiles."""
    highest = rows.agg(*[F.max(c).alias(c) for c in columns]).first()
    return [np.arange(highest[c], dtype=float) if (highest[c] or 0) < BINS and highest[c] is not None else ends
            for c, ends in zip(columns, quantile_cuts(rows, columns, BINS))]


def to_blocks(rows: DataFrame, columns: list[str], ends: list[np.ndarray]) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            *values, label, fold = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if len(label):
                held.append((np.stack([np.searchsorted(e, v).astype(np.uint8) for e, v in zip(ends, values)]),
                             label.astype(np.int8), fold.astype(np.int8)))
        if held:
            block = tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*held))
            yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(block)], pa.binary())], ["block"])

    packed = rows.select(*columns, "label", "fold").mapInArrow(pack, "block binary")
    return packed.rdd.map(lambda row: cloudpickle.loads(bytes(row.block)))


@dataclass
class DecisionTree:
    """A fitted tree over ``columns``; its cuts are values of theirs."""

    columns: list[str]
    tree: Tree

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, 0 or 1."""
        tree = rows.sparkSession.sparkContext.broadcast(tuple(vars(self.tree).values()))

        def predict(*values: pd.Series) -> pd.Series:
            held = Tree(*tree.value)
            return pd.Series(held.label[held.nodes(np.stack([v.to_numpy() for v in values]))].astype(float))

        return rows.withColumn("prediction", F.pandas_udf(predict, "double")(*self.columns))

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace ``path`` with a table of the nodes."""
        names = np.array([*self.columns, None], object)  # -1 is the last
        nodes = pd.DataFrame({"node": np.arange(len(self.tree.column)), "column": names[self.tree.column], "cut": self.tree.cut,
                              "child": self.tree.child, "label": self.tree.label.astype(np.int32)})
        spark.createDataFrame(pa.Table.from_pandas(nodes, preserve_index=False)).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: list[str]) -> DecisionTree:
        nodes = spark.read.parquet(path).toArrow().to_pandas().sort_values("node")
        column = nodes["column"].map({name: i for i, name in enumerate(columns)}).fillna(-1).to_numpy(np.int16)
        return cls(columns, Tree(column, nodes["cut"].to_numpy(), nodes["child"].to_numpy(), nodes["label"].to_numpy(np.int8)))


def search_criterion(rows: DataFrame, columns: list[str], criteria: list[str], folds: int,
                     task_rows: int = TASK_ROWS) -> tuple[list[float], int, DecisionTree]:
    """Mean F1 of label 1 over the folds by criterion, the place of the best one, and its tree of all rows.

    ``rows``: ``columns`` (ranks from 0 on), label (0 or 1) and fold (0 to
    ``folds`` - 1). Of equally good criteria the first is taken.
    """
    ends = bin_ends(rows, columns)
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    blocks = to_blocks(rows, columns, ends).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tried = Growth(blocks, sizes, [(criterion, fold) for criterion in criteria for fold in range(folds)], task_rows)
        tried.split_large()
        _, fp, fn, tp = tried.finish().T
        means = (2 * tp / np.maximum(2 * tp + fp + fn, 1)).reshape(len(criteria), folds).mean(axis=1).tolist()
        best = means.index(max(means))
        kept = Growth(blocks, sizes, [(criteria[best], -1)], task_rows)
        kept.split_large()
        kept.finish()
    finally:
        blocks.unpersist()
    tree = kept.trees[0]
    inner = np.flatnonzero(tree.column >= 0)
    tree.cut[inner] = [ends[column][int(cut)] for column, cut in zip(tree.column[inner], tree.cut[inner])]
    return means, best, DecisionTree(columns, tree)
