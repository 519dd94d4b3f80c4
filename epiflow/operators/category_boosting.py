"""Boosted trees over one-hot encoded categories, at a cost that does not grow with the number of values.

A tree over one-hot slots asks whether a column has one certain value. The
sums of a node's rows by value answer this for all values at once, so a row is
added up once for each column. MLlib's trees visit every slot of every row
instead: hundreds, as soon as one column names places.

Otherwise the trees are those of MLlib's ``GBTClassifier``: the first is fitted
to the labels (-1 and 1), the others to the gradient of the logistic loss; splits
reduce the variance most, and a leaf holds its rows' mean. Each partition is a
list of numpy blocks; only sums by node and value reach the driver. Of two sister
nodes only the smaller is added up; the other is what remains of their parent.
Up to :data:`TASK_ROWS` rows all of this happens within a single task, as
starting a hundred jobs would take longer.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.boosting import quantile_cuts

# Pickled by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANY = 2 ** 31 - 1
TASK_ROWS = 1_000_000
BLOCK_ROWS = 50_000  # added up at once, so that the arrays in between stay small
# Targets are whole numbers of this fraction: their sums are exact, in whatever order and split they are added up.
FRACTION = 2.0 ** -24

# Rows as arrays: codes by column, labels of -1 and 1, margins so far and targets of the next tree. Plain and
# narrow, as each of the many short tasks reads them anew.
Codes = list[np.ndarray]
Block = tuple[Codes, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Tree:
    """For each node the column to test (-1: leaf), the codes that lead to the right, and the value.

    The children of node i are 2i + 1 and 2i + 2.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    @classmethod
    def leaf(cls, depth: int) -> Tree:
        size = 2 ** (depth + 1) - 1
        return cls(np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size))

    def nodes(self, codes: Codes) -> np.ndarray:
        """Where each row stands."""
        at = np.zeros(len(codes[0]), np.int32)
        parts = [(0, np.arange(len(at), dtype=np.int32))]
        while parts:
            node, rows = parts.pop()
            if self.column[node] < 0:
                at[rows] = node
            elif len(rows):
                code = codes[self.column[node]].take(rows)
                right = (code >= self.low[node]) & (code <= self.high[node])
                parts += [(2 * node + 1, rows[~right]), (2 * node + 2, rows[right])]
        return at


def code_columns(values: list[np.ndarray], cuts: list[list[float] | None]) -> Codes:
    """Codes by column: categories have theirs already, numbers get the number of cuts below them."""
    return [(v if cut is None else np.searchsorted(cut, v)).astype(np.int32) for v, cut in zip(values, cuts)]


def first_block(codes: Codes, label: np.ndarray) -> Block:
    return codes, label, np.zeros(len(label)), (label / FRACTION).astype(np.int32)


def rows_at(node: int, codes: Codes, tree: Tree, places: dict[int, np.ndarray]) -> np.ndarray:
    """The rows that reach a node; ``places`` keeps what has been found of this tree."""
    if node not in places:
        if not node:
            places[0] = np.arange(len(codes[0]), dtype=np.int32)
            return places[0]
        parent = (node - 1) // 2
        rows = rows_at(parent, codes, tree, places)
        code = codes[tree.column[parent]].take(rows)
        right = (code >= tree.low[parent]) & (code <= tree.high[parent])
        places[2 * parent + 1], places[2 * parent + 2] = rows[~right], rows[right]
    return places[node]


def node_sums(block: Block, places: dict[int, np.ndarray], tree: Tree, nodes: np.ndarray, widths: list[int]) -> np.ndarray:
    """(2, nodes, codes of all columns): number of rows and sum of their targets."""
    codes, _, _, target = block
    sums = np.zeros((2, len(nodes), sum(widths)))
    for slot, node in enumerate(nodes.tolist()):
        rows = rows_at(node, codes, tree, places)
        aims, end = target.take(rows) * FRACTION, 0
        for code, width in zip(codes, widths):
            start, end, code = end, end + width, code.take(rows)
            sums[0, slot, start:end] = np.bincount(code, minlength=width)
            sums[1, slot, start:end] = np.bincount(code, aims, width)
    return sums


def advance(block: Block, places: dict[int, np.ndarray], tree: Tree) -> Block:
    """The block with the tree's values added to its margins."""
    codes, label, margin, _ = block
    margin = margin.copy()
    leaves = [0]
    while leaves:
        node = leaves.pop()
        if tree.column[node] < 0:
            margin[rows_at(node, codes, tree, places)] += tree.value[node]
        else:
            leaves += [2 * node + 1, 2 * node + 2]
    target = 4 * label / (1 + np.exp(np.clip(2 * label * margin, -500, 500)))
    return codes, label, margin, np.rint(target / FRACTION).astype(np.int32)


class Held:
    """Blocks within a task."""

    def __init__(self, blocks: list[Block]):
        self.blocks, self.places = blocks, [{} for _ in blocks]

    def sums(self, **asked) -> np.ndarray:
        return sum(node_sums(block, places, **asked) for block, places in zip(self.blocks, self.places))

    def advance(self, tree: Tree) -> None:
        self.blocks = [advance(block, places, tree) for block, places in zip(self.blocks, self.places)]
        self.places = [{} for _ in self.blocks]


class Spread:
    """Blocks of a cluster; each row of ``blocks`` is a partition's list of them."""

    def __init__(self, blocks: RDD):
        self.blocks, self.before = blocks.persist(StorageLevel.MEMORY_AND_DISK), None
        self.levels = 1 if blocks.getNumPartitions() <= 16 else 2  # of the sum over partitions

    def sums(self, **asked) -> np.ndarray:
        found = self.blocks.filter(len).map(lambda held: Held(held).sums(**asked)).treeReduce(np.add, self.levels)
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return found

    def advance(self, tree: Tree) -> None:
        self.before = self.blocks
        self.blocks = self.blocks.map(lambda held: [advance(block, {}, tree) for block in held]).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        for blocks in (self.blocks, self.before):
            if blocks is not None:
                blocks.unpersist()


def split_nodes(tree: Tree, open_: np.ndarray, sums: np.ndarray, widths: list[int],
                numeric: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Split the nodes of ``open_`` where that reduces the variance most.

    Returns the places in ``open_`` of those split, and whether their right child has fewer rows than the left.
    """
    ends = np.cumsum(widths)
    total = sums[:, :, :widths[0]].sum(axis=2, keepdims=True)
    right = sums.copy()
    for end, width, number in zip(ends, widths, numeric):
        if number:  # all rows above a cut
            right[:, :, end - width:end] = total - sums[:, :, end - width:end].cumsum(axis=2)
    left = total - right

    def worth(side: np.ndarray) -> np.ndarray:
        return side[1] ** 2 / np.maximum(side[0], 1)

    gain = worth(left) + worth(right) - worth(total)
    gain[(left[0] < 1) | (right[0] < 1)] = 0
    gain[:, ends - 1] = 0  # null or unseen has no slot of its own; nothing lies above the last cut
    # Gains differ in their last digits by the way they are computed; the first of equal splits counts.
    blur = 1e-11 * (1 + worth(total)[:, 0])
    best = (gain >= gain.max(axis=1, keepdims=True) - blur[:, None]).argmax(axis=1)
    if open_[0] == 0:
        tree.value[0] = total[1, 0, 0] / total[0, 0, 0]
    split = np.flatnonzero(gain[np.arange(len(best)), best] > blur)
    for slot in split:
        node, at = open_[slot], best[slot]
        column = int(np.searchsorted(ends, at, side="right"))
        code = at - (ends[column] - widths[column])
        tree.column[node] = column
        tree.low[node], tree.high[node] = (code + 1, ANY) if numeric[column] else (code, code)
        for child, side in ((2 * node + 1, left), (2 * node + 2, right)):
            tree.value[child] = side[1, slot, at] / side[0, slot, at]
    return split, right[0, split, best[split]] < left[0, split, best[split]]


def grow(rows: Held | Spread, widths: list[int], numeric: list[bool], rounds: int, depth: int, rate: float) -> list[Tree]:
    trees = []
    for turn in range(rounds):
        tree, open_, counted = Tree.leaf(depth), np.zeros(1, np.int64), np.zeros(1, np.int64)
        for level in range(depth):
            found = rows.sums(tree=tree, nodes=counted, widths=widths)
            if level:  # pairs of sisters, of which ``found`` has the smaller
                pairs = np.stack([sums - found, found], axis=2)
                sums = np.where(right_smaller[:, None, None], pairs, pairs[:, :, ::-1]).reshape(2, len(open_), -1)
            else:
                sums = found
            split, right_smaller = split_nodes(tree, open_, sums, widths, numeric)
            if not len(split):
                break
            parents, sums = open_[split], sums[:, split]
            counted = 2 * parents + 1 + right_smaller
            open_ = np.stack([2 * parents + 1, 2 * parents + 2], axis=1).ravel()
        tree.value *= rate if turn else 1.0
        trees.append(tree)
        if turn < rounds - 1:
            rows.advance(tree)
    return trees


def fitted_trees(rows: DataFrame, columns: list[str], cuts: list[list[float] | None], widths: list[int], label: str,
                 **settings) -> list[Tree]:
    settings |= {"widths": widths, "numeric": [cut is not None for cut in cuts]}

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            *values, labels = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            codes = [c.astype(np.min_scalar_type(width - 1)) for c, width in zip(code_columns(values, cuts), widths)]
            held.append([*codes, np.where(labels > 0, 1, -1).astype(np.int8)])
        if held:
            arrays = [np.concatenate(parts) for parts in zip(*held)]
            for i in range(0, len(arrays[0]), BLOCK_ROWS):
                *codes, labels = (a[i:i + BLOCK_ROWS] for a in arrays)
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(first_block(codes, labels))], pa.binary())], ["block"])

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [pickle.loads(block) for batch in batches for block in batch.column(0).to_pylist()]
        trees = [vars(tree) for tree in grow(Held(blocks), **settings)]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(trees)], pa.binary())], ["trees"])

    blocks = rows.select(*columns, label).mapInArrow(to_blocks, "block binary")
    n_rows = rows.count()
    if n_rows <= TASK_ROWS:
        found = blocks.repartition(1).mapInArrow(grown, "trees binary").first()
        return [Tree(**tree) for tree in pickle.loads(found.trees)]
    # As few tasks as the cluster runs at once, since starting one takes longer than adding up its rows.
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // (20 * BLOCK_ROWS)))
    spread = Spread(blocks.rdd.coalesce(tasks).mapPartitions(
        lambda part: [[pickle.loads(bytes(row.block)) for row in part]]))
    try:
        return grow(spread, **settings)
    finally:
        spread.release()


class CategoryBoosting(Estimator):
    """Fits boosted trees on columns coded by ``StringIndexer`` (``handleInvalid='keep'``) and on numbers.

    A category's last code, null or unseen, is no value to split on, as its one-hot block is all zeros.
    """

    def __init__(self, categories: list[str], numbers: list[str], rounds: int, depth: int, rate: float, bins: int,
                 label: str = "label"):
        super().__init__()
        self.categories, self.numbers, self.label = categories, numbers, label
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins

    def _cuts(self, rows: DataFrame, column: str) -> list[float]:
        """Every value but the highest if they fit into the bins, else quantiles."""
        values = sorted(float(r[0]) for r in rows.select(column).distinct().limit(self.bins + 1).collect())
        return values[:-1] if len(values) <= self.bins else quantile_cuts(rows, [column], self.bins)[0].tolist()

    def _fit(self, rows: DataFrame) -> CategoryBoostingModel:
        columns = [*self.categories, *self.numbers]
        cuts = [None] * len(self.categories) + [self._cuts(rows, c) for c in self.numbers]
        widths = [len(rows.schema[c].metadata["ml_attr"]["vals"]) for c in self.categories]
        slots = sum(widths) - len(widths) + len(self.numbers)
        widths += [len(cut) + 1 for cut in cuts[len(widths):]]
        trees = fitted_trees(rows, columns, cuts, widths, self.label, rounds=self.rounds, depth=self.depth, rate=self.rate)
        return CategoryBoostingModel()._set(
            columns=columns, cuts=cuts, slots=slots,
            trees=[[part.tolist() for part in (t.column, t.low, t.high, t.value)] for t in trees])


class CategoryBoostingModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (a vector by label) and ``prediction`` (0 or 1)."""

    columns = Param(Params._dummy(), "columns", "coded categories, then numbers", TypeConverters.toListString)
    cuts = Param(Params._dummy(), "cuts", "upper ends of a number's bins but the last; none for categories")
    trees = Param(Params._dummy(), "trees", "by tree: column, lowest and highest code to the right, and value of each node")
    slots = Param(Params._dummy(), "slots", "length of the one-hot encoded vector", TypeConverters.toInt)

    @property
    def numFeatures(self) -> int:
        return self.getOrDefault("slots")

    def _transform(self, rows: DataFrame) -> DataFrame:
        cuts = self.getOrDefault("cuts")
        trees = [Tree(*map(np.array, parts)) for parts in self.getOrDefault("trees")]

        def margin(*values: pd.Series) -> pd.Series:
            codes = code_columns([v.to_numpy() for v in values], cuts)
            return pd.Series(sum(tree.value[tree.nodes(codes)] for tree in trees))

        columns = [F.col(c).cast("double") for c in self.getOrDefault("columns")]
        p = 1 / (1 + F.exp(-2 * F.col("_margin")))
        return (rows.withColumn("_margin", F.pandas_udf(margin, "double")(*columns))
                .withColumn("probability", array_to_vector(F.array(1 - p, p)))
                .withColumn("prediction", F.when(F.col("_margin") > 0, 1.0).otherwise(0.0)).drop("_margin"))
