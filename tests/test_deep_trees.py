import random
from functools import partial

import numpy as np
import pytest

from epiflow.operators import deep_trees
from epiflow.session import run_dir

COLUMNS = ["a", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    made_up = random.Random(5)
    values = [(made_up.randrange(20), made_up.randrange(500), made_up.randrange(4)) for _ in range(3000)]
    # Noise makes the trees deep.
    data = [(a, b, int((a * b) % 7 < 2) ^ (made_up.random() < 0.1), fold) for a, b, fold in values]
    return spark.createDataFrame(data, "a int, b int, label int, fold int").cache()


def plain_tree(rows, criterion):
    """Label by row of a tree grown one node at a time."""
    def cost(part):
        p = np.bincount([r[-1] for r in part], minlength=2) / max(len(part), 1)
        return len(part) * (1 - (p ** 2).sum() if criterion == "gini" else -sum(x * np.log(x) for x in p if x))

    def halves(part):
        best = (cost(part) - 1e-9, None)
        for column in range(len(part[0]) - 1):
            for cut in sorted({r[column] for r in part})[:-1]:
                sides = [r for r in part if r[column] <= cut], [r for r in part if r[column] > cut]
                best = min(best, (sum(map(cost, sides)) + 1e-9 * column, sides), key=lambda x: x[0])
        return best[1]

    found, waiting = {}, [rows]
    while waiting:
        part = waiting.pop()
        sides = halves(part)
        if sides is None:
            found |= {r[:-1]: int(2 * sum(r[-1] for r in part) > len(part)) for r in part}
        else:
            waiting += sides
    return found


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_tree_is_that_of_a_plain_search(criterion):
    made_up = np.random.default_rng(3)
    binned, label = made_up.integers(0, 6, (2, 150)).astype(np.uint8), made_up.integers(0, 2, 150).astype(np.int8)
    tree = deep_trees.grow_within(binned, label, criterion)
    expected = plain_tree([(*map(int, pair), int(y)) for *pair, y in zip(*binned, label)], criterion)
    got = tree.label[tree.nodes(binned)]
    assert [expected[tuple(map(int, pair))] for pair in binned.T] == got.tolist()


def test_trees_do_not_depend_on_where_they_grow(rows):
    search = partial(deep_trees.search_criterion, rows, COLUMNS, ["gini", "entropy"], 4)
    (means, best, tree), (again, _, spread) = search(), search(task_rows=100)
    assert means == again and 0.3 < max(means) < 1
    assert len(tree.tree.column) == len(spread.tree.column) > 300
    assert tree.score(rows).collect() == spread.score(rows).collect()


def test_few_jobs_however_deep(spark, rows):
    spark.sparkContext.setJobGroup("deep trees", "made up for the test")
    try:
        _, _, tree = deep_trees.search_criterion(rows, COLUMNS, ["gini", "entropy"], 4)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("deep trees")) < 20


def test_a_saved_tree_predicts_alike(spark, rows):
    _, _, tree = deep_trees.search_criterion(rows, COLUMNS, ["gini"], 4)
    path = run_dir(spark, "test_deep_tree")
    tree.save(spark, path)
    assert deep_trees.DecisionTree.load(spark, path, COLUMNS).score(rows).collect() == tree.score(rows).collect()


def test_one_label_only(spark):
    rows = spark.createDataFrame([(i, 0, 1, i % 2) for i in range(10)], "a int, b int, label int, fold int")
    for task_rows in (3, 100):
        means, _, tree = deep_trees.search_criterion(rows, COLUMNS, ["gini"], 2, task_rows)
        assert means == [1.0] and {r.prediction for r in tree.score(rows).collect()} == {1.0}
