"""Boosting: the distributed trees against a plain in-memory version, and the search on the history."""

import math
import random

import pytest

from epiflow.operators import boosting
from epiflow.plans import models

COLUMNS = ["a", "b"]
SCHEMA = "event_id long, a int, b int, label double, weight double, fold int"


def made_up_rows(n):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        a, b = rng.randrange(12), rng.randrange(5)
        label = float((a > 7) != (b == 2) if rng.random() < .9 else rng.random() < .5)
        rows.append((i, a, b, label, 3.0 if label else 1.0, i % 3))
    return rows


def plain_margins(rows, learns, rounds, depth, rate):
    """Margins of all rows after boosting on those that ``learns`` accepts, by plain recursion."""
    margins = [0.0] * len(rows)

    def sums(here):
        g = h = 0.0
        for i in here:
            if learns(rows[i]):
                p = 1 / (1 + math.exp(-margins[i]))
                g, h = g + rows[i][4] * (p - rows[i][3]), h + rows[i][4] * p * (1 - p)
        return g, h

    def grow(here, left_depth, out):
        g, h = sums(here)
        best = (1e-9, None, None)
        for column in (1, 2):
            for cut in sorted({r[column] for r in rows})[:-1]:
                sides = [i for i in here if rows[i][column] <= cut], [i for i in here if rows[i][column] > cut]
                (gl, hl), (gr, hr) = map(sums, sides)
                gain = gl * gl / (hl + 1) + gr * gr / (hr + 1) - g * g / (h + 1)
                if left_depth and hl >= 1 and hr >= 1 and gain > best[0] + 1e-12:
                    best = gain, sides, cut
        if best[1] is None:
            out.update({i: -rate * g / (h + 1) for i in here})
        else:
            for side in best[1]:
                grow(side, left_depth - 1, out)

    for _ in range(rounds):
        added = {}
        grow(range(len(rows)), depth, added)
        margins = [m + added[i] for i, m in enumerate(margins)]
    return margins


def f1(labels, predicted):
    tp = sum(y and p for y, p in zip(labels, predicted))
    return 2 * tp / (sum(labels) + sum(predicted))


def test_equals_a_plain_version(spark, monkeypatch):
    rows = made_up_rows(240)
    frame = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 50)      # several blocks
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    model, scores = boosting.cross_validated_boosting(frame, COLUMNS, 3, rounds=5, depth=3, rate=0.3)
    got = {r.event_id: r.probability for r in model.score(frame).collect()}
    expected = plain_margins(rows, lambda r: True, 5, 3, 0.3)
    assert got == pytest.approx({i: 1 / (1 + math.exp(-m)) for i, m in enumerate(expected)}, abs=1e-9)
    for k in range(3):
        held = plain_margins(rows, lambda r: r[5] != k, 5, 3, 0.3)
        here = [i for i in range(len(rows)) if i % 3 == k]
        assert scores[k] == pytest.approx(f1([rows[i][3] == 1 for i in here], [held[i] > 0 for i in here]))


def test_models_side_by_side_equal_those_grown_in_step(spark, monkeypatch):
    frame = spark.createDataFrame(made_up_rows(600), SCHEMA)

    def fitted():
        model, scores = boosting.cross_validated_boosting(frame, COLUMNS, 3, rounds=6, depth=3, rate=0.3)
        return {r.event_id: r.probability for r in model.score(frame).collect()}, scores

    alone, alone_scores = fitted()
    monkeypatch.setattr(boosting, "TASK_ROWS", 0)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    in_step, scores = fitted()
    assert alone == pytest.approx(in_step, abs=1e-9) and alone_scores == pytest.approx(scores)


def test_search_on_the_history(spark, sf001):
    row = models.weighted_boosting_search(spark, sf001, rounds=25, depth=5).first()
    assert row.n_train > 7000 and row.pos_weight > 10
    assert row.mean_cv_f1 >= 0.5 and row.f1 >= 0.5 and row.accuracy > 0.97


def test_one_class_only(spark):
    rows = [(i, i, 0, 0.0, 1.0, i % 2) for i in range(10)]
    model, scores = boosting.cross_validated_boosting(spark.createDataFrame(rows, SCHEMA), COLUMNS, 2, 3, 2, 0.1)
    assert scores == [0.0, 0.0]
    assert all(r.prediction == 0.0 for r in model.score(spark.createDataFrame(rows, SCHEMA)).collect())
