"""Threshold curve, backtest, forecast and scoring of collected events."""

import math
from collections import Counter
from datetime import datetime

import pytest

from epiflow.plans import evaluation, forecast, models, scoring
from epiflow.session import run_dir
from epiflow.sources.messages import read_envelopes


@pytest.fixture(scope="module")
def store(spark, sf001):
    path = run_dir(spark, "test_evaluation_store")
    models.train_anomaly_model(spark, sf001, store=path)
    return path


def test_threshold_curve_against_counting(spark):
    scored = [(0, 0.0), (1, 0.29), (0, 0.57), (1, 0.58), (1, 1.0), (0, 0.005), (1, 0.07), (0, 0.2899999999)]
    rows = evaluation.threshold_curve(spark.createDataFrame(scored, "label int, probability double")).collect()
    assert sorted(r.threshold_pct for r in rows) == list(range(101))
    for r in rows:
        alerts = [y for y, p in scored if p >= r.threshold_pct / 100]
        assert (r.alerts, r.hits) == (len(alerts), sum(alerts))
        assert r.recall == sum(alerts) / 4


def test_threshold_zero_alerts_on_every_test_row(spark, sf001, store):
    rows = {r.threshold_pct: r for r in evaluation.alert_threshold_curve(spark, sf001, store).collect()}
    _, test = models.split_rows(models.model_rows(spark, sf001))
    assert len(rows) == 101 and rows[0].alerts == test.count()


def test_backtest_trains_on_earlier_months_only(spark, sf001):
    rows = sorted(evaluation.monthly_model_backtest(spark, sf001, months=2).collect())
    counts = Counter(r.Year_Month for r in models.model_rows(spark, sf001).select("Year_Month").collect())
    assert [r.year_month for r in rows] == sorted(counts)[-2:]
    for r in rows:
        assert r.n_test == counts[r.year_month]
        assert r.n_train == sum(n for m, n in counts.items() if m < r.year_month)


def test_forecast_against_plain_sums(spark):
    # Made up: three months, one location that recovers and one that worsens.
    events = [("a", "2023-10-05", 1)] * 4 + [("b", "2023-12-31", 1)] * 2 + [("b", "2023-11-01", 1), ("c", "2023-11-02", 0)]
    rows = spark.createDataFrame([(x, datetime.fromisoformat(d), y) for x, d, y in events],
                                 "location string, ts timestamp, is_anomaly int")
    got = {(r.location, r.year_month): r for r in forecast.forecast_outbreaks(rows, horizon=2, half_life=1.0).collect()}
    assert set(got) == {(x, m) for x in "ab" for m in ("2024-01", "2024-02")}
    assert math.isclose(got["a", "2024-01"].expected, 4 * 0.25 / 1.75)
    assert math.isclose(got["b", "2024-02"].expected, (2 + 0.5) / 1.75)
    assert got["b", "2024-01"].last_year == 3
    assert forecast.forecast_outbreaks(rows.where("is_anomaly = 0")).count() == 0
    assert forecast.forecast_outbreaks(rows.limit(0)).count() == 0


def test_saved_tree_predicts_alike_for_equal_codes(spark, sf001):
    rows = scoring.score_with_saved_tree(spark, sf001, store=run_dir(spark, "test_tree")).collect()
    labels = {}
    for r in rows:
        assert labels.setdefault(tuple(r)[3:-1], r.prediction) == r.prediction
    assert rows and len({tuple(r)[:3] for r in rows}) == len(rows)
