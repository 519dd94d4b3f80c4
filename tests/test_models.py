"""Model jobs: quality floor, save/load identity, scoring output and shapes."""

import pytest

from epiflow.plans import models
from epiflow.plans.history import model_calendar
from epiflow.session import run_dir
from epiflow.sources.tables import read_history


@pytest.fixture(scope="module")
def trained(spark, sf001):
    store = run_dir(spark, "test_store")
    row = models.train_anomaly_model(spark, sf001, store=store).first()
    return store, row


def test_deployed_model_quality(trained):
    _, row = trained
    assert row.n_features > 1
    assert row.f1 >= 0.5
    assert 0.0 <= row.precision <= 1.0 and 0.0 <= row.recall <= 1.0


def test_score_history_file_round_trip_and_rerun(spark, sf001, trained):
    store, _ = trained
    out = run_dir(spark, "test_scoring")
    first = models.score_history_file(spark, sf001, output=out, store=store).collect()
    second = models.score_history_file(spark, sf001, output=out, store=store)
    usable = model_calendar(read_history(spark, sf001))
    assert second.count() == usable.count()
    original = {r.event_id: (r.EventType, r.Location, r.Severity) for r in usable.collect()}
    for r in first:
        assert original[r.event_id] == (r.EventType, r.Location, r.Severity)
        assert r.Is_Anomaly in (0.0, 1.0)
    rejects = spark.read.parquet(f"{out}/rejects.parquet").count()
    assert rejects + usable.count() == read_history(spark, sf001).count()


@pytest.mark.parametrize("name", ["logistic_regression_model", "decision_tree_model", "random_forest_model"])
def test_single_models(spark, sf001, name):
    out = getattr(models, name)(spark, sf001)
    rows = out.collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_compare_classifiers_ranked(spark, sf001):
    rows = sorted(models.compare_spark_classifiers(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == [1, 2, 3, 4]
    assert {r.model for r in rows} == {"logistic_regression", "decision_tree", "random_forest", "boosted_trees"}
    assert rows == sorted(rows, key=lambda r: (-r.f1, r.model))


def test_tree_grid_search_shape(spark, sf001):
    rows = models.tree_grid_search(spark, sf001).collect()
    assert {r.criterion for r in rows} == {"gini", "entropy"}
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].test_f1 is not None
    other = [r for r in rows if not r.is_best][0]
    assert other.test_f1 is None and best[0].mean_cv_f1 >= other.mean_cv_f1
