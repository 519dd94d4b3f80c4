"""Spellings, neighbouring places, forecast errors, and models retrained with other rows or inputs."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from epiflow.plans import evaluation, forecast, models, spellings, spread
from epiflow.session import run_dir


def test_spellings_follow_the_most_frequent_text(spark):
    texts = ["Oslo", "Oslo", " oslo", "OSLO ", "Rome", "rome", "Ro me", "", " ", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, city string")
    once = spellings.unify_columns(rows, ["city"])
    got = {r.id: (r.city, r.changed) for r in once.collect()}
    assert [got[i][0] for i in range(10)] == ["Oslo"] * 4 + ["Rome", "Rome", "Ro me", "", "", None]
    assert sorted(i for i in got if got[i][1]) == [2, 3, 5, 8]
    assert spellings.unify_columns(once.drop("changed"), ["city"]).where("changed").count() == 0


def test_neighbours_across_the_date_line_and_the_pole(spark):
    points = [("a", 0.0, 179.9), ("b", 0.0, -179.9), ("c", 89.9, 0.0), ("d", 89.9, 180.0), ("e", 45.0, 10.0), ("a", 45.0, 10.1)]
    pairs = spread.neighbours(spark.createDataFrame(points, "name string, lat double, lon double"), 100.0).collect()
    got = {(r.from_location, r.to_location): r.km for r in pairs}
    assert set(got) == {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c"), ("a", "e"), ("e", "a")}
    one_degree = math.pi * spread.EARTH_KM / 180
    assert math.isclose(got["a", "b"], 0.2 * one_degree, rel_tol=1e-9) and got["a", "b"] == got["b", "a"]
    assert math.isclose(got["c", "d"], 0.2 * one_degree, rel_tol=1e-6)


def test_forecast_errors_use_earlier_months_only(spark):
    # Made up: "a" has an outbreak a month but for March, when "b" appears.
    days = [("a", "2024-01-05", 1), ("a", "2024-02-05", 1), ("b", "2024-03-01", 1), (None, "2024-02-01", 0), ("a", "2024-04-02", 1)]
    events = spark.createDataFrame([(x, datetime.fromisoformat(d), y) for x, d, y in days],
                                   "location string, ts timestamp, is_anomaly int")
    got = {(r.location, r.year_month): r for r in forecast.forecast_errors(events, months=3).collect()}
    assert set(got) == ({("a", f"2024-0{m}") for m in (2, 3, 4)} | {("b", "2024-03"), ("b", "2024-04")}
                        | {(None, f"2024-0{m}") for m in (2, 3, 4)})
    assert got["b", "2024-03"].forecast == 0 and got["b", "2024-03"].actual == 1
    for month in (2, 3, 4):
        earlier = events.where(F.month("ts") < month)
        expected = {r.location: r.expected for r in forecast.forecast_outbreaks(earlier, 1).collect()}
        assert math.isclose(got["a", f"2024-0{month}"].forecast, expected["a"])
    assert all(r.error == r.forecast - r.actual for r in got.values())
    assert forecast.forecast_errors(events.limit(0)).count() == 0
    assert forecast.forecast_errors(events.where("location = 'b'")).count() == 0


def test_models_without_an_input(spark, sf001):
    rows = {r.left_out: r for r in evaluation.model_input_importance(spark, sf001).collect()}
    deployed = models.train_anomaly_model(spark, sf001, store=run_dir(spark, "test_importance")).first()
    assert (rows["none"].n_features, rows["none"].f1, rows["none"].f1_loss) == (deployed.n_features, deployed.f1, 0)
    train, _ = models.split_rows(models.model_rows(spark, sf001))
    values = train.agg(*[F.count_distinct(c).alias(c) for c in ("EventType", "Location", "Severity")]).first().asDict()
    for name, n in (values | {"Hour_of_Day": 1}).items():
        assert rows[name].n_features == deployed.n_features - n
    assert len(rows) == 7
