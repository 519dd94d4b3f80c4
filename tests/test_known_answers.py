"""Operators on a seven-row table with hand-worked answers (invented events)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiflow.operators import metrics as MET
from epiflow.operators import reports as R
from epiflow.operators.features import frequency_indexer
from epiflow.operators.routing import route, unrouted
from epiflow.streaming.windows import count_windows

ROWS = [
    (1, "vaccination", dt.datetime(2023, 12, 31, 23, 59, 59), "Boston", "low", "first dose", 0, 0),
    (2, "hospital_admission", dt.datetime(2024, 1, 1, 0, 0, 0), "Boston", "high", "fever, cough", 1, 1),
    (3, "emergency_incident", dt.datetime(2024, 1, 15, 8, 30, 0), "Paris", "high", 'said "urgent" twice', 1, 0),
    (4, "routine_checkup", dt.datetime(2024, 2, 29, 12, 0, 0), "Paris", "medium", None, 0, 0),
    (5, "routine_checkup", dt.datetime(2024, 2, 29, 12, 0, 0), "Paris", "medium", None, 0, 0),
    (6, "health_mention", dt.datetime(2024, 2, 1, 18, 0, 0), "Tokyo", "critical", "unknown level", 0, 1),
    (7, "vaccination", dt.datetime(2024, 2, 10, 9, 0, 0), "Boston", "high", "reaction", 1, 1),
]
SCHEMA = ("event_id long, event_type string, ts timestamp, location string, severity string, "
          "details string, is_anomaly int, prediction int")


@pytest.fixture(scope="module")
def ev(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.createDataFrame(ROWS, SCHEMA)


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_counts_and_crosstab(ev):
    assert as_dict(R.count_by(ev, "location"), "location", "n") == {"Boston": (3,), "Paris": (3,), "Tokyo": (1,)}
    assert as_dict(R.severity_crosstab(ev, "location"), "location", "low", "medium", "high") == {
        "Boston": (1, 0, 2), "Paris": (0, 2, 1), "Tokyo": (0, 0, 0)}


def test_avg_severity(ev):
    got = as_dict(R.avg_severity(ev, "location"), "location", "avg_severity")
    assert round(got["Boston"][0], 2) == 2.33 and round(got["Paris"][0], 2) == 2.33
    assert got["Tokyo"] == (None,)


def test_monthly_outbreaks(ev):
    got = R.monthly_counts(R.outbreaks(ev)).orderBy("year_month").collect()
    assert [(r.month, r.n) for r in got] == [("Jan-24", 2), ("Feb-24", 1)]


def test_routing(ev):
    copies = route(ev).collect()
    by_type = [r for r in copies if r.route_topic == r.event_type]
    by_sev = [r for r in copies if r.route_topic == r.severity]
    assert len(by_type) == 4 and len(by_sev) == 6 and len(copies) == 10
    assert 6 not in {r.event_id for r in copies}
    missed = [r for r in unrouted(ev).collect() if r.event_id == 6]
    assert sorted(r.rule for r in missed) == ["event_type", "severity"]


def test_count_windows_hold_back_incomplete(ev):
    env = ev.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)) \
            .withColumn("offset", F.col("event_id"))
    got = count_windows(env, 5).collect()
    assert sorted(r.event_id for r in got) == [1, 2, 3, 4, 5]
    assert {r.window_id for r in got} == {0}


def test_frequency_codes_ties_alphabetical(ev):
    model = frequency_indexer(["severity"]).fit(ev)
    assert list(model.labelsArray[0]) == ["high", "medium", "critical", "low"]


def test_metrics(ev):
    cm = {(r.label, r.prediction): r.n for r in MET.confusion_matrix(ev, "is_anomaly", "prediction").collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    b = MET.binary_from_counts(MET.confusion_counts(ev, "is_anomaly", "prediction")).first()
    assert b.accuracy == pytest.approx(5 / 7)
    assert (b.precision, b.recall, b.f1) == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    w = MET.weighted_from_counts(MET.confusion_counts(ev, "is_anomaly", "prediction")).first()
    assert tuple(w) == pytest.approx((5 / 7,) * 4)


def test_no_predicted_positives_gives_zeros(ev):
    b = MET.binary_from_counts(MET.confusion_counts(ev.withColumn("prediction", F.lit(0)),
                                                    "is_anomaly", "prediction")).first()
    assert (b.precision, b.recall, b.f1) == (0.0, 0.0, 0.0)
