"""Ranks, splits, folds, sketches and quantiles: invariants and brute-force checks."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epiflow.operators.features import hash_rank
from epiflow.plans import history, messages, models
from tests.compare import duck


@pytest.mark.parametrize("per_bucket", [1_000_000, 50])
def test_hash_rank_matches_window(spark, per_bucket):
    df = spark.range(0, 4000).withColumnRenamed("id", "event_id") \
        .withColumn("label", (F.col("event_id") % 7 == 0).cast("int"))
    got = hash_rank(df, 42, within=("label",), per_bucket=per_bucket)
    order = Window.partitionBy("label").orderBy(F.xxhash64(F.lit(42), F.col("event_id")), "event_id")
    want = df.withColumn("rn", F.row_number().over(order))
    assert sorted(map(tuple, got.select("event_id", "rn").collect())) == \
        sorted(map(tuple, want.select("event_id", "rn").collect()))


def test_approximate_split_share_and_repeatability(spark, sf001):
    a = models.train_test_split(spark, sf001)
    share = a.where("side = 'train'").count() / a.count()
    assert abs(share - 0.8) <= 0.01
    b = models.train_test_split(spark, sf001).repartition(3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_exact_split_sizes(spark, sf001):
    s = models.train_test_split(spark, sf001, 0.75, 42, "exact")
    n = s.count()
    assert s.where("side = 'train'").count() == round(0.75 * n)
    again = models.train_test_split(spark, sf001, 0.75, 42, "exact")
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_stratified_folds_balanced_and_repeatable(spark, sf001):
    f = models.stratified_fold_assignment(spark, sf001)
    sizes = {}
    for r in f.groupBy("is_anomaly", "fold").count().collect():
        sizes.setdefault(r["is_anomaly"], []).append(r["count"])
    for counts in sizes.values():
        assert max(counts) - min(counts) <= 1
    assert set(r.fold for r in f.select("fold").distinct().collect()) == set(range(5))
    g = models.stratified_fold_assignment(spark, sf001)
    assert sorted(map(tuple, f.collect())) == sorted(map(tuple, g.collect()))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, sf001, odd_dir, which):
    d = sf001 if which == "sf0.01" else odd_dir
    got = {r.location: r.n_details for r in history.approx_distinct_details_by_location(spark, d).collect()}
    exact = dict(duck(d).sql("SELECT Location, count(DISTINCT Details) FROM event_history GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_delay_quantiles_rank_error(spark, sf001):
    got = {r.event_type: r for r in messages.delivery_delay_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    delays = con.sql(messages.DECODED_CTE_SQL + """
        SELECT event_type, (epoch_us("timestamp") - epoch_us(ts)) / 1e6 AS d
        FROM ev WHERE decodable AND ts IS NOT NULL""").fetchall()
    groups = {}
    for t, d in delays:
        groups.setdefault(t, []).append(d)
    assert set(got) == set(groups)
    for t, ds in groups.items():
        ds.sort()
        n = len(ds)
        assert got[t].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[t], col)
            ranks = [i + 1 for i, x in enumerate(ds) if abs(x - value) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
