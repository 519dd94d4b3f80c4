"""The validation job's two outputs partition the history: clean rows and quarantined ones."""

from pyspark.sql import functions as F

from epiflow.plans import history
from epiflow.schema import EVENT_TYPES, SEVERITIES
from epiflow.session import run_dir
from epiflow.sources.tables import read_table


def test_clean_and_quarantined_rows_cover_the_history(spark, odd_dir):
    out = run_dir(spark, "test_validation")
    quarantine = history.history_validation(spark, odd_dir, output=out)
    clean = spark.read.parquet(f"{out}/clean.parquet")
    failed_ids = quarantine.select("event_id").distinct()
    total = read_table(spark, odd_dir, "event_history").count()
    assert clean.count() + failed_ids.count() == total
    assert clean.join(failed_ids, "event_id").count() == 0
    assert clean.where(F.col("ts").isNull()).count() == 0
    assert clean.where(~F.col("event_type").isin(list(EVENT_TYPES))).count() == 0
    assert clean.where(~F.col("severity").isin(list(SEVERITIES))).count() == 0
    assert clean.where(F.col("location").rlike(r"^\s|\s$") | (F.col("location") == "")).count() == 0
