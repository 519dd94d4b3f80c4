"""Refresh every table behind the report page in one pass over the history.

The history is scanned once and reduced to a count cube over (type,
location, severity, month, weekday, hour, label).  Its size is bounded by
the value domains, not by the number of events, so it is persisted and
every report table is rolled up from it: shares, crosstabs, stacked
severities, monthly trends, outbreak series, the weekday profile and the
hour profile.  Only the outbreak timeline reads rows (the label-1 rows).
Predicted outbreaks come from the saved predictions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.functions.calendar import day_name, hour_of_day, year_month
from epiflow.functions.severity import severity_score
from epiflow.operators.ordering import number_small
from epiflow.plans.history import predicted_label_counts
from epiflow.schema import EVENT_TYPES, REPORT_CITIES, SEVERITIES
from epiflow.session import run_dir, use_utc
from epiflow.sources.sinks import write_parquet
from epiflow.sources.tables import read_history

CUBE_KEYS = ["event_type", "location", "severity", "year_month", "day_name", "hour", "is_anomaly"]


def event_cube(ev: DataFrame) -> DataFrame:
    """Counts per combination of the report dimensions (null month for unreadable times)."""
    return (ev.select("event_type", "location", "severity", year_month("ts").alias("year_month"),
                      day_name("ts").alias("day_name"), hour_of_day("ts").alias("hour"), "is_anomaly")
              .groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).alias("n")))


def _sum(cube: DataFrame, *keys: str) -> DataFrame:
    return cube.groupBy(*keys).agg(F.sum("n").alias("n"))


def _month_label() -> F.Column:
    return F.date_format(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), "MMM-yy")


def _crosstab(cube: DataFrame, key: str) -> DataFrame:
    return cube.groupBy(key).agg(*[F.sum(F.when(F.col("severity") == s, F.col("n")).otherwise(0)).alias(s)
                                   for s in SEVERITIES])


def _stacked(cube: DataFrame, key: str, levels: F.Column) -> DataFrame:
    pairs = _sum(cube, key, "severity")
    entry = F.when(F.col("severity").isNotNull(), F.struct("severity", "n"))
    per_key = pairs.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
    laid = (per_key.select(key, F.posexplode(levels).alias("pos", "severity"), "counts")
                   .withColumn("n", F.coalesce(F.try_element_at("counts", F.col("severity")), F.lit(0))
                               .cast("bigint")))
    running = Window.partitionBy(key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (laid.withColumn("upper", F.sum("n").over(running))
                .withColumn("lower", F.col("upper") - F.col("n"))
                .select(key, "severity", "n", "lower", "upper"))


def report_tables(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every report table, keyed by name, and the persisted cube they read.

    The tables are lazy; the cube is materialised on first use.  Unpersist
    the cube when done.
    """
    use_utc(spark)
    ev = read_history(spark, data_dir)
    cube = event_cube(ev).persist(StorageLevel.MEMORY_AND_DISK)
    total = cube.agg(F.sum("n").alias("total")).scalar()
    dated = cube.where(F.col("year_month").isNotNull())
    shares = (_sum(cube, "event_type").select(F.lit("event_type").alias("dimension"),
                                              F.col("event_type").alias("value"), "n")
              .unionByName(_sum(cube, "location").select(F.lit("location").alias("dimension"),
                                                         F.col("location").alias("value"), "n"))
              .unionByName(_sum(cube, "severity").select(F.lit("severity").alias("dimension"),
                                                         F.col("severity").alias("value"), "n"))
              .withColumn("pct", F.lit(100.0) * F.col("n") / total))
    levels = (cube.where(F.col("severity").isNotNull())
                  .agg(F.array_sort(F.collect_set("severity"))).scalar())
    monthly_type = _sum(dated, "event_type", "year_month").withColumn("month", _month_label())
    monthly_loc_type = _sum(dated, "location", "event_type", "year_month").withColumn("month", _month_label())
    outbreaks = cube.where(F.col("is_anomaly") == 1)
    scored = cube.withColumn("_score", severity_score("severity"))
    avg = scored.groupBy("location").agg(
        (F.sum(F.col("_score") * F.col("n")) / F.sum(F.when(F.col("_score").isNotNull(), F.col("n"))))
        .alias("avg_severity"))
    return {
        "category_shares": shares,
        "type_severity_crosstab": _crosstab(cube, "event_type"),
        "location_severity_crosstab": _crosstab(cube, "location"),
        "cumulative_severity_by_type": _stacked(cube, "event_type",
                                                F.array(*[F.lit(s) for s in ("high", "medium", "low")])),
        "cumulative_severity_by_location": _stacked(cube, "location", levels),
        "avg_severity_by_location": avg,
        "monthly_by_type": number_small(monthly_type.select("event_type", "year_month", "month", "n"),
                                        F.col("year_month"), F.col("event_type").asc_nulls_first()),
        "monthly_by_location_type": monthly_loc_type.select("location", "event_type", "year_month", "month", "n"),
        "monthly_trend_slice": monthly_loc_type.where(F.col("event_type").isin(list(EVENT_TYPES))
                                                      & F.col("location").isin(list(REPORT_CITIES)))
                                               .select("location", "event_type", "year_month", "month", "n"),
        "outbreaks_by_location": _sum(outbreaks, "location"),
        "monthly_outbreaks": number_small(_sum(outbreaks.where(F.col("year_month").isNotNull()), "year_month")
                                          .withColumn("month", _month_label())
                                          .select("year_month", "month", "n"), "year_month"),
        "outbreak_timeline": ev.where(F.col("is_anomaly") == 1).select("event_id", "location", "ts"),
        "weekday_by_location": _sum(dated, "day_name", "location"),
        "severity_by_hour": number_small(_sum(dated, "severity", "hour"),
                                         F.col("severity").asc_nulls_first(), F.col("hour")),
        "predicted_label_counts": predicted_label_counts(spark, data_dir),
    }, cube


def report_page_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every report table as Parquet under ``output``; one summary row per table."""
    out = (output or run_dir(spark, "report_page")).rstrip("/")
    tables, cube = report_tables(spark, data_dir)
    summary = []
    try:
        for name, df in tables.items():
            write_parquet(df, f"{out}/{name}")
            summary.append((name, spark.read.parquet(f"{out}/{name}").count(), f"{out}/{name}"))
    finally:
        cube.unpersist()
    return spark.createDataFrame(summary, "table string, n_rows bigint, path string")
