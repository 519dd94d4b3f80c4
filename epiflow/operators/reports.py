"""Distribution, trend and outbreak reports over events.

Input is an event DataFrame with snake_case columns (``event_type``,
``location``, ``severity``, ``ts``, ``is_anomaly``...).  Values are grouped
exactly as stored: no trimming or case folding, and null is its own group.
Every aggregate is a hash aggregate with a map-side partial step, so only
one partial row per group and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.calendar import day_name, hour_of_day, month_label, year_month
from epiflow.functions.severity import severity_score
from epiflow.operators.ordering import number_small
from epiflow.schema import SEVERITIES


def count_by(ev: DataFrame, *keys: str) -> DataFrame:
    """Rows per distinct key tuple, as ``(*keys, n)``."""
    return ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def category_shares(ev: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Per dimension and value: n and its percentage of all rows.

    ``dimensions`` maps a dimension label to the column holding it.  One
    pass over the events: rows are unpivoted into (dimension, value) and
    counted together; the total per dimension comes from a window over the
    small aggregated result.
    """
    stacked = ev.select(*[F.col(c).cast("string").alias(label) for label, c in dimensions.items()])
    long = stacked.unpivot([], list(dimensions), "dimension", "value")
    counts = count_by(long, "dimension", "value")
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def severity_crosstab(ev: DataFrame, key: str, levels=SEVERITIES) -> DataFrame:
    """Zero-filled counts per key of each exact severity level, one column per level.

    Every key value gets a row, even when none of its rows has a listed level.
    """
    return ev.groupBy(key).agg(
        *[F.count_if(F.col("severity") == F.lit(level)).alias(level) for level in levels])


def avg_severity(ev: DataFrame, key: str = "location") -> DataFrame:
    """Mean severity score per key; unscored severities are ignored."""
    return ev.groupBy(key).agg(F.avg(severity_score("severity")).alias("avg_severity"))


def severity_by_hour(ev: DataFrame) -> DataFrame:
    """Rows per severity and hour of ``ts``, numbered by severity text then hour."""
    counts = (ev.where(F.col("ts").isNotNull())
                .groupBy("severity", hour_of_day("ts").alias("hour"))
                .agg(F.count(F.lit(1)).alias("n")))
    # At most (distinct severities x 24) rows.
    return number_small(counts, F.col("severity").asc_nulls_first(), F.col("hour").asc())


def distinct_values(ev: DataFrame, column: str) -> DataFrame:
    return ev.select(column).distinct()


def frequency_rank(ev: DataFrame, column: str) -> DataFrame:
    """Value counts numbered most frequent first, ties by value (null last)."""
    counts = count_by(ev, column)
    # One row per distinct value of a categorical column.
    return number_small(counts, F.col("n").desc(), F.col(column).asc_nulls_last())


def with_months(ev: DataFrame) -> DataFrame:
    """Rows with a readable ``ts``, plus ``year_month`` and ``month`` labels."""
    return (ev.where(F.col("ts").isNotNull())
              .withColumn("year_month", year_month("ts"))
              .withColumn("month", month_label("ts")))


def monthly_counts(ev: DataFrame, *keys: str) -> DataFrame:
    """Rows per key tuple and month; months without rows are absent.

    Grouping is on ``year_month`` only; the display label is derived from it
    after the aggregate, so it costs nothing per row.
    """
    counts = (ev.where(F.col("ts").isNotNull())
                .groupBy(*keys, year_month("ts").alias("year_month"))
                .agg(F.count(F.lit(1)).alias("n")))
    label = F.date_format(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), "MMM-yy")
    return counts.withColumn("month", label).select(*keys, "year_month", "month", "n")


def outbreaks(ev: DataFrame) -> DataFrame:
    """History rows labelled anomalous (an outbreak is one such row)."""
    return ev.where(F.col("is_anomaly") == 1)


def weekday_by_location(ev: DataFrame) -> DataFrame:
    return count_by(ev.where(F.col("ts").isNotNull())
                      .withColumn("day_name", day_name("ts")), "day_name", "location")


def anomaly_rate(ev: DataFrame, *keys: str) -> DataFrame:
    """Per key tuple and month: events, anomalous events and their ratio."""
    counts = (ev.where(F.col("ts").isNotNull())
                .groupBy(*keys, year_month("ts").alias("year_month"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("is_anomaly") == 1).alias("anomalies")))
    return counts.withColumn("rate", F.col("anomalies") / F.col("n"))


def cumulative_severity(ev: DataFrame, key: str, levels: Column) -> DataFrame:
    """Stacked severity counts per key: n per level, zero-filled, with running
    ``lower``/``upper`` bounds in the order of ``levels`` (an array column).

    Rows with a null severity count nowhere but still give their key a row.
    Each key's counts are gathered into a map of at most one entry per
    severity value; the levels are then laid out per key and the running sum
    is a window inside each key's few rows, so no row is paired with another.
    """
    per_pair = ev.groupBy(key, "severity").agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col("severity").isNotNull(), F.struct("severity", "n"))
    per_key = per_pair.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
    laid = (per_key.select(key, F.posexplode(levels).alias("pos", "severity"), "counts")
                   .withColumn("n", F.coalesce(F.try_element_at("counts", F.col("severity")),
                                               F.lit(0)).cast("bigint")))
    running = Window.partitionBy(key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (laid.withColumn("upper", F.sum("n").over(running))
                .withColumn("lower", F.col("upper") - F.col("n"))
                .select(key, "severity", "n", "lower", "upper"))
