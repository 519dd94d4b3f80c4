"""Row-level derivations, checks and lookups over the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.calendar import (day_name, hour_of_day, month_label, short_weekday,
                                        time_of_day, year_month)
from epiflow.functions.timestamps import duckdb_event_time
from epiflow.operators import metrics as MET
from epiflow.operators import reports as R
from epiflow.operators.validation import clean_rows, rule_failures
from epiflow.schema import EVENT_TYPES, SEVERITIES
from epiflow.session import run_dir, use_utc
from epiflow.sources.sinks import write_parquet
from epiflow.sources.tables import read_history, read_table

_TS = duckdb_event_time('"Timestamp"')
_WITH_TS = f"WITH h AS (SELECT *, {_TS} AS ts FROM event_history)"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_history(spark, data_dir)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One UTC instant per history row from its mixed-format text, with a flag."""
    ev = _history(spark, data_dir)
    return ev.select("event_id", "ts", F.col("ts").isNotNull().alias("ts_ok"))


NORMALIZE_TIMESTAMPS_SQL = f"{_WITH_TS} SELECT event_id, ts, ts IS NOT NULL AS ts_ok FROM h"


def model_calendar(ev: DataFrame) -> DataFrame:
    """Rows with a readable ``ts`` in the model's input layout (same for training
    and scoring): type, location, severity, month, short weekday, hour, label."""
    out = (ev.where(F.col("ts").isNotNull())
             .select("event_id",
                     F.col("event_type").alias("EventType"), F.col("location").alias("Location"),
                     F.col("severity").alias("Severity"),
                     year_month("ts").alias("Year_Month"), short_weekday("ts").alias("Day_of_Week"),
                     hour_of_day("ts").alias("Hour_of_Day"),
                     *([F.col("is_anomaly").alias("Is_Anomaly")] if "is_anomaly" in ev.columns else [])))
    return out


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's calendar features per history row; unreadable times set aside."""
    return model_calendar(_history(spark, data_dir))


CALENDAR_FEATURES_SQL = f"""
{_WITH_TS}
SELECT event_id, EventType, Location, Severity, strftime(ts, '%Y-%m') AS Year_Month,
       strftime(ts, '%a') AS Day_of_Week, CAST(hour(ts) AS INT) AS Hour_of_Day, Is_Anomaly
FROM h WHERE ts IS NOT NULL
"""


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, display month and sortable month key per history row."""
    ev = _history(spark, data_dir).where(F.col("ts").isNotNull())
    return ev.select("event_id", F.to_date("ts").alias("date"), month_label("ts").alias("month"),
                     year_month("ts").alias("year_month"))


MONTH_LABELS_SQL = f"""
{_WITH_TS}
SELECT event_id, CAST(ts AS DATE) AS date, strftime(ts, '%b-%y') AS month,
       strftime(ts, '%Y-%m') AS year_month FROM h WHERE ts IS NOT NULL
"""


def event_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and upper-case short weekday per history row."""
    ev = _history(spark, data_dir).where(F.col("ts").isNotNull())
    return ev.select("event_id", hour_of_day("ts").alias("hour"),
                     F.upper(short_weekday("ts")).alias("day"))


EVENT_HOUR_DAY_SQL = f"""
{_WITH_TS}
SELECT event_id, CAST(hour(ts) AS INT) AS hour, upper(strftime(ts, '%a')) AS day
FROM h WHERE ts IS NOT NULL
"""


def extended_calendar_columns(ev: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """event_id, the five calendar columns of ``ts``, then any ``keep`` columns."""
    return ev.select("event_id", hour_of_day("ts").alias("hour_of_day"), day_name("ts").alias("day_name"),
                     year_month("ts").alias("year_month"), F.to_date("ts").alias("date"),
                     time_of_day("ts").alias("time_of_day"), *(keep or []))


def extended_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, full weekday, month, date and time of day per history row."""
    return extended_calendar_columns(_history(spark, data_dir).where(F.col("ts").isNotNull()))


EXTENDED_CALENDAR_SQL = f"""
{_WITH_TS}
SELECT event_id, CAST(hour(ts) AS INT) AS hour_of_day, strftime(ts, '%A') AS day_name,
       strftime(ts, '%Y-%m') AS year_month, CAST(ts AS DATE) AS date,
       strftime(ts, '%H:%M:%S.%f') AS time_of_day
FROM h WHERE ts IS NOT NULL
"""


def history_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Check every history row against the domains.

    Writes the quarantine (one row per row and failed rule) and the clean
    rows with their parsed instant as Parquet tables under ``output``, and
    returns the quarantine.
    """
    ev = _history(spark, data_dir)
    out = output or run_dir(spark, "history_validation")
    write_parquet(rule_failures(ev), f"{out}/quarantine.parquet")
    write_parquet(clean_rows(ev), f"{out}/clean.parquet")
    return spark.read.parquet(f"{out}/quarantine.parquet")


_TYPES_SQL = ", ".join(f"'{t}'" for t in EVENT_TYPES)
_SEVERITIES_SQL = ", ".join(f"'{s}'" for s in SEVERITIES)

HISTORY_VALIDATION_SQL = rf"""
{_WITH_TS}
SELECT event_id, 'event_type' AS rule, EventType AS value FROM h
WHERE NOT coalesce(EventType IN ({_TYPES_SQL}), false)
UNION ALL
SELECT event_id, 'severity', Severity FROM h WHERE NOT coalesce(Severity IN ({_SEVERITIES_SQL}), false)
UNION ALL
SELECT event_id, 'location', Location FROM h
WHERE Location IS NULL OR Location = '' OR regexp_matches(Location, '^\s|\s$')
UNION ALL
SELECT event_id, 'timestamp', "Timestamp" FROM h WHERE ts IS NULL
"""


def observed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer places whose name occurs as a history location.

    The history is first reduced to its distinct locations (a partial
    aggregate), then the gazetteer is semi-joined to them; adaptive
    execution broadcasts whichever side proves small at run time.
    """
    gaz = read_table(spark, data_dir, "gazetteer")
    locations = _history(spark, data_dir).select("location").where(F.col("location").isNotNull()).distinct()
    return gaz.join(locations, gaz["name"] == locations["location"], "left_semi")


OBSERVED_CITIES_SQL = """
SELECT * FROM gazetteer g WHERE EXISTS (SELECT 1 FROM event_history e WHERE e.Location = g.name)
"""


def city_severity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer points with each location's mean severity and a marker size."""
    means = R.avg_severity(_history(spark, data_dir), "location")
    gaz = read_table(spark, data_dir, "gazetteer")
    joined = means.join(gaz, means["location"] == gaz["name"], "inner")
    return joined.select("location", "lon", "lat", "avg_severity",
                         (F.lit(100.0) * F.col("avg_severity")).alias("marker_size"))


CITY_SEVERITY_MAP_SQL = """
WITH m AS (SELECT Location AS location,
                  avg(CASE Severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END) AS a
           FROM event_history GROUP BY 1)
SELECT m.location, g.lon, g.lat, m.a AS avg_severity, 100.0 * m.a AS marker_size
FROM m JOIN gazetteer g ON g.name = m.location
"""


def predicted_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved predictions per predicted label; both labels always present."""
    return label_counts(read_table(spark, data_dir, "prediction_rows"))


def label_counts(pred: DataFrame) -> DataFrame:
    c = pred.agg(F.count_if(F.col("Is_Anomaly") == 0.0).alias("n0"),
                 F.count_if(F.col("Is_Anomaly") == 1.0).alias("n1"))
    rows = F.array(F.struct(F.lit(0).alias("is_anomaly"), F.col("n0").alias("n")),
                   F.struct(F.lit(1).alias("is_anomaly"), F.col("n1").alias("n")))
    return c.select(F.explode(rows).alias("_r")).select("_r.is_anomaly", "_r.n")


PREDICTED_LABEL_COUNTS_SQL = """
SELECT l AS is_anomaly, (SELECT count(*) FROM prediction_rows WHERE Is_Anomaly = l) AS n
FROM (VALUES (0), (1)) v(l)
"""


def rule_scored(ev: DataFrame) -> DataFrame:
    """A fixed rule standing in for a model: 1 for high-severity emergency incidents."""
    rule = F.coalesce((F.col("severity") == "high") & (F.col("event_type") == "emergency_incident"),
                      F.lit(False))
    return ev.select(F.col("is_anomaly").alias("label"), rule.cast("int").alias("prediction"))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision/recall/F1 of the rule-scored history."""
    return MET.weighted_from_counts(MET.confusion_counts(rule_scored(_history(spark, data_dir))))


_RULE_CTE_SQL = """
WITH s AS (SELECT Is_Anomaly AS y,
                  CASE WHEN Severity = 'high' AND EventType = 'emergency_incident' THEN 1 ELSE 0 END AS p
           FROM event_history),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp,
             count(*) FILTER (WHERE y = 0 AND p = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0)::DOUBLE AS fn,
             count(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tn,
             count(*)::DOUBLE AS n FROM s),
r AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0 FROM r)
"""

WEIGHTED_METRICS_SQL = _RULE_CTE_SQL + """
SELECT (tp + tn) / n AS accuracy,
       ((tn + fp) * p0 + (tp + fn) * p1) / n AS weighted_precision,
       ((tn + fp) * r0 + (tp + fn) * r1) / n AS weighted_recall,
       ((tn + fp) * f0 + (tp + fn) * f1) / n AS weighted_f1
FROM f
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and label-1 precision/recall/F1 of the rule-scored history."""
    return MET.binary_from_counts(MET.confusion_counts(rule_scored(_history(spark, data_dir))))


BINARY_METRICS_SQL = _RULE_CTE_SQL + "SELECT (tp + tn) / n AS accuracy, p1 AS precision, r1 AS recall, f1 FROM f"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled 2 x 2 counts of true against predicted label, rule-scored history."""
    return MET.confusion_matrix(rule_scored(_history(spark, data_dir)))


CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT Is_Anomaly AS y,
                  CASE WHEN Severity = 'high' AND EventType = 'emergency_incident' THEN 1 ELSE 0 END AS p
           FROM event_history)
SELECT g.label, g.prediction, (SELECT count(*) FROM s WHERE y = g.label AND p = g.prediction) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)
"""


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance and the weight negatives/positives that balances anomalies."""
    ev = read_table(spark, data_dir, "event_history")
    c = ev.agg(F.count(F.lit(1)).alias("n_rows"),
               F.count_if(F.col("Is_Anomaly") == 1).alias("n_pos"),
               F.count_if(F.col("Is_Anomaly") == 0).alias("n_neg"))
    return c.withColumn("pos_weight", F.try_divide(F.col("n_neg").cast("double"), F.col("n_pos")))


POSITIVE_CLASS_WEIGHT_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE Is_Anomaly = 1) AS n_pos,
       count(*) FILTER (WHERE Is_Anomaly = 0) AS n_neg,
       (count(*) FILTER (WHERE Is_Anomaly = 0))::DOUBLE / nullif(count(*) FILTER (WHERE Is_Anomaly = 1), 0)
         AS pos_weight
FROM event_history
"""


def approx_distinct_details_by_location(spark: SparkSession, data_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct detail texts per location (HyperLogLog++ sketch per group)."""
    ev = _history(spark, data_dir)
    return ev.groupBy("location").agg(F.approx_count_distinct("details", rsd).alias("n_details"))
