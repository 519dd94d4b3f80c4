"""Batch jobs over landed broker envelopes (``health_messages``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.calendar import hour_of_day, short_weekday, year_month
from epiflow.functions.timestamps import duckdb_event_time
from epiflow.operators.routing import unrouted
from epiflow.session import use_utc
from epiflow.sources import messages as M
from epiflow.sources.tables import read_table

# DuckDB: distinct envelopes and their decoded fields, shared by the checks below.
DECODED_CTE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM health_messages),
t AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS txt FROM m),
d AS (SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt) AND try(json_type(txt)) = 'OBJECT', false)
               AS decodable FROM t),
j AS (SELECT *, CASE WHEN decodable THEN txt END AS js FROM d),
e AS (SELECT topic, "partition", "offset", "timestamp", decodable,
             try(js->>'EventType') AS event_type, try(js->>'Timestamp') AS ts_text,
             try(js->>'Location') AS location, try(js->>'Severity') AS severity, try(js->>'Details') AS details,
             CASE WHEN NOT decodable THEN value END AS bad_value
      FROM j),
ev AS (SELECT *, {duckdb_event_time('ts_text')} AS ts FROM e)
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct envelopes with typed event columns and a decodable flag."""
    use_utc(spark)
    return M.decoded_messages(M.read_envelopes(spark, data_dir))


DECODE_MESSAGES_SQL = DECODED_CTE_SQL + """
SELECT topic, "partition", "offset", decodable, event_type, ts_text, ts, location, severity,
       details, bad_value FROM ev
"""


def unrouted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routing rule, every decodable message value the rule did not route."""
    env = M.distinct_envelopes(M.read_envelopes(spark, data_dir))
    events = M.decodable_events(env, keep=["partition", "offset"])
    return unrouted(events).select("partition", "offset", "rule", "value")


UNROUTED_EVENTS_SQL = DECODED_CTE_SQL + """
SELECT "partition", "offset", 'event_type' AS rule, event_type AS value FROM ev
WHERE decodable AND event_type IS DISTINCT FROM 'hospital_admission'
  AND event_type IS DISTINCT FROM 'emergency_incident' AND event_type IS DISTINCT FROM 'vaccination'
UNION ALL
SELECT "partition", "offset", 'severity', severity FROM ev
WHERE decodable AND severity IS DISTINCT FROM 'high'
  AND severity IS DISTINCT FROM 'medium' AND severity IS DISTINCT FROM 'low'
"""


def training_rows_from_events(events: DataFrame, label: Column | None = None, *more: Column) -> DataFrame:
    """Decoded events with a readable ``ts`` in the training-row layout, with ``label`` (else 0) and ``more`` columns."""
    return (events.where(F.col("ts").isNotNull())
                  .select(F.col("event_type").alias("EventType"), F.col("location").alias("Location"),
                          F.col("severity").alias("Severity"), year_month("ts").alias("Year_Month"),
                          short_weekday("ts").alias("Day_of_Week"),
                          hour_of_day("ts").alias("Hour_of_Day"),
                          (F.lit(0) if label is None else label).alias("Is_Anomaly"), *more))


def append_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus streamed events under a placeholder label 0."""
    use_utc(spark)
    given = read_table(spark, data_dir, "train_rows")
    columns = ["EventType", "Location", "Severity", "Year_Month", "Day_of_Week",
               "Hour_of_Day", "Is_Anomaly"]
    env = M.distinct_envelopes(M.read_envelopes(spark, data_dir))
    new = training_rows_from_events(M.decodable_events(env, keep=[]))
    return (given.select(*columns).withColumn("label_source", F.lit("given"))
                 .unionByName(new.withColumn("label_source", F.lit("placeholder"))))


APPEND_TRAINING_ROWS_SQL = DECODED_CTE_SQL + """
SELECT EventType, Location, Severity, Year_Month, Day_of_Week, Hour_of_Day, Is_Anomaly,
       'given' AS label_source FROM train_rows
UNION ALL
SELECT event_type, location, severity, strftime(ts, '%Y-%m'), strftime(ts, '%a'),
       CAST(hour(ts) AS INT), 0, 'placeholder' FROM ev WHERE decodable AND ts IS NOT NULL
"""


def delivery_delay_quantiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of delivery delay per event type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so each
    group costs a bounded amount of memory whatever its size; with the
    default accuracy the rank error is at most n / 10,000.
    """
    use_utc(spark)
    env = M.distinct_envelopes(M.read_envelopes(spark, data_dir))
    events = M.decodable_events(env, keep=["timestamp"]).where(F.col("ts").isNotNull())
    q = F.percentile_approx(M.delivery_delay_seconds(), [0.5, 0.9, 0.99], accuracy)
    agg = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("event_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


DRIFT_FEATURES = ["EventType", "Location", "Severity", "Day_of_Week", "Hour_of_Day"]


def _feature_values(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows per ``keys``, feature and value; null is a value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in DRIFT_FEATURES])
    return (rows.select(*keys, F.explode(pairs).alias("_p")).groupBy(*keys, "_p.feature", "_p.value")
            .agg(F.count("*").cast("decimal(18,0)").alias("n")))


def training_stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and model input, how far streamed events lie from the training rows.

    ``distance`` is the total variation distance of the two shares: 1 less
    what they have in common. ``unknown_share`` is the part of the events
    whose value is null or not in the training rows. Counts stay exact until
    the last division.
    """
    use_utc(spark)
    given = read_table(spark, data_dir, "train_rows")
    n_given = F.lit(given.count()).cast("decimal(18,0)")
    env = M.distinct_envelopes(M.read_envelopes(spark, data_dir))
    events = training_rows_from_events(M.decodable_events(env, keep=[]))
    known = _feature_values(given).select(F.col("feature").alias("_f"), F.col("value").alias("_v"), F.col("n").alias("k"))
    sent = _feature_values(events, "Year_Month")
    met = sent.join(known, (F.col("feature") == F.col("_f")) & F.col("value").eqNullSafe(F.col("_v")), "left")
    totals = sent.groupBy("Year_Month", "feature").agg(F.sum("n").cast("decimal(18,0)").alias("total"))
    both = met.join(totals, ["Year_Month", "feature"])
    # The smaller of the two shares, n / total and k / n_given, times total * n_given.
    common = F.sum(F.least(F.col("n") * n_given, F.coalesce("k", F.lit(0).cast("decimal(18,0)")) * F.col("total")))
    unknown = F.sum(F.when(F.col("value").isNull() | F.col("k").isNull(), F.col("n")).otherwise(F.lit(0)))
    return (both.groupBy(F.col("Year_Month").alias("year_month"), "feature", "total")
            .agg(common.alias("_common"), unknown.alias("_unknown"))
            .withColumn("_all", F.col("total") * n_given)
            .select("year_month", "feature", F.col("total").cast("long").alias("n"),
                    F.try_divide((F.col("_all") - F.col("_common")).cast("double"), F.col("_all").cast("double")).alias("distance"),
                    F.when(n_given > 0, F.col("_unknown").cast("double") / F.col("total").cast("double")).alias("unknown_share")))


_FEATURE_NAMES_SQL = ", ".join(f"'{c}'" for c in DRIFT_FEATURES)

TRAINING_STREAM_DRIFT_SQL = DECODED_CTE_SQL + f""",
s AS (SELECT strftime(ts, '%Y-%m') AS ym, unnest([{_FEATURE_NAMES_SQL}]) AS f,
             unnest([event_type, location, severity, strftime(ts, '%a'), CAST(hour(ts) AS VARCHAR)]) AS v
      FROM ev WHERE decodable AND ts IS NOT NULL),
a AS (SELECT ym, f, v, count(*) AS n FROM s GROUP BY ALL),
months AS (SELECT ym, f, sum(n) AS n FROM a GROUP BY ALL),
trained AS (SELECT unnest([{_FEATURE_NAMES_SQL}]) AS f,
             unnest([EventType, Location, Severity, Day_of_Week, CAST(Hour_of_Day AS VARCHAR)]) AS v FROM train_rows),
g AS (SELECT f, v, count(*) AS k FROM trained GROUP BY ALL),
u AS (SELECT ym, m.f, v FROM months m JOIN g ON g.f = m.f UNION SELECT ym, f, v FROM a)
SELECT u.ym AS year_month, u.f AS feature, CAST(any_value(m.n) AS BIGINT) AS n,
       sum(abs(coalesce(a.n, 0) / m.n - coalesce(g.k, 0) / (SELECT count(*) FROM train_rows))) / 2 AS distance,
       sum(CASE WHEN u.v IS NULL OR g.k IS NULL THEN coalesce(a.n, 0) ELSE 0 END) / any_value(m.n) AS unknown_share
FROM u JOIN months m ON m.ym = u.ym AND m.f = u.f
LEFT JOIN a ON a.ym = u.ym AND a.f = u.f AND a.v IS NOT DISTINCT FROM u.v
LEFT JOIN g ON g.f = u.f AND g.v IS NOT DISTINCT FROM u.v
GROUP BY 1, 2
"""
