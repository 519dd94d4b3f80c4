"""Report jobs over the labelled history.

Each job reads ``event_history`` from ``data_dir`` and returns one table
behind the report page.  The ``*_SQL`` constants state the same results in
DuckDB SQL over a view named ``event_history``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.functions.severity import severity_score
from epiflow.functions.timestamps import duckdb_event_time
from epiflow.operators import reports as R
from epiflow.operators.ordering import number_small
from epiflow.schema import EVENT_TYPES, REPORT_CITIES
from epiflow.session import use_utc
from epiflow.sources.tables import read_history, read_table

_TS = duckdb_event_time('"Timestamp"')
_WITH_TS = f"WITH h AS (SELECT *, {_TS} AS ts FROM event_history)"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_history(spark, data_dir)


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type."""
    return R.count_by(_history(spark, data_dir), "event_type")


COUNT_BY_TYPE_SQL = "SELECT EventType AS event_type, count(*) AS n FROM event_history GROUP BY 1"


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per location."""
    return R.count_by(_history(spark, data_dir), "location")


COUNT_BY_LOCATION_SQL = "SELECT Location AS location, count(*) AS n FROM event_history GROUP BY 1"


def count_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per severity."""
    return R.count_by(_history(spark, data_dir), "severity")


COUNT_BY_SEVERITY_SQL = "SELECT Severity AS severity, count(*) AS n FROM event_history GROUP BY 1"


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of events per type, location and severity."""
    ev = _history(spark, data_dir)
    return R.category_shares(ev, {"event_type": "event_type", "location": "location",
                                  "severity": "severity"})


CATEGORY_SHARES_SQL = """
WITH long AS (
  SELECT 'event_type' AS dimension, EventType AS value FROM event_history
  UNION ALL SELECT 'location', Location FROM event_history
  UNION ALL SELECT 'severity', Severity FROM event_history)
SELECT dimension, value, count(*) AS n,
       100.0 * count(*)::DOUBLE / (SELECT count(*) FROM event_history) AS pct
FROM long GROUP BY 1, 2
"""


def type_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled low/medium/high counts per event type."""
    return R.severity_crosstab(_history(spark, data_dir), "event_type")


TYPE_SEVERITY_CROSSTAB_SQL = """
SELECT EventType AS event_type,
       count(*) FILTER (WHERE Severity = 'low') AS low,
       count(*) FILTER (WHERE Severity = 'medium') AS medium,
       count(*) FILTER (WHERE Severity = 'high') AS high
FROM event_history GROUP BY 1
"""


def location_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled low/medium/high counts per location."""
    return R.severity_crosstab(_history(spark, data_dir), "location")


LOCATION_SEVERITY_CROSSTAB_SQL = """
SELECT Location AS location,
       count(*) FILTER (WHERE Severity = 'low') AS low,
       count(*) FILTER (WHERE Severity = 'medium') AS medium,
       count(*) FILTER (WHERE Severity = 'high') AS high
FROM event_history GROUP BY 1
"""


def avg_severity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severity score per location."""
    return R.avg_severity(_history(spark, data_dir), "location")


_SCORE_SQL = "CASE Severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END"

AVG_SEVERITY_BY_LOCATION_SQL = f"""
SELECT Location AS location, avg({_SCORE_SQL}) AS avg_severity FROM event_history GROUP BY 1
"""


def severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per severity and hour of day, numbered by severity text then hour."""
    return R.severity_by_hour(_history(spark, data_dir))


SEVERITY_BY_HOUR_SQL = f"""
{_WITH_TS}
SELECT Severity AS severity, CAST(hour(ts) AS INT) AS hour, count(*) AS n,
       CAST(row_number() OVER (ORDER BY Severity ASC NULLS FIRST, hour(ts)) AS INT) AS position
FROM h WHERE ts IS NOT NULL GROUP BY Severity, hour(ts)
"""


def distinct_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severity values present, exactly as stored."""
    return R.distinct_values(_history(spark, data_dir), "severity")


DISTINCT_SEVERITIES_SQL = "SELECT DISTINCT Severity AS severity FROM event_history"


def location_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations by event count, most frequent first."""
    return R.frequency_rank(_history(spark, data_dir), "location")


LOCATION_FREQUENCY_RANK_SQL = """
SELECT Location AS location, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Location ASC NULLS LAST) AS INT) AS position
FROM event_history GROUP BY 1
"""


def monthly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts per event type in chronological order."""
    counts = R.monthly_counts(_history(spark, data_dir), "event_type")
    # At most (distinct types x months) rows.
    return number_small(counts, F.col("year_month").asc(), F.col("event_type").asc_nulls_first())


_MONTH_SQL = "strftime(ts, '%Y-%m')"
_MONTH_LABEL_SQL = "strftime(ts, '%b-%y')"

MONTHLY_BY_TYPE_SQL = f"""
{_WITH_TS}
SELECT EventType AS event_type, {_MONTH_SQL} AS year_month, min({_MONTH_LABEL_SQL}) AS month,
       count(*) AS n,
       CAST(row_number() OVER (ORDER BY {_MONTH_SQL}, EventType ASC NULLS FIRST) AS INT) AS position
FROM h WHERE ts IS NOT NULL GROUP BY EventType, {_MONTH_SQL}
"""


def monthly_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts per location and event type."""
    return R.monthly_counts(_history(spark, data_dir), "location", "event_type")


MONTHLY_BY_LOCATION_TYPE_SQL = f"""
{_WITH_TS}
SELECT Location AS location, EventType AS event_type, {_MONTH_SQL} AS year_month,
       min({_MONTH_LABEL_SQL}) AS month, count(*) AS n
FROM h WHERE ts IS NOT NULL GROUP BY Location, EventType, {_MONTH_SQL}
"""


def monthly_trend_slice(spark: SparkSession, data_dir: str,
                        types: tuple[str, ...] = EVENT_TYPES,
                        locations: tuple[str, ...] = REPORT_CITIES) -> DataFrame:
    """The monthly location-by-type trend restricted to chosen types and cities.

    The restriction is applied to the events, before grouping, so it reaches
    the Parquet scan as pushed ``IN`` filters.
    """
    ev = _history(spark, data_dir).where(F.col("event_type").isin(list(types))
                                         & F.col("location").isin(list(locations)))
    return R.monthly_counts(ev, "location", "event_type")


MONTHLY_TREND_SLICE_SQL = f"""
{_WITH_TS}
SELECT Location AS location, EventType AS event_type, {_MONTH_SQL} AS year_month,
       min({_MONTH_LABEL_SQL}) AS month, count(*) AS n
FROM h WHERE ts IS NOT NULL
  AND EventType IN ({", ".join("'" + t + "'" for t in EVENT_TYPES)})
  AND Location IN ({", ".join("'" + c + "'" for c in REPORT_CITIES)})
GROUP BY Location, EventType, {_MONTH_SQL}
"""


def outbreaks_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past outbreaks (anomalous rows) per location."""
    return R.count_by(R.outbreaks(_history(spark, data_dir)), "location")


OUTBREAKS_BY_LOCATION_SQL = """
SELECT Location AS location, count(*) AS n FROM event_history WHERE Is_Anomaly = 1 GROUP BY 1
"""


def monthly_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past outbreaks per month, in chronological order."""
    counts = R.monthly_counts(R.outbreaks(_history(spark, data_dir)))
    # One row per month.
    return number_small(counts, "year_month")


MONTHLY_OUTBREAKS_SQL = f"""
{_WITH_TS}
SELECT {_MONTH_SQL} AS year_month, min({_MONTH_LABEL_SQL}) AS month, count(*) AS n,
       CAST(row_number() OVER (ORDER BY {_MONTH_SQL}) AS INT) AS position
FROM h WHERE ts IS NOT NULL AND Is_Anomaly = 1 GROUP BY {_MONTH_SQL}
"""


def weekday_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per full weekday name and location."""
    return R.weekday_by_location(_history(spark, data_dir))


WEEKDAY_BY_LOCATION_SQL = f"""
{_WITH_TS}
SELECT strftime(ts, '%A') AS day_name, Location AS location, count(*) AS n
FROM h WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def outbreak_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past outbreak with its location and time."""
    return R.outbreaks(_history(spark, data_dir)).select("event_id", "location", "ts")


OUTBREAK_TIMELINE_SQL = f"""
{_WITH_TS}
SELECT event_id, Location AS location, ts FROM h WHERE Is_Anomaly = 1
"""


def outbreak_episodes(spark: SparkSession, data_dir: str, gap_hours: int = 24) -> DataFrame:
    """Outbreak reports of a location that follow within ``gap_hours`` on one another, joined into episodes.

    Sessions merge map-side first, so a location with most of the reports
    sends few rows through the shuffle.
    """
    reports = R.outbreaks(_history(spark, data_dir)).where(F.col("ts").isNotNull())
    # One microsecond more: reports exactly the gap apart still belong together.
    return (reports.groupBy("location", F.session_window("ts", f"{gap_hours * 3600 * 1_000_000 + 1} microseconds"))
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n"))
            .select("location", "start_ts", "end_ts", "n"))


OUTBREAK_EPISODES_SQL = f"""
{_WITH_TS}, reports AS (
  SELECT Location AS location, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY Location ORDER BY ts) <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS first
  FROM h WHERE Is_Anomaly = 1 AND ts IS NOT NULL),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY location ORDER BY ts, first DESC ROWS UNBOUNDED PRECEDING) AS episode FROM reports)
SELECT location, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n FROM numbered GROUP BY location, episode
"""


def anomaly_rate_by_location_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and month: events, anomalous events and their ratio."""
    return R.anomaly_rate(_history(spark, data_dir), "location")


ANOMALY_RATE_BY_LOCATION_MONTH_SQL = f"""
{_WITH_TS}
SELECT Location AS location, {_MONTH_SQL} AS year_month, count(*) AS n,
       count(*) FILTER (WHERE Is_Anomaly = 1) AS anomalies,
       (count(*) FILTER (WHERE Is_Anomaly = 1))::DOUBLE / count(*) AS rate
FROM h WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def cumulative_severity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked counts per event type, from high down to low."""
    levels = F.array(F.lit("high"), F.lit("medium"), F.lit("low"))
    return R.cumulative_severity(_history(spark, data_dir), "event_type", levels)


CUMULATIVE_SEVERITY_BY_TYPE_SQL = """
WITH levels(severity, pos) AS (VALUES ('high', 0), ('medium', 1), ('low', 2)),
types AS (SELECT DISTINCT EventType AS event_type FROM event_history),
grid AS (SELECT t.event_type, l.severity, l.pos,
                (SELECT count(*) FROM event_history e
                 WHERE e.EventType IS NOT DISTINCT FROM t.event_type AND e.Severity = l.severity) AS n
         FROM types t, levels l)
SELECT event_type, severity, n,
       CAST(sum(n) OVER (PARTITION BY event_type ORDER BY pos) - n AS BIGINT) AS lower,
       CAST(sum(n) OVER (PARTITION BY event_type ORDER BY pos) AS BIGINT) AS upper
FROM grid
"""


def cumulative_severity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked counts per location over every severity value present, in text order."""
    ev = _history(spark, data_dir)
    # The sorted set of severity values is one scalar, evaluated once as a subquery.
    levels = (ev.where(F.col("severity").isNotNull())
                .agg(F.array_sort(F.collect_set("severity")).alias("levels"))
                .scalar())
    return R.cumulative_severity(ev, "location", levels)


CUMULATIVE_SEVERITY_BY_LOCATION_SQL = """
WITH levels AS (SELECT severity, row_number() OVER (ORDER BY severity) AS pos
                FROM (SELECT DISTINCT Severity AS severity FROM event_history WHERE Severity IS NOT NULL)),
locs AS (SELECT DISTINCT Location AS location FROM event_history),
counts AS (SELECT Location AS location, Severity AS severity, count(*) AS n
           FROM event_history WHERE Severity IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT l.location, v.severity, v.pos, coalesce(c.n, 0) AS n
         FROM locs l CROSS JOIN levels v
         LEFT JOIN counts c ON c.location IS NOT DISTINCT FROM l.location AND c.severity = v.severity)
SELECT location, severity, n,
       CAST(sum(n) OVER (PARTITION BY location ORDER BY pos) - n AS BIGINT) AS lower,
       CAST(sum(n) OVER (PARTITION BY location ORDER BY pos) AS BIGINT) AS upper
FROM grid
"""


def severity_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's severity and its ordinal score."""
    ev = _history(spark, data_dir)
    return ev.select("event_id", "severity", severity_score("severity").alias("severity_score"))


SEVERITY_SCORE_SQL = f"SELECT event_id, Severity AS severity, {_SCORE_SQL} AS severity_score FROM event_history"


def history_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest event_id, numbered; a top-n, not a sample."""
    raw = read_table(spark, data_dir, "event_history")
    first = raw.orderBy("event_id").limit(n)
    return number_small(first, "event_id").select("position", *raw.columns)


HISTORY_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_id) AS INT) AS position, *
FROM event_history ORDER BY event_id LIMIT 5
"""


def outbreak_rate_spikes(spark: SparkSession, data_dir: str, factor: float = 2.0,
                         min_anomalies: int = 3) -> DataFrame:
    """Location-months whose anomaly rate stands out against the location's past year.

    baseline_rate is the anomaly share over the location's previous twelve
    calendar months (null without history).  is_spike marks months with at
    least ``min_anomalies`` anomalies and a rate of at least ``factor`` times
    the baseline.  The window runs over the monthly aggregate, so each
    location's group holds one row per month.
    """
    rates = R.anomaly_rate(_history(spark, data_dir), "location")
    month_no = (F.substring("year_month", 1, 4).cast("int") * 12
                + F.substring("year_month", 6, 2).cast("int"))
    past = Window.partitionBy("location").orderBy("_m").rangeBetween(-12, -1)
    out = (rates.withColumn("_m", month_no)
                .withColumn("baseline_rate", F.try_divide(F.sum("anomalies").over(past).cast("double"),
                                                          F.sum("n").over(past)))
                .withColumn("is_spike", F.coalesce(
                    (F.col("anomalies") >= min_anomalies)
                    & (F.col("rate") >= F.lit(factor) * F.col("baseline_rate")), F.lit(False))))
    return out.select("location", "year_month", "n", "anomalies", "rate", "baseline_rate", "is_spike")


OUTBREAK_RATE_SPIKES_SQL = f"""
{_WITH_TS},
r AS (SELECT Location AS location, {_MONTH_SQL} AS year_month, count(*) AS n,
             count(*) FILTER (WHERE Is_Anomaly = 1) AS anomalies,
             (count(*) FILTER (WHERE Is_Anomaly = 1))::DOUBLE / count(*) AS rate
      FROM h WHERE ts IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT) AS mno FROM r),
b AS (SELECT *, (sum(anomalies) OVER w)::DOUBLE / nullif(sum(n) OVER w, 0) AS baseline_rate
      FROM m WINDOW w AS (PARTITION BY location ORDER BY mno RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT location, year_month, n, anomalies, rate, baseline_rate,
       coalesce(anomalies >= 3 AND rate >= 2.0 * baseline_rate, false) AS is_spike
FROM b
"""
