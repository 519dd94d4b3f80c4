"""DuckDB statements of the feature jobs in :mod:`epiflow.plans.models`,
used by the tests as independent checks (views named after the tables)."""

from __future__ import annotations

from epiflow.functions.timestamps import duckdb_event_time

_TS = duckdb_event_time('"Timestamp"')
_CATEGORICAL = ("EventType", "Location", "Severity", "Day_of_Week", "Year_Month")

_ROWS = f"""
rows AS (SELECT event_id, EventType, Location, Severity, strftime(ts, '%Y-%m') AS Year_Month,
                strftime(ts, '%a') AS Day_of_Week, CAST(hour(ts) AS INT) AS Hour_of_Day, Is_Anomaly
         FROM (SELECT *, {_TS} AS ts FROM event_history) WHERE ts IS NOT NULL)"""


def _codes(c: str) -> str:
    return (f"codes_{c} AS (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS code "
            f"FROM rows WHERE {c} IS NOT NULL GROUP BY {c}), k_{c} AS (SELECT count(*) AS k FROM codes_{c})")


_INDEXED = "WITH " + _ROWS + ",\n" + ",\n".join(_codes(c) for c in _CATEGORICAL) + """,
indexed AS (SELECT r.event_id, r.Hour_of_Day, r.Is_Anomaly, """ + ", ".join(
    f"coalesce(codes_{c}.code, k_{c}.k) AS {c}_code, k_{c}.k AS {c}_k" for c in _CATEGORICAL) + \
    " FROM rows r " + " ".join(
    f"LEFT JOIN codes_{c} ON codes_{c}.v = r.{c} CROSS JOIN k_{c}" for c in _CATEGORICAL) + ")"

FREQUENCY_INDEX_SQL = _INDEXED + "\nSELECT event_id, " + ", ".join(
    f"CAST({c}_code AS DOUBLE) AS {c}_index" for c in _CATEGORICAL) + " FROM indexed"

FEATURE_VECTORS_SQL = _INDEXED + "\nSELECT event_id, " + " || ".join(
    f"list_transform(range({c}_k), lambda i: CASE WHEN i = {c}_code THEN 1.0 ELSE 0.0 END)" for c in _CATEGORICAL) + \
    " || [CAST(Hour_of_Day AS DOUBLE)] AS features, Is_Anomaly AS label FROM indexed"

_ORDINAL = ("hour_of_day", "day_name", "year_month", "date", "time_of_day", "event_type", "location", "severity")

_WIDE = f"""
wide AS (SELECT event_id, CAST(hour(ts) AS INT) AS hour_of_day, strftime(ts, '%A') AS day_name,
                strftime(ts, '%Y-%m') AS year_month, CAST(ts AS DATE) AS date,
                strftime(ts, '%H:%M:%S.%f') AS time_of_day, EventType AS event_type,
                Location AS location, Severity AS severity, Is_Anomaly AS is_anomaly
         FROM (SELECT *, {_TS} AS ts FROM event_history) WHERE ts IS NOT NULL)"""


def _ordinal(c: str) -> str:
    return (f"o_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INT) AS code "
            f"FROM (SELECT DISTINCT {c} AS v FROM wide WHERE {c} IS NOT NULL)), "
            f"ok_{c} AS (SELECT CAST(count(*) AS INT) AS k FROM o_{c})")


ORDINAL_ENCODE_SQL = "WITH " + _WIDE + ",\n" + ",\n".join(_ordinal(c) for c in _ORDINAL) + \
    "\nSELECT w.event_id, " + ", ".join(f"coalesce(o_{c}.code, ok_{c}.k) AS {c}" for c in _ORDINAL) + \
    ", w.is_anomaly FROM wide w " + " ".join(
        f"LEFT JOIN o_{c} ON o_{c}.v = w.{c} CROSS JOIN ok_{c}" for c in _ORDINAL)

_CORR_COLUMNS = _ORDINAL + ("is_anomaly",)

CORRELATION_MATRIX_SQL = "WITH enc AS (" + ORDINAL_ENCODE_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN "
    + ("1.0" if x == y else f"covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y}))")
    + " END AS r FROM enc"
    for x in _CORR_COLUMNS for y in _CORR_COLUMNS)
