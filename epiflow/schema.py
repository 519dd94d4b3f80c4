"""Declared schemas, column names and the event domains.

External names (those of the history export and of the JSON payload) are
mapped to snake_case columns once, at the boundary; every operator works on
the snake_case names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six event types of the domain.
EVENT_TYPES = ("health_mention", "routine_checkup", "vaccination",
               "general_health_report", "hospital_admission", "emergency_incident")

# Ordinal severity levels and their scores: low 1, medium 2, high 3.
SEVERITY_SCORES = {"low": 1, "medium": 2, "high": 3}
SEVERITIES = tuple(SEVERITY_SCORES)

# The eight cities the monthly trend charts are drawn for.
REPORT_CITIES = ("Los Angeles", "Berlin", "Tokyo", "Paris", "Chicago",
                 "Bordeaux", "New York", "Boston")

# Routing rules: event types and severities that have a topic of their own.
ROUTED_TYPES = ("hospital_admission", "emergency_incident", "vaccination")
ROUTED_SEVERITIES = ("high", "medium", "low")

# Keys of the JSON payload, and of the history export's columns.
PAYLOAD_KEYS = ("EventType", "Timestamp", "Location", "Severity", "Details")

# History export name -> our column name.
HISTORY_COLUMNS = {
    "event_id": "event_id",
    "EventType": "event_type",
    "Timestamp": "ts_text",
    "Location": "location",
    "Severity": "severity",
    "Details": "details",
    "Is_Anomaly": "is_anomaly",
}

HISTORY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("EventType", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Severity", T.StringType()),
    T.StructField("Details", T.StringType()),
    T.StructField("Is_Anomaly", T.IntegerType()),
])

# The landed broker envelope (Spark's Kafka source schema).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PAYLOAD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS])

TRAIN_ROW_SCHEMA = T.StructType([
    T.StructField("EventType", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Severity", T.StringType()),
    T.StructField("Year_Month", T.StringType()),
    T.StructField("Day_of_Week", T.StringType()),
    T.StructField("Hour_of_Day", T.IntegerType()),
    T.StructField("Is_Anomaly", T.IntegerType()),
])

MESSAGE_LABEL_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("Is_Anomaly", T.IntegerType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("EventType", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Severity", T.StringType()),
    T.StructField("Is_Anomaly", T.DoubleType()),
])

# Model inputs: the categorical columns in feature-vector order, then the hour.
MODEL_CATEGORICAL = ("EventType", "Location", "Severity", "Day_of_Week", "Year_Month")
MODEL_NUMERIC = "Hour_of_Day"
LABEL = "Is_Anomaly"
