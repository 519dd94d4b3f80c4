"""Batch readers for the Parquet tables of a data folder.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder.
Known tables are read with their declared schema, so a file with other
column types fails at the boundary instead of deep inside a job; column
pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.timestamps import parse_event_time
from epiflow.schema import (ENVELOPE_SCHEMA, GAZETTEER_SCHEMA, HISTORY_COLUMNS, HISTORY_SCHEMA,
                            LINE_SCHEMA, MESSAGE_LABEL_SCHEMA, PREDICTION_SCHEMA, TRAIN_ROW_SCHEMA)

DECLARED = {
    "event_history": HISTORY_SCHEMA,
    "health_messages": ENVELOPE_SCHEMA,
    "message_labels": MESSAGE_LABEL_SCHEMA,
    "train_rows": TRAIN_ROW_SCHEMA,
    "archive_lines": LINE_SCHEMA,
    "event_log_lines": LINE_SCHEMA,
    "count_lines": LINE_SCHEMA,
    "prediction_rows": PREDICTION_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def history_events(raw: DataFrame) -> DataFrame:
    """History export -> events with snake_case columns and a parsed ``ts``.

    ``ts`` is null when the text is unreadable; such rows are kept here and
    each job decides whether to set them aside.
    """
    cols = [F.col(src).alias(dst) for src, dst in HISTORY_COLUMNS.items() if src in raw.columns]
    out = raw.select(*cols)
    if "ts_text" in out.columns:
        out = out.withColumn("ts", parse_event_time("ts_text"))
    return out


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled history as events (see :func:`history_events`)."""
    return history_events(read_table(spark, data_dir, "event_history"))
