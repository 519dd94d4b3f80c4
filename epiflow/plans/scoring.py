"""Scoring collected events with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.timestamps import parse_event_time
from epiflow.plans.history import extended_calendar_columns, label_counts
from epiflow.plans.logs import parse_archive_lines
from epiflow.plans.messages import decode_messages
from epiflow.plans.model_store import MARKER, default_store
from epiflow.plans.models import ORDINAL_COLUMNS, latest_model, score_events, search_tree
from epiflow.operators.deep_trees import DecisionTree
from epiflow.operators.features import apply_ordinals
from epiflow.schema import PAYLOAD_SCHEMA
from epiflow.session import path_exists, run_dir, use_utc, write_text_file
from epiflow.sources.messages import DECODED_FIELDS
from epiflow.sources.sinks import read_csv, write_csv, write_parquet


def score_collected(spark: SparkSession, data_dir: str, events: DataFrame, output: str,
                    store: str | None = None) -> DataFrame:
    """Score ``events`` with the deployed model and write what the outbreak chart reads.

    Under ``output``: ``predictions.csv`` (with a header), ``label_counts.parquet``
    and ``unreadable.parquet``, the events without a readable time. A header
    line read as an event is left out of all of them. Returns the scored events.
    """
    header = F.coalesce((F.col("event_type") == "EventType") & (F.col("ts_text") == "Timestamp"), F.lit(False))
    events = events.where(~header)
    write_parquet(events.where("ts IS NULL"), f"{output}/unreadable.parquet")
    _, model = latest_model(spark, data_dir, store)
    scored = score_events(model, events.where("ts IS NOT NULL")).withColumnsRenamed(
        {"event_type": "EventType", "location": "Location", "severity": "Severity", "prediction": "Is_Anomaly"})
    write_parquet(scored, f"{output}/scored.parquet")
    scored = spark.read.parquet(f"{output}/scored.parquet")
    write_csv(scored.select("EventType", "Location", "Severity", "Is_Anomaly"), f"{output}/predictions.csv")
    write_parquet(label_counts(scored), f"{output}/label_counts.parquet")
    return scored


def score_event_archive(spark: SparkSession, data_dir: str, output: str | None = None,
                        store: str | None = None) -> DataFrame:
    """Score the CSV archive of collected events; malformed records are set aside under ``archive``."""
    out = output or run_dir(spark, "score_event_archive")
    events = parse_archive_lines(spark, data_dir, f"{out}/archive")
    return score_collected(spark, data_dir, events, out, store).select(
        "file", "first_line", "EventType", "Location", "Severity", "Is_Anomaly")


def score_event_files(spark: SparkSession, data_dir: str, path: str, output: str | None = None,
                      store: str | None = None) -> DataFrame:
    """Score CSV files of events, such as the archive that a stream writes, with or without header lines.

    ``path`` names files or folders with the columns EventType, Timestamp,
    Location, Severity and Details.
    """
    use_utc(spark)
    events = (read_csv(spark, path, PAYLOAD_SCHEMA, header=False).withColumnsRenamed(DECODED_FIELDS)
              .withColumn("ts", parse_event_time("ts_text")))
    return score_collected(spark, data_dir, events, output or run_dir(spark, "score_event_files"), store).select(
        "EventType", "Location", "Severity", "Is_Anomaly")


def saved_tree(spark: SparkSession, data_dir: str, store: str | None = None):
    """The grid search's best tree and its dictionaries, read back; searched and saved if there is none yet."""
    root = store or default_store(spark, data_dir, "deep_tree")
    if not path_exists(spark, f"{root}/{MARKER}"):
        tree, codes, _ = search_tree(spark, data_dir)
        tree.save(spark, f"{root}/tree.parquet")
        write_parquet(codes, f"{root}/dictionaries.parquet")
        write_text_file(spark, f"{root}/{MARKER}", "published")
    return DecisionTree.load(spark, f"{root}/tree.parquet", ORDINAL_COLUMNS), spark.read.parquet(f"{root}/dictionaries.parquet")


def score_with_saved_tree(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Score streamed events with the saved tree, coding their values by its dictionaries."""
    use_utc(spark)
    tree, codes = saved_tree(spark, data_dir, store)
    events = (decode_messages(spark, data_dir).where(F.col("decodable") & F.col("ts").isNotNull())
              .withColumn("event_id", F.struct("topic", "partition", "offset")))
    wide = extended_calendar_columns(events, keep=["event_type", "location", "severity"])
    scored = tree.score(apply_ordinals(wide, ORDINAL_COLUMNS, codes))
    return scored.select("event_id.*", *ORDINAL_COLUMNS, F.col("prediction").cast("int").alias("prediction"))
