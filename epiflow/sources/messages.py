"""Broker envelopes: landing them once and decoding their JSON payloads.

The same functions serve a batch read of landed envelopes and a streaming
read of the topic (or of files of envelopes): all are column expressions,
except :func:`distinct_envelopes`, which is a keyed de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.timestamps import parse_event_time
from epiflow.schema import ENVELOPE_SCHEMA, PAYLOAD_SCHEMA

MESSAGE_KEY = ["topic", "partition", "offset"]

# Payload key -> decoded column.
DECODED_FIELDS = {"EventType": "event_type", "Timestamp": "ts_text", "Location": "location",
                  "Severity": "severity", "Details": "details"}


def read_envelopes(spark: SparkSession, data_dir: str, table: str = "health_messages") -> DataFrame:
    """Landed envelopes (batch), with the declared envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def distinct_envelopes(env: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); landed copies of a message are identical."""
    return env.dropDuplicates(MESSAGE_KEY)


def is_decodable(value: Column) -> Column:
    """Non-null, valid UTF-8 and exactly one JSON object.

    The text is parsed strictly as the only element of an array, so raw control
    characters, single quotes, text after the object and a second object all
    fail, and so does an object that names a key twice.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")))
    one_object = (F.schema_of_variant(parsed).startswith("ARRAY<OBJECT<")
                  & F.try_variant_get(parsed, "$[1]", "variant").isNull())
    return F.coalesce(value.isNotNull() & F.is_valid_utf8(value) & one_object, F.lit(False))


def decode(env: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelopes -> ``decodable`` flag, event fields, parsed ``ts`` and ``bad_value``.

    Fields are taken by exact, case-sensitive key; a missing key or JSON null
    gives null; other keys are ignored; strings are kept unchanged.  For an
    undecodable message every event field is null and ``bad_value`` holds
    its original bytes.
    """
    keep = keep if keep is not None else list(env.columns)
    ok = is_decodable(F.col("value"))
    payload = F.from_json(F.col("value").cast("string"), PAYLOAD_SCHEMA)
    staged = env.select(*keep, ok.alias("decodable"), payload.alias("_payload"),
                        *([] if "value" in keep else [F.col("value").alias("_value")]))
    raw = F.col("value") if "value" in keep else F.col("_value")
    fields = [F.when(F.col("decodable"), F.col("_payload").getField(src)).alias(dst)
              for src, dst in DECODED_FIELDS.items()]
    out = staged.select(*keep, "decodable", *fields,
                        F.when(~F.col("decodable"), raw).alias("bad_value"))
    return out.withColumn("ts", parse_event_time("ts_text"))


def decoded_messages(env: DataFrame) -> DataFrame:
    """Distinct envelopes decoded, in the column order of the decode report."""
    d = decode(distinct_envelopes(env), keep=["topic", "partition", "offset"])
    return d.select("topic", "partition", "offset", "decodable", "event_type", "ts_text", "ts",
                    "location", "severity", "details", "bad_value")


def decodable_events(env: DataFrame, keep: list[str]) -> DataFrame:
    """Only the decodable messages, with ``keep`` envelope columns and event fields."""
    return decode(env, keep=keep).where(F.col("decodable")).drop("decodable", "bad_value")


def delivery_delay_seconds() -> Column:
    """Broker time minus event time, in seconds with microseconds."""
    return (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
