"""Batch jobs over text logs: the positional counters, word count, merging
of partial counts and reading back the CSV archive.

Jobs whose point is the files they write (counters, archive
reader) write them under ``output`` -- by default a fresh folder under the
session's checkpoint root -- and return the result read from the written
Parquet copy, so the returned DataFrame does not recompute the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.session import run_dir, use_utc
from epiflow.sources import archive as A
from epiflow.sources import lines as L
from epiflow.sources.sinks import write_key_counts, write_parquet, write_summary
from epiflow.sources.tables import read_table

_STRIP_SQL = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"


def positional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event-log line split by position, with header/short flags."""
    return L.positional_fields(read_table(spark, data_dir, "event_log_lines"))


POSITIONAL_FIELDS_SQL = f"""
WITH p AS (SELECT file, line_no, string_split({_STRIP_SQL}, ',') AS pieces FROM event_log_lines)
SELECT file, line_no, CAST(len(pieces) AS INT) AS n_fields,
       CASE WHEN len(pieces) > 1 THEN pieces[2] END AS event_type,
       CASE WHEN len(pieces) > 3 THEN pieces[4] END AS location,
       coalesce(len(pieces) > 1 AND pieces[2] = 'EventType', false) AS is_header,
       len(pieces) < 4 AS is_short
FROM p
"""


def _counter(spark: SparkSession, data_dir: str, position: int, header: str,
             name: str, output: str | None) -> DataFrame:
    out = output or run_dir(spark, name)
    counts = L.count_position(read_table(spark, data_dir, "event_log_lines"), position, header)
    write_parquet(counts, f"{out}/counts.parquet")
    stored = spark.read.parquet(f"{out}/counts.parquet")
    kept, skipped = L.split_skipped(stored)
    write_key_counts(kept, f"{out}/part-files")
    write_summary(spark, f"{out}/summary.json",
                  {"skipped_short_lines": int(skipped.first()["skipped_short_lines"])})
    return kept


def event_type_counter(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Events per type from field 1 of the event log; writes key<TAB>count files."""
    return _counter(spark, data_dir, 1, "EventType", "event_type_counter", output)


def _counter_sql(index: int, header: str) -> str:
    return f"""
WITH p AS (SELECT string_split({_STRIP_SQL}, ',') AS pieces FROM event_log_lines)
SELECT pieces[{index + 1}] AS key, count(*) AS n FROM p
WHERE len(pieces) > {index} AND pieces[{index + 1}] <> '{header}' GROUP BY 1
"""


EVENT_TYPE_COUNTER_SQL = _counter_sql(1, "EventType")


def location_counter(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Events per location from field 3 of the event log; writes key<TAB>count files."""
    return _counter(spark, data_dir, 3, "Location", "location_counter", output)


LOCATION_COUNTER_SQL = _counter_sql(3, "Location")


def log_word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word frequencies over every line of the event log; writes word<TAB>count files."""
    out = output or run_dir(spark, "word_count")
    counts = L.word_count(read_table(spark, data_dir, "event_log_lines"))
    write_parquet(counts, f"{out}/counts.parquet")
    stored = spark.read.parquet(f"{out}/counts.parquet")
    write_key_counts(stored, f"{out}/part-files", key="word")
    return stored


LOG_WORD_COUNT_SQL = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(line, '[ \t\r\n\f]+')) AS word FROM event_log_lines)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1
"""


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum partial key<TAB>count lines per key, skipping invalid counts."""
    return L.merge_counts(read_table(spark, data_dir, "count_lines"))


MERGE_PARTIAL_COUNTS_SQL = rf"""
WITH p AS (SELECT string_split({_STRIP_SQL}, chr(9)) AS parts FROM count_lines),
     kv AS (SELECT parts[1] AS key, regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS raw
            FROM p WHERE len(parts) = 2)
SELECT key, CAST(sum(TRY_CAST(raw AS BIGINT)) AS BIGINT) AS n FROM kv
WHERE regexp_matches(raw, '^[+-]?[0-9]+$') AND TRY_CAST(raw AS BIGINT) IS NOT NULL
  AND key NOT IN ('EventType', 'Location')
GROUP BY 1
"""


def parse_archive_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read the CSV archive back into events; malformed records are quarantined.

    Writes ``events`` and ``rejects`` Parquet tables under ``output`` and
    returns the events.
    """
    use_utc(spark)
    out = output or run_dir(spark, "archive_reader")
    parsed = A.parse_archive(read_table(spark, data_dir, "archive_lines"))
    write_parquet(parsed, f"{out}/records.parquet")
    records = spark.read.parquet(f"{out}/records.parquet")
    write_parquet(A.archive_rejects(records), f"{out}/rejects.parquet")
    write_parquet(A.archive_events(records), f"{out}/events.parquet")
    return spark.read.parquet(f"{out}/events.parquet")
