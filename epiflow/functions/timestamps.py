"""Reading event instants written as text in several shapes.

Readable text is either ISO-like -- ``yyyy-MM-dd``, ``T`` or one space,
``HH:mm:ss``, optionally ``.`` and 1-6 fraction digits, optionally ``Z`` or a
``+hh:mm``/``-hh:mm`` offset -- or US style ``MM/dd/yyyy HH:mm``.  Text
without a zone is UTC.  The date and time must exist (no 30 February, no
hour 24).  Anything else, and null, reads as null.

The shape is checked with an anchored regular expression first, because
Spark's datetime patterns alone would accept variants the rule does not
(single-digit fields, trailing text).  Parsing itself is the JVM's strict
resolver via ``try_to_timestamp``, so impossible dates give null instead of
an error under ANSI mode.  All of it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"
US_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"


def parse_event_time(text: Column | str) -> Column:
    """Event-time text -> TIMESTAMP (an instant), null when unreadable.

    One anchored match decides the shape; for ISO-like text a single
    regex replace lays out ``date time.fraction|zone``, the fraction is
    padded to six digits by cutting at a fixed width, and the zone
    defaults to UTC.
    """
    s = F.col(text) if isinstance(text, str) else text
    laid = F.regexp_replace(s, ISO_SHAPE, "$1 $2.$3000000|$4")
    zone = F.substring_index(laid, "|", -1)
    offset = F.when(zone.isin("", "Z"), F.lit("+00:00")).otherwise(zone)
    iso = F.try_to_timestamp(F.concat(F.substring(laid, 1, 26), offset),
                             F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    us = F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit("MM/dd/yyyy HH:mm XXX"))
    return (F.when(s.rlike(ISO_SHAPE), iso)
             .when(s.rlike(US_SHAPE), us)
             .otherwise(F.lit(None).cast("timestamp")))


def duckdb_event_time(column: str) -> str:
    """The same rule as a DuckDB expression, for the oracle SQL of tests."""
    iso = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"
    us = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
    c = column
    return (
        f"(CASE WHEN regexp_matches({c}, '{iso}') THEN "
        f"CAST(try_strptime(regexp_extract({c}, '{iso}', 1) || ' ' || regexp_extract({c}, '{iso}', 2)"
        f" || '.' || rpad(regexp_extract({c}, '{iso}', 3), 6, '0') || "
        f"CASE WHEN regexp_extract({c}, '{iso}', 4) IN ('', 'Z') THEN '+00:00' "
        f"ELSE regexp_extract({c}, '{iso}', 4) END, '%Y-%m-%d %H:%M:%S.%f%z') AS TIMESTAMP) "
        f"WHEN regexp_matches({c}, '{us}') THEN "
        f"CAST(try_strptime({c}, '%m/%d/%Y %H:%M') AS TIMESTAMP) END)"
    )
