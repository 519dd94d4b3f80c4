"""Line-oriented text inputs: the comma-separated event log and partial
``key<TAB>count`` files.

Lines arrive one row per physical line, ``(file, line_no, line)``.  Every
operator here is a column expression over a line, followed by a hash
aggregate with map-side partial counts, so hot keys are combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading/trailing white space, carriage returns included.
_EDGE_SPACE = r"^\s+|\s+$"
# Word separators: space, tab, carriage return, line feed and form feed.
_WORD_SEPARATORS = r"[ \t\r\n\f]+"
# A count: optional sign and ASCII digits (range is checked by the cast).
_INTEGER = r"^[+-]?[0-9]+$"


def strip(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def comma_pieces(line: Column | str) -> Column:
    """The stripped line split on every comma, quotes ignored."""
    return F.split(strip(line), ",", -1)


def positional_fields(lines: DataFrame, type_pos: int = 1, location_pos: int = 3,
                      header: str = "EventType", min_fields: int = 4) -> DataFrame:
    """Split each log line by position and flag header, short and blank lines."""
    pieces = comma_pieces("line")
    return (lines.select("file", "line_no", pieces.alias("_p"))
                 .select("file", "line_no",
                         F.size("_p").cast("int").alias("n_fields"),
                         F.get("_p", type_pos).alias("event_type"),
                         F.get("_p", location_pos).alias("location"))
                 .withColumn("is_header", F.coalesce(F.col("event_type") == F.lit(header), F.lit(False)))
                 .withColumn("is_short", F.col("n_fields") < min_fields))


def count_position(lines: DataFrame, position: int, header: str) -> DataFrame:
    """Batch counter: lines per value of the field at ``position``.

    Lines with too few fields are skipped and the header word is dropped
    wherever it occurs.  The result has one row per key plus a row with a
    null key counting the skipped short lines, so both come from one pass;
    :func:`split_skipped` separates them.
    """
    pieces = comma_pieces("line")
    key = F.when(F.size(pieces) > position, F.get(pieces, position))
    keyed = lines.select(key.alias("key"))
    return (keyed.where(~F.col("key").eqNullSafe(F.lit(header)))
                 .groupBy("key").agg(F.count(F.lit(1)).alias("n")))


def split_skipped(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key counts, one-row count of skipped lines) from :func:`count_position`."""
    kept = counts.where(F.col("key").isNotNull())
    skipped = counts.where(F.col("key").isNull()).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("skipped_short_lines"))
    return kept, skipped


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences of each maximal run of non-separator characters."""
    words = lines.select(F.explode(F.split(F.col(column), _WORD_SEPARATORS)).alias("word"))
    return (words.where(F.col("word") != "")
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def merge_counts(lines: DataFrame, headers: tuple[str, ...] = ("EventType", "Location")) -> DataFrame:
    """Final aggregation of partial ``key<TAB>count`` lines.

    Lines that do not split into exactly two parts are skipped, as are
    counts that are not a signed integer of ASCII digits fitting 64 bits.
    Keys whose counts are all invalid are absent; header words are dropped.
    """
    raw = F.col("_raw")
    pairs = (lines.select(F.split(strip("line"), "\t", -1).alias("_parts"))
                  .where(F.size("_parts") == 2)
                  .select(F.get("_parts", 0).alias("key"), strip(F.get("_parts", 1)).alias("_raw"))
                  .select("key", F.when(raw.rlike(_INTEGER), raw.try_cast("bigint")).alias("_n"))
                  .where(F.col("_n").isNotNull() & ~F.col("key").isin(list(headers))))
    return pairs.groupBy("key").agg(F.sum("_n").alias("n"))


def key_count_text(counts: DataFrame, key: str = "key", n: str = "n") -> DataFrame:
    """``key<TAB>count`` lines, as the batch counters write them."""
    return counts.select(F.concat_ws("\t", F.col(key), F.col(n).cast("string")).alias("value"))
