"""Reading the consumer's CSV archive back from its physical lines.

A record may span lines: a quoted field that is still open at the end of a
line continues on the next, joined by a line feed.  Whether a line starts a
record therefore depends on every earlier line of its file.  Instead of
walking each file in one task, each line is classified by how it changes
the "inside a quoted field" state:

* identity  -- leaves the state as it found it (no quotes, the usual case)
* swap      -- flips it (opens or closes a quote once)
* const_out -- always ends outside a quote
* const_in  -- always ends inside an open quote

The state entering a line is then fixed by the last ``const`` line before it
and the parity of ``swap`` lines since: a running max and a running sum.
Both are computed inside fixed-size chunks of line numbers (window
functions over bounded groups), with one carry row per chunk for what the
earlier chunks of the same file contribute.  No file, however large, lands
in a single task.  The line classification itself is two anchored JVM
regular expressions; only the final split of a reassembled record into its
fields runs in Python, batched through Arrow.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.timestamps import parse_event_time

# The pandas functions here travel with the task, so Python workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines per chunk for the running state; a chunk is one window partition.
CHUNK_LINES = 1 << 20

# CSV building blocks (possessive, so long lines never backtrack).
_CLOSED_QUOTED = r'"(?:[^"]++|"")*+"[^,]*+'       # a quoted field that closes, then text
_UNQUOTED = r'[^",][^,]*+'                        # quotes later in it are ordinary text
_FIELD = rf"(?:{_CLOSED_QUOTED}|{_UNQUOTED}|)"
_OPEN_TAIL = r'"(?:[^"]++|"")*+$'                 # a quote that never closes on this line
# Entering at a record/field start, the line ends inside an open quote.
_OUT_TO_IN = rf"^(?:{_FIELD},)*+{_OPEN_TAIL}"
# Entering inside a quoted field, the line ends inside an open quote.
_IN_TO_IN = rf'^(?:[^"]++|"")*+$|^(?:[^"]++|"")*+"[^,]*+,(?:{_FIELD},)*+{_OPEN_TAIL}'

IDENTITY, SWAP, CONST_OUT, CONST_IN = 0, 1, 2, 3


def quote_transition(line: Column) -> Column:
    """The line's effect on the open-quote state, as one of the four codes."""
    out_in = line.rlike(_OUT_TO_IN)
    in_in = line.rlike(_IN_TO_IN)
    return (F.when(~out_in & in_in, F.lit(IDENTITY))
             .when(out_in & ~in_in, F.lit(SWAP))
             .when(~out_in & ~in_in, F.lit(CONST_OUT))
             .otherwise(F.lit(CONST_IN)))


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def record_starts(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``first_line``: the line_no of the record each line belongs to."""
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("bigint")
    x = (lines.withColumn("_chunk", chunk)
              .withColumn("_t", quote_transition(F.col("line")))
              .withColumn("_swap", (F.col("_t") == SWAP).cast("int")))
    in_chunk = Window.partitionBy("file", "_chunk").orderBy("line_no")
    const_here = F.when(F.col("_t") >= CONST_OUT,
                        F.struct(F.col("line_no").alias("at"),
                                 (F.col("_t") == CONST_IN).cast("int").alias("state"),
                                 F.col("_swaps_incl").alias("swaps")))
    x = (x.withColumn("_swaps_excl", F.coalesce(F.sum("_swap").over(_running(in_chunk)), F.lit(0)))
          .withColumn("_swaps_incl", F.col("_swaps_excl") + F.col("_swap"))
          .withColumn("_const", const_here))

    # Per chunk: swaps and last const line; carried into later chunks of the file.
    chunks = x.groupBy("file", "_chunk").agg(F.sum("_swap").alias("_chunk_swaps"),
                                             F.max("_const").alias("_chunk_const"))
    in_file = Window.partitionBy("file").orderBy("_chunk")
    chunks = chunks.withColumn("_carry_swaps",
                               F.coalesce(F.sum("_chunk_swaps").over(_running(in_file)), F.lit(0)))
    chunks = chunks.withColumn(
        "_chunk_const_g",
        F.when(F.col("_chunk_const").isNotNull(),
               F.struct(F.col("_chunk_const.at").alias("at"), F.col("_chunk_const.state").alias("state"),
                        (F.col("_chunk_const.swaps") + F.col("_carry_swaps")).alias("swaps"))))
    chunks = chunks.withColumn("_carry_const", F.max("_chunk_const_g").over(_running(in_file)))
    carry = chunks.select("file", "_chunk", "_carry_swaps", "_carry_const")

    x = x.join(carry, ["file", "_chunk"], "left")
    local_const = F.max("_const").over(_running(in_chunk))
    x = x.withColumn("_last_const", F.coalesce(
        F.when(local_const.isNotNull(),
               F.struct(local_const["at"].alias("at"), local_const["state"].alias("state"),
                        (local_const["swaps"] + F.col("_carry_swaps")).alias("swaps"))),
        F.col("_carry_const")))
    swaps_before = F.col("_carry_swaps") + F.col("_swaps_excl")
    entering = F.when(F.col("_last_const").isNull(), swaps_before % 2).otherwise(
        (F.col("_last_const.state") + swaps_before - F.col("_last_const.swaps")) % 2)
    x = x.withColumn("_start", entering == 0)

    # Second running pass: the latest record start at or before each line.
    start_here = F.when(F.col("_start"), F.col("line_no"))
    x = x.withColumn("_local_first", F.max(start_here).over(
        in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    starts = x.groupBy("file", "_chunk").agg(F.max(start_here).alias("_chunk_last_start"))
    starts = starts.withColumn("_carry_start", F.max("_chunk_last_start").over(_running(in_file)))
    x = x.join(starts.select("file", "_chunk", "_carry_start"), ["file", "_chunk"], "left")
    return (x.withColumn("first_line", F.coalesce("_local_first", "_carry_start"))
             .select("file", "line_no", "line", "first_line"))


def assemble_records(lines_with_start: DataFrame) -> DataFrame:
    """Join each record's lines with line feeds, in line order."""
    grouped = lines_with_start.groupBy("file", "first_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    return grouped.select("file", "first_line",
                          F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record"))


_FIELDS = T.ArrayType(T.StringType())


def _split_record(text: str) -> list[str | None]:
    """CSV fields of one record: unquoted empty -> None, quoted -> unescaped text."""
    fields: list[str | None] = []
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == '"':
            buf = []
            i += 1
            while i < n:
                q = text.find('"', i)
                if q < 0:
                    buf.append(text[i:])
                    i = n
                    break
                buf.append(text[i:q])
                if q + 1 < n and text[q + 1] == '"':
                    buf.append('"')
                    i = q + 2
                    continue
                i = q + 1
                break
            comma = text.find(",", i)
            end = n if comma < 0 else comma
            buf.append(text[i:end])
            fields.append("".join(buf))
        else:
            comma = text.find(",", i)
            end = n if comma < 0 else comma
            piece = text[i:end]
            fields.append(piece if piece != "" else None)
        if end >= n:
            return fields
        i = end + 1


@F.pandas_udf(_FIELDS)
def split_csv_record(records: pd.Series) -> pd.Series:
    """Arrow-batched CSV field split of reassembled records."""
    return records.map(lambda r: None if r is None else _split_record(r))


def parse_archive(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Archive lines -> one row per record with its fields and record length.

    Columns: file, first_line, n_fields, fields (array), record (raw text).
    """
    records = assemble_records(record_starts(lines, chunk_lines))
    return (records.withColumn("fields", split_csv_record("record"))
                   .withColumn("n_fields", F.size("fields").cast("int")))


ARCHIVE_FIELDS = ("event_type", "ts_text", "location", "severity", "details")


def archive_events(parsed: DataFrame) -> DataFrame:
    """Records with exactly five fields as events, with ``ts`` parsed."""
    good = parsed.where(F.col("n_fields") == len(ARCHIVE_FIELDS))
    cols = [F.get("fields", i).alias(name) for i, name in enumerate(ARCHIVE_FIELDS)]
    return (good.select("file", "first_line", *cols)
                .withColumn("ts", parse_event_time("ts_text"))
                .select("file", "first_line", "event_type", "ts_text", "ts",
                        "location", "severity", "details"))


def archive_rejects(parsed: DataFrame) -> DataFrame:
    """Records without exactly five fields, kept with file, first line and raw text."""
    return (parsed.where(F.col("n_fields") != len(ARCHIVE_FIELDS))
                  .select("file", "first_line", "n_fields", "record"))
