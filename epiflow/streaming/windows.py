"""Count windows: tumbling windows of ``size`` messages per source partition.

Windows follow offset order, and offsets may have gaps: compacted topics and
transactional producers leave some.  So nothing waits for a missing offset.
Each micro-batch counts on from a mark, the end of the last complete window
that none of the messages since then precedes, and emits every complete
window after it.  A message that arrives late moves the windows behind it;
those are emitted again, and the newest row of a message counts.
The result is what one batch run over all messages gives, whatever the
arrival order, micro-batch sizes or restarts.

Marks hold one row per source partition and micro-batch.  Messages are
numbered by a range-partitioned row number, so no task holds a whole source
partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.operators.ordering import global_row_number

SOURCE = ["topic", "partition"]

MARK_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("batch", T.LongType()),
    T.StructField("first_new", T.LongType()),   # smallest offset that the micro-batch brought
    T.StructField("n_windows", T.LongType()),   # complete windows so far
    T.StructField("last_offset", T.LongType()),  # where the last of them ends; -1 before the first
])


def with_window_id(events: DataFrame, size: int = 5) -> DataFrame:
    """Add ``window_id``, null for the messages of each partition's last, incomplete window.

    Rows are numbered with a range-partitioned row number over (topic,
    partition, offset) and each source partition's first number comes from
    a per-partition count, so a dominant partition is not one task.
    """
    numbered = global_row_number(events, [F.col("topic"), F.col("partition"), F.col("offset")], "_rn")
    counts = events.groupBy(*SOURCE).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(
        Window.orderBy(*SOURCE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(starts, SOURCE)
                    .withColumn("_i", F.col("_rn") - F.col("_start") - 1)
                    .withColumn("window_id", F.when(F.col("_i") < F.floor(F.col("_n") / size) * size,
                                                    F.floor(F.col("_i") / size).cast("long")))
                    .drop("_i", "_n", "_rn", "_start"))


def count_windows(events: DataFrame, size: int = 5) -> DataFrame:
    """Messages of complete windows with their ``window_id``; the others are dropped."""
    return with_window_id(events, size).where(F.col("window_id").isNotNull())


def resume_marks(new: DataFrame, marks: DataFrame, batch: int) -> DataFrame:
    """Per source partition of ``new``, the last earlier mark that still holds, in MARK_SCHEMA.

    A mark holds while no later micro-batch brought an offset before its end.
    """
    firsts = new.groupBy(*SOURCE).agg(F.min("offset").alias("first_new"))
    since = Window.partitionBy(*SOURCE).orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    now = firsts.select(*SOURCE, F.lit(batch).cast("long").alias("batch"), "first_new",
                        F.lit(None).cast("long").alias("n_windows"), F.lit(None).cast("long").alias("last_offset"))
    held = (marks.where(F.col("batch") < batch).unionByName(now)
            .withColumn("_earliest", F.min("first_new").over(since))
            .where(F.col("last_offset") < F.col("_earliest"))
            .groupBy(*SOURCE).agg(F.max(F.struct("n_windows", "last_offset")).alias("_mark")))
    return now.drop("n_windows", "last_offset").join(held, SOURCE, "left").select(
        *SOURCE, "batch", "first_new", F.coalesce("_mark.n_windows", F.lit(0)).cast("long").alias("n_windows"),
        F.coalesce("_mark.last_offset", F.lit(-1)).cast("long").alias("last_offset"))


def behind_marks(messages: DataFrame, resumed: list[Row]) -> DataFrame:
    """The messages behind their own source partition's mark; ``resumed`` holds one row for each partition.

    A filter on plain columns, so the scan leaves out other partitions and
    what lies before the marks.
    """
    behind = [(F.col("topic") == r.topic) & (F.col("partition") == r.partition) & (F.col("offset") > r.last_offset)
              for r in resumed]
    return messages.where(reduce(Column.__or__, behind))


def windows_after(messages: DataFrame, resumed: DataFrame, size: int = 5) -> DataFrame:
    """``messages`` behind the marks of ``resumed`` (one row per source partition) with their ``window_id``.

    It is null in the incomplete window: a late message can push the last one
    of a complete window out into it, which takes back what was emitted.
    """
    marks = F.broadcast(resumed.select(*SOURCE, "n_windows", "last_offset"))
    behind = messages.join(marks, SOURCE).where(F.col("offset") > F.col("last_offset"))
    return (with_window_id(behind, size)
            .withColumn("window_id", F.col("window_id") + F.col("n_windows")).drop("n_windows", "last_offset"))


def moved_marks(resumed: DataFrame, emitted: DataFrame) -> DataFrame:
    """``resumed`` moved to the end of the windows just emitted, in MARK_SCHEMA."""
    ends = (emitted.where(F.col("window_id").isNotNull()).groupBy(*SOURCE)
            .agg((F.max("window_id") + 1).alias("_windows"), F.max("offset").alias("_last")))
    return resumed.join(ends, SOURCE, "left").select(
        *SOURCE, "batch", "first_new", F.coalesce("_windows", "n_windows").alias("n_windows"),
        F.coalesce("_last", "last_offset").alias("last_offset"))
