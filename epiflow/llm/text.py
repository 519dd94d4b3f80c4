"""Word splitting, ASCII lower-casing and size-checked broadcasts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Words between ASCII white space; null and blank texts give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def broadcast_if_small(frame: DataFrame, rows: int = 200_000) -> DataFrame:
    """Ask for a broadcast only if ``frame`` has at most ``rows`` rows.

    Beyond that the frame is returned as it is and joins by shuffle. The rows
    are counted, so pass a frame that is cheap to read again.
    """
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` with its columns worked out once, before any filter that is added later.

    The optimiser would move such a filter towards the scan and write the
    expressions behind its columns out again there, inside one another, so
    that a text is split anew for each of its words. It leaves filters above a
    column like the partition's number.
    """
    return frame.withColumn("_here", F.spark_partition_id()).where("_here >= 0").drop("_here")
