"""Merkle fixity audit of web archives that are kept in several copies.

Records are hashed, neighbouring records of an archive are hashed together by
offset range, ranges by wider ranges, and so on up to one root for each
archive. Two copies are compared from the root down, and only branches whose
hashes differ are followed, so an intact archive costs one comparison and
damage is found without comparing the records around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 1 << 20  # width of the lowest offset ranges
FANOUT = 16            # ranges under a wider one
LEVELS = 4             # 1 MiB, 16 MiB, 256 MiB, 4 GiB; the root stands above


def warc_record(url: Column, body: Column) -> Column:
    """A WARC/1.1 resource record, as bytes, for a page."""
    payload = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"),
                    F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), payload, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def page_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """(archive, page_id, record) of pages (page_id, unique; url, html)."""
    return pages.select(F.floor(F.col("page_id") / pages_per_archive).alias("archive"), "page_id",
                        warc_record(F.col("url"), F.col("html")).alias("record"))


def with_offsets(records: DataFrame) -> DataFrame:
    """Add ``offset``: where each record (archive, page_id, size in bytes) stands in its archive.

    All columns are moved, so leave out the records themselves where their hashes do.
    """
    before = Window.partitionBy("archive").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long"))


def archive_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """Lay pages (page_id, unique; url, html) out as archives: archive, offset, page_id, record."""
    written = page_records(pages, pages_per_archive).withColumn("size", F.octet_length("record"))
    return with_offsets(written).select("archive", "offset", "page_id", "record")


def record_hash(record: Column) -> Column:
    """A null record counts as an empty one."""
    return F.sha2(F.coalesce(record, F.lit(b"")), 256)


def range_hashes(leaves: DataFrame) -> list[DataFrame]:
    """(archive, at, hash) per level, from the lowest offset ranges to the archives' roots.

    Places are hashed with what lies there, so a record that only moved shows.
    A range takes in at most a record for each of its bytes or ``FANOUT``
    ranges, whatever the size of the archive; the root takes one range for
    every 4 GiB.
    """
    levels = []
    below, at = leaves, F.floor(F.col("offset") / RANGE_BYTES)
    place = "offset"
    for _ in range(LEVELS + 1):
        above = (below.groupBy("archive", at.alias("at"))
                 .agg(F.sha2(F.array_join(F.array_sort(F.collect_list(
                     F.concat_ws(" ", F.col(place).cast("string"), "hash"))), "\n"), 256).alias("hash")).checkpoint())
        levels.append(above)
        below, place = above, "at"
        at = F.floor(F.col("at") / FANOUT) if len(levels) < LEVELS else F.lit(0).cast("long")
    return levels


def audit_copies(master: DataFrame, copy: DataFrame) -> DataFrame:
    """Records in which ``copy`` differs from ``master`` (both archive, offset, record).

    Instead of ``record`` either may hold ``hash``, from :func:`record_hash`.
    Returns archive, offset, damage (changed, missing or added), and both
    hashes. Nothing is returned for equal copies. Archives that only one side
    has are missing or added record by record. Records with a null archive or
    offset belong to no place and are left out; the same record stored twice at
    one offset counts once.
    """
    sides = [x.where("archive IS NOT NULL AND offset IS NOT NULL")
             .select("archive", "offset", "hash" if "hash" in x.columns else record_hash(F.col("record")).alias("hash"))
             .distinct().checkpoint() for x in (master, copy)]
    trees = [range_hashes(leaves) for leaves in sides]
    suspect = None
    for level in reversed(range(LEVELS + 1)):
        ours, theirs = (tree[level] for tree in trees)
        if suspect is not None:
            up = F.lit(0).cast("long") if level == LEVELS - 1 else F.floor(F.col("at") / FANOUT)
            ours, theirs = (x.withColumn("above", up).join(
                suspect.withColumnRenamed("at", "above"), ["archive", "above"], "left_semi").drop("above")
                for x in (ours, theirs))
        suspect = (ours.withColumnRenamed("hash", "ours")
                   .join(theirs.withColumnRenamed("hash", "theirs"), ["archive", "at"], "full")
                   .where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("archive", "at").checkpoint())
    ours, theirs = (x.withColumn("at", F.floor(F.col("offset") / RANGE_BYTES))
                    .join(suspect, ["archive", "at"], "left_semi").drop("at").withColumnRenamed("hash", name)
                    for x, name in zip(sides, ("master_hash", "copy_hash")))
    return (ours.join(theirs, ["archive", "offset"], "full")
            .where(~F.col("master_hash").eqNullSafe(F.col("copy_hash")))
            .select("archive", "offset", F.when(F.col("copy_hash").isNull(), "missing")
                    .when(F.col("master_hash").isNull(), "added").otherwise("changed").alias("damage"),
                    "master_hash", "copy_hash"))
