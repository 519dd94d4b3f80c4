"""Shard placement by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table whose
size is prime. The shards take turns, each claiming its best slot that is
still free, until the table is full; slots are then shared almost evenly,
and a lost shard's slots are all that moves much. A key's hash picks its
slot, so placing a row is one lookup in a broadcast table of fixed size.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.sources.tables import read_table

SLOTS = 65_537  # prime; also the proven number of rows that are broadcast


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number that owns each slot.

    A step through a prime-sized table visits every slot, so (start, step)
    is a whole preference order. ``slots`` should exceed the number of shards
    a hundredfold for an even share.
    """
    if not shards:
        raise ValueError("at least one shard is needed")
    if len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must differ, and there must be a slot for each")
    names = [name.encode() for name in shards]
    at = [zlib.crc32(b"start:" + name) % slots for name in names]
    step = [zlib.crc32(b"step:" + name) % (slots - 1) + 1 for name in names]
    owner = [-1] * slots
    free = slots
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows of ``_slot`` and ``shard``."""
    owners = fill_slots(shards, slots)
    return spark.createDataFrame([(i, shards[s]) for i, s in enumerate(owners)], "_slot int, shard string")


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` to every row.

    Equal keys share a shard. Rows with a null key are spread by the hash of
    the whole row, so that many of them do not fill one shard. A column that
    is already called ``shard`` is replaced; an empty table stays empty.
    """
    rows = rows.drop("shard")
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    hashed = F.when(F.col(key).isNull(), row_hash).otherwise(F.xxhash64(key))
    placed = rows.withColumn("_slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "_slot").drop("_slot")


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 256) -> DataFrame:
    """The shard of every document, and where it would go if the last shard were lost."""
    shards = [f"shard-{i:05d}" for i in range(n_shards)]
    documents = read_table(spark, data_dir, "documents").select("doc_id")
    placed = assign_shards(documents, "doc_id", shards).withColumnRenamed("shard", "placed")
    return (assign_shards(placed, "doc_id", shards[:-1])
            .select("doc_id", F.col("placed").alias("shard"), F.col("shard").alias("shard_after_loss")))
