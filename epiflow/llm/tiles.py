"""Blocks of rows for exact comparison, paired only where their keys lie close together."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.text import broadcast_if_small


def steps_between(parts: int, reach: int, drift: int) -> list[list[int]]:
    """Differences of two keys to pair: the absolute parts add up to ``reach`` at most, the parts to ``drift``.

    Of a difference and its opposite only one is given.
    """
    return [list(step) for step in product(range(-reach, reach + 1), repeat=parts)
            if step >= (0,) * parts and sum(map(abs, step)) <= reach and abs(sum(step)) <= drift]


def tile_pairs(rows: DataFrame, steps: list[list[int]], room: int) -> DataFrame:
    """(left, right, same): every two rows whose keys differ by one of ``steps`` meet in one pair of tiles.

    ``rows``: key (an array of integers), item (unique) and weight. A tile is
    an array of items of one key that weigh about ``room`` together, so common
    keys are spread over many tiles. ``same`` marks a tile paired with itself.
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.sum("weight") / room).alias("tiles")).checkpoint()
    tiles = (rows.join(broadcast_if_small(sizes), "key")
             .groupBy("key", F.pmod(F.xxhash64("item"), "tiles").alias("tile"))
             .agg(F.collect_list("item").alias("items")).checkpoint())
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps]))
    met = (tiles.withColumn("step", step)
           .select("tile", F.col("items").alias("left"), F.zip_with("key", "step", lambda a, b: a + b).alias("key"),
                   F.exists("step", lambda x: x != 0).alias("apart"))
           .join(broadcast_if_small(sizes), "key")
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
           .where("apart OR other >= tile"))
    return (met.join(tiles.select("key", F.col("tile").alias("other"), F.col("items").alias("right")), ["key", "other"])
            .select("left", "right", (~F.col("apart") & (F.col("other") == F.col("tile"))).alias("same")))
