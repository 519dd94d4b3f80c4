"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest id around it."""
    sides = links if not larger_only else links.union(links.select("b", "a")).toDF("a", "b")
    # Here a looks at b: at all of its neighbours, or at the smaller ones only.
    least = sides.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if larger_only:
        return (sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    return (sides.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches.

    ``links`` has two columns of ids, in any order and with repeats. Nodes are
    hung below ever smaller neighbours, in turns on their larger and smaller
    sides, until every component is a star; that takes a number of rounds that
    grows with the logarithm of the component's size.
    """
    a, b = (F.col(c) for c in links.columns)
    now = (links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    state = None
    while True:
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        now = _to_smallest(_to_smallest(now, True), False).checkpoint()
