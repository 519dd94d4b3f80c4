"""Between which neighbouring places outbreaks spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.timestamps import duckdb_event_time
from epiflow.session import use_utc
from epiflow.sources.tables import read_history, read_table

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points, given in degrees, on a sphere."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = (F.pow(F.sin((lat2 - lat1) / 2), F.lit(2.0))
            + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), F.lit(2.0)))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def neighbours(points: DataFrame, max_km: float) -> DataFrame:
    """Ordered pairs of differently named ``points`` (name, lat, lon) at most ``max_km`` apart.

    Space is cut into cubes a little wider than ``max_km``. As the straight
    line is never longer than the way over ground, neighbours lie in the same
    cube or in two that touch, also at the poles and the date line. A name
    with several points takes its smallest distance.
    """
    width = max_km * 1.001 + 0.001
    lat, lon = F.radians("lat"), F.radians("lon")
    x, y, z = (F.floor(EARTH_KM / width * c) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    placed = points.withColumns({"x": x, "y": y, "z": z})
    steps = F.array(*[F.lit(s) for s in (-1, 0, 1)])
    around = placed
    for axis in "xyz":
        around = around.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    other = placed.select("x", "y", "z", F.col("name").alias("to"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    # The smaller name comes first in the formula, so both directions get the same distance.
    there = great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    pairs = (around.join(other, ["x", "y", "z"]).where("name < to").withColumn("km", there).where(F.col("km") <= max_km)
             .groupBy("name", "to").agg(F.min("km").alias("km")))
    both = F.array(F.struct(F.col("name").alias("a"), F.col("to").alias("b")),
                   F.struct(F.col("to").alias("a"), F.col("name").alias("b")))
    return pairs.select(F.explode(both).alias("p"), "km").select(
        F.col("p.a").alias("from_location"), F.col("p.b").alias("to_location"), "km")


def outbreak_spread(spark: SparkSession, data_dir: str, max_km: float = 500.0, days: int = 14) -> DataFrame:
    """How often an outbreak in one place is followed by one nearby within ``days`` days.

    ``usual_rate`` is the share of all dates of the history that are followed
    by an outbreak there. A place's dates are an array, which is never longer
    than the calendar, so pairs are compared without joining dates.
    """
    use_utc(spark)
    day = F.unix_date(F.to_date("ts"))
    events = read_history(spark, data_dir).where("ts IS NOT NULL").select("location", "is_anomaly", day.alias("day"))
    span = events.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = span["first"] or 0, span["last"] or 0
    dates = (events.where("is_anomaly = 1 AND location IS NOT NULL").groupBy("location")
             .agg(F.collect_set("day").alias("dates")))
    leads = F.array_distinct(F.flatten(F.transform("dates", lambda d: F.sequence(d - days, d - 1))))
    followed = dates.select(F.col("location").alias("to_location"),
                            F.filter(leads, lambda d: (d >= first) & (d <= last)).alias("leads"))
    points = (read_table(spark, data_dir, "gazetteer").where("lat IS NOT NULL AND lon IS NOT NULL").distinct()
              .join(dates.select(F.col("location").alias("name")), "name", "left_semi"))
    hits = F.size(F.array_intersect("dates", "leads")).cast("long")
    return (neighbours(points, max_km)
            .join(dates.withColumnRenamed("location", "from_location"), "from_location").join(followed, "to_location")
            .select("from_location", "to_location", "km", F.size("dates").cast("long").alias("outbreak_days"),
                    hits.alias("followed"), (hits / F.size("dates")).alias("rate"),
                    (F.size("leads") / F.lit(last - first + 1)).alias("usual_rate")))


OUTBREAK_SPREAD_SQL = f"""
WITH h AS (SELECT Location AS location, Is_Anomaly, CAST({duckdb_event_time('"Timestamp"')} AS DATE) AS d FROM event_history),
o AS (SELECT DISTINCT location, d FROM h WHERE Is_Anomaly = 1 AND d IS NOT NULL AND location IS NOT NULL),
g AS (SELECT DISTINCT name, radians(lat) AS y, radians(lon) AS x FROM gazetteer
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND name IN (SELECT location FROM o)),
p AS (SELECT a.name AS f, b.name AS t,
             min(2 * 6371 * asin(sqrt(least(1, sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2)))) AS km
      FROM g a JOIN g b ON a.name <> b.name GROUP BY ALL HAVING km <= 500),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM h),
u AS (SELECT t, avg(CAST(EXISTS (SELECT 1 FROM o WHERE o.location = t AND o.d BETWEEN days.d + 1 AND days.d + 14) AS INT)) AS usual
      FROM (SELECT DISTINCT t FROM p), days GROUP BY t),
r AS (SELECT f, p.t, km, count(*) AS n,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM o z WHERE z.location = p.t AND z.d BETWEEN o.d + 1 AND o.d + 14)) AS k
      FROM p JOIN o ON o.location = f GROUP BY ALL)
SELECT f AS from_location, r.t AS to_location, km, n AS outbreak_days, k AS followed, k / n AS rate, usual AS usual_rate
FROM r JOIN u ON u.t = r.t
"""
