"""One spelling for each value of the history's categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.sources.tables import read_history

SPELLED = ["event_type", "location", "severity"]


def unify_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` in its standard spelling, and ``changed``.

    Texts that differ only in case or in blanks at their ends are spellings of
    one value; the standard is the one that most rows hold, on a tie the first
    by code point. Null stays null. Only spellings that have to change are
    joined, so the joined tables stay small in tidy data.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("text")) for c in columns])
    counts = (rows.select(F.explode(pairs).alias("p")).select("p.*").where("text IS NOT NULL")
              .groupBy("of", "text").agg(F.count("*").alias("n")))
    best = F.min_by("text", F.struct(-F.col("n"), "text"))
    value = F.lower(F.trim("text"))
    standards = counts.groupBy("of", value.alias("value")).agg(best.alias("standard"))
    wrong = (counts.withColumn("value", value).join(standards, ["of", "value"])
             .where("text <> standard").select("of", "text", "standard"))
    out = rows
    for c in columns:
        out = out.join(wrong.where(F.col("of") == c).select(F.col("text").alias(c), F.col("standard").alias(f"{c}_standard")),
                       c, "left")
    changed = F.coalesce(*[F.col(f"{c}_standard") for c in columns]).isNotNull()
    others = [c for c in rows.columns if c not in columns]
    return out.select(*others, *[F.coalesce(f"{c}_standard", c).alias(c) for c in columns], changed.alias("changed"))


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event type, location and severity of every history row in their standard spellings."""
    return unify_columns(read_history(spark, data_dir).select("event_id", *SPELLED), SPELLED)


UNIFY_SPELLINGS_SQL = """
WITH t AS (SELECT unnest([1, 2, 3]) AS k, unnest([EventType, Location, Severity]) AS v FROM event_history),
n AS (SELECT k, v, count(*) AS n FROM t WHERE v IS NOT NULL GROUP BY ALL),
s AS (SELECT k, v, first_value(v) OVER (PARTITION BY k, lower(trim(v, ' ')) ORDER BY n DESC, v) AS standard FROM n),
e AS (SELECT *, (SELECT standard FROM s WHERE s.k = 1 AND s.v = EventType) AS a,
             (SELECT standard FROM s WHERE s.k = 2 AND s.v = Location) AS b,
             (SELECT standard FROM s WHERE s.k = 3 AND s.v = Severity) AS c FROM event_history)
SELECT event_id, a AS event_type, b AS location, c AS severity,
       a IS DISTINCT FROM EventType OR b IS DISTINCT FROM Location OR c IS DISTINCT FROM Severity AS changed
FROM e
"""
