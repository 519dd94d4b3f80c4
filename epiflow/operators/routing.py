"""Routing rules: which topics an event is copied to, and what no rule matched.

A rule is a column and the exact values that have a topic of their own.
Matching is exact (case and blanks count); null never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.schema import ROUTED_SEVERITIES, ROUTED_TYPES

DEFAULT_RULES = {"event_type": ROUTED_TYPES, "severity": ROUTED_SEVERITIES}


def _matches(column: str, values) -> F.Column:
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def route(events: DataFrame, rules: dict[str, tuple[str, ...]] = DEFAULT_RULES) -> DataFrame:
    """One row per routed copy, with ``route_topic``: 0, 1 or one per rule.

    The copies come from exploding a short per-row array, so routing is a
    narrow transformation: no shuffle, and it runs unchanged on a stream.
    """
    topics = F.array_compact(F.array(*[F.when(_matches(c, v), F.col(c)) for c, v in rules.items()]))
    return events.withColumn("route_topic", F.explode(topics))


def unrouted(events: DataFrame, rules: dict[str, tuple[str, ...]] = DEFAULT_RULES) -> DataFrame:
    """One row per event and rule it did not match: ``rule`` and the ``value`` as sent."""
    misses = F.array_compact(F.array(*[
        F.when(~_matches(c, v), F.struct(F.lit(c).alias("rule"), F.col(c).alias("value")))
        for c, v in rules.items()]))
    return (events.withColumn("_miss", F.explode(misses))
                  .withColumn("rule", F.col("_miss.rule"))
                  .withColumn("value", F.col("_miss.value"))
                  .drop("_miss"))
