"""Checking events against the domains, with a quarantine of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.schema import EVENT_TYPES, SEVERITIES


def _not_in(column: str, values) -> F.Column:
    return ~F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def default_rules() -> dict[str, tuple[F.Column, F.Column]]:
    """rule name -> (failure condition, offending raw value)."""
    loc = F.col("location")
    return {
        "event_type": (_not_in("event_type", EVENT_TYPES), F.col("event_type")),
        "severity": (_not_in("severity", SEVERITIES), F.col("severity")),
        "location": (loc.isNull() | (loc == "") | loc.rlike(r"^\s|\s$"), loc),
        "timestamp": (F.col("ts").isNull(), F.col("ts_text")),
    }


def rule_failures(ev: DataFrame, rules: dict | None = None) -> DataFrame:
    """One row per event and failed rule: (event_id, rule, value)."""
    rules = rules or default_rules()
    fails = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value")))
        for name, (cond, value) in rules.items()]))
    return (ev.select("event_id", F.explode(fails).alias("_f"))
              .select("event_id", "_f.rule", "_f.value"))


def clean_rows(ev: DataFrame, rules: dict | None = None) -> DataFrame:
    """Events that fail no rule (a narrow filter; no join with the failures)."""
    rules = rules or default_rules()
    ok = F.lit(True)
    for cond, _ in rules.values():
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return ev.where(ok)
