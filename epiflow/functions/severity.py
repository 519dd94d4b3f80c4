"""Ordinal severity score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiflow.schema import SEVERITY_SCORES


def severity_score(severity: Column | str) -> Column:
    """low 1, medium 2, high 3 (exact match); anything else null."""
    s = F.col(severity) if isinstance(severity, str) else severity
    expr = F.lit(None).cast("int")
    for level, score in reversed(list(SEVERITY_SCORES.items())):
        expr = F.when(s == F.lit(level), F.lit(score)).otherwise(expr)
    return expr
