"""Classification metrics from one aggregate over a scored table.

A scored table has an integer ``label`` and a ``prediction`` (0/1).  All
counts come from a single pass of ``count_if`` aggregates; the metrics are
arithmetic on that one row, with 0 on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame | GroupedData, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn and n: one row, or one for each group."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    return scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                      F.count_if((y == 0) & (p == 1)).alias("fp"),
                      F.count_if((y == 1) & (p == 0)).alias("fn"),
                      F.count_if((y == 0) & (p == 0)).alias("tn"),
                      F.count(F.lit(1)).alias("n"))


def with_binary_metrics(c: DataFrame) -> DataFrame:
    """Rows of counts with accuracy and precision, recall and f1 of label 1 added."""
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    return (c.withColumns({"accuracy": _ratio(tp + tn, n), "precision": _ratio(tp, tp + fp),
                           "recall": _ratio(tp, tp + fn)})
             .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall"))))


def binary_from_counts(c: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 of label 1."""
    return with_binary_metrics(c).select("accuracy", "precision", "recall", "f1")


def weighted_from_counts(c: DataFrame) -> DataFrame:
    """accuracy and class-size-weighted precision, recall and F1."""
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2 * p1 * r1, p1 + r1)
    f1_0 = _ratio(2 * p0 * r0, p0 + r0)
    w1, w0 = _ratio(tp + fn, n), _ratio(tn + fp, n)
    return c.select(_ratio(tp + tn, n).alias("accuracy"),
                    (w0 * p0 + w1 * p1).alias("weighted_precision"),
                    (w0 * r0 + w1 * r1).alias("weighted_recall"),
                    (w0 * f1_0 + w1 * f1_1).alias("weighted_f1"))


def all_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with both the weighted and the label-1 metrics (one pass)."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2 * p1 * r1, p1 + r1)
    f1_0 = _ratio(2 * p0 * r0, p0 + r0)
    w1, w0 = _ratio(tp + fn, n), _ratio(tn + fp, n)
    return c.select(_ratio(tp + tn, n).alias("accuracy"),
                    (w0 * p0 + w1 * p1).alias("weighted_precision"),
                    (w0 * r0 + w1 * r1).alias("weighted_recall"),
                    (w0 * f1_0 + w1 * f1_1).alias("weighted_f1"),
                    p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (label, prediction, n), zero-filled, from the one-row counts."""
    c = confusion_counts(scored, label, prediction)
    cells = F.array(*[F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(k).alias("n"))
                      for y, p, k in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(F.explode(cells).alias("_c")).select("_c.label", "_c.prediction", "_c.n")
