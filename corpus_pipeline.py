"""Clean a document table into packed training sequences.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage
before it kept, and returns a DataFrame. :func:`run` writes every stage's
result as Parquet in the shared folder and reads it again, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.decontamination import shared_templates
from epiflow.llm.line_dedup import drop_repeated_runs
from epiflow.llm.near_duplicates import drop_near_duplicates
from epiflow.llm.packing import default_tokenizer, packed_sequences
from epiflow.llm.quality_rules import judge_quality
from epiflow.llm.text import settled
from epiflow.session import run_dir
from epiflow.sources.tables import read_table


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that still have words, with ``n_chars`` brought up to date."""
    left = settled(docs).where(F.col("text").rlike(r"\S"))
    if "n_chars" in columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that the quality rules reject."""
    judged = judge_quality(docs).where("kept").withColumn("text", F.col("clean_text"))
    return with_text(judged, docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds; documents left without text go."""
    return with_text(drop_repeated_runs(docs), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, also with other values in it."""
    leaks = shared_templates(docs.select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of at most 1,024 tokens."""
    return packed_sequences(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_free),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
