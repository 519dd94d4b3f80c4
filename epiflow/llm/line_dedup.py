"""Removal of runs of lines that an earlier place already holds.

Each line starts and ends a fingerprint: the hash of the shortest run from
there on, or back from there, that is long enough to be cut. So wherever a
long enough run repeats, its fingerprints were seen before, and the first
place that has one holds a whole run that can be cut. A fingerprint is joined
to the place before it in the same document, or else to the first document
that has it; from there the match is extended line by line both ways, and the
later copy is deleted. So a passage that a third of all documents share, or a
line that one document repeats a thousand times, costs few rows for each
document. The first occurrence of a line is never deleted.

All runs are fingerprints, not only the smallest hash of each window: minima
find a shared run for sure only if it is longer than the shortest run to be
cut, and their first place may hold less than the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.text import settled
from epiflow.sources.tables import read_table

# Text that was re-wrapped keeps its sentences, so a line also ends after one.
LINE_ENDS = r"(?<=\n)|(?<=[.!?。！？])(?=[^\S\n]+\S)"
SPACED_LINE_ENDS = r"\n|(?<=[.!?。！？]) (?=\S)"


def line_hashes(docs: DataFrame) -> DataFrame:
    """(id, hashes, sizes): a 64-bit hash and the number of words of each line."""
    # One space for any white space within a line. The lines stay the same, but for the white space where they end.
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\S\n]+", " ")
    plain = F.transform(F.split(spaced, SPACED_LINE_ENDS), lambda x: F.trim(x))
    return settled(docs.select("id", plain.alias("_plain"))).select(
        "id", F.transform("_plain", lambda x: F.xxhash64(x)).alias("hashes"),
        F.expr("transform(_plain, x -> IF(x = '', 0, length(x) - length(replace(x, ' ', '')) + 1))").alias("sizes"))


def fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """(id, at, hash): the shortest runs of ``min_words`` words that start at each line with words, or end there.

    ``at`` is the line where the run starts. A run that ends at a line is left
    out if it also is the shortest from its start. Runs are hashed by their first line and
    the sum over their pairs of neighbours, so each row of a sliding window costs little.
    """
    rows = (lines.select("id", F.posexplode(F.arrays_zip("hashes", "sizes")))
            .select("id", F.col("pos").alias("at"), F.col("col.hashes").alias("line"), F.col("col.sizes").alias("size"))
            .where("size > 0"))
    doc = Window.partitionBy("id")
    before = doc.orderBy("at")
    rows = (rows.withColumn("end", F.sum("size").over(before)).withColumn("start", F.col("end") - F.col("size"))
            .withColumn("pair", F.shiftrightunsigned(F.xxhash64(
                "line", F.lag("line").over(before), F.col("at") - F.lag("at").over(before)), 16)))
    # Counted in words: these windows end with the first line that makes them long enough.
    onward, back = doc.orderBy("start").rangeBetween(0, min_words - 1), doc.orderBy("end").rangeBetween(1 - min_words, 0)

    def run(window) -> Column:
        return F.struct(F.first("at").over(window).alias("at"), F.sum("size").over(window).alias("words"),
                        F.xxhash64(F.first("line").over(window), F.sum("pair").over(window) - F.first("pair").over(window)).alias("hash"))

    runs = settled(rows.select("id", "size", run(onward).alias("onward"), run(back).alias("back")))
    return (runs.select("id", F.explode(F.expr(
                f"filter(array(IF(onward.words >= {min_words}, onward, NULL), IF(back.words - size >= {min_words}, back, NULL)), "
                "x -> x IS NOT NULL)")).alias("run"))
            .select("id", "run.at", "run.hash"))


def repeated_runs(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Runs of lines that repeat an earlier place, at least ``min_words`` words long.

    ``docs``: ``id`` (unique, never null) and ``text``. Returns id, first_line,
    n_lines, n_words, source_id and source_line. "Earlier" is a smaller id, or
    a smaller line number in the same document. Null and blank texts have no
    runs; an empty table gives none.
    """
    lines = line_hashes(docs.select("id", "text")).checkpoint()
    # Where a document holds a run several times, each copy is led to the one before it: equal lines share one shift.
    before = F.lag("at").over(Window.partitionBy("id", "hash").orderBy("at"))
    marks = fingerprints(lines, min_words).withColumn("before", before).checkpoint()
    within = marks.where("before IS NOT NULL").select(
        "id", F.col("id").alias("source_id"), (F.col("at") - F.col("before")).alias("shift"))
    places = marks.where("before IS NULL").select("id", "hash", "at")
    first = (places.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("hash", "first"))
    across = (places.join(first, "hash").where(F.col("id") != F.col("first.id"))
              .select("id", F.col("first.id").alias("source_id"), (F.col("at") - F.col("first.at")).alias("shift")))
    sources = lines.select(F.col("id").alias("source_id"), F.col("hashes").alias("there"))
    # Lines that differ, and both ends of the document, bound the equal runs.
    return (across.union(within).distinct().join(sources, "source_id").join(lines, "id")
            .withColumn("_breaks", F.expr(
                "filter(sequence(-1, size(hashes)), i -> NOT coalesce(get(hashes, i) = get(there, i - shift), false))"))
            .select("id", "source_id", "shift", "sizes", F.explode_outer(F.expr(
                "filter(transform(_breaks, (b, k) -> struct(b + 1 AS start, get(_breaks, k + 1) - b - 1 AS n)), "
                "r -> r.n > 0)")).alias("run"))
            .withColumn("n_words", F.expr("aggregate(slice(sizes, run.start + 1, run.n), 0L, (a, x) -> a + x)"))
            .where(F.col("n_words") >= min_words)
            .select("id", F.col("run.start").alias("first_line"), F.col("run.n").alias("n_lines"), "n_words",
                    "source_id", (F.col("run.start") - F.col("shift")).alias("source_line")))


def drop_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` with later copies of repeated runs cut out of ``text``.

    Other text is kept to the letter, and every row stays, with an empty text
    if all of it was a copy. Rows with a null key are left as they are.
    """
    runs = repeated_runs(docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text")),
                         min_words)
    gone = runs.groupBy(F.col("id").alias(key)).agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)))).alias("_gone"))
    lines = F.split(F.col(text), LINE_ENDS)
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    return (docs.join(gone, key, "left")
            .withColumn("_lines", lines)
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(
                F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "")))
            .select(*docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of lines in ``documents`` that repeats an earlier place."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return repeated_runs(docs).withColumnsRenamed({"id": "doc_id", "source_id": "source_doc_id"})
