"""Phrases whose words belong together, mined with stripes.

A stripe holds, for one prefix, how often each word follows it: an
associative counter. Tasks build the stripes of their texts, and stripes of
one prefix are merged element by element. The stripe of the empty prefix
counts single words and adds up to the number of words; stripes of one to
four words give all longer phrases. A phrase is never more frequent than its
parts, so each pass extends only phrases that are frequent at both ends. It
tests these against a bit table of bounded size; where that is too small it lets more phrases
through, which are counted and then left out.

Prefixes that start a thousandth of all phrases are so few that they can be
named; their stripes, and the empty prefix's, are split by the next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.shingles import WordHasher, mixed
from epiflow.sources.tables import read_table

LONGEST = 5
SPLIT = 64                 # parts of a frequent prefix's stripe
MOST_BITS = 1 << 27        # of the bit table: 16 MB
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAK = b"\xff"           # never part of UTF-8
_BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", _BREAK * 10)
_CHUNK = 1 << 20           # bytes hashed at once
_FLUSH = 2_000_000         # phrases a task counts at once


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Ids of the phrases that follow from prefixes by one more word each."""
    return mixed(prefix * _STEP + word)


def is_marked(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the bits of ``ids`` are set in a table made by :func:`bit_table`."""
    slot = ids & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def _chunks(texts: Iterator[str]) -> Iterator[bytes]:
    """The texts in lower case with marked breaks, cut at breaks into handy chunks."""
    held, size = [], 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass").lower().translate(_BREAKS)
        start = 0
        while len(raw) - start > _CHUNK:
            cut = raw.find(_BREAK, start + _CHUNK)
            if cut < 0:
                break
            yield raw[start:cut].replace(_BREAK, b" \xff ")
            start = cut
        held.append(raw[start:].replace(_BREAK, b" \xff "))
        size += len(held[-1])
        if size > _CHUNK:
            yield b" \xff ".join(held)
            held, size = [], 0
    yield b" \xff ".join(held)


class Stripes:
    """Builds the stripes of prefixes of ``length`` words from texts."""

    def __init__(self, length: int, frequent: np.ndarray | None, hot: np.ndarray) -> None:
        self.length, self.frequent, self.hot = length, frequent, hot
        self.hasher = WordHasher()
        self.break_hash = self.hasher.of_bytes(_BREAK)[0]
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, root: int, raw: bytes) -> None:
        words = self.hasher.of_bytes(raw)
        n = len(words) - self.length
        if n <= 0:
            return
        inside = words != self.break_hash
        ids, whole = np.full(len(words), root, np.int64).view(np.uint64), np.ones(len(words), bool)
        for k in range(self.length):
            ids, whole = _longer(ids[:len(words) - k], words[k:]), whole[:len(words) - k] & inside[k:]
        kept = whole[:n] & inside[self.length:]
        if self.length:
            known = whole & is_marked(self.frequent, ids)
            kept &= known[:n] & known[1:]
        self.waiting.append((ids[:n][kept], words[self.length:][kept]))
        self.size += len(self.waiting[-1][0])

    def rows(self) -> pa.RecordBatch:
        """(prefix, part, next, n): what is waiting, as one stripe for each prefix and part."""
        prefix, word = map(np.concatenate, zip(*self.waiting)) if self.waiting else (np.empty(0, np.uint64),) * 2
        self.waiting, self.size = [], 0
        phrase, at, n = np.unique(_longer(prefix, word), return_index=True, return_counts=True)
        prefix, word = prefix[at], word[at]
        split = np.isin(prefix, self.hot) if self.length else np.ones(len(prefix), bool)
        part = np.where(split, word % np.uint64(SPLIT), np.uint64(0))
        order = np.argsort(prefix + part)
        prefix, part, word, n = prefix[order], part[order], word[order], n[order]
        edge = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])]) if len(n) else []
        ends = pa.array(np.append(edge, len(n)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(prefix[edge].view(np.int64)), pa.array(part[edge].astype(np.int32)),
             pa.ListArray.from_arrays(ends, pa.array(word.view(np.int64))),
             pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int64)))], ["prefix", "part", "next", "n"])


STRIPE = "prefix bigint, part int, next array<bigint>, n array<bigint>"


def _build(length: int, frequent, hot: np.ndarray):
    """Stripes of the texts of (root, text) rows."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes(length, frequent and np.frombuffer(frequent.value, np.uint64), hot)
        for batch in batches:
            roots = batch.column(0).to_numpy()
            for root in np.unique(roots):
                texts = batch.column(1).filter(pa.array(roots == root)).drop_null()
                for raw in _chunks(text.as_py() for text in texts):
                    stripes.add(root, raw)
                    if stripes.size > _FLUSH:
                        yield stripes.rows()
        yield stripes.rows()

    return build


def _merge(least: int):
    """Stripes sorted by prefix and part -> (prefix, next, phrase, n) of frequent phrases; next is null for totals."""

    def out(prefix, word, n, ends) -> Iterator[pa.RecordBatch]:
        frequent = n >= least
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefix[frequent].view(np.int64)), pa.array(word[frequent].view(np.int64)),
             pa.array(_longer(prefix, word)[frequent].view(np.int64)), pa.array(n[frequent])], ["prefix", "next", "phrase", "n"])
        if len(ends):
            nothing = pa.nulls(len(ends), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(prefix[ends].view(np.int64)), nothing, nothing,
                                              pa.array(np.add.reduceat(n, ends))], ["prefix", "next", "phrase", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = tuple(np.empty(0, t) for t in (np.uint64, np.int32, np.uint64, np.int64))
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            new = (np.repeat(batch.column(0).to_numpy().view(np.uint64), sizes), np.repeat(batch.column(1).to_numpy(), sizes),
                   batch.column(2).flatten().to_numpy().view(np.uint64), batch.column(3).flatten().to_numpy())
            prefix, part, word, n = (np.concatenate(x) for x in zip(held, new))
            if not len(n):
                continue
            last = (prefix[-1], part[-1])  # this stripe may go on in the next batch
            order = np.lexsort((word, part, prefix))
            prefix, part, word, n = prefix[order], part[order], word[order], n[order]
            first = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1])])
            prefix, part, word, n = prefix[first], part[first], word[first], np.add.reduceat(n, first)
            open_ = (prefix == last[0]) & (part == last[1])
            held = prefix[open_], part[open_], word[open_], n[open_]
            prefix, word, n = prefix[~open_], word[~open_], n[~open_]
            yield from out(prefix, word, n, np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]]) if len(n) else [])
        yield from out(held[0], held[2], held[3], [0] if len(held[3]) else [])

    return merge


def _spelled(frequent):
    """(next, word): hash and spelling of the frequent words in a task's texts."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(), np.frombuffer(frequent.value, np.uint64)
        for batch in batches:
            for raw in _chunks(text.as_py() for text in batch.column(0).drop_null()):
                hashes, at = np.unique(hasher.of_bytes(raw), return_index=True)
                here, words = is_marked(known, hashes), raw.split()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[here].view(np.int64)),
                     pa.array([words[i] for i in at[here]], pa.binary())], ["next", "word"])

    return spell


def bit_table(ids: DataFrame) -> bytes:
    """One bit for each value of the column ``id``, by its last digits; several values may share a bit."""
    bits = min(MOST_BITS, 1 << max(10, (16 * ids.count()).bit_length()))
    slots = (ids.select(F.col("id").bitwiseAND(bits - 1).alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("place"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("set")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[slots.column("place").to_numpy()] = slots.column("set").to_numpy()
    return table.tobytes()


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, words, n) of phrases of up to ``longest`` words that occur ``least`` times, and (lang, total) words.

    ``docs``: lang (null: ``und``) and text. Phrases lie between two breaks;
    overlapping occurrences count. Null and empty texts have no words.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("root", F.xxhash64("lang"))
    shorter = rows.select("lang", F.col("root").alias("prefix"), F.array().cast("array<string>").alias("words")).distinct()
    table, hot, levels = None, np.empty(0, np.uint64), []
    for length in range(longest):
        merged = (rows.select("root", "text").mapInArrow(_build(length, table, hot), STRIPE)
                  .repartition("prefix", "part").sortWithinPartitions("prefix", "part")
                  .mapInArrow(_merge(least), "prefix bigint, next bigint, phrase bigint, n bigint").checkpoint())
        found = merged.where("phrase IS NOT NULL")
        if length == 0:
            totals = (merged.where("phrase IS NULL").groupBy("prefix").agg(F.sum("n").alias("total"))
                      .join(shorter, "prefix").select("lang", "total").checkpoint())
            n_words = totals.agg(F.sum("total")).first()[0] or 0
            known = context.broadcast(bit_table(found.select(F.col("next").alias("id"))))
            spelled = (rows.select("text").mapInArrow(_spelled(known), "next bigint, word binary").distinct()
                       .select("next", F.col("word").cast("string").alias("word")).checkpoint())
        named = (found.join(shorter, "prefix").join(spelled, "next")
                 .select("lang", F.col("phrase").alias("prefix"), F.array_append("words", F.col("word")).alias("words"), "n")
                 .checkpoint())
        levels.append(named.select("lang", "words", "n"))
        if named.isEmpty():
            break
        shorter = named.drop("n")
        table = context.broadcast(bit_table(found.select(F.col("phrase").alias("id"))))
        # At most a thousand: phrases of one length occur no more often than words.
        common = found.where(F.col("n") * 1000 >= n_words).select("phrase").toArrow().column("phrase")
        hot = common.to_numpy().view(np.uint64)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, totals


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): phrases of two words or more that occur together more than by chance.

    A phrase of frequency ``a`` is cut where that gives the lowest score
    ``floor(1000 * a * n / (l * r))``: ``l`` and ``r`` are the frequencies of
    both sides and ``n`` is the number of words of its language. Phrases that
    occur only inside one longer phrase are left out.
    """
    found, totals = frequent_phrases(docs, least, longest)
    phrases = found.withColumn("phrase", F.array_join("words", " "))
    candidates = phrases.where(F.size("words") > 1)
    inner = F.explode(F.array(F.expr("slice(words, 2, size(words) - 1)"), F.expr("slice(words, 1, size(words) - 1)")))
    around = (candidates.where(F.size("words") > 2).select("lang", inner.alias("part"), "n")
              .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("longest_n")))
    sides = phrases.select("lang", "phrase", "n")
    cut = (candidates.join(around, ["lang", "phrase"], "left").where("longest_n IS NULL OR longest_n < n")
           .select("lang", "phrase", "words", F.col("n").alias("a"),
                   F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
           .withColumn("first", F.expr("array_join(slice(words, 1, k), ' ')"))
           .withColumn("rest", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
           .join(sides.toDF("lang", "first", "l"), ["lang", "first"]).join(sides.toDF("lang", "rest", "r"), ["lang", "rest"])
           .join(totals.withColumnRenamed("total", "n"), "lang"))
    exact = F.expr("(1000BD * a * n) div (cast(l AS decimal(19)) * r)")
    return (cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_collocations(spark: SparkSession, data_dir: str, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language in ``documents``, by score."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
