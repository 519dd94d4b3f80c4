"""Spelling variants: frequent words one edit apart, each led back to its common form.

Words are vectors of letter counts. One edited letter changes such a vector
by a squared distance of one or two, so all near words are found by matrix
products of blocks of these vectors; the pairs left are then compared letter
by letter. Blocks hold words whose letters fall into the same groups equally
often, and only blocks of equal or adjacent lengths that one edit can connect
are multiplied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.tiles import steps_between, tile_pairs

RUN = re.compile("[A-Za-zÀ-ÿ]+")
GROUPS = 6          # letters fall into these by their code point
ROOM = 65_536       # letters in a block
_FLUSH = 200_000    # distinct words a task counts before it hands them on


def _run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).drop_null():
            lower = text.as_py().encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
            counts.update(RUN.findall(lower))
            if len(counts) > _FLUSH:
                yield rows()
                counts.clear()
    yield rows()


def word_counts(docs: DataFrame, least_letters: int = 6, least_n: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters in ``text``, A-Z in lower case, long and frequent enough.

    Null and empty texts have none.
    """
    return (docs.select("text").mapInArrow(_run_counts, "word string, n bigint")
            .where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_n))


def _letters(words: list[str]) -> np.ndarray:
    """Code points, one row a word, filled up with zeros and at least one of them."""
    width = max(map(len, words)) + 1
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _letter_counts(letters: np.ndarray, alphabet: np.ndarray, kind: type) -> np.ndarray:
    row, column = np.nonzero(letters)
    cell = row * len(alphabet) + np.searchsorted(alphabet, letters[row, column])
    return np.bincount(cell, minlength=len(letters) * len(alphabet)).reshape(len(letters), -1).astype(kind)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one letter is replaced, or one more stands in the longer word; ``a`` and ``b`` are letter rows."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    longer, shorter = np.where((a > 0).sum(1) >= (b > 0).sum(1), (a.T, b.T), (b.T, a.T)).transpose(0, 2, 1)
    same = longer == shorter
    replaced = ((longer > 0).sum(1) == (shorter > 0).sum(1)) & ((~same).sum(1) == 1)
    before = np.arange(width - 1) < np.argmin(same, axis=1)[:, None]
    added = ((longer > 0).sum(1) == (shorter > 0).sum(1) + 1) & ((longer[:, 1:] == shorter[:, :-1]) | before).all(1)
    return replaced | added


def near_in_tiles(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks of letter rows that are one edit apart; each pair once."""
    alphabet = np.union1d(left, right)
    alphabet = alphabet[alphabet > 0]
    kind = np.float32 if max(left.shape[1], right.shape[1]) < 2048 else np.float64  # products stay exact
    a, b = _letter_counts(left, alphabet, kind), _letter_counts(right, alphabet, kind)
    half_a, half_b = (a * a).sum(1, keepdims=True) / 2, (b * b).sum(1, keepdims=True) / 2
    # One product gives minus half of the squared distance: a.b - a.a/2 - b.b/2.
    a, b = np.hstack([a, half_a, np.ones_like(half_a)]), np.hstack([b, -np.ones_like(half_b), -half_b]).T.copy()
    found = [(np.empty(0, np.int64),) * 2]
    for at in range(0, len(a), 128):
        nearness = a[at:at + 128] @ b
        u, v = np.nonzero((nearness >= -1) & (nearness < 0))
        u += at
        if same:
            u, v = u[u < v], v[u < v]
        for k in range(0, len(u), 65_536):
            one = _one_edit(left[u[k:k + 65_536]], right[v[k:k + 65_536]])
            found.append((u[k:k + 65_536][one], v[k:k + 65_536][one]))
    return tuple(map(np.concatenate, zip(*found)))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, same in zip(*batch.columns):
            a, b = left.values, right.values
            u, v = near_in_tiles(_letters(a.field("word").to_pylist()), _letters(b.field("word").to_pylist()), same.as_py())
            if len(u):
                one, other = a.take(pa.array(u)), b.take(pa.array(v))
                for x, y in ((one, other), (other, one)):
                    yield pa.RecordBatch.from_arrays([x.field("word"), y.field("word"), y.field("n")],
                                                     ["word", "near", "near_n"])


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words`` (word, distinct; n) with n_near, form, form_n and root.

    Near words differ by one inserted, deleted or replaced letter. The form of
    a word is its most frequent near word (of equals the first in code point
    order), if that is at least ``ratio`` times as frequent; else null. The root is where forms lead, or the word
    itself. An empty table gives an empty result.
    """
    words = words.where("word IS NOT NULL").select("word", "n").checkpoint()
    letter = F.transform(F.split("word", ""), lambda c: F.pmod(F.ascii(c), F.lit(GROUPS)))
    rows = (words.select(F.struct("word", "n").alias("item"), F.length("word").alias("weight"), letter.alias("letters"))
            .select("item", "weight", F.array(*[F.expr(f"size(filter(letters, x -> x = {g}))") for g in range(GROUPS)]).alias("key")))
    near = (tile_pairs(rows, steps_between(GROUPS, 2, 1), ROOM)
            .mapInArrow(_near_words, "word string, near string, near_n bigint")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    known = (words.join(near, "word", "left")
             .withColumn("form_n", F.expr(f"IF(-best.col1 >= {ratio} * n, -best.col1, NULL)"))
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n").checkpoint())
    # Every step up multiplies the frequency, so chains are short; each round doubles the steps taken.
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = (roots.join(further, "root", "left")
                 .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved"))
                 .checkpoint())
        moved, roots = not roots.where("_moved").isEmpty(), roots.drop("_moved")
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
