"""Language-model scores from a log-bilinear neural model.

The model predicts a word in two steps. The first gives its class from the
two words before it: the most frequent words are classes of their own, all
others share classes by their ending, and the number of classes grows with the
vocabulary. The second picks the word inside its class: every common word has
a vector there, which meets a vector of the word before and raises or lowers
the word's smoothed count. Both steps are trained in numpy with
noise-contrastive estimation, each task on its own documents, and the tasks'
weights are averaged between rounds. Scores are normalised: the sums over all
classes, and over all words of a class, are worked out by batched matrix
products for every context.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.sources.tables import read_table

END = b"\n"  # closes every text; no word holds white space
COMMON_WORDS = 131_072  # counts that every task holds, at most; all others are joined
COMMON_BYTES = 40       # longer words are never held, which bounds that table
VECTOR_COUNT = 20       # a common word this frequent has a vector inside its class
CLASS_GROWTH = 2  # classes of one word, for each unit of the square root of the common words
CAUTION = 6e-4    # squared gradients that classes start from, so that rare ones move slowly
DIMENSIONS = 24
WORD_DIMENSIONS = 8
NOISE = 48
WORD_NOISE = 3
BATCH = 4096
WORD_BATCH = 20_000
RATE = 0.1
ROUNDS = 3
SMOOTHING = 0.1


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by a checksum of the id's text, takes no part in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                          ["word", "n"])

    for batch in batches:
        for text in batch.column(1):
            seen.update(tokens(text.as_py()))
            if len(seen) > 500_000:
                yield told()
                seen.clear()
    yield told()


class Vocabulary:
    """The common words' counts and classes, and what each class holds in all.

    Classes are numbered: ``own`` single words, ``shared`` classes by ending,
    then a marker that stands before a text's first word. Inside the shared
    classes, words have a slot each if they are frequent enough, and the rest
    of a class has one together. Slots are in the order of their classes.
    """

    def __init__(self, counts: DataFrame) -> None:
        common = sorted(_most_frequent(counts), key=lambda r: (-r.n, r.word))
        self.words = [bytes(r.word) for r in common]
        self.counts = np.array([r.n for r in common], np.int64)
        self.own = min(int(CLASS_GROWTH * math.sqrt(len(common))), len(common))
        self.shared = self.own // 4 + 1
        self.size = self.own + self.shared + 1
        ending = F.crc32(F.when(F.octet_length("word") > 2, F.substring("word", -2, 2)).otherwise(F.col("word")))
        held = (counts.groupBy((ending % self.shared).alias("k")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
                .collect())
        total, words = np.zeros(self.size), np.zeros(self.size)
        for r in held:
            total[self.own + r.k], words[self.own + r.k] = r.n, r.v
        self.classes = np.array([self.shared_class(w) for w in self.words], np.int32)
        for i in range(self.own):
            total[self.classes[i]] -= self.counts[i]
            words[self.classes[i]] -= 1
            total[i], self.classes[i] = self.counts[i], i
        self.n = int(sum(r.n for r in held))
        self.v = int(sum(r.v for r in held))
        self.class_counts = total
        # A shared class keeps room for one unseen word, as the whole vocabulary does.
        room = total + SMOOTHING * (words + 1)
        room[:self.own] = total[:self.own] + SMOOTHING
        self.spread = np.log10(room)
        self._place(room)

    def _place(self, room: np.ndarray) -> None:
        own = np.arange(self.own, int((self.counts >= VECTOR_COUNT).sum()))  # words in shared classes with vectors
        classes = np.r_[self.classes[own], np.arange(self.own, self.size - 1)]
        order = np.argsort(classes, kind="stable")
        self.slot_classes = classes[order] - self.own
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        rest = np.zeros(self.size, np.int64)
        rest[self.own:-1] = place[len(own):]
        self.slots = rest[self.code_classes()]  # by code; 0 for classes of one word, where it is never used
        self.slots[own] = place[:len(own)]
        counts = self.counts[own] + SMOOTHING
        left = room[self.own:-1] - np.bincount(self.classes[own] - self.own, counts, self.shared)
        share = np.r_[counts, left][order]
        self.slot_shares = share / room[self.own + self.slot_classes]

    def shared_class(self, word: bytes) -> int:
        return self.own + zlib.crc32(word[-2:]) % self.shared

    def lookup(self) -> dict[bytes, int]:
        """Word to code: its place among the common words, or their number plus its class."""
        base, own, shared = len(self.words), self.own, self.shared

        class Codes(dict):
            def __missing__(self, word: bytes) -> int:
                return base + own + zlib.crc32(word[-2:]) % shared

        return Codes(zip(self.words, range(base)))

    def code_classes(self) -> np.ndarray:
        return np.concatenate([self.classes, np.arange(self.size, dtype=np.int32)])


def _most_frequent(counts: DataFrame) -> list:
    """The most frequent words, nearly COMMON_WORDS of them if there are so many.

    The count is found from a histogram with sixteen steps for each doubling,
    so only these words go to the driver. A hash cuts each step into 64 parts,
    so that of many words with one count as many are taken as there is room for.
    """
    step = F.floor(16 * F.log2("n")) * 64 + F.pmod(F.xxhash64("word"), F.lit(64))
    short = counts.where(F.octet_length("word") <= COMMON_BYTES)
    reached, lowest = 0, None
    for r in sorted(short.groupBy(step.alias("step")).count().collect(), reverse=True):
        reached += r["count"]
        if reached > COMMON_WORDS:
            break
        lowest = r["step"]
    return [] if lowest is None else short.where(step >= lowest).collect()


def contexts(classes: np.ndarray, marker: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two tokens back; ``marker`` stands before the text."""
    before = np.full(len(classes) + 2, marker, np.int32)
    before[2:] = classes
    return before[1:-1], before[:-2]


class Weights:
    """All weights in one array. For the classes: vectors, a bias each, and a matrix for each context
    place. For the words inside them: a vector for each context class and each slot."""

    def __init__(self, classes: int, slots: int, flat: np.ndarray | None = None) -> None:
        shapes = [(classes, DIMENSIONS), (classes, DIMENSIONS), (2, DIMENSIONS, DIMENSIONS), (classes,),
                  (classes, WORD_DIMENSIONS), (slots, WORD_DIMENSIONS)]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else flat
        self.for_classes = self.flat[:ends[3]]
        self.context, self.target, self.places, self.bias, self.before, self.words = (
            part.reshape(shape) for part, shape in zip(np.split(self.flat, ends[:-1]), shapes))

    @classmethod
    def fresh(cls, noise: np.ndarray, slots: int) -> Weights:
        w, rng = cls(len(noise), slots), np.random.default_rng(3)
        w.context[:], w.target[:] = rng.normal(0, 0.1, (2, len(noise), DIMENSIONS))
        w.places[:] = np.eye(DIMENSIONS, dtype=np.float32)
        w.bias[:] = np.log(noise)
        w.before[:] = rng.normal(0, 0.5, w.before.shape)
        return w


def summed(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``at``, and the sum of ``rows`` for each."""
    order = np.argsort(at, kind="stable")
    placed = at[order]
    starts = np.flatnonzero(np.r_[True, placed[1:] != placed[:-1]])
    return placed[starts], np.add.reduceat(rows[order], starts)


def gradient(weights: Weights, log_noise: np.ndarray, drawn: np.ndarray, near: np.ndarray, far: np.ndarray,
             target: np.ndarray) -> Weights:
    """Noise-contrastive gradient, by token, of a batch that shares its ``drawn`` noise classes."""
    c1, c2 = weights.context[near], weights.context[far]
    out, wrong = weights.target[target], weights.target[drawn]
    guess = c1 @ weights.places[0] + c2 @ weights.places[1]
    true = np.einsum("ij,ij->i", guess, out) + (weights.bias - log_noise)[target]
    false = guess @ wrong.T + (weights.bias - log_noise)[drawn]
    pull = 1 / (1 + np.exp(np.clip(true, -30, 30)))      # how far the word is from certain
    push = -1 / (1 + np.exp(np.clip(-false, -30, 30)))   # how far the noise is from ruled out
    back = pull[:, None] * out + push @ wrong
    up = Weights(len(weights.bias), 0)
    up.places[0], up.places[1] = c1.T @ back, c2.T @ back
    for place, at in enumerate((near, far)):
        classes, total = summed(back @ weights.places[place].T, at)
        up.context[classes] += total
    classes, total = summed(pull[:, None] * guess, target)
    up.target[classes] = total
    up.bias[:] = np.bincount(target, pull, len(up.bias))
    np.add.at(up.target, drawn, push.T @ guess)
    np.add.at(up.bias, drawn, push.sum(axis=0))
    up.flat /= len(target)
    return up


def train_classes(weights: Weights, slope: Weights, noise: np.ndarray, near: np.ndarray, far: np.ndarray,
                target: np.ndarray, rng: np.random.Generator) -> None:
    """One pass over the classes in batches; ``slope`` sums squared gradients, which sets the step of each weight."""
    log_noise = np.log(noise * NOISE).astype(np.float32)
    ladder = np.cumsum(noise)
    for at in range(0, len(target), BATCH):
        drawn = np.minimum(np.searchsorted(ladder, rng.random(NOISE)), len(noise) - 2)
        up = gradient(weights, log_noise, drawn, near[at:at + BATCH], far[at:at + BATCH],
                      target[at:at + BATCH]).for_classes
        slope.for_classes += up * up
        weights.for_classes += RATE * up / np.sqrt(slope.for_classes)


def train_words(weights: Weights, slope: Weights, slot_classes: np.ndarray, slot_shares: np.ndarray,
                near: np.ndarray, slot: np.ndarray, rng: np.random.Generator) -> None:
    """One pass over the words of shared classes; noise words come from the same class by their counts."""
    ladder = np.cumsum(slot_shares)  # each class takes up a length of one
    first = np.searchsorted(slot_classes, np.arange(slot_classes[-1] + 2))
    for at in range(0, len(slot), WORD_BATCH):
        true, context = slot[at:at + WORD_BATCH], near[at:at + WORD_BATCH]
        own = slot_classes[true][:, None]
        drawn = np.searchsorted(ladder, own + rng.random((len(true), WORD_NOISE)))
        words = np.c_[true, np.clip(drawn, first[own], first[own + 1] - 1)]
        before, vectors = weights.before[context], weights.words[words]
        # Noise follows the counts inside the class, and so does the model but for this product.
        likely = 1 / (1 + WORD_NOISE * np.exp(-np.clip(np.einsum("ij,ikj->ik", before, vectors), -20, 20)))
        error = -likely
        error[:, 0] += 1
        for part, squares, (rows, up) in (
                (weights.words, slope.words,
                 summed((error[:, :, None] * before[:, None]).reshape(-1, WORD_DIMENSIONS), words.ravel())),
                (weights.before, slope.before, summed(np.einsum("ik,ikj->ij", error, vectors), context))):
            squares[rows] += up * up
            part[rows] += RATE * up / np.sqrt(squares[rows])


def _texts_by_size(batches: Iterator[pa.RecordBatch], codes: dict[bytes, int], classes: np.ndarray,
                   slots: np.ndarray, size: int = 200_000) -> Iterator[tuple[np.ndarray, ...]]:
    """Context classes, class and slot of each token of whole texts, about ``size`` tokens at a time."""
    parts, n = [], 0
    for batch in batches:
        for text in batch.column(1):
            words = tokens(text.as_py())
            code = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
            target = classes[code]
            parts.append((*contexts(target, classes[-1]), target, slots[code]))
            n += len(words)
            if n >= size:
                yield tuple(np.concatenate(x) for x in zip(*parts))
                parts, n = [], 0
    if parts:
        yield tuple(np.concatenate(x) for x in zip(*parts))


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Weights:
    """Train on every document of ``docs`` (id, text) once, in ``rounds`` parts.

    Tasks start a round from the same weights. Their results are summed on the
    executors in two steps, so the driver gets one array a round however many
    tasks there were.
    """
    noise = (vocabulary.class_counts + 1) / (vocabulary.class_counts + 1).sum()
    size, own_classes = (vocabulary.size, len(vocabulary.slot_classes)), vocabulary.own
    slots, slot_classes, slot_shares = vocabulary.slots, vocabulary.slot_classes, vocabulary.slot_shares
    classes, codes_of = vocabulary.code_classes(), vocabulary.lookup
    weights = Weights.fresh(noise, size[1])
    for turn in range(rounds):
        start = weights.flat

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, slope, seen, rng = Weights(*size, start.copy()), Weights(*size), 0, np.random.default_rng(turn)
            slope.flat[:] = 1.0  # words seen a few times hardly move
            slope.for_classes[:] = CAUTION
            for near, far, target, slot in _texts_by_size(batches, codes_of(), classes, slots):
                train_classes(own, slope, noise, near, far, target, rng)
                inside = target >= own_classes
                train_words(own, slope, slot_classes, slot_shares, near[inside], slot[inside], rng)
                seen += len(target)
            if seen:
                yield _weighted(seen, own.flat * np.float32(seen))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, total = 0, np.zeros(len(start), np.float64)
            for batch in batches:
                seen += sum(batch.column(0).to_pylist())
                for part in batch.column(1):
                    total += np.frombuffer(part.as_py(), np.float32)
            if seen:
                yield _weighted(seen, total.astype(np.float32))

        part = docs.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn).select("id", "text")
        schema = "seen bigint, weights binary"
        sums = (part.mapInArrow(learn, schema).repartition(16).mapInArrow(add, schema)
                .repartition(1).mapInArrow(add, schema).collect())
        for r in sums:
            weights = Weights(*size, np.frombuffer(r.weights, np.float32) / np.float32(r.seen))
    return weights


def _weighted(seen: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([weights.tobytes()], pa.binary())],
                                      ["seen", "weights"])


def class_scores(weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(near, far, norm): log p(w | h1, h2) = near[h1, w] + far[h2, w] - norm[h1, h2]."""
    near = weights.context @ weights.places[0] @ weights.target.T + weights.bias
    far = weights.context @ weights.places[1] @ weights.target.T
    near[:, -1] = -np.inf  # the start marker is never predicted
    tops = near.max(axis=1), far.max(axis=1)
    # exp(near + far) summed over w is a matrix product of the exponentials.
    norm = np.exp(near - tops[0][:, None]).astype(np.float64) @ np.exp(far - tops[1][:, None]).astype(np.float64).T
    return near, far, np.log(np.maximum(norm, 1e-300)) + tops[0][:, None] + tops[1]


def word_norms(weights: Weights, slot_classes: np.ndarray, slot_shares: np.ndarray) -> np.ndarray:
    """For each context class and shared class, the log of what the words' probabilities there add up to."""
    starts = np.searchsorted(slot_classes, np.arange(slot_classes[-1] + 1))
    return np.log(np.concatenate([
        np.add.reduceat(np.exp(weights.before[at:at + 64] @ weights.words.T) * slot_shares, starts, axis=1)
        for at in range(0, len(weights.before), 64)])).astype(np.float32)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (id, unique and never null; text), learning from those not held out.

    Returns id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word counts) and
    score (under the model). A null or empty text is its end token alone. If
    nothing is left to train on, all words are unseen ones.
    """
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    training = docs.where(~held_out(F.col("id")))
    counts = (training.mapInArrow(_count, "word binary, n bigint")
              .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    vocabulary = Vocabulary(counts)
    weights = train(training, vocabulary)
    near, far, norm = class_scores(weights)
    inside, before, vectors = word_norms(weights, vocabulary.slot_classes, vocabulary.slot_shares), weights.before, weights.words
    common, classes, spread, codes_of = (len(vocabulary.words), vocabulary.code_classes(), vocabulary.spread,
                                         vocabulary.lookup)
    own, slots = vocabulary.own, vocabulary.slots
    shares = np.concatenate([np.log10(vocabulary.counts + SMOOTHING), np.zeros(vocabulary.size)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = codes_of()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = tokens(text.as_py())
                code = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
                target, share = classes[code], shares[code]
                h1, h2 = contexts(target, classes[-1])
                shared = np.flatnonzero(target >= own)
                h, w = h1[shared], vectors[slots[code[shared]]]
                model = ((near[h1, target] + far[h2, target] - norm[h1, h2]).sum(dtype=np.float64)
                         + (np.einsum("ij,ij->i", before[h], w) - inside[h, target[shared] - own]).sum(dtype=np.float64)
                         ) / math.log(10)
                rows.append((len(words), int((code < common).sum()), float(share.sum()),
                             float(model + (share - spread[target])[shared].sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]],
                ["id", "n_tokens", "n_common", "common_share", "model"]) if rows else batch.slice(0, 0)

    def uncommon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = codes_of()
        for batch in batches:
            ids, words, ns = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rare = Counter([w for w in tokens(text.as_py()) if w not in held])
                ids += [doc_id] * len(rare)
                words += rare.keys()
                ns += rare.values()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words, pa.binary()),
                                              pa.array(ns, pa.int64())], ["id", "word", "times"])

    rare = (docs.mapInArrow(uncommon, "id bigint, word binary, times bigint").join(counts, "word", "left")
            .groupBy("id").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_share"),
                               F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_rare")))
    share = F.coalesce("rare_share", F.lit(0.0))
    even = math.log10(vocabulary.n + SMOOTHING * (vocabulary.v + 1))
    scored = docs.mapInArrow(score, "id bigint, n_tokens bigint, n_common bigint, common_share double, model double")
    return scored.join(rare, "id", "left").select(
        "id", held_out(F.col("id")).alias("held_out"), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n).cast("long").alias("train_tokens"),
        (F.col("common_share") + share - F.col("n_tokens") * even).alias("base_score"),
        (F.col("model") + share).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count and language-model scores of every document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return score_documents(docs).withColumnRenamed("id", "doc_id")
