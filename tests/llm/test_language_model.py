import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from epiflow.llm.language_model import Weights, class_scores, document_scores, score_documents, word_norms
from epiflow.sources.tables import read_table


def test_base_score_matches_counting(spark, sf001):
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b"\n"]
              for r in read_table(spark, sf001, "documents").collect()}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    n, v = sum(counts.values()), len(counts)
    got = document_scores(spark, sf001).cache()
    for r in got.collect():
        ws = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            zlib.crc32(str(r.doc_id).encode()) % 10 == 0, len(ws), sum(counts[w] > 0 for w in ws), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    # The words before help to predict held-out texts.
    held = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1] * 0.98


def random_weights(classes, slots):
    flat = np.random.default_rng(1).normal(0, 0.5, len(Weights(classes, slots).flat))
    return Weights(classes, slots, flat.astype(np.float32))


def test_class_probabilities_sum_to_one():
    near, far, norm = class_scores(random_weights(100, 5))
    for h1, h2 in ((0, 5), (99, 99), (77, 3)):
        assert math.isclose(np.exp(near[h1] + far[h2] - norm[h1, h2]).sum(), 1, rel_tol=1e-3)


def test_word_probabilities_sum_to_one_inside_each_class():
    weights, classes = random_weights(70, 6), np.array([0, 0, 0, 1, 2, 2])
    shares = np.array([0.5, 0.3, 0.2, 1.0, 0.9, 0.1])
    norms = word_norms(weights, classes, shares)
    chances = shares * np.exp(weights.before @ weights.words.T - norms[:, classes])
    for k in range(3):
        assert np.allclose(chances[:, classes == k].sum(axis=1), 1, rtol=1e-4)


def test_words_inside_a_class_follow_the_word_before(frame):
    """Made-up texts: equally frequent words with one ending, each after its own word."""
    pairs = [(f"first{i}a{i}", f"second{i}ing") for i in range(40)]
    texts = [" ".join(w for j in range(40) for w in pairs[(i * 7 + j * (i % 5 + 1)) % 40]) for i in range(400)]
    right = " ".join(f"{a} {b}" for a, b in pairs)
    wrong = " ".join(f"{a} {b}" for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1]))
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    rows = [*enumerate(texts), *zip(held, (right, wrong))]
    got = {r.id: r for r in score_documents(frame(rows, "id bigint, text string")).where("id >= 1000").collect()}
    assert math.isclose(got[held[0]].base_score, got[held[1]].base_score)
    assert got[held[0]].score > got[held[1]].score + 1


def test_odd_texts(frame):
    rows = [(i, t) for i, t in enumerate([None, "", "a b", "a b", "word " * 200_000, "y" * 100_000])]
    got = score_documents(frame(rows, "id bigint, text string")).orderBy("id").collect()
    assert [r.n_tokens for r in got] == [1, 1, 3, 3, 200_001, 2]
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in got)
    assert score_documents(frame([], "id bigint, text string")).count() == 0
