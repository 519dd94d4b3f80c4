import random
from collections import Counter, defaultdict

import numpy as np

from epiflow.llm.components import connected_components
from epiflow.llm.near_duplicates import document_duplicates, drop_near_duplicates, near_duplicates
from epiflow.sources.tables import read_table


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def smallest_reached(links, ids):
    top = {i: i for i in ids}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {i: find(i) for i in ids}


def brute_force(texts, percent):
    """Components over all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    pairs = {(a, b) for found in holders.values() for a in found for b in found if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return sets, smallest_reached(links, sets)


def test_components_match_all_pairs(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    sets, expected = brute_force(texts, 85)
    got = {r.doc_id: r for r in document_duplicates(spark, sf001).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == expected


def test_a_large_group_of_near_copies_is_one_component(frame):
    # Made up: 1,500 copies of one text with one or two words changed.
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    rows = []
    for i in range(1500):
        words = list(base)
        for _ in range(rng.randrange(1, 3)):
            words[rng.randrange(300)] = f"x{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(frame(rows, "id bigint, text string"), 0.85).collect()
    assert {r.component for r in got} == {0}


def family(rng, first, n, words, most):
    """Made up: copies of one text, each with up to ``most`` words changed."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    texts = {}
    for i in range(first, first + n):
        copy = list(base)
        for at in rng.sample(range(words), rng.randrange(most + 1)):
            copy[at] = f"x{rng.randrange(10**9)}"
        texts[i] = " ".join(copy)
    return texts


def compare_all(texts, percent):
    """Components over all pairs of a family, by one matrix product."""
    sets = [shingles(t) for t in texts.values()]
    times = Counter(s for found in sets for s in found)
    place = {s: k for k, s in enumerate(s for s, n in times.items() if n > 1)}
    holds = np.zeros((len(sets), len(place)), np.float32)
    for i, found in enumerate(sets):
        holds[i, [place[s] for s in found if s in place]] = 1
    common, sizes = holds @ holds.T, np.array([len(s) for s in sets])
    ids = list(texts)
    near = np.argwhere(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))
    return smallest_reached([(ids[a], ids[b]) for a, b in near], ids)


def test_similarities_just_below_the_threshold_hide_no_link(frame):
    texts = family(random.Random(11), 0, 400, 200, 8)
    got = near_duplicates(frame(list(texts.items()), "id bigint, text string"), 0.85).collect()
    assert {r.id: r.component for r in got} == compare_all(texts, 85)


def test_a_family_of_thousands_matches_all_pairs(frame):
    texts = family(random.Random(12), 0, 4000, 200, 8)
    got = near_duplicates(frame(list(texts.items()), "id bigint, text string"), 0.85).collect()
    assert {r.id: r.component for r in got} == compare_all(texts, 85)


def test_odd_texts(frame):
    rows = [(5, "A b"), (2, "a\tB"), (3, None), (4, ""), (9, "a b c"), (7, "x " * 300_000), (8, "X " * 300_001), (8, "X " * 300_001)]
    got = sorted(tuple(r) for r in near_duplicates(frame(rows, "id bigint, text string"), 0.8)
                 .select("id", "n_shingles", "component").collect())
    assert got == [(2, 1, 2), (3, 0, 3), (4, 0, 4), (5, 1, 2), (7, 1, 7), (8, 1, 7), (8, 1, 7), (9, 1, 9)]
    assert near_duplicates(frame([], "id bigint, text string")).count() == 0
    kept = drop_near_duplicates(frame([(None, "a b"), (1, "a b"), (2, "a b")]))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1]


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(200)] + [(rng.randrange(300, 900), rng.randrange(300, 900)) for _ in range(350)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = smallest_reached(links, {i for pair in links for i in pair})
    assert got == {i: c for i, c in expected.items() if any(i in pair and pair[0] != pair[1] for pair in links)}
