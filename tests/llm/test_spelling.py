"""Spelling variants against all pairs, on small made-up words."""

import random

from epiflow.llm.spelling import spelling_variants, word_counts


def edited(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def expected(counts, alphabet, ratio=5):
    near = {w: sorted((e for e in edited(w, alphabet) if e in counts), key=lambda e: (-counts[e], e)) for w in counts}
    form = {w: next((e for e in near[w][:1] if counts[e] >= ratio * counts[w]), None) for w in counts}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in counts}


def test_variants_equal_all_pairs(frame):
    rng, alphabet = random.Random(5), "abcéÿ"
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randrange(6, 9))) for _ in range(1500)}
    words |= {"a" * n for n in (6, 7, 9, 3000, 3001)} | {"abab" * 2, "baba" * 2}
    counts = {w: rng.choice([5, 5, 6, 25, 30, 150, 1000]) for w in sorted(words)}
    got = spelling_variants(frame(list(counts.items()), "word string, n bigint"))
    rows = {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()}
    assert rows == expected(counts, alphabet)
    assert any(r[1] and r[1] != r[2] for r in rows)
    assert spelling_variants(frame([], "word string, n bigint")).count() == 0


def test_words_are_runs_of_latin_letters(frame):
    rows = [(None,), ("",), ("1234 ...",), *[("Éclair-SHOP's Éclair, éclair7shoppe shop",)] * 5]
    got = {r.word: r.n for r in word_counts(frame(rows, "text string"), least_letters=6).collect()}
    assert got == {"Éclair": 10, "éclair": 5, "shoppe": 5}
    assert word_counts(frame([], "text string")).count() == 0
