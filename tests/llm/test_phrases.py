"""Collocations against plain counting, on small made-up texts."""

import random
import re
from collections import Counter

from epiflow.llm.phrases import collocations


def expected(rows, least):
    phrases, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            phrases.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: n for p, n in phrases.items() if len(p[1]) > 1 and n >= least}

    def holds(longer, shorter):
        return any(longer[i:i + len(shorter)] == shorter for i in range(len(longer) - len(shorter) + 1))

    out = set()
    for (lang, words), a in candidates.items():
        if not any(other == lang and len(w) > len(words) and n >= a and holds(w, words) for (other, w), n in candidates.items()):
            score, _, l, r = min((1000 * a * totals[lang] // (phrases[lang, words[:k]] * phrases[lang, words[k:]]), k,
                                  phrases[lang, words[:k]], phrases[lang, words[k:]]) for k in range(1, len(words)))
            out.add((lang, " ".join(words), a, l, r, totals[lang], score))
    return out


def test_collocations_equal_plain_counting(frame):
    rng = random.Random(2)
    common = ["of", "the", "of the", "New York City Hall", "new york", "once upon a time", "so so so so so so", "x y"]
    rows = [(None, None), ("en", ""), ("en", " . "), ("fr", "rare words")]
    for _ in range(400):
        parts = [rng.choice(common) if rng.random() < .7 else f"w{rng.randrange(99)}" for _ in range(30)]
        rows.append((rng.choice(["en", "en", None, "und"]), "".join(p + rng.choice([" ", " ", " \t", ", ", "\n", "?!"]) for p in parts)))
    got = collocations(frame(rows, "lang string, text string"), least=20).collect()
    assert {tuple(r) for r in got} == expected(rows, 20) and len(got) == len(expected(rows, 20)) > 20


def test_long_texts_and_no_texts(frame):
    rows = [("en", "the same long text goes on " * 100_000), ("en", "one. " * 300_000)]
    assert {tuple(r) for r in collocations(frame(rows, "lang string, text string")).collect()} == expected(rows, 100)
    assert collocations(frame([], "lang string, text string")).count() == 0
    assert collocations(frame([("en", "a b c")], "lang string, text string")).count() == 0
