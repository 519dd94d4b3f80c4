"""Bit fingerprints against all pairs, on small made-up texts."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from epiflow.llm.bit_fingerprints import bits_set, fingerprint, similar_fingerprints
from epiflow.llm.tiles import steps_between


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius=3):
    """The smallest id that links reach, by comparing all pairs."""
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, a in values.items():
            for j, b in values.items():
                if group[j] < group[i] and (a ^ b).bit_count() <= radius:
                    group[i], changed = group[j], True
    return group


def test_fingerprints_and_components_equal_all_pairs(frame):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "one two", "ünïcode wörds\u00a0hëre \x1c x and more"]
    for _ in range(25):
        words = [f"w{rng.randrange(1000)}" for _ in range(rng.choice([4, 60, 400]))]
        for _ in range(rng.randrange(1, 8)):  # near copies, each a little further away
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "other"
    texts += texts[:40] + ["word " * 200_000]
    rows = list(enumerate(texts))
    got = similar_fingerprints(frame(rows, "id bigint, text string").withColumn("key", F.lit(1))).collect()
    values = {i: expected_fingerprint(text) for i, text in rows}
    assert {r.id: r.fingerprint % 2**64 for r in got} == values
    assert {r.id: r.component for r in got} == components(values)
    assert len(set(components(values).values())) < len(set(values.values())) < len(rows)
    assert similar_fingerprints(frame([], "id bigint, text string")).count() == 0


def test_case_of_ascii_letters_does_not_count():
    assert fingerprint("ABC Def") == fingerprint("abc def") != fingerprint("abc dèf")
    assert fingerprint("abc dÈf") != fingerprint("abc dèf")


def test_tiles_miss_no_pair_whatever_the_parts(frame):
    pairs = [(0, 0b111), (-1, -8), (2**63 - 1, -1), (0b1011 << 30, 0b1101 << 30)]
    for parts in (1, 2, 4, 8):
        keys = frame([p for pair in pairs for p in zip(pair)], "fingerprint bigint").select(bits_set(parts).alias("k")).collect()
        steps = {tuple(s) for s in steps_between(parts, 3, 3)}
        for one, other in zip(keys[::2], keys[1::2]):
            step = tuple(a - b for a, b in zip(one.k, other.k))
            assert step in steps or tuple(-x for x in step) in steps
