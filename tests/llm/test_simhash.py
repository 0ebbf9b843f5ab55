"""SimHash near-copies against an all-pairs comparison written without the library."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tidemark.llm import simhash
from tidemark.llm.components import connected_components


def plain_fingerprint(text, words=3):
    tokens = [t for t in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if t]
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_equal_a_plain_count():
    rng = random.Random(3)
    texts = ["", None, " \t\n", "One", "one TWO", "É É é x", "a " * 70_000]
    texts += [" ".join(rng.choice("ab cd ef Gh ß\tx".split(" ")) for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    for text in texts:
        got = simhash.fingerprint(None if text is None else text.encode())
        assert got % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_every_triple_of_bits_is_skipped_by_a_mask(depth):
    masks = [m % (1 << 64) for m in simhash.covering_masks(3, depth)]
    skipped = {m: {b for b in range(64) if not m >> b & 1} for m in set(masks)}
    pairs = np.zeros((64, 64, 64), bool)
    for free in skipped.values():
        free = sorted(free)
        pairs[np.ix_(free, free, free)] = True
    assert pairs.all() and all(m.bit_count() >= (30, 40, 44)[depth - 1] for m in masks)


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 20)  # so that crowded buckets occur on few rows
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = {}
    for _ in range(12):
        base = [rng.choice(words) for _ in range(200)]
        for _ in range(rng.choice([1, 2, 60])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts) + 10] = " ".join(copy)
    texts |= {1: None, 2: "", 3: texts[10], 4: texts[10]}
    bits = {i: plain_fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bits string")
    got = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (bits[i], c) for i, c in plain_components(bits, links).items()}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "q r s t")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_copies(docs).collect() if r.component_id)
    assert got == [(0, 7), (7, 7), (7, 7)]
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 260)] + [(9, 9), (3, None), (260, 5), (5, 260)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 5 for i in [5, *range(200, 261)]}
