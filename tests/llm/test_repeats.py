"""Removal of repeated passages against a count of every window."""

import random
from collections import Counter

import pytest

from tidemark.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append(bytes(b for b, g in zip(d, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("part", [1 << 20, 300])
def test_kept_bytes_equal_a_count_of_all_windows(spark, monkeypatch, part):
    monkeypatch.setattr(repeats, "PART", part)  # 300: long texts are read in parts
    rng = random.Random(part)

    def noise(n):
        return "".join(rng.choice("abcde é\n") for _ in range(n))

    shared, base = [noise(n) for n in (60, 90, 300, 700)], noise(900)
    texts = [None, "", "x" * 700, "ab" * 300, base, base, shared[3] + shared[3], "\0" * 90, "short"]
    for _ in range(40):
        texts.append("".join(rng.choice([noise(rng.randrange(200)), rng.choice(shared), base[: rng.randrange(900)]]) for _ in range(5)))
        edited = list(base)
        edited[rng.randrange(900)] = "Z"
        texts.append("".join(edited))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs, length=80).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 80)


def test_odd_rows(spark):
    long = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, long, "k"), (7, long + "!", "k"), (7, "other", "k")], "doc_id long, text string, kept string")
    got = sorted((r.doc_id or 0, bytes(r.kept)) for r in repeats.without_repeats(docs, length=80).collect())
    assert got == [(0, b""), (7, b"!"), (7, b"other")]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_passage_with_very_many_surroundings(spark, monkeypatch):
    solve = repeats._repeat_rows

    def watched(batches, length):
        rows = list(batches)
        sizes = Counter()
        for batch in rows:
            for anchor, windows in zip(batch.column(0).to_pylist(), batch.column(4).to_pylist(), strict=True):
                sizes[anchor] += windows
        assert max(sizes.values(), default=0) <= 50_000, "too much for one task"
        yield from solve(iter(rows), length)

    monkeypatch.setattr(repeats, "_repeat_rows", watched)
    rng = random.Random(5)

    def noise(n):
        return "".join(rng.choice("abcdefgh") for _ in range(n))

    footer, short = noise(230), noise(150)
    texts = [noise(150) + (footer if i % 2 else short) + noise(150) for i in range(2400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 200)
