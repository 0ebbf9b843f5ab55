"""Tiling against a plain search for the longest free common run."""

import random

import numpy as np

from tidemark.llm.decontamination import Items, benchmark_leaks, tile


def plain_tiles(doc, item, match):
    free_doc, free_item, total = [True] * len(doc), [True] * len(item), []
    while True:
        best = (match - 1, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and free_doc[i + n] and free_item[j + n] and doc[i + n] == item[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        if best[0] < match:
            return total
        n, i, j = best
        free_doc[i : i + n] = free_item[j : j + n] = [False] * n
        total.append((i, j, n))


def test_tiles_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(150):
        doc, item = ([rng.randrange(1, 4) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        starts = np.arange(max(0, len(doc) - 1))
        assert tile(np.array(doc, np.uint64), np.array(item, np.uint64), starts, 2) == plain_tiles(doc, item, 2)


def test_copies_and_reordered_passages_are_found(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.decontamination.BLOCK_TOKENS", 30)  # several blocks
    rng = random.Random(3)
    words = [f"w{i}x" for i in range(400)]
    items = {i: [rng.choice(words) for _ in range(24)] for i in range(6)} | {7: ["Solo", "duo"]}

    def around(*parts):
        return " ".join([*(rng.choice(words) for _ in range(50)), *(w for p in parts for w in p), *(rng.choice(words) for _ in range(50))])

    docs = [(1, around(items[0])), (2, around(items[1][12:], ["and"], items[1][:12]).upper()), (3, around(items[2][:12])), (4, around()),
            (5, around(items[3], items[4])), (6, around(["solo,", "duo!"])), (7, None), (8, ""), (1, around(items[5])), (None, around(items[0]))]
    table = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(None, around()), (90, None), (91, "...")], "item_id long, text string")
    got = [(r.doc_id, [x.item_id for x in r.leaks]) for r in benchmark_leaks(table, benchmark).collect()]
    assert sorted(got, key=str) == sorted([(1, [0]), (2, [1]), (3, []), (4, []), (5, [3, 4]), (6, [7]), (7, []), (8, []), (1, [5]), (None, [0])], key=str)
    assert benchmark_leaks(table.limit(0), benchmark).count() == 0
    assert [r.leaks for r in benchmark_leaks(table, benchmark.limit(0)).collect()] == [[]] * len(docs)


def test_short_items_must_occur_whole():
    items = Items([(1, ["a", "b", "c"])], 5)
    assert items.coverage("x a b c y", 0.8) == [{"item_id": 1, "coverage": 1.0}] and not items.coverage("a b x c", 0.8)
