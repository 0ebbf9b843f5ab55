"""Spelling variants against a comparison of all words."""

import random
import string

import pytest

from tidemark.llm.spelling import variants, word_counts


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    forms, found = {}, set()
    for word, n in counts.items():
        around = [x for x in counts if near(word, x)]
        best = min(around, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None, len(around)
    for word, (form, around) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        found.add((word, form, root, counts[word], around, form and counts[form]))
    return found


@pytest.mark.parametrize("together", [4096, 1])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, together):
    monkeypatch.setattr("tidemark.llm.spelling.TOGETHER", together)  # 1: groups of over one word are dealt into parts
    rng = random.Random(3)
    words = {"a", "b", "ab", "aaaaaa", "aaaaaaa", "zażółć", "zażółc", "😀😀ab", "😀ab", "x" * 300, "x" * 301}
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(1, 9)))
        for _ in range(6):
            words.add(word)
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice("abé") + word[at:], word[:at] + word[at + 1 :] or "c", word[:at] + "c" + word[at + 1 :]])
    counts = {w: rng.choice([3, 3, 5, 7, 12, 30, 100]) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 5), ("", 9)], "word string, n long")
    assert {tuple(r) for r in variants(table).collect()} == plain_variants(counts)
    assert variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    long = " ".join(random.Random(1).choices(string.ascii_lowercase, k=50_000)) + " straße"
    rows = [(1, "Straße-ÉTÉ’s ÉtÉ, naïve×2 œuvre"), (2, long), (2, long), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "word int, text string")
    expected = {"straße": 3, "naïve×": 1, "uvre": 1, "ÉtÉ": 2}
    found = {r.word: r.n for r in word_counts(docs, least_length=3, least_count=1).collect()}
    assert found == expected
    assert word_counts(docs.limit(0)).count() == 0
