"""Toxicity on held-out made-up texts, with insults in spellings that training never saw."""

import random

from tidemark.llm import toxicity

# Nonsense syllables and mild stand-in insults, made up for the test.
INSULTS = ["blockheaded", "nincompoops", "dunderhead"]


def text(rng, insult=None):
    words = ["".join(rng.choice("kmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) for _ in range(60)]
    if insult:
        words[rng.randrange(60)] = insult
    return " ".join(words)


def test_unseen_spellings_score_high(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, rng.choice(INSULTS) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    model = toxicity.fit(docs, spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int"))
    new = [text(rng, w) for w in ("blockheadedly", "nincompoopss", "dunderheads", "blokheaded") for _ in range(10)]
    clean = [text(rng) for _ in range(200)]
    known = {}
    assert sum(model.score(t, known) >= 0.7 for t in new) >= 36
    assert sum(model.score(t, known) >= 0.7 for t in clean) <= 2
    scored = toxicity.score(spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a", None)], docs.schema), model).collect()
    assert len(scored) == 3 and all(0 <= r.score < 0.7 for r in scored)


def test_without_both_classes_scores_are_the_base_rate(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first().score < 0.01
    assert toxicity.score(docs.limit(0), model).count() == 0
