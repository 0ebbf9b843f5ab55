"""Quality on held-out made-up documents."""

import random

from tidemark.llm import quality


def test_both_views_count(spark):
    rng = random.Random(8)

    def doc(i):
        good = rng.random() < 0.7
        words = ["".join(rng.choice("kmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) for _ in range(50)]
        text = " ".join(words if good else [w + "$$$" for w in words])
        return i, text, "en", "site" if good == (rng.random() < 0.9) else "farm", len(text), int(good)

    rows = [doc(i) for i in range(1500)]
    docs = spark.createDataFrame([r[:5] for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows[:500]], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert sum((got[r[0]] >= 0.5) == bool(r[5]) for r in rows[500:]) >= 990
    empty = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, -5)], docs.schema)
    assert quality.score(empty, model).count() == 2 and quality.score(docs.limit(0), model).count() == 0
    base = quality.fit(docs.limit(0), labels)
    assert all(0 <= r.score <= 1 for r in quality.score(empty, base).collect())


def test_odd_rows_and_one_pass_over_the_texts(spark):
    """Made-up documents: repeated rows, a null id, contradictory labels, a very long text, a clashing column."""
    rows = [(i, "plain words here " * 9 if i % 2 else "$$$ !!! " * 9, "en", "site", 100, 7.5) for i in range(200)]
    rows += [rows[3], rows[3], (None, "plain words", None, None, None, None), (900, "word " * 200_000, "en", "site", 10**6, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(7, 0)], "doc_id long, quality int")
    judged = quality.judged(docs, labels)
    got = [(r.doc_id, r.score) for r in judged.collect()]
    assert len(got) == len(rows) and len({s for i, s in got if i == 3}) == 1
    assert all((s > 0.5) == bool(i % 2) for i, s in got if i is not None and i < 200)
    scored = quality.score(docs, quality.fit(docs, labels))
    assert scored.columns == docs.columns
    assert sorted(((r.doc_id or -1, round(r.score, 9)) for r in scored.collect())) == sorted((i or -1, round(s, 9)) for i, s in got)
