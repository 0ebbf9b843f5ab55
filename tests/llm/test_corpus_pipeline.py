"""Stages of the corpus preparation."""

from corpus_pipeline import drop_near_copies


def test_one_row_stays_of_an_id_stored_twice(spark):
    text, other = " ".join(f"word{i}" for i in range(80)), " ".join(f"term{i * 7}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, other), (None, other)], "doc_id long, text string")
    kept = drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, other), (1, text), (3, other)]
