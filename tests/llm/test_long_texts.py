"""Texts of a megabyte that repeat one sign or word are handled in seconds."""

from time import process_time

from tidemark.llm.decontamination import Items, tokens
from tidemark.llm.secret_scan import candidates


def test_assignments_without_end():
    start = process_time()
    assert [c[:2] for c in candidates("a:" * 500_000 + "b c")] == [(2, 999_999), (1_000_000, 1)]
    assert process_time() - start < 60


def test_one_word_repeated():
    start = process_time()
    items = Items([(1, tokens("word " * 400)), (2, tokens("word " * 4000 + "other " * 4000))], 5)
    assert items.coverage("word " * 200_000, 0.5) == [{"item_id": 1, "coverage": 1.0}, {"item_id": 2, "coverage": 0.5}]
    assert process_time() - start < 60
