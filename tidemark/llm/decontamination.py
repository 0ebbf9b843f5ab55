"""Benchmark passages in training documents, found by greedy string tiling.

Documents and benchmark items are cut into lower-cased runs of letters and
digits.  Wherever a document shares ``match`` tokens in a row with an item
(compared by rolling hash), the pair is tiled: the longest common run of
tokens that are still free on both sides becomes a tile, again and again, down
to runs of ``match`` tokens.  The tiles' share of the item is its coverage.
Tiles need not keep the item's order, so a passage with its sentences swapped
is covered as well as a plain copy.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import widened

TOKEN = re.compile(r"[^\W_]+")
MIX = 0x9E3779B97F4A7C15
BLOCK_TOKENS = 2_000_000
FOUND = "array<struct<item_id:long,coverage:double>>"


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


def _rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` token numbers."""
    with np.errstate(over="ignore"):
        out = np.zeros(max(0, len(ids) - length + 1), np.uint64)
        for k in range(length):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(MIX) + ids[k : k + len(out)]
        return out


class _Side:
    """The tokens of one side at ``places``, which of them are free, and hashes of their runs of any length."""

    def __init__(self, ids: np.ndarray, places: np.ndarray):
        self.places, self.ids, self.free = places, ids[places], np.ones(len(places), bool)
        mixed = (self.ids + np.uint64(1)) * np.uint64(MIX)
        mixed ^= mixed >> np.uint64(31)
        self.powers, self.inverse = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(places), base, np.uint64)]) for base in (MIX, pow(MIX, -1, 1 << 64)))
        self.sums = np.r_[np.uint64(0), np.cumsum(mixed * self.powers[:-1])]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every free run of ``length`` neighbouring tokens."""
        taken = np.r_[0, np.cumsum(~self.free)]
        whole = (taken[length:] == taken[:-length]) & (self.places[length - 1 :] - self.places[: len(self.places) - length + 1] == length - 1)
        at = np.flatnonzero(whole)
        return at, (self.sums[at + length] - self.sums[at]) * self.inverse[at]

    def is_free(self, at: int, length: int) -> bool:
        """Whether the run is still free, given that all tiles taken since it was listed are as long."""
        return bool(self.free[at] and self.free[at + length - 1])


def tile(doc: np.ndarray, item: np.ndarray, starts: np.ndarray, match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiles ``(start in doc, start in item, length)`` of at least ``match`` tokens.

    ``starts`` are the document positions where a shared run may begin.  Of
    equally long runs the first in the document, then in the item, is marked
    first.  The greatest length at which both sides share a free run is found
    by comparing the hashes of all runs of one length, so memory grows with the
    two texts and not with the pairs of places where they agree.
    """
    left = _Side(doc, np.unique(np.add.outer(starts, np.arange(match))))
    right, tiles, most = _Side(item, np.arange(len(item))), [], min(len(doc), len(item))

    def share(length: int) -> bool:
        return length <= min(len(left.ids), len(right.ids)) and bool(np.isin(left.runs(length)[1], right.runs(length)[1]).any())

    while share(match):
        size, step = match, 1
        while size + step <= most and share(size + step):
            size, step = size + step, 2 * step
        while step := step // 2:
            if size + step <= most and share(size + step):
                size += step
        (at, own), (places, keys) = left.runs(size), right.runs(size)
        waiting: dict[int, deque[int]] = defaultdict(deque)
        for key, j in zip(keys.tolist(), places.tolist(), strict=True):
            waiting[key].append(j)
        shared, before = np.isin(own, keys), len(tiles)
        for i, key in zip(at[shared].tolist(), own[shared].tolist(), strict=True):
            found = waiting[key]
            while found and not right.is_free(found[0], size):
                found.popleft()
            if found and left.is_free(i, size) and (left.ids[i : i + size] == right.ids[found[0] : found[0] + size]).all():
                j = found.popleft()
                tiles.append((int(left.places[i]), j, size))
                left.free[i : i + size] = right.free[j : j + size] = False
        if len(tiles) == before:  # different runs of equal hash
            break
        most = size
    return tiles


class Items:
    """One block of benchmark items, ready to be looked up by shared runs of tokens."""

    def __init__(self, rows: list[tuple[int, list[str]]], match: int):
        self.numbers = {t: k for k, t in enumerate(dict.fromkeys(t for _, ts in rows for t in ts), 1)}
        self.ids = [i for i, _ in rows]
        self.items = [self.number(ts) for _, ts in rows]
        self.match = [min(match, len(ts)) for _, ts in rows]
        self.seeds = {}
        for length in sorted(set(self.match)):
            own = [k for k, m in enumerate(self.match) if m == length]
            keys = [_rolling(self.items[k], length) for k in own]
            owner, keys = np.repeat(own, [len(x) for x in keys]), np.concatenate(keys)
            order = np.lexsort((owner, keys))
            keys, owner = keys[order], owner[order]
            once = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])]  # runs that an item repeats
            self.seeds[length] = keys[once], owner[once]

    def number(self, found: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, found, [0] * len(found)), np.uint64, len(found))

    def coverage(self, text: str | None, threshold: float) -> list[dict]:
        """Items of which ``text`` covers at least ``threshold``, with the covered share, by item id."""
        doc, found = self.number(tokens(text)), []
        for length, (keys, owner) in self.seeds.items():
            known = np.flatnonzero(np.convolve(doc != 0, np.ones(length, int), "valid") == length) if len(doc) >= length else []
            if not len(known):
                continue
            own = _rolling(doc, length)[known]
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            known, low, high = known[high > low], low[high > low], high[high > low]
            shared = defaultdict(list)
            for i, a, b in zip(known.tolist(), low.tolist(), high.tolist(), strict=True):
                for k in owner[a:b].tolist():
                    shared[k].append(i)
            for k, starts in shared.items():
                covered = sum(size for _, _, size in tile(doc, self.items[k], np.array(starts), length))
                if covered >= threshold * len(self.items[k]):
                    found.append({"item_id": self.ids[k], "coverage": covered / len(self.items[k])})
        return sorted(found, key=lambda x: x["item_id"])


def _blocks(benchmark: DataFrame, match: int) -> Iterator[Items]:
    """The benchmark in blocks of at most ``BLOCK_TOKENS`` tokens (or one longer item)."""
    rows, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator():
        if found := tokens(row.text):
            if rows and size + len(found) > BLOCK_TOKENS:
                yield Items(rows, match)
                rows, size = [], 0
            rows.append((row.item_id, found))
            size += len(found)
    if rows:
        yield Items(rows, match)


def _matched(batches: Iterator[pa.RecordBatch], items: Broadcast, text: int, threshold: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
    for batch in batches:
        texts, before = batch.column(text), batch.column(batch.num_columns - 1)
        found = [before[i].as_py() + items.value.coverage(texts[i].as_py(), threshold) for i in range(len(texts))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], [*map(str, range(batch.num_columns))])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, match: int = 5, threshold: float = 0.8, into: str = "leaks") -> DataFrame:
    """``docs`` with a column ``into``: the benchmark items that each whole ``text`` contains.

    An entry names the ``item_id`` and the ``coverage``, at least
    ``threshold``, of the item's tokens by tiles of ``match`` or more tokens;
    an item shorter than that must occur whole.  Documents are not shuffled:
    the benchmark is sent to the executors in blocks of bounded size and every
    document passes each block.  Null or empty texts contain nothing; items
    without an id or without tokens are not looked for; repeated items are
    each reported.  A column already named ``into`` is replaced.
    """
    docs = docs.drop(into)
    out = docs.withColumn(into, F.array().cast(FOUND))
    for items in _blocks(benchmark, match):
        step = partial(_matched, items=docs.sparkSession.sparkContext.broadcast(items), text=docs.columns.index("text"), threshold=threshold)
        out = out.mapInArrow(step, widened(docs, into, FOUND))
    return out
