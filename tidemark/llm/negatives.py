"""Hard negatives: rows of another label that score nearly as well with an anchor as its positives do.

Scores are inner products of vectors of whole numbers.  Each vector is cut into
segments, of which mean and deviation are kept.  Within a segment the inner
product is the product of the means, give or take that of the deviations
(times the segment's length).  The sums of these bounds rule out most rows; what is
left is bounded again over shorter segments before its exact score is computed.

Anchors and rows are dealt into blocks, and each task compares one block of
anchors with one of rows, so no task and no machine holds either side whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.grouped import groups
from tidemark.llm.storage import stored

ROWS = 8192
SEGMENTS = 4, 16
AT_ONCE = 64
#: Scores below this size are exact in double precision.
EXACT = 2.0**52
#: Squared lengths below this size keep all scores within 64 bits.
LARGEST = 2.0**62


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each vector's segments, both times the root of the segment's length."""
    starts = np.unique(np.arange(segments) * vectors.shape[1] // segments)
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    apart = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1)
    return means * np.sqrt(lengths), np.sqrt(apart)


class Block:
    """Vectors of one length, by id, with the summaries that bound their scores."""

    def __init__(self, rows: pa.RecordBatch, by: str):
        self.rows = rows.sort_by(by)
        self.ids = self.rows.column("id").to_numpy()
        self.labels = self.rows.column("label").to_numpy(zero_copy_only=False)
        whole = self.rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1)
        vectors = whole.astype(float)
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.vectors = vectors if (self.lengths**2 < EXACT).all() else whole
        self.levels = [summary(vectors, n) for n in SEGMENTS]

    def bounds(self, own: slice, rows: Block, those: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """No score of the vectors ``own`` with ``those`` of ``rows`` lies outside of these two."""
        (mean, spread), (other_mean, other_spread) = self.levels[level], rows.levels[level]
        middle, reach = mean[own] @ other_mean[those].T, spread[own] @ other_spread[those].T
        reach += 0.5 + 1e-12 * np.outer(self.lengths[own], rows.lengths[those])  # rounding
        return middle - reach, middle + reach

    def scores(self, own: slice, rows: Block, those: np.ndarray) -> np.ndarray:
        a, b = self.vectors[own], rows.vectors[those]
        if a.dtype != b.dtype:
            a, b = a.astype(np.int64), b.astype(np.int64)
        return (a @ b.T).astype(np.int64)


def _best(anchors: Block, rows: Block, same: bool, windows: list[list[tuple[int, int]]], count: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its windows of scores: the ``count`` best rows within, and their scores.

    Rows have the anchor's label if ``same``, else another one.  For a few
    anchors at once, rows that the bounds rule out for all of them are dropped
    level by level; the rest is scored.
    """
    for at in range(0, len(anchors.ids), AT_ONCE):
        own = slice(at, at + AT_ONCE)
        asking = [a for a in range(at, min(at + AT_ONCE, len(anchors.ids))) if windows[a]]
        least = np.array([min((w[0] for w in windows[a]), default=np.inf) for a in range(at, at + AT_ONCE) if a < len(anchors.ids)], float)
        most = np.array([max((w[1] for w in windows[a]), default=-np.inf) for a in range(at, at + AT_ONCE) if a < len(anchors.ids)], float)
        those = np.flatnonzero(np.isin(rows.labels, anchors.labels[own])) if same else np.arange(len(rows.ids))
        fits = ((anchors.labels[own, None] == rows.labels[those]) == same) & (anchors.ids[own, None] != rows.ids[those])
        for level in range(len(SEGMENTS)):
            low, high = anchors.bounds(own, rows, those, level)
            if same and len(those) > count:  # as many rows score at least this
                sure = np.partition(np.where(fits, low, -np.inf), -count, axis=1)[:, -count]
                least = np.maximum(least, sure)
            open_ = (fits & (high >= least[:, None]) & (low <= most[:, None])).any(axis=0)
            those, fits = those[open_], fits[:, open_]
        scores = anchors.scores(own, rows, those)
        for a in asking:
            near = np.flatnonzero(fits[a - at] & (scores[a - at] >= least[a - at]))
            near = near[np.argsort(-scores[a - at, near], kind="stable")]  # rows are in order of id
            ranked = scores[a - at, near]
            for k, (lowest, highest) in enumerate(windows[a]):
                first = np.searchsorted(-ranked, -highest)
                hit = slice(first, min(first + count, np.searchsorted(-ranked, -lowest, "right")))
                yield a, k, rows.ids[those[near[hit]]], ranked[hit]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, Block]]:
    """The anchors and rows of each pair of blocks that has both."""
    for part in groups(batches, 3):
        part = pa.Table.from_batches([part])
        anchors, rows = part.filter(pc.field("asks")), part.filter(~pc.field("asks"))
        if len(anchors) and len(rows):
            yield Block(anchors, "label"), Block(rows, "id")


def _table(columns: list[str], found: list[tuple]) -> pa.RecordBatch:
    """One row for each id found, beside what it was found for."""
    sizes = [len(ids) for *_, ids, _ in found]
    keys = [np.repeat(np.array(x, np.int64), sizes) for x in zip(*(f[:-2] for f in found), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, *(np.concatenate([f[k] for f in found]) for k in (-2, -1)))], columns)


def _positives(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor's own label."""
    everything = [(1 - (1 << 63), (1 << 63) - 1)]
    for anchors, rows in _blocks(batches):
        found = _best(anchors, rows, True, [everything] * len(anchors.ids), count)
        yield _table(["anchor_id", "id", "score"], [(anchors.ids[a], ids, scores) for a, _, ids, scores in found])


def _negatives(batches: Iterator[pa.RecordBatch], count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """The best rows of other labels whose score lies in the window below each positive's."""
    for anchors, rows in _blocks(batches):
        given = [[p for p in found if p["score"] >= 0] for found in anchors.rows.column("positives").to_pylist()]
        windows = [[(-(-low * p["score"] // 100), high * p["score"] // 100) for p in found] for found in given]
        found = [(anchors.ids[a], given[a][k]["id"], given[a][k]["score"], ids, scores) for a, k, ids, scores in _best(anchors, rows, False, windows, count)]
        if found:
            yield _table(["anchor_id", "positive_id", "positive_score", "id", "score"], found)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Negatives for every anchor and positive among ``rows (vec_id, embedding, label)``.

    Anchors are the rows where the condition ``anchors`` holds.  Their
    positives are the ``positives`` best-scoring other rows of their label.  Of
    the rows with another label whose score is ``low`` to ``high`` percent of
    the positive's, the best ``negatives`` are returned: ``(anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score)``.  Of
    equal scores the smaller id comes first.  Where fewer exist, fewer are
    returned.

    Components count as ``floor(scale * x)``.  Rows without an id or label take
    no part, nor do vectors that are null or empty, hold null or non-finite
    components, or are so long that scores would not fit 64 bits.  Vectors of
    different length have no score.  Of rows that repeat an id the first in
    order of label and vector counts.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * scale >= LARGEST**0.5))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    rows = rows.where(usable).select(F.col("vec_id").cast("long").alias("id"), "label", F.when(finite, whole).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(length < LARGEST).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("_row"))
    rows = stored(rows.select("id", "_row.*"), "vectors")
    chosen = rows.where("anchor").drop("anchor")
    blocks, asking = (max(1, -(-table.count() // ROWS)) for table in (rows, chosen))

    def compared(asked: DataFrame) -> DataFrame:
        """Each block of anchors beside each block of rows."""
        def dealt(table: DataFrame, asks: bool) -> DataFrame:
            own, others = F.pmod(F.xxhash64("id"), F.lit(asking if asks else blocks)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit((blocks if asks else asking) - 1).cast("long")))
            table = table.withColumn("own", own).withColumn("other", others)
            place = ["own", "other"] if asks else ["other", "own"]
            return table.select(F.size("vector").alias("size"), *(F.col(c).alias(n) for c, n in zip(place, ("asking", "asked"), strict=True)),
                                F.lit(asks).alias("asks"), "id", "label", "vector", "positives")
        without = rows.withColumn("positives", F.lit(None).cast("array<struct<score: long, id: long>>"))
        both = dealt(asked, True).union(dealt(without, False))
        return both.repartition("size", "asking", "asked").sortWithinPartitions("size", "asking", "asked")

    def best(found: DataFrame, of: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    none = chosen.withColumn("positives", F.lit(None).cast("array<struct<score: long, id: long>>"))
    found = compared(none).mapInArrow(partial(_positives, count=positives), "anchor_id long, id long, score long")
    found = best(found, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    asked = stored(chosen.join(found, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "positives"), "positives")
    found = compared(asked).mapInArrow(partial(_negatives, count=negatives, low=low, high=high), "anchor_id long, positive_id long, positive_score long, id long, score long")
    return best(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
