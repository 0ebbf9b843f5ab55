"""Toxicity scores from subword embeddings.

A word is the average of the embeddings of its character n-grams and of the
word itself; a text is the average of its words; a linear softmax over the two
classes reads that average.  Embeddings and softmax are trained together, so
a misspelt or newly inflected insult, never seen in training, still lies near
the insults it shares n-grams with.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import widened

WORD = re.compile(r"\w+")
BUCKETS = 1 << 17
DIMENSIONS = 4
TELLING = 0.3
GAIN = 30.0
RATE = 0.1
KEPT_WORDS = 200_000


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def subwords(word: str) -> list[int]:
    """Buckets of a word's n-grams of 3 to 5 characters, with marked ends, and of the word itself."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)} | {marked}
    return [crc32(gram.encode()) % BUCKETS for gram in grams]


@dataclass
class Model:
    """What each subword bucket adds to the log odds of "toxic", and the log odds of a text without words."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None, known: dict[str, float]) -> float:
        """Probability that ``text`` is toxic.  ``known`` keeps the scores of words met before."""
        total, found = 0.0, words(text)
        for word in found:
            value = known.get(word)
            if value is None:
                if len(known) >= KEPT_WORDS:
                    known.clear()
                value = known[word] = float(self.weights[subwords(word)].mean())
            total += value
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(1, len(found)), -40, 40))))


class _Sums:
    """Weighted sums of a table's columns, as given by a sparse matrix, and the transposed sums."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.sides = []
        for to, of, size in ((rows, columns, shape[0]), (columns, rows, shape[1])):
            order = np.argsort(to, kind="stable")
            starts = np.flatnonzero(np.diff(to[order], prepend=-1))
            self.sides.append((to[order][starts], starts, of[order].astype(np.int32), values[order].astype(np.float32), size))

    def __call__(self, table: np.ndarray, back: bool = False) -> np.ndarray:
        to, starts, of, values, size = self.sides[back]
        out = np.zeros((len(table), size), np.float32)
        for line, source in zip(out, table, strict=True):
            line[to] = np.add.reduceat(source[of] * values, starts)
        return out


def train(texts: list[str], toxic: list[int], share: float, steps: int = 60) -> Model:
    """Fit the embeddings and the softmax on labelled texts.

    ``share`` is the share of toxic texts among all labelled ones; the start
    value of the softmax refers to it.  Subwords that are about as frequent in
    either class are left out, which keeps rare ones from being learned by
    heart: the gap must exceed ``TELLING`` standard deviations times the root of
    the number of toxic texts, 3 at least.  Without texts of both classes the model scores every text with ``share``.
    """
    counts = [Counter(words(text)) for text in texts]
    rows = [i for i, c in enumerate(counts) if c]
    label = np.array([toxic[i] for i in rows], np.float32)
    base = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if len(set(label.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), base)
    index = {word: k for k, word in enumerate(dict.fromkeys(w for i in rows for w in counts[i]))}
    sizes_of = [len(counts[i]) for i in rows]
    used = np.fromiter((index[w] for i in rows for w in counts[i]), np.int32, sum(sizes_of))
    part = np.concatenate([np.fromiter(counts[i].values(), np.float32, len(counts[i])) / counts[i].total() for i in rows])
    docs = _Sums(np.repeat(np.arange(len(rows)), sizes_of), used, part, (len(rows), len(index)))
    grams = [subwords(word) for word in index]
    sizes = np.array([len(g) for g in grams])
    owner, grams = np.repeat(np.arange(len(index)), sizes), np.fromiter((g for gs in grams for g in gs), np.int32, sizes.sum())
    in_class = [np.bincount(grams, np.bincount(used, pairs, len(index))[owner], BUCKETS) for pairs in (None, np.repeat(label, sizes_of))]
    mean = in_class[0] * (in_class[1].sum() / in_class[0].sum())
    apart = max(3.0, TELLING * np.sqrt(label.sum())) * np.sqrt(mean + 1)
    telling = (np.abs(in_class[1] - mean) > apart)[grams]
    made = _Sums(owner[telling], grams[telling], (1 / sizes)[owner[telling]], (len(index), BUCKETS))
    del counts, owner, index

    rng = np.random.default_rng(11)
    table = [rng.normal(0, 0.01, (DIMENSIONS, BUCKETS)).astype(np.float32), rng.normal(0, 1, (2, DIMENSIONS)).astype(np.float32), np.zeros((2, 1), np.float32)]
    table[2][:, 0] = -base / 2, base / 2
    goal, first, second = np.stack([1 - label, label]), [np.zeros_like(t) for t in table], [np.zeros_like(t) for t in table]
    for step in range(1, steps + 1):
        hidden = GAIN * docs(made(table[0]))
        odds = table[1] @ hidden + table[2]
        odds = np.exp(odds - odds.max(axis=0))
        slope = (odds / odds.sum(axis=0) - goal) / len(label)
        slopes = [GAIN * made(docs(table[1].T @ slope, back=True), back=True), slope @ hidden.T, slope.sum(axis=1, keepdims=True)]
        for t, g, m, v in zip(table, slopes, first, second, strict=True):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            t -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    odds = table[1][1] - table[1][0]
    return Model(GAIN * (odds @ table[0]), float(table[2][1, 0] - table[2][0, 0]))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> Model:
    """Train on ``labels (doc_id, toxic)`` and the texts of ``docs (doc_id, text)``.

    At most ``per_class`` labelled documents of each class are read, chosen by
    a hash of their id; rows with a null id or label are not used.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    share = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    picked = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.text or ""))
    return train([r.text for r in rows], [r.toxic for r in rows], share)


def _scored(batches: Iterator[pa.RecordBatch], model: Model, text: int) -> Iterator[pa.RecordBatch]:
    known: dict[str, float] = {}
    for batch in batches:
        texts = batch.column(text)
        scores = pa.array([model.score(texts[i].as_py(), known) for i in range(len(texts))], pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*map(str, range(batch.num_columns)), "score"])


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """``docs`` with a column ``into``: the probability that its whole ``text`` is toxic.

    A null or empty text gets the score of a text without evidence.  A column
    already named ``into`` is replaced; all others pass through unchanged.
    """
    docs = docs.drop(into)
    step = partial(_scored, model=model, text=docs.columns.index("text"))
    return docs.mapInArrow(step, widened(docs, into, "double"))
