"""Document quality from two views that teach each other.

One classifier reads the text, the other only what is known about the page:
language, source and size.  Both start from the labelled documents.  In every
round each scores all unlabelled documents and marks those it is sure of, and
the other one learns from an even sample of those marks too.  Each view's odds
are calibrated on labelled documents that neither learns from, and added up.

Null columns count as values of their own, empty texts as texts without words.
Repeated rows are scored alike, each of them.  A document labelled both good
and bad counts as unlabelled.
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

from tidemark.llm.storage import stored, widened

SLOTS = 64
WORD_SLOTS, GRAM_SLOTS = 256, 256
SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]")
SHOUTED = re.compile(r"\b[^\W\d_a-zß-ÿ]{2,}\b")
VIEWS = "doc_id long, text_view binary, page_view binary"


def text_shares(text: str, words: list[str], counts: Counter) -> list[float]:
    """Shares that describe how a text is written: words, letters, signs, lines and repetition."""
    lines = [line for line in text.split("\n") if line.strip()]
    n, chars = max(1, len(words)), max(1, len(text))
    return [
        float(not words), np.log1p(n) / 10, min(chars / n, 30) / 10, len(SYMBOLS.findall(text)) / n,
        sum(map(str.isdigit, text)) / chars, len(SHOUTED.findall(text)) / n, max(counts.values(), default=0) / n,
        len(counts) / n, sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        len(set(lines)) / max(1, len(lines)), min(n / max(1, len(lines)), 200) / 100,
    ]


SHARES = len(text_shares("", [], Counter()))


def _unit(slots: np.ndarray) -> np.ndarray:
    """Dampened counts, scaled to length 1."""
    slots = np.sqrt(slots)
    return slots / max(1.0, float(np.linalg.norm(slots)))


def text_view(text: str | None) -> np.ndarray:
    """The shares, then hashed words and hashed runs of four bytes."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    slots = np.array([crc32(w.encode()) % WORD_SLOTS for w in counts], np.int64)
    hashed = np.bincount(slots, np.array(list(counts.values()), float), WORD_SLOTS)
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24 if len(raw) > 3 else raw[:0]
    hashes = (grams * np.uint32(2654435761)) >> np.uint32(16)
    return np.r_[text_shares(text, words, counts), _unit(hashed), _unit(np.bincount(hashes % GRAM_SLOTS, minlength=GRAM_SLOTS))]


def page_view(lang: str | None, source: str | None, size: int | None) -> np.ndarray:
    """Language and source as hashed indicators, and the size."""
    row = np.zeros(SLOTS + 1)
    row[crc32(f"lang {lang}".encode()) % SLOTS] = row[crc32(f"source {source}".encode()) % SLOTS] = 1.0
    row[-1] = np.log1p(max(0, size or 0)) / 10
    return row


@dataclass
class View:
    """A logistic classifier on scaled features and the squares of the first ``squared``, with its calibration."""

    squared: int
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.hstack([x, x[:, : self.squared] ** 2, np.ones((len(x), 1))])

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return self.slope * (self.inputs(rows) @ self.weights) + self.shift


def _logistic(x: np.ndarray, y: np.ndarray, keep: float) -> np.ndarray:
    """Weights of a logistic regression with squared penalty ``keep``, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep * np.eye(len(w)), x.T @ (p - y) + keep * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class Model:
    views: list[View]
    base: float

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality; what both views owe to the base rate counts once."""
        total = sum(view.odds(x) for view, x in zip(self.views, rows, strict=True)) - (len(self.views) - 1) * self.base
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


SQUARED, PENALTY = (SHARES, SLOTS + 1), (10.0, 1.0)


def _learned(k: int, rows: np.ndarray, y: np.ndarray, check: np.ndarray, check_y: np.ndarray, base: float) -> View:
    """View ``k`` learned from ``rows``, calibrated on ``check``."""
    view = View(SQUARED[k], rows.mean(axis=0), rows.std(axis=0) + 1e-2, np.empty(0))
    view.weights = _logistic(view.inputs(rows), y, PENALTY[k])
    slope, shift = _logistic(np.stack([view.odds(check), np.ones(len(check))], axis=1), check_y, 0.1)
    view.slope, view.shift = (float(slope), float(shift)) if slope > 0 else (0.0, base)
    return view


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, text, lang, source, size = batch.columns
        texts = [text_view(t.as_py()).astype(np.float16).tobytes() for t in text]
        pages = [page_view(*row).astype(np.float16).tobytes() for row in zip(lang.to_pylist(), source.to_pylist(), size.to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.binary()), pa.array(pages, pa.binary())], ["doc_id", "text_view", "page_view"])


def views(docs: DataFrame) -> DataFrame:
    """``doc_id`` and both views of each row of ``docs (doc_id, text, lang, source, n_chars)``, as half-precision numbers."""
    return docs.select(F.col("doc_id").cast("long"), "text", "lang", "source", "n_chars").mapInArrow(_features, VIEWS)


def _matrices(text: list[bytes], page: list[bytes]) -> list[np.ndarray]:
    widths = SHARES + WORD_SLOTS + GRAM_SLOTS, SLOTS + 1
    return [np.frombuffer(b"".join(x), np.float16).reshape(-1, width).astype(float) for x, width in zip((text, page), widths, strict=True)]


def _marks(batches: Iterator[pa.RecordBatch], model: Model, sure: float) -> Iterator[pa.RecordBatch]:
    """For each document the class each view is sure of, else null."""
    for batch in batches:
        rows, marks = _matrices(*(batch.column(k).to_pylist() for k in (1, 2))), []
        for view, x in zip(model.views, rows, strict=True):
            odds = view.odds(x)
            marks.append(pa.array((odds > 0).astype(np.int32), mask=np.abs(odds) < np.log(sure / (1 - sure))))
        yield pa.RecordBatch.from_arrays([batch.column(0), *marks], ["doc_id", "by_text", "by_page"])


def _sampled_marks(seen: DataFrame, labels: DataFrame, model: Model, sure: float, most: int, step: int) -> list:
    """Marks of all unlabelled documents, brought down to about ``most`` for each view, evenly over each class.

    Only ids and marks are shuffled; the views stay where they are.
    """
    marks = seen.where("doc_id is not null").mapInArrow(partial(_marks, model=model, sure=sure), "doc_id long, by_text int, by_page int").where("by_text is not null or by_page is not null")
    marks = stored(marks.join(labels, "doc_id", "left_anti"), "quality-marks")
    chance, chosen = F.pmod(F.xxhash64("doc_id", F.lit(step)), F.lit(1 << 30)) / (1 << 30), []
    counts = {(r.by_text, r.by_page): r["count"] for r in marks.groupBy("by_text", "by_page").count().collect()}
    for k, name in enumerate(("by_text", "by_page")):
        share = F.lit(None).cast("double")
        for label in (0, 1):
            found = sum(n for key, n in counts.items() if key[k] == label)
            share = F.when(F.col(name) == label, min(1.0, most / 2 / max(1, found))).otherwise(share)
        chosen.append(F.when(chance < share, F.col(name)).alias(name))
    picked = marks.select("doc_id", *chosen).where("by_text is not null or by_page is not null").dropDuplicates(["doc_id"])
    return seen.join(F.broadcast(picked), "doc_id").collect()


def co_train(seen: DataFrame, labels: DataFrame, most: int = 6000, rounds: int = 3, sure: float = 0.95) -> Model:
    """Train both views on stored ``views`` and ``labels (doc_id, quality)``.

    The fit reads at most ``most`` labelled documents, chosen by a hash of
    their id, and about as many marks from each view in a round; marks are
    given to all unlabelled documents, however many.  Without labels of both
    classes every row gets the share of good ones among the labelled.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("long")).where("doc_id is not null and quality in (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most").drop("_most")
    picked = seen.select("doc_id").join(labels, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    known = seen.join(F.broadcast(picked), "doc_id").collect()
    known.sort(key=lambda r: (crc32(str(r.doc_id).encode()), r.doc_id, r.text_view, r.page_view))
    rows, y = _matrices([r.text_view for r in known], [r.page_view for r in known]), np.array([r.quality for r in known], float)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate / (1 - rate)))
    own = np.arange(len(y)) % 4 > 0
    if len(set(y[own])) < 2 or len(set(y[~own])) < 2:
        return Model([View(n, np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1] + n + 1), 0.0, base) for n, x in zip(SQUARED, rows, strict=True)], base)

    def learned(k: int, marked: list) -> View:
        """View ``k`` from the labelled documents and those the other view has marked."""
        taught = sorted((r.doc_id, r.text_view, r.page_view, r[("by_page", "by_text")[k]]) for r in marked if r[("by_page", "by_text")[k]] is not None)
        more = _matrices([r[1] for r in taught], [r[2] for r in taught])[k]
        return _learned(k, np.vstack([rows[k][own], more]), np.r_[y[own], [float(r[3]) for r in taught]], rows[k][~own], y[~own], base)

    model = Model([learned(k, []) for k in range(2)], base)
    for step in range(rounds):
        marked = _sampled_marks(seen, labels, model, sure, most, step)
        model = Model([learned(k, marked) for k in range(2)], base)
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = 6000) -> Model:
    """Co-train on ``docs (doc_id, text, lang, source, n_chars)`` and ``labels (doc_id, quality)``; see ``co_train``."""
    return co_train(stored(views(docs), "quality-views"), labels, most)


def _scored(batches: Iterator[pa.RecordBatch], model: Model, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            parts = pa.RecordBatch.from_arrays([batch.column(names.index(c)) for c in ("doc_id", "text", "lang", "source", "n_chars")], [*"itlsn"])
            found = next(_features(iter([parts])))
            scores = pa.array(model.score(_matrices(found.column(1).to_pylist(), found.column(2).to_pylist())), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*map(str, range(batch.num_columns + 1))])


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in ``into``, for every row."""
    docs = docs.drop(into)
    return docs.mapInArrow(partial(_scored, model=model, names=docs.columns), widened(docs, into, "double"))


def _judged(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.score(_matrices(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])


def judged(docs: DataFrame, labels: DataFrame, most: int = 6000) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, by a model trained on them; each text is read once."""
    seen = stored(views(docs), "quality-views")
    return seen.mapInArrow(partial(_judged, model=co_train(seen, labels, most)), "doc_id long, score double")
