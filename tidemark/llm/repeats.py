"""Passages that occur more than once in a corpus, removed byte by byte.

A byte goes if some string of ``length`` bytes covers it that also starts
anywhere else, in the same text or another.

Equal strings of that length share their smallest rolling hash, the anchor.
Consecutive windows with one anchor form a fragment, so a text shrinks to one
small row per fragment, and all equal windows meet under one anchor.  Fragments
that are equal as a whole are settled by counting them.  Only where different
fragments share an anchor, at the edges of repeats, are bytes compared: their
windows are sorted as an enhanced suffix array, and a stack scan over the
common prefixes walks the tree of prefix intervals.  An interval whose members
have different bytes before them is a maximal repeat, with all its occurrences;
the others are part of a longer one.

A short string in very many texts with different surroundings gives its anchor
more fragments than one task can hold.  Their windows are hashed whole and
counted instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidemark.llm.grouped import groups
from tidemark.llm.storage import stored
from tidemark.session import fresh_folder, remove_folder

ANCHOR = 32
PART = 1 << 20
TOGETHER = 20_000
CROWDED = 50_000
BASE = 0x9E3779B97F4A7C15
KEY = ["doc_id", "text_key"]


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def fragments(text: bytes, length: int, powers: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """``(start, windows, anchor, content)`` of a text's fragments; none for a text shorter than ``length``.

    A fragment's bytes run from ``start`` over ``windows + length - 1`` bytes.
    """
    found = []
    for at in range(0, len(text) - length + 1, PART):
        codes = np.frombuffer(text, np.uint8, min(PART + length - 1, len(text) - at), at).astype(np.uint64) + np.uint64(1)
        sums = np.r_[np.uint64(0), np.cumsum(codes * powers[0][: len(codes)])]
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * powers[1][: len(sums) - ANCHOR]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(BASE)
        hashes ^= hashes >> np.uint64(29)
        low, place, width, reach = hashes, np.arange(len(hashes)), 1, length - ANCHOR + 1
        while width < reach:
            step = min(width, reach - width)
            less = low[step:] < low[:-step]
            low, place = np.where(less, low[step:], low[:-step]), np.where(less, place[step:], place[:-step])
            width += step
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        windows = np.diff(starts, append=len(place))
        content = (sums[starts + windows + length - 1] - sums[starts]) * powers[1][starts]
        found.append((starts + at, windows, low[starts].view(np.int64), content.view(np.int64)))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _fragment_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    size = PART + length + 1
    powers = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    for batch in batches:
        texts, own, found = batch.column(2), [], []
        for i in range(batch.num_rows):
            text = texts[i].as_buffer()
            if text is not None and text.size >= length:
                found.append(fragments(text, length, powers))
                own.append(np.full(len(found[-1][0]), i))
        if found:
            starts, windows, anchors, contents = (np.concatenate(x) for x in zip(*found, strict=True))
            rows = batch.select([0, 1]).take(pa.array(np.concatenate(own)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(starts, pa.int64()), pa.array(windows, pa.int32()), pa.array(anchors), pa.array(contents)],
                                             [*KEY, "start", "windows", "anchor", "content"])


def maximal_repeats(prefixes: np.ndarray, before: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, size)`` of the maximal repeats of at least ``length`` bytes in a suffix array.

    ``prefixes[i]`` is the common prefix of suffixes ``i - 1`` and ``i``;
    ``before[i]`` the byte before suffix ``i``, negative and different for each
    suffix that has none.
    """
    changes = np.cumsum(np.diff(before, prepend=before[:1]) != 0).tolist()
    stack: list[tuple[int, int]] = []
    for i, size in enumerate([*prefixes.tolist()[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][0] > size:
            depth, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield first, i - 1, depth
        if size >= length and (not stack or stack[-1][0] < size):
            stack.append((size, first))


def covered(texts: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, end)`` of the bytes of each fragment that lie in a repeat among the fragments."""
    width = max(map(len, texts))
    table = np.zeros((len(texts), 2 * width), np.uint8)
    for row, text in zip(table, texts, strict=True):
        row[: len(text)] = np.frombuffer(text, np.uint8)
    owner = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    rows = np.lib.stride_tricks.sliding_window_view(table, width, axis=1)[owner, offset]
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, owner, offset = rows[order], owner[order], offset[order]
    left = np.fromiter(map(len, texts), np.int64, len(texts))[owner] - offset
    apart = rows[1:] != rows[:-1]
    same = np.where(apart.any(axis=1), apart.argmax(axis=1), width)
    prefixes = np.r_[0, np.minimum(same, np.minimum(left[1:], left[:-1]))]
    before = np.where(offset > 0, table[owner, offset - 1].astype(np.int64), -1 - np.arange(len(owner)))
    reach = np.zeros(len(owner), np.int64)
    for first, last, size in maximal_repeats(prefixes, before, length):
        np.maximum(reach[first : last + 1], size, out=reach[first : last + 1])
    hit = reach > 0
    marks = np.zeros((len(texts), width + 2), np.int32)
    np.add.at(marks, (owner[hit], offset[hit] + 1), 1)
    np.add.at(marks, (owner[hit], offset[hit] + 1 + reach[hit]), -1)
    edges = np.diff((np.cumsum(marks, axis=1) > 0).astype(np.int8), axis=1)
    (text, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return text, start, end


def _repeat_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    def solve(parts):
        rows = pa.concat_batches(parts)
        text, start, end = covered(rows.column(5).to_pylist(), rows.column(4).to_numpy(), length)
        base = rows.column(3).to_numpy()[text]
        own = rows.select([1, 2]).take(pa.array(text))
        return pa.RecordBatch.from_arrays([*own.columns, pa.array(base + start), pa.array(base + end)], [*KEY, "start", "end"])

    held, size = [], 0
    for part in groups(batches, 1):  # all of an anchor's fragments together
        held.append(part)
        size += int(part.column(4).to_numpy().sum())
        if size > TOGETHER:
            yield solve(held)
            held, size = [], 0
    if held:
        yield solve(held)


def _packed(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one: they are most of what the joins below send between machines."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = batch.column(text)
        found = pa.array([None if (x := texts[i].as_buffer()) is None else pack(x) for i in range(batch.num_rows)], pa.binary())
        yield batch.set_column(text, batch.schema.names[text], found)


def _unpacked(value: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(value.as_py()) if value.is_valid else b""


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted fragments of each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            text, wanted = _unpacked(batch.column(2)[i]), batch.column(3)[i].values
            start, windows, anchor = wanted.flatten()
            found = [text[a : a + n + length - 1] for a, n in zip(start.to_pylist(), windows.to_pylist(), strict=True)]
            own = batch.select([0, 1]).take(pa.array([i] * len(found)))
            yield pa.RecordBatch.from_arrays([anchor, *own.columns, start, windows, pa.array(found, pa.binary())], ["anchor", *KEY, "start", "windows", "part"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A hash of every window of the wanted fragments, as one list for each fragment."""
    powers = _powers(BASE, 2 * length), _powers(pow(BASE, -1, 1 << 64), 2 * length)
    for batch in _parts(batches, length):
        found = []
        for part in batch.column(5).to_pylist():
            codes = np.frombuffer(part, np.uint8).astype(np.uint64) + np.uint64(1)
            sums = np.r_[np.uint64(0), np.cumsum(codes * powers[0][: len(codes)])]
            found.append(((sums[length:] - sums[:-length]) * powers[1][: len(sums) - length]).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.list_(pa.int64()))], ["anchor", *KEY, "start", "hashes"])


def _joined(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The spans that the repeated windows of each fragment cover together."""
    for batch in batches:
        for i in range(batch.num_rows):
            at = np.sort(batch.column(2)[i].values.to_numpy())
            cuts = np.flatnonzero(np.diff(at) > length)
            own = batch.select([0, 1]).take(pa.array(np.full(len(cuts) + 1, i)))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(at[np.r_[0, cuts + 1]]), pa.array(at[np.r_[cuts, len(at) - 1]] + length)], [*KEY, "start", "end"])


def _without(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts, removed, kept = [], [], []
        for i in range(batch.num_rows):
            whole, spans = _unpacked(batch.column(text)[i]), []
            for span in sorted((s["start"], s["end"]) for s in batch.column(batch.num_columns - 1)[i].as_py() or ()):
                if spans and span[0] <= spans[-1][1]:
                    spans[-1] = spans[-1][0], max(span[1], spans[-1][1])
                else:
                    spans.append(span)
            edges = [0, *(x for span in spans for x in span), len(whole)]
            texts.append(whole if batch.column(text)[i].is_valid else None)
            kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in spans])
        columns = [*batch.columns[:-1], pa.array(removed, kind), pa.array(kept, pa.binary())]
        columns[text] = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(columns, [*map(str, range(len(columns)))])


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs (doc_id, text, ...)`` with ``removed``, the byte spans that repeat, and ``kept``, the bytes left.

    Spans are maximal, in order, and count UTF-8 bytes of the whole text; a
    null text is empty.  Repeated rows are copies of each other, so all of
    their text goes if it has ``length`` bytes.  Columns of ``docs`` named
    ``removed`` or ``kept`` are replaced.
    """
    docs, key = docs.drop("removed", "kept"), F.xxhash64("text").alias("text_key")
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", key, F.col("text").cast("binary"))
    rows = texts.mapInArrow(partial(_fragment_rows, length=length), f"doc_id {kind}, text_key long, start long, windows int, anchor long, content long")
    spark, work = docs.sparkSession, fresh_folder(docs.sparkSession, "repeats")
    rows = stored(rows, "fragments", work)

    anchors = rows.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("content") != F.max("content")).alias("mixed")).where("times > 1")
    shared = stored(_joined_evenly(rows, stored(anchors, "anchors", work), ["anchor"]), "shared", work)
    for done in ("fragments", "anchors"):
        remove_folder(spark, f"{work}/{done}")
    mixed = shared.where("mixed").groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct(*KEY, "start", "windows")).alias("one"))
    mixed = stored(mixed, "mixed", work)
    whole = shared.where("not mixed").drop("mixed").unionByName(
        _joined_evenly(shared.where("mixed").drop("mixed"), mixed.where("times > 1").select("anchor", "content", "times"), ["anchor", "content"]))
    whole = whole.select(*KEY, "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    packed = texts.mapInArrow(partial(_packed, text=2), texts.schema)
    span = f"doc_id {kind}, text_key long, start long, end long"

    def cut_out(those: DataFrame, step: Callable, columns: str) -> DataFrame:
        wanted = those.select("anchor", "one.*").groupBy(*KEY).agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("wanted"))
        return _with_key(packed, wanted, "inner").mapInArrow(partial(step, length=length), f"anchor long, doc_id {kind}, text_key long, start long, {columns}")

    crowded = stored(mixed.groupBy("anchor").agg(F.sum("one.windows").alias("windows")).where(F.col("windows") > CROWDED).select("anchor"), "crowded", work)
    edges = cut_out(mixed.join(crowded, "anchor", "left_anti"), _parts, "windows int, part binary")
    found = edges.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(partial(_repeat_rows, length=length), span)
    if not crowded.isEmpty():
        hashes = stored(cut_out(mixed.join(crowded, "anchor", "left_semi"), _windows, "hashes array<long>"), "windows", work)
        windows = hashes.select("anchor", *KEY, "start", F.posexplode("hashes").alias("offset", "window"))
        again = windows.groupBy("anchor", "window").agg(F.count("*").alias("times")).where("times > 1").drop("times")
        hits = windows.join(again, ["anchor", "window"]).groupBy(*KEY, "start").agg(F.collect_list(F.col("start") + F.col("offset")).alias("at"))
        found = found.union(hits.select(*KEY, "at").mapInArrow(partial(_joined, length=length), span))

    spans = stored(found.union(whole), "spans", work)
    for done in ("shared", "mixed", "crowded", "windows"):
        remove_folder(spark, f"{work}/{done}")
    spans = spans.groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("removed"))
    place = docs.columns.index("text")
    packed = docs.withColumn("text_key", key).withColumn("text", F.col("text").cast("binary"))
    packed = packed.mapInArrow(partial(_packed, text=place), packed.schema)
    joined = _with_key(packed, spans, "left").drop("text_key")
    result = StructType([*docs.schema, joined.schema["removed"], StructField("kept", BinaryType())])
    return joined.mapInArrow(partial(_without, text=place), result)


def _joined_evenly(rows: DataFrame, found: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` whose key ``found`` holds, with its other columns but ``times``, the number of rows of the key.

    Keys of over a thousandth of all rows, of which there are less than a
    thousand, are looked up where their rows are; no task gets all rows of one.
    """
    often = F.col("times") > max(rows.count() // 1000, 1)
    frequent = F.broadcast(found.where(often).drop("times"))
    others = rows.join(frequent.select(*on), on, "left_anti").join(found.where(~often).drop("times"), on)
    return rows.join(frequent, on).unionByName(others)


def _with_key(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on id and text, null ids included."""
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"f.{k}")) for k in KEY]
    return docs.alias("d").join(found.alias("f"), same, how).select("d.*", *(f"f.{c}" for c in found.columns if c not in KEY))
