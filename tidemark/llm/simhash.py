"""SimHash near-copies found with covering bit masks.

A text's fingerprint takes, bit by bit, the majority over the hashes of its
word shingles.  Fingerprints within ``radius`` differing bits are linked.

To find the links, every bit position gets a vector over {0,1}^(radius + 1).
Each non-zero vector ``v`` gives one mask: the positions whose vector has an
odd inner product with ``v``.  Up to ``radius`` vectors always leave some
``v`` orthogonal to all of them, so for every pair within the radius at least
one mask skips all differing bits, and the pair meets in that mask's table.
No pair is missed, whatever the data.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, roots
from tidemark.llm.storage import stored

BUCKET_ROWS = 2000
PIECE = 1 << 15


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text's shingles of ``words`` words; 0 for a text without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: max(1, len(tokens) - words + 1)]
    ends = ends[min(words, len(tokens)) - 1 :]
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), PIECE):
        spans = zip(starts[i : i + PIECE].tolist(), ends[i : i + PIECE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        found = [fingerprint(texts[i].as_py(), words) for i in range(len(texts))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``; a null text counts as empty."""
    rows = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_fingerprint_rows, words=words), f"doc_id {kind}, bits long")


def covering_masks(radius: int, depth: int = 1) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` positions are all skipped by at least one of them.

    With a greater ``depth`` each position takes part through that many
    vectors: more masks, each keeping more bits.
    """
    width = depth * radius + 1
    pool = list(range(1, 1 << width))
    random.Random(7).shuffle(pool)
    vectors = (pool * (64 * depth // len(pool) + 1))[: 64 * depth]
    masks = []
    for v in range(1, 1 << width):
        mask = sum(1 << i for i in {j % 64 for j, m in enumerate(vectors) if (m & v).bit_count() % 2})
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _near(bucket: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by bucket: the first row of each row's linked group within its bucket."""
    bits = bits.view(np.uint64)
    root, step, here = np.arange(len(bits)), 1, np.arange(len(bits))
    while True:
        here = here[here + step < len(bits)]
        here = here[bucket[here] == bucket[here + step]]
        if not len(here):
            return root
        close = here[np.bitwise_count(bits[here] ^ bits[here + step]) <= radius]
        close = close[root[close] != root[close + step]]
        if len(close):
            root = roots(len(bits), np.concatenate([root, close]), np.concatenate([np.arange(len(bits)), close + step]))
        step += 1


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int, most: int | None) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket of rows sorted by (mask, key); rows of buckets over ``most`` come back unlinked."""
    def out(a, b, bits):
        return pa.RecordBatch.from_arrays([pa.array(a), b, bits], ["a", "b", "bits"])

    def solve(rows):
        if not len(rows[0]):
            return
        bucket = np.cumsum(np.r_[0, (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)])
        if most:
            large = np.bincount(bucket)[bucket] > most
            yield later([x[large] for x in rows])
            bucket, rows = bucket[~large], [x[~large] for x in rows]
        root = _near(bucket, rows[2], radius)
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield out(rows[3][moved], pa.array(rows[3][root[moved]]), pa.nulls(len(moved), pa.int64()))

    def later(rows):
        return out(rows[3], pa.nulls(len(rows[3]), pa.int64()), pa.array(rows[2]))

    held = [np.empty(0, np.int64)] * 4
    for batch in batches:
        held = [np.concatenate([x, y.to_numpy()]) for x, y in zip(held, batch.columns, strict=True)]
        open_from = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
        cut = open_from[-1] + 1 if len(open_from) else 0
        yield from solve([x[:cut] for x in held])
        held = [x[cut:] for x in held]
        if most and len(held[0]) > 50 * most:
            yield later(held[:])
            held = [x[-most - 1 :] for x in held]
    yield from solve(held)


def near_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``classes (id, bits)`` within ``radius`` bits.

    Pairs are compared bucket by bucket and only a spanning set of links per
    bucket is returned, so a crowd of near copies never becomes all its pairs.
    Rows of crowded buckets are dealt again with longer masks, at the last
    depth into buckets that only few distinct fingerprints can share.
    """
    links = None
    for depth in (1, 2, 3):
        masks = F.lit(covering_masks(radius, depth))
        keys = classes.select("id", "bits", F.posexplode(F.transform(masks, lambda m: m.bitwiseAND(F.col("bits")))))
        rows = keys.select(F.col("pos").cast("long"), F.col("col").alias("key"), "bits", "id")
        rows = rows.repartition("pos", "key").sortWithinPartitions("pos", "key")
        step = partial(_bucket_links, radius=radius, most=BUCKET_ROWS if depth < 3 else None)
        found = stored(rows.mapInArrow(step, "a long, b long, bits long"), "near")
        new = found.where("b is not null").select("a", "b")
        links = links.union(new) if links else new
        classes = found.where("b is null").select(F.col("a").alias("id"), "bits").distinct()
        if classes.isEmpty():
            break
    return links


def near_copies(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per row of ``docs (doc_id, text)``: ``doc_id``, the
    fingerprint ``bits`` and ``component_id``, the smallest ``doc_id``
    reachable over links, itself included.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Rows that share an id share
    its group.  A row without an id joins the group of its fingerprint and
    never names one; if no document with an id has that fingerprint, its
    ``component_id`` is null.  An empty table gives an empty result.
    """
    found = stored(fingerprints(docs, words), "fingerprints")
    classes = stored(found.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")), "classes")
    groups = connected_components(near_links(classes, radius))
    classes = classes.join(groups, classes.id == groups.node, "left")
    classes = classes.select("bits", F.coalesce("component", "id").alias("component_id"))
    return found.join(classes, "bits", "left").select("doc_id", "bits", "component_id")
