"""Near-duplicate embeddings found by sorted projection passes.

In each pass every vector gets the signs of its projections on random
directions, one after the other, and rows are sorted by that string within
their label.  Near vectors share a long prefix in some pass and then stand
close together, so each row is compared with the next ``window`` rows only.
Pairs whose cosine reaches the limit are united over all passes.  The more
rows a label has, the more of them stand between two near ones, so larger
labels get more passes.

Links are then counted exactly inside each united group, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, roots
from tidemark.llm.grouped import groups
from tidemark.llm.storage import stored

BLOCK = 4096
SORTED = ["pass", "label", "size", "code", "id", "vector"]


def _units(column: pa.Array) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_for(rows: np.ndarray, window: int, limit: float, recall: float) -> np.ndarray:
    """How many passes find a pair at ``limit`` with probability ``recall`` among so many rows.

    A pair meets in a pass if its signs agree until no more than ``window`` rows
    share them, which takes one more sign each time the rows double.
    """
    agree = 1 - np.arccos(np.clip(limit, -1, 1)) / np.pi
    meet = np.maximum(rows / window, 1) ** np.log2(max(agree, 1e-9))
    return np.ceil(np.log(1 - recall) / np.log1p(-np.clip(meet, 1e-9, 1 - 1e-9))).astype(int)


def _codes(batches: Iterator[pa.RecordBatch], passes: int, window: int, limit: float, recall: float) -> Iterator[pa.RecordBatch]:
    """Each row once per pass of its label, with the signs of 63 random projections as a number that sorts like their string."""
    for batch in batches:
        batch, count = batch.select([0, 1, 2]), batch.column(3).to_numpy()
        by_size = {}
        for i, n in enumerate(batch.column(2).value_lengths().to_pylist()):
            by_size.setdefault(n, []).append(i)
        for size, own in by_size.items():
            part = batch.take(pa.array(own))
            rows, needed = _units(part.column(2)), np.maximum(passes, passes_for(count[own], window, limit, recall))
            for k in range(needed.max()):
                due = np.flatnonzero(needed > k)
                planes = np.random.default_rng([k, size]).normal(size=(size, 63))
                codes = (rows[due] @ planes > 0) @ (1 << np.arange(62, -1, -1))
                label, *others = part.take(pa.array(due)).columns
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(due), k)), label, pa.array(np.full(len(due), size)), pa.array(codes), *others], SORTED)


def _window_links(batches: Iterator[pa.RecordBatch], window: int, limit: float) -> Iterator[pa.RecordBatch]:
    """A spanning set of the links found between each row and the ``window`` rows after it.

    The first and last ``window`` rows follow, without a link: their neighbours may be in another partition.
    """
    held, first, count = None, None, 0
    for batch in batches:
        if count < window:
            start = batch.slice(0, window - count)
            first = pa.concat_batches([first, start]) if first else start
        count += batch.num_rows
        held = pa.concat_batches([held, batch]) if held else batch
        for part in groups(iter([held]), 3):
            ids, rows = part.column(4).to_numpy(), _units(part.column(5))
            near = [(i, i + s) for s in range(1, min(window, len(ids) - 1) + 1) for i in np.flatnonzero(np.einsum("ij,ij->i", rows[:-s], rows[s:]) >= limit)]
            if near:
                root = roots(len(ids), *np.array(near).T)
                moved = np.flatnonzero(root != np.arange(len(ids)))
                none = [pa.nulls(len(moved), column.type) for column in held.columns]
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]]), *none], ["a", "b", *SORTED])
        held = held.slice(max(0, held.num_rows - window))
    if count:
        last = held.slice(max(0, held.num_rows - (count - first.num_rows)))
        for edge in (first, last):
            none = pa.nulls(edge.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, *edge.columns], ["a", "b", *SORTED])


def _counted(batches: Iterator[pa.RecordBatch], limit: float) -> Iterator[pa.RecordBatch]:
    """For each row of a pair of blocks: how many vectors of the other block it links with."""
    for part in groups(batches, 3):
        first, second, own = (part.column(k).to_numpy() for k in (1, 2, 3))
        rows, copies, ids = _units(part.column(6)), part.column(5).to_numpy(), part.column(4).to_numpy()
        left, right = own == first, own == second
        near = rows[left] @ rows[right].T >= limit
        found = [(ids[left], near @ copies[right])]
        if first[0] != second[0]:
            found.append((ids[right], copies[left] @ near))
        for own_ids, links in found:
            yield pa.RecordBatch.from_arrays([pa.array(own_ids), pa.array(links.astype(np.int64))], ["id", "links"])


def near_vectors(rows: DataFrame, limit: float = 0.93, passes: int = 10, window: int = 24, recall: float = 0.99) -> DataFrame:
    """Group the vectors of ``rows (vec_id, embedding, label)`` that are near within their label.

    Returns ``(vec_id, n_links, component_id)`` per row: how many other vectors
    have a cosine of at least ``limit`` with it, and the smallest id reachable
    over such links.  Equal vectors are compared once.  Vectors that are null,
    empty, zero or not finite, or without a label or id, link with nothing;
    vectors of different length never link.  Each label gets as many passes, and
at least ``passes``, as find a lone pair at ``limit`` with probability
``recall`` among evenly spread vectors.
    """
    usable = F.size("embedding") > 0
    whole = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = rows.select("vec_id", "embedding", "label", F.coalesce(usable & whole & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"))
    classes = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes, "vectors")
    kinds = dict(classes.dtypes)
    counts = classes.groupBy("label").agg(F.count("*").alias("count"))
    columns = f"pass long, label {kinds['label']}, size long, code long, id long, vector {kinds['embedding']}"
    coded = classes.join(counts, "label").select("label", "id", "embedding", "count").mapInArrow(
        partial(_codes, passes=passes, window=window, limit=limit, recall=recall), columns)
    order, compare = SORTED[:-1], partial(_window_links, window=window, limit=limit)
    found = stored(coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, f"a long, b long, {columns}"), "near")
    edges = found.where("a is null").select(*SORTED).repartition(*order[:3]).sortWithinPartitions(*order)
    found = found.union(edges.mapInArrow(compare, f"a long, b long, {columns}")).where("a is not null").select("a", "b")
    members = classes.join(connected_components(found), F.col("id") == F.col("node"))
    members = stored(members.select("component", "id", "copies", "embedding"), "members")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = members.join(sizes, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "id", "copies", "embedding")
    links = dealt.repartition("component", "first", "second").sortWithinPartitions("component", "first", "second").mapInArrow(
        partial(_counted, limit=limit), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    groups_of = members.select("id", "component").join(stored(links, "counts"), "id")
    classes = stored(classes.join(groups_of, "id", "left"), "groups").select("label", "embedding", F.coalesce("links", "copies").alias("links"), F.coalesce("component", "id").alias("component"))
    usable = F.col("usable")
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.when(usable, F.col("links") - 1).otherwise(0).alias("n_links"),
        F.when(usable, F.col("component")).otherwise(F.col("vec_id").cast("long")).alias("component_id"))
