"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links ``a[i]`` - ``b[i]``."""
    root = np.arange(n)
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (root[root] != root).any():
            root = root[root]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the two-column table ``links``.

    ``component`` is the smallest node reachable.  Links with a null end and
    links of a node to itself are ignored, repeated links count once.
    Alternating star contractions hang every node under the smallest node seen
    so far until nothing moves; each pass aggregates before it shuffles, so a
    node with very many links is no single task's work.
    """
    links = links.toDF("a", "b").where("a != b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
        seen = now
        links = stored(_small_star(_large_star(links)), "links")
