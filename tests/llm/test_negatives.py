"""Hard negatives against the scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.negatives import hard_negatives


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for a, (vector, label) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, own) for i, (v, own) in whole.items() if i != a and len(v) == len(vector))
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(j, -n) for n, j, own in scored if own != label and 50 * -p <= 100 * -n <= 95 * -p]
            found |= {(a, i, rank, j, -p, n) for rank, (j, n) in enumerate(fit[:3], 1)}
    return found


@pytest.mark.parametrize("block, size", [(8192, 1.0), (50, 1.0), (8192, 1e6)])
def test_negatives_equal_all_pairs(spark, monkeypatch, block, size):
    monkeypatch.setattr("tidemark.llm.negatives.ROWS", block)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(8, 20))
    rows = [(i, ((centers[i % 8] + rng.normal(size=20) * 0.6) * size).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[5][1], i % 3) for i in range(30)] + [(430, [0.0] * 20, 1), (440, [1.0, 2.0], 1), (441, [1.0, 3.0], 1), (442, [1.0, 1.5], 2), (450, [-1.0] * 20, 9)]
    odd = [(1000, None, 0), (1010, [], 0), (1020, [None] * 20, 0), (1030, [math.nan] * 20, 0), (1040, [math.inf] * 20, 0), (1050, rows[0][1], None), (None, rows[0][1], 0), (1060, [1e300] * 20, 0)]
    table = spark.createDataFrame(rows + rows[:9] + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, 10)
    assert len(found) == len(set(found)) > 100
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
