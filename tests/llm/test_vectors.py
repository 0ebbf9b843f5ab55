"""Near embeddings against an all-pairs comparison."""

import numpy as np
import pytest

from tests.llm.test_simhash import plain_components
from tidemark.llm.vectors import near_vectors


def test_links_and_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.vectors.BLOCK", 16)  # so that groups span blocks
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(40, 24))
    rows = [(1000 - i, (centers[k := int(rng.integers(40)) if i > 60 else 0] + rng.normal(size=24) * 0.12).tolist(), k % 2) for i in range(400)]
    rows += [(2000 + i, rows[0][1], rows[0][2]) for i in range(5)] + [(2010, rows[0][1], 1 - rows[0][2]), (2011, [2 * x for x in rows[0][1]], rows[0][2])]
    odd = [(1, None, 0), (2, [0.0] * 24, 0), (3, [float("nan")] * 24, 0), (4, rows[0][1], None), (5, [], 0), (6, [None] * 24, 0), (7, [float("inf")] * 24, 0), (8, [1.0], 0)]
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([x for *_, x in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    links = [(rows[a][0], rows[b][0]) for a, b in np.argwhere(near) if a < b]
    groups = plain_components([r[0] for r in rows], links)
    expected = {r[0]: (int(near[i].sum()) - 1, groups[r[0]]) for i, r in enumerate(rows)} | {i: (0, i) for i, *_ in odd}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()} == expected
    assert near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("pairs, passes, window, least", [(12, 1, 24, 1.0), (3000, 10, 1, 0.98)])
def test_lone_pairs_are_found_across_partitions_and_in_large_labels(spark, pairs, passes, window, least):
    rng = np.random.default_rng(8)
    one, other = rng.normal(size=(2, pairs, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (other * one).sum(axis=1)[:, None] * one
    other /= np.linalg.norm(other, axis=1)[:, None]
    near = 0.931 * one + np.sqrt(1 - 0.931**2) * other
    rows = [(2 * i + k, v.tolist(), 0) for i in range(pairs) for k, v in enumerate((one[i], near[i]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = near_vectors(table, passes=passes, window=window).where("n_links = 1 and component_id = vec_id - vec_id % 2").count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found >= least * len(rows)
