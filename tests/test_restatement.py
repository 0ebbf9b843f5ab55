"""Corrections of published opportunities after messages were recovered, against plain Python."""

from __future__ import annotations

import math

from tests.compare import spark_rows
from tidemark.operators import wire
from tidemark.plans import wire_jobs

COLUMNS = ["partition", "seq", "key", "symbol", "positionPrice", "tradePrice", "buySell", "positionQuantity"]


def _expected(log, catalog):
    """Opportunities as of each trade's time: {(partition, offset): fields}."""
    history = {}
    for p in sorted(wire.decode_positions(log, catalog)[0].collect(), key=lambda r: (r.seq, r.partition)):
        if p.key is not None:
            rows = history.setdefault(p.key, [])
            rows.append((max(p.ts, rows[-1][0]) if rows else p.ts, p))
    found = {}
    for t in wire.decode_trades(log, catalog)[0].collect():
        seen = [p for at, p in history.get(t.key, []) if at <= t.ts]
        if seen and not seen[-1].tombstone:
            found[t.partition, t.seq] = (t.key, t.symbol, seen[-1].lastTradePrice, t.price, t.buySell, seen[-1].position)
    return found


def _same(a, b):
    return a == b or (math.isnan(a) and math.isnan(b))


def test_corrections_turn_the_old_result_into_the_new_one(spark, small, tmp_path):
    out = str(tmp_path / "out")
    got = wire_jobs.restate_opportunities_job(spark, small, out).collect()
    log = wire_jobs._wire(spark, small)
    first = wire_jobs.WriterCatalog.load(wire_jobs._registry(spark, small).filter("version = 1"))
    before, after = _expected(log, first), _expected(log, wire_jobs.catalog(spark, small))
    want = {}
    for m in before.keys() | after.keys():
        old, new = before.get(m), after.get(m)
        if old is None or new is None:
            want[m] = "removed" if new is None else "added"
        elif not (_same(old[2], new[2]) and old[5] == new[5]):
            want[m] = "changed"
    assert {(r.partition, r.seq): r.change for r in got} == want
    assert {"added", "changed"} <= set(want.values()) and len(got) == len(want)
    assert all(bytes(r.key).decode() == (after.get((r.partition, r.seq)) or before[r.partition, r.seq])[0] for r in got)
    restated = spark.read.parquet(f"{out}/opportunities")
    assert {(r[0], r[1]): repr(tuple(r[2:])) for r in restated.select(*COLUMNS).collect()} == {m: repr(v) for m, v in after.items()}
    corrections = spark.read.parquet(f"{out}/corrections")
    again = wire_jobs.audit.apply_corrections(restated, corrections, wire_jobs.MESSAGE)
    assert spark_rows(again, COLUMNS) == spark_rows(restated, COLUMNS)
