"""Streaming jobs over log folders that grow between runs: restarts, start
offsets, keyed state scenarios, replayed micro-batches."""

from __future__ import annotations

import glob
import os
import shutil
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidemark import schemas
from tidemark.operators import records, tables
from tidemark.plans import batch
from tidemark.sources import streams
from tidemark.streaming import enrichment, jobs
from tidemark.streaming.tables import KeyedTable

EPOCH = 1772438400  # 2026-03-02 08:00:00 UTC


def _ts(seconds: int) -> datetime:
    return datetime.fromtimestamp(EPOCH + seconds, tz=timezone.utc)


class Log:
    """A log folder that receives one Parquet file per call to ``add``."""

    def __init__(self, spark, root, schema):
        self.spark, self.schema = spark, schema
        self.path = os.path.join(root, f"log-{uuid.uuid4().hex[:8]}")
        self.staging = os.path.join(root, f"staging-{uuid.uuid4().hex[:8]}")
        os.makedirs(self.path)
        self.n = 0

    def add(self, rows):
        out = os.path.join(self.staging, str(self.n))
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(out)
        (part,) = glob.glob(os.path.join(out, "part-*.parquet"))
        shutil.move(part, os.path.join(self.path, f"{self.n:05d}.parquet"))
        self.n += 1


def trade(seq, key, t, symbol=None, price=1.0, side="B", qty=1):
    return (seq, key, _ts(t), symbol or key, price, side, qty)


def position(seq, key, t, price=1.0, size=1, tombstone=False):
    if tombstone:
        return (seq, key, _ts(t), True, None, None, None, None)
    return (seq, key, _ts(t), False, key, price, size, "09:00")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def test_latest_start_is_recorded_once(spark, root):
    log = Log(spark, root, schemas.TRADE_LOG)
    log.add([trade(1, "A", 1), trade(2, "A", 2)])
    out, cp = f"{root}/out", f"{root}/cp"

    def run():
        stream = streams.read_trades_stream(spark, log.path, cp, start=streams.LATEST)
        jobs.run_to_end(jobs.start_copy(stream, out, cp, ["seq"]))

    run()
    log.add([trade(3, "A", 3), trade(3, "A", 3)])
    run()
    log.add([trade(4, "B", 4)])
    run()
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [3, 4]


def test_half_written_start_is_recorded_again(spark, root):
    log = Log(spark, root, schemas.TRADE_LOG)
    log.add([trade(1, "A", 1), trade(2, "A", 2)])
    os.makedirs(f"{streams.start_marker(root + '/cp')}/_temporary")
    assert streams.recorded_start(spark, log.path, f"{root}/cp") == 2
    log.add([trade(3, "A", 3)])
    assert streams.recorded_start(spark, log.path, f"{root}/cp") == 2


def test_positions_always_start_from_the_beginning(spark, root):
    log = Log(spark, root, schemas.POSITION_LOG)
    log.add([position(1, "A", 1), position(2, "A", 2, tombstone=True)])
    stream = streams.read_positions_stream(spark, log.path)
    jobs.run_to_end(jobs.start_copy(stream, f"{root}/out", f"{root}/cp", ["seq"]))
    rows = {r.seq: r.tombstone for r in spark.read.parquet(f"{root}/out").collect()}
    assert rows == {1: False, 2: True}


def test_routing_survives_restarts(spark, root, small):
    full = batch.read_trades(spark, small).orderBy("seq").collect()
    log = Log(spark, root, schemas.TRADE_LOG)
    out, cp = f"{root}/out", f"{root}/cp"
    thirds = [full[: len(full) // 3], full[len(full) // 3: 2 * len(full) // 3], full[2 * len(full) // 3:]]
    for part in thirds:
        log.add([tuple(r) for r in part])
        stream = streams.read_trades_stream(spark, log.path, cp, start=streams.EARLIEST)
        jobs.run_to_end(jobs.start_routing(stream, out, cp))
    got = jobs.read_routed(spark, out)
    want = batch.route_trades(spark, small)
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_copies_are_told_without_state_for_each_record(spark, root):
    log = Log(spark, root, schemas.TRADE_LOG)
    broken = (4, "A", _ts(4), "A", None, "B", 1)
    parts = [[trade(1, "A", 1), trade(2, "A", 2), trade(2, "A", 2)], [trade(3, None, 3, symbol="A"), trade(1, "A", 1), broken], [broken, trade(5, "B", 5), trade(2, "A", 2)]]
    for part in parts:
        log.add(part)
        stream = streams.read_trades_stream(spark, log.path, f"{root}/cp", start=streams.EARLIEST)
        query = jobs.start_routing(stream, f"{root}/out", f"{root}/cp")
        jobs.run_to_end(query)
        assert not query.lastProgress.stateOperators
    assert sorted(r.seq for r in jobs.read_routed(spark, f"{root}/out").collect()) == [1, 2, 3, 5]
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/out").collect()) == [1, 2, 3, 4, 5]


def test_replayed_batch_is_not_written_again(spark, root):
    log = Log(spark, root, schemas.TRADE_LOG)
    log.add([trade(1, "A", 1), trade(1, "A", 1), trade(2, "A", 2)])
    for checkpoint in ("cp", "lost"):  # the second run starts over at batch 0
        stream = streams.read_trades_stream(spark, log.path, f"{root}/{checkpoint}", start=streams.EARLIEST)
        jobs.run_to_end(jobs.start_copy(stream, f"{root}/out", f"{root}/{checkpoint}", ["seq"]))
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/out").collect()) == [1, 2]


def test_live_enrichment_keeps_no_state_for_each_trade(spark, root):
    trades, positions = _logs(spark, root)
    positions.add([position(1, "A", 1, price=10.0)])
    trades.add([trade(100, "A", 5), trade(100, "A", 5)])
    query = jobs.start_live_enrichment(streams.read_trades_stream(spark, trades.path, f"{root}/cp", start=streams.EARLIEST),
                                       streams.read_positions_stream(spark, positions.path), f"{root}/out", f"{root}/cp")
    jobs.run_to_end(query)
    assert not query.lastProgress.stateOperators
    assert spark.read.parquet(f"{root}/out").count() == 1


def _live(spark, root, trade_log, position_log, seed=None):
    out, cp = f"{root}/out", f"{root}/cp"
    trades = streams.read_trades_stream(spark, trade_log.path, cp, start=streams.EARLIEST, max_files_per_trigger=1)
    positions = streams.read_positions_stream(spark, position_log.path, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_live_enrichment(trades, positions, out, cp, seed=seed))
    output = spark.read.schema("key string, seq bigint, positionPrice double").parquet(out)
    return {r.seq: r.positionPrice for r in output.collect()}


def _logs(spark, root):
    return Log(spark, root, schemas.TRADE_LOG), Log(spark, root, schemas.POSITION_LOG)


def test_live_table_moves_and_never_revises(spark, root):
    trades, positions = _logs(spark, root)
    positions.add([position(1, "A", 1, price=10.0)])
    trades.add([trade(100, "A", 5)])
    assert _live(spark, root, trades, positions) == {100: 10.0}
    positions.add([position(2, "A", 6, price=11.0)])
    trades.add([trade(101, "A", 7)])
    assert _live(spark, root, trades, positions) == {100: 10.0, 101: 11.0}


def test_live_trades_may_arrive_out_of_order_and_repeated(spark, root):
    trades, positions = _logs(spark, root)
    positions.add([position(1, "A", 1, price=10.0)])
    trades.add([trade(100, "A", 5)])
    assert _live(spark, root, trades, positions) == {100: 10.0}
    trades.add([trade(90, "A", 4), trade(101, "A", 7), trade(100, "A", 5)])
    assert _live(spark, root, trades, positions) == {90: 10.0, 100: 10.0, 101: 10.0}
    assert spark.read.parquet(f"{root}/out").count() == 3


def _one_batch(spark):
    """Trades and positions of one micro-batch and the positions known before it, for the keys A, B and C."""
    at = "timestamp_seconds({}) AS ts"
    trades = spark.range(60).selectExpr("substr('ABC', id % 3 + 1, 1) AS key", "1000 + id AS seq", at.format("id * 400"), "'X' AS symbol", "1.0D AS price", "'B' AS buySell")
    positions = spark.range(5, 25).selectExpr("substr('AB', id % 2 + 1, 1) AS key", "id AS seq", at.format("id * 900 - id % 5 * 1000"),
                                              "id % 7 = 0 AS tombstone", "id * 1.0D AS lastTradePrice", "int(id) AS position")
    current = spark.createDataFrame([("A", 9, False, 9.0, 9, 5_000_000_000), ("C", 3, False, 3.0, 3, None)],
                                    "key string, seq long, tombstone boolean, lastTradePrice double, position int, latest long")
    return trades, positions, current


def test_live_crowded_keys_see_the_same_positions(spark):
    trades, positions, current = _one_batch(spark)
    log, known = positions.collect(), {r.key: r for r in current.collect()}
    expected = {}
    for t in trades.collect():
        seen = [known[t.key]] if t.key in known else []
        for p in (p for p in log if p.key == t.key and (t.key not in known or p.seq > known[t.key].seq)):
            if all(q.ts <= t.ts for q in log if q.key == p.key and q.seq <= p.seq) and (t.key not in known or t.ts.timestamp() * 1e6 >= known[t.key].latest):
                seen.append(p)
        last = max(seen, key=lambda p: p.seq, default=None)
        if last and not last.tombstone:
            expected[t.seq] = last.position
    assert len(set(expected.values())) > 5
    for crowded in ([], ["A"], ["A", "B", "C"]):
        found = enrichment.enrich_batch(trades.union(trades), positions, current, crowded, tasks=2).collect()
        assert sorted((r.seq, r.positionQuantity) for r in found) == sorted(expected.items())


def test_live_trades_of_a_batch_are_read_once(spark, root, capsys):
    trades, positions, current = _one_batch(spark)
    trades.write.parquet(f"{root}/trades-of-batch")
    enrichment.enrich_batch(spark.read.parquet(f"{root}/trades-of-batch"), positions, current).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_live_key_need_not_be_utf8(spark, root):
    trades, positions = _logs(spark, root)
    for log, row in ((positions, position(1, "A", 1, price=10.0)), (trades, trade(100, "A", 5))):
        frame = spark.createDataFrame([row], log.schema).withColumn("key", F.unhex(F.lit("FFFE")).cast("string"))
        frame.coalesce(1).write.mode("append").parquet(log.path)
    assert _live(spark, root, trades, positions) == {100: 10.0}


def test_live_starts_from_a_compacted_log(spark, root, small):
    trades, positions = _logs(spark, root)
    positions.add([position(0, "Z", 0)])
    compacted = batch.compact_position_log(spark, small)
    held = compacted.where("not tombstone and key is not null").orderBy("seq").first()
    trades.add([trade(100, held.key, 5)])
    assert _live(spark, root, trades, positions, compacted) == {100: held.lastTradePrice}


def test_live_delete_gives_nothing(spark, root):
    trades, positions = _logs(spark, root)
    positions.add([position(1, "A", 1), position(2, "A", 2, tombstone=True)])
    trades.add([trade(100, "A", 5)])
    assert _live(spark, root, trades, positions) == {}


def test_live_no_back_fill(spark, root):
    trades, positions = _logs(spark, root)
    trades.add([trade(100, "A", 5)])
    assert _live(spark, root, trades, positions) == {}
    positions.add([position(1, "A", 1)])
    assert _live(spark, root, trades, positions) == {}
    trades.add([trade(101, "A", 6)])
    assert _live(spark, root, trades, positions) == {101: 1.0}


def _seed(spark, rows):
    return tables.current_positions(spark.createDataFrame(rows, schemas.POSITION_LOG), keep_deleted=True)


def test_live_stale_update_is_ignored(spark, root):
    trades, positions = _logs(spark, root)
    positions.add([position(2, "A", 1, price=9.0)])
    trades.add([trade(100, "A", 5)])
    seed = _seed(spark, [position(5, "A", 0, price=50.0)])
    assert _live(spark, root, trades, positions, seed) == {100: 50.0}


def test_live_deleted_seed_is_kept(spark, root):
    trades, positions = _logs(spark, root)
    positions.add([position(2, "A", 1, price=9.0)])
    trades.add([trade(100, "A", 5)])
    seed = _seed(spark, [position(4, "A", 0, price=40.0), position(5, "A", 0, tombstone=True)])
    assert _live(spark, root, trades, positions, seed) == {}


def test_live_restart_does_not_apply_seed_again(spark, root):
    trades, positions = _logs(spark, root)
    positions.add([position(1, "A", 1, price=10.0)])
    trades.add([trade(100, "A", 5)])
    seed = _seed(spark, [position(0, "A", 0, price=1.0)])
    assert _live(spark, root, trades, positions, seed) == {100: 10.0}
    trades.add([trade(101, "A", 6)])
    late_seed = _seed(spark, [position(50, "A", 0, price=99.0)])
    assert _live(spark, root, trades, positions, late_seed) == {100: 10.0, 101: 10.0}


def test_live_equals_asof_over_whole_logs(spark, small):
    got = __import__("tidemark.plans.stream_jobs", fromlist=["x"]).opportunities_stream(spark, small)
    want = batch.opportunities_asof(spark, small)
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


@pytest.mark.parametrize("merge_every", [1, 2, 16])
def test_keyed_table_replay_is_harmless(spark, root, small, merge_every):
    table = KeyedTable(spark, f"{root}/table", tombstone="tombstone", buckets=4, merge_every=merge_every)
    changes = jobs.position_changes(batch.read_positions(spark, small))
    parts = [changes.filter(f"seq % 5 = {k}") for k in range(5)]
    for k, part in enumerate(parts):
        table.merge(part, k)
    before = spark_rows(table.read(), tables.POSITION_COLUMNS)
    table.merge(parts[-1], 4)
    reopened = KeyedTable(spark, f"{root}/table", tombstone="tombstone", buckets=9)
    assert spark_rows(reopened.read(), tables.POSITION_COLUMNS) == before
    want = batch.positions_latest(spark, small)
    assert before == spark_rows(want, tables.POSITION_COLUMNS)


def test_keyed_table_rewrites_only_what_changed(spark, root, small):
    table = KeyedTable(spark, f"{root}/table", tombstone="tombstone", buckets=8, merge_every=2)
    changes = jobs.position_changes(batch.read_positions(spark, small))
    table.merge(changes, 0)
    table.merge(changes.limit(0), 1)
    key = changes.first().key
    for k in (2, 3):
        table.merge(changes.filter(F.col("key") == key), k)
    assert len(glob.glob(f"{table.path}/merged/1/bucket=*")) == 8
    assert len(glob.glob(f"{table.path}/*/[23]/bucket=*")) == 3  # two change sets and one merged bucket
    want = batch.positions_latest(spark, small)
    assert spark_rows(table.read(), tables.POSITION_COLUMNS) == spark_rows(want, tables.POSITION_COLUMNS)


def test_changelog_last_row_per_key_is_latest_price(spark, root, small):
    full = batch.read_trades(spark, small).orderBy("seq").collect()
    log = Log(spark, root, schemas.TRADE_LOG)
    half = len(full) // 2
    log.add([tuple(r) for r in full[:half]])
    log.add([tuple(r) for r in full[half:]])
    stream = streams.read_trades_stream(spark, log.path, f"{root}/cp", start=streams.EARLIEST, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_price_changelog(stream, f"{root}/out", f"{root}/cp"))
    changelog = jobs.read_changelog(spark, f"{root}/out")
    assert changelog.select("batch_id").distinct().count() == 2
    got = jobs.compacted_prices(changelog)
    want = batch.prices_latest(spark, small)
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_stream_decoding_fail_mode_stops(spark, root, small):
    from tidemark.plans.wire_jobs import catalog

    stream = streams.read_wire_stream(spark, batch.logs.table_path(small, "wire_log"))
    query = jobs.start_decoding(stream, catalog(spark, small), f"{root}/out", f"{root}/cp",
                                (schemas.TRADES_TOPIC,), records.FAIL)
    with pytest.raises(Exception, match="undecodable message"):
        jobs.run_to_end(query)


def test_whole_app_over_growing_logs(spark, root, small):
    trades_all = batch.read_trades(spark, small).orderBy("seq").collect()
    positions_all = batch.read_positions(spark, small).orderBy("seq").collect()
    trade_log, position_log = _logs(spark, root)
    out = f"{root}/app"
    for k in range(3):
        trade_log.add([tuple(r) for r in trades_all[k * len(trades_all) // 3:(k + 1) * len(trades_all) // 3]])
        position_log.add([tuple(r) for r in positions_all[k * len(positions_all) // 3:(k + 1) * len(positions_all) // 3]])
        trades = streams.read_trades_stream(spark, trade_log.path, f"{out}/_checkpoints/trades", streams.EARLIEST)
        positions = streams.read_positions_stream(spark, position_log.path)
        jobs.run_to_end(*jobs.start_app(trades, positions, out))
    got = jobs.read_app_outputs(spark, out)
    cols = ["topic", "key", "seq", "symbol", "price", "buySell", "quantity"]
    routed = got.filter(got.topic.isin(schemas.BUY_TOPIC, schemas.SELL_TOPIC))
    want = batch.route_trades(spark, small)
    assert spark_rows(routed, cols) == spark_rows(want, cols)
    prices = got.filter(got.topic == schemas.PRICES_TOPIC)
    want_prices = batch.prices_latest(spark, small)
    assert spark_rows(prices, want_prices.columns) == spark_rows(want_prices, want_prices.columns)
    # Every opportunity carries a real position row of its key, and no trade appears twice.
    opp = got.filter(got.topic == schemas.OPPORTUNITIES_TOPIC)
    assert opp.count() == opp.select("seq").distinct().count() > 0
    valid = records.keyed(records.valid_positions(batch.read_positions(spark, small))).filter("NOT tombstone")
    unmatched = opp.join(
        valid.selectExpr("key", "lastTradePrice AS positionPrice", "position AS positionQuantity"),
        ["key", "positionPrice", "positionQuantity"], "left_anti",
    )
    assert unmatched.count() == 0


def test_replayed_price_batch_leaves_output_unchanged(spark, root, small):
    updates = batch.prices_latest(spark, small)
    out = f"{root}/prices"
    jobs.publish_price_updates(updates, 0, out)
    before = spark_rows(jobs.read_changelog(spark, out), ["batch_id", *updates.columns])
    jobs.publish_price_updates(updates, 0, out)
    assert spark_rows(jobs.read_changelog(spark, out), ["batch_id", *updates.columns]) == before
