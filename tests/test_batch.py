"""Batch jobs against reference SQL over the stored tables, and hand-made edge rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, spark_rows
from tidemark import schemas
from tidemark.operators import joins, records, tables
from tidemark.plans import batch, oracle_sql

CASES = [
    (batch.positions_latest, oracle_sql.CURRENT_POSITIONS),
    (batch.compact_position_log, oracle_sql.COMPACTED_POSITIONS),
    (batch.positions_as_of, oracle_sql.POSITIONS_AS_OF_NOON_MARCH_4),
    (batch.opportunities, oracle_sql.OPPORTUNITIES_BY_KEY),
    (batch.opportunities_on_symbol, oracle_sql.OPPORTUNITIES_BY_SYMBOL),
    (batch.opportunities_asof, oracle_sql.OPPORTUNITIES_ASOF),
    (batch.route_trades, oracle_sql.ROUTED_TRADES),
    (batch.price_ticks, oracle_sql.PRICE_TICKS),
    (batch.prices_latest, oracle_sql.LATEST_PRICES),
    (batch.price_changelog, oracle_sql.PRICE_CHANGELOG),
    (batch.check_required_trades, oracle_sql.TRADE_FIELD_ERRORS),
    (batch.check_required_positions, oracle_sql.POSITION_FIELD_ERRORS),
    (batch.replay_outputs, oracle_sql.REPLAYED_OUTPUTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small), sql)


EPOCH = 1772438400  # 2026-03-02 08:00:00 UTC


def _ts(seconds: int) -> datetime:
    return datetime.fromtimestamp(EPOCH + seconds, tz=timezone.utc)


# Made-up position and trade logs for the test: overwrites, a delete, a key that
# differs from its symbol, a null key, a re-insert after a delete, a row later in
# the log with an older timestamp, a short position, copies and a broken record.
POSITIONS = [
    ("AAA", 0, 10, False, "AAA", 10.0, 100, "09:00"),
    ("BBB", 1, 10, False, "BBB", 20.0, -50, ""),
    ("AAA", 2, 30, False, "AAA", 11.0, 150, "not a date"),
    ("BBB", 3, 40, True, None, None, None, None),
    ("CCC", 4, 50, False, "XXX", 30.0, 7, "09:05"),
    (None, 5, 55, False, "DDD", 40.0, 1, "09:06"),
    ("EEE", 6, 60, False, "EEE", 50.0, 5, "09:07"),
    ("EEE", 7, 62, True, None, None, None, None),
    ("EEE", 8, 64, False, "EEE", 51.0, 6, "09:08"),
    ("CCC", 9, 5, False, "XXX", 31.0, 0, "08:00"),
    ("CCC", 9, 5, False, "XXX", 31.0, 0, "08:00"),
    ("AAA", 11, 1, False, "AAA", None, 9, "09:09"),
]
TRADES = [
    ("AAA", 0, 5, "AAA", 9.5, "B", 10),
    ("AAA", 1, 20, "AAA", 10.5, "B", 20),
    ("AAA", 2, 30, "AAA", 11.5, "S", 30),
    ("BBB", 3, 35, "BBB", 19.0, "b", 40),
    ("BBB", 4, 45, "BBB", 18.0, "BUY", 50),
    ("CCC", 5, 20, "YYY", 29.0, "", 60),
    ("CCC", 6, 70, "YYY", 32.0, "B ", 0),
    (None, 7, 70, "AAA", 12.0, "B", 70),
    ("DDD", 8, 70, "DDD", 41.0, "S", 80),
    ("EEE", 9, 63, "EEE", 52.0, "B", -1),
    ("AAA", 10, 25, "AAA", 11.5, "S", 30),
    ("AAA", 10, 25, "AAA", 11.5, "S", 30),
    ("AAA", 12, 80, "AAA", 13.0, None, 5),
]


@pytest.fixture(scope="module")
def edge(spark):
    pos = spark.createDataFrame(
        [(s, k, _ts(t), tb, sy, p, q, lt) for k, s, t, tb, sy, p, q, lt in POSITIONS], schemas.POSITION_LOG
    )
    trd = spark.createDataFrame(
        [(s, k, _ts(t), sy, p, b, q) for k, s, t, sy, p, b, q in TRADES], schemas.TRADE_LOG
    )
    return trd, pos


def _by_seq(df, col):
    return {r.seq: r[col] for r in df.collect()}


def test_edge_routing(edge):
    trd, _ = edge
    routed, bad = batch.route_trade_log(trd)
    topics = _by_seq(routed, "topic")
    assert sorted(s for s, t in topics.items() if t == schemas.BUY_TOPIC) == [0, 1, 7, 9]
    assert sorted(s for s, t in topics.items() if t == schemas.SELL_TOPIC) == [2, 3, 4, 5, 6, 8, 10]
    assert [r.seq for r in bad.collect()] == [12]


def test_edge_current_positions(edge):
    _, pos = edge
    got = {r.key: (r.lastTradePrice, r.position) for r in tables.current_positions(pos).collect()}
    assert got == {"AAA": (11.0, 150), "CCC": (31.0, 0), "EEE": (51.0, 6)}


def test_edge_snapshot_join(edge):
    trd, pos = edge
    got = _by_seq(joins.opportunities_snapshot(trd, pos), "positionPrice")
    assert got == {0: 11.0, 1: 11.0, 2: 11.0, 5: 31.0, 6: 31.0, 9: 51.0, 10: 11.0}


@pytest.mark.parametrize("bucket_seconds", [1, 10, 3600])
def test_edge_asof_join(edge, bucket_seconds):
    trd, pos = edge
    got = _by_seq(joins.enrich_asof(trd, pos, bucket_seconds=bucket_seconds, seq_block=4), "positionPrice")
    assert got == {1: 10.0, 2: 11.0, 3: 20.0, 6: 31.0, 10: 10.0}


def test_edge_positions_as_of(edge):
    _, pos = edge
    at = _ts(45)
    got = {r.key: r.seq for r in tables.positions_as_of(pos, at).collect()}
    # CCC's seq 4 (ts 50) and seq 9 are not yet visible; BBB was deleted at 40.
    assert got == {"AAA": 2}
    late = {r.key: r.seq for r in tables.positions_as_of(pos, _ts(1000)).collect()}
    assert late == {r.key: r.seq for r in tables.current_positions(pos).collect()}


def test_visible_times_carry_across_blocks(edge):
    _, pos = edge
    valid = records.keyed(records.valid_positions(pos))
    visible = tables.visible_times(valid, seq_block=2).select("seq", F.unix_seconds("visible_at").alias("at"))
    got = {r.seq: r.at - EPOCH for r in visible.collect()}
    assert got[9] == 50
    assert got[8] == 64


def test_fail_mode_stops_on_missing_field(edge):
    trd, _ = edge
    good, _ = records.check_required(trd, schemas.TRADE_FIELDS, records.FAIL)
    with pytest.raises(Exception, match="missing required field"):
        good.collect()


def test_required_errors_name_fields_in_order(spark):
    df = spark.createDataFrame(
        [(None, 1, None, None, "x", None)], "key string, seq bigint, symbol string, price double, buySell string, quantity int"
    )
    row = records.required_field_errors(df, schemas.TRADE_FIELDS).collect()[0]
    assert row.errors == ["symbol", "price", "quantity"]


def test_asof_equals_snapshot_when_positions_precede_trades(spark, small):
    trd = batch.read_trades(spark, small)
    pos = batch.read_positions(spark, small).withColumn("ts", F.lit(datetime(2000, 1, 1, tzinfo=timezone.utc)))
    asof = joins.enrich_asof(trd, pos)
    snap = joins.opportunities_snapshot(trd, pos)
    assert spark_rows(asof, asof.columns) == spark_rows(snap, asof.columns)


def test_position_history_matches_reference_sql(spark, small):
    assert_same_rows(batch.position_history(spark, small), duck(small), oracle_sql.POSITION_HISTORY)


@pytest.mark.parametrize("seconds", [0, 20, 35, 50, 62, 63, 64, 1000])
def test_history_sliced_at_a_time_is_the_table_as_of_then(edge, seconds):
    _, pos = edge
    at = _ts(seconds)
    history = tables.position_history(pos, seq_block=2)
    sliced = history.filter((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
    assert spark_rows(sliced, tables.POSITION_COLUMNS) == spark_rows(tables.positions_as_of(pos, at), tables.POSITION_COLUMNS)


def test_outputs_go_to_topic_folders_and_never_replace_a_folder(spark, small, tmp_path):
    import os

    out = str(tmp_path / "replay")
    batch.replay_outputs(spark, small, out=out)
    topics = sorted(d for d in os.listdir(os.path.join(out, "outputs")) if d.startswith("topic="))
    assert topics == sorted(f"topic={t}" for t in (
        schemas.BUY_TOPIC, schemas.SELL_TOPIC, schemas.OPPORTUNITIES_TOPIC, schemas.PRICES_TOPIC))
    with pytest.raises(Exception, match="already exists"):
        batch.replay_outputs(spark, small, out=out)


def test_asof_join_does_not_move_trades_to_look_for_crowded_hours(spark, small, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of unknown size
    try:
        batch.opportunities_asof(spark, small).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "_hour" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(key" in line and "_hour" in line]
