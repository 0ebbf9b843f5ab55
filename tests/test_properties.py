"""Properties over generated inputs: the codec inverts itself, routing
partitions the trades, and keyed results ignore partitioning and tuning."""

from __future__ import annotations

import struct
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidemark import schemas
from tidemark.functions import avro
from tidemark.functions.framing import WriterCatalog
from tidemark.operators import joins, routing, tables, wire

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
doubles = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.sampled_from([0.0, -0.0, 5e-324, -2.2250738585072014e-308, 1.7976931348623157e308]),
)
ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)
trade_records = st.lists(st.tuples(texts, doubles, texts, ints), min_size=1, max_size=25)


def _bits(x: float) -> bytes:
    return struct.pack("<d", x)


@SETTINGS
@given(trade_records)
def test_decoding_inverts_encoding(spark, rows):
    df = spark.createDataFrame([(i, f"k{i}", *r) for i, r in enumerate(rows)],
                               "seq bigint, key string, symbol string, price double, buySell string, quantity int")
    encoded = wire.encode_records(df, schemas.TRADE, avro.registry_header_hex(schemas.TRADE_ID))
    registry = spark.createDataFrame([(schemas.TRADE_ID, "trades-value", 1, "Trade",
                                       '{"type":"record","name":"Trade","fields":[{"name":"symbol","type":"string"},'
                                       '{"name":"price","type":"double"},{"name":"buySell","type":"string"},'
                                       '{"name":"quantity","type":"int"}]}', b"\x00" * 8)], schemas.SCHEMA_REGISTRY)
    messages = encoded.select(F.lit("trades").alias("topic"), F.lit(0).alias("partition"),
                              F.col("seq").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"), "key", "value")
    decoded, bad = wire.decode_trades(messages, WriterCatalog.load(registry))
    assert bad.count() == 0
    got = {r.seq: (r.symbol, _bits(r.price), r.buySell, r.quantity) for r in decoded.collect()}
    want = {i: (s, _bits(p) if p == p else _bits(float("nan")), b, q) for i, (s, p, b, q) in enumerate(rows)}
    assert got == want


sides = st.sampled_from(["B", "S", "b", "BUY", "B ", " S", "", "SELL"])


@SETTINGS
@given(st.lists(sides, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_buys_and_sells_partition_trades(spark, codes, parts):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "seq bigint, buySell string").repartition(parts)
    routed = routing.route(df).collect()
    buys = {r.seq for r in routed if r.topic == schemas.BUY_TOPIC}
    sells = {r.seq for r in routed if r.topic == schemas.SELL_TOPIC}
    assert buys | sells == set(range(len(codes))) and not buys & sells
    assert buys == {i for i, c in enumerate(codes) if c == "B"}


EPOCH = 1772438400
keys = st.sampled_from(["A", "B", "C", None])
position_rows = st.lists(
    st.tuples(keys, st.integers(0, 300), st.booleans(), st.floats(-10, 10, allow_nan=False), st.integers(-5, 5)),
    min_size=1, max_size=30,
)
trade_rows = st.lists(st.tuples(keys, st.integers(0, 300), st.floats(0, 10, allow_nan=False)), min_size=1, max_size=30)


def _at(s: int) -> datetime:
    return datetime.fromtimestamp(EPOCH + s, tz=timezone.utc)


@SETTINGS
@given(position_rows, trade_rows, st.integers(min_value=1, max_value=7))
def test_keyed_results_ignore_partitioning_and_tuning(spark, prow, trow, parts):
    positions = spark.createDataFrame(
        [(i, k, _at(t), d, None if d else k, None if d else p, None if d else q, None if d else "t")
         for i, (k, t, d, p, q) in enumerate(prow)], schemas.POSITION_LOG)
    trades = spark.createDataFrame(
        [(1000 + i, k, _at(t), k, p, "B", 1) for i, (k, t, p) in enumerate(trow)], schemas.TRADE_LOG)
    cols = ["key", "seq", "symbol", "positionPrice", "tradePrice", "buySell", "positionQuantity"]
    base = spark_rows(joins.enrich_asof(trades, positions, bucket_seconds=3600, seq_block=1 << 20), cols)
    shuffled = joins.enrich_asof(trades.repartition(parts), positions.repartition(parts), bucket_seconds=1, seq_block=3)
    assert spark_rows(shuffled, cols) == base
    latest = spark_rows(tables.current_positions(positions), tables.POSITION_COLUMNS)
    assert spark_rows(tables.current_positions(positions.repartition(parts)), tables.POSITION_COLUMNS) == latest
    as_late = spark_rows(tables.positions_as_of(positions, _at(10_000)), tables.POSITION_COLUMNS)
    assert as_late == latest
