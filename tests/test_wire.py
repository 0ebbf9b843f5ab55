"""Avro codec and framing: byte vectors from the Apache Avro Java library, round trips, failure reasons."""

from __future__ import annotations

import json
import math
import struct

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import avro
from tidemark.functions.framing import WriterCatalog
from tidemark.operators import compatibility, records, wire
from tidemark.plans import batch, wire_jobs
from tidemark.sources.landing import land_messages

TRADE_SCHEMA = {"type": "record", "name": "Trade", "fields": [
    {"name": "symbol", "type": "string"}, {"name": "price", "type": "double"},
    {"name": "buySell", "type": "string"}, {"name": "quantity", "type": "int"}]}


def _schema(fields, name="Trade"):
    return json.dumps({"type": "record", "name": name, "fields": [{"name": n, "type": t} for n, t in fields]})


TRADE_FIELDS = [("symbol", "string"), ("price", "double"), ("buySell", "string"), ("quantity", "int")]
# Writer schemas made up for the test, with ids of our choosing.
REGISTRY = [
    (1, "trades-value", 1, "Trade", _schema(TRADE_FIELDS), bytes.fromhex("0102030405060708")),
    (2, "trades-value", 2, "Trade", _schema(list(reversed(TRADE_FIELDS))), bytes.fromhex("1112131415161718")),
    (3, "trades-value", 3, "Trade", _schema(TRADE_FIELDS + [("venue", "string")]), bytes.fromhex("2122232425262728")),
    (4, "trades-value", 4, "Trade", _schema([("symbol", "string"), ("price", "int"), ("buySell", "string"), ("quantity", "int")]), bytes.fromhex("3132333435363738")),
    (5, "trades-value", 5, "Trade", _schema(TRADE_FIELDS[:3]), bytes.fromhex("4142434445464748")),
    (6, "trades-value", 6, "Trade", _schema(TRADE_FIELDS[:3] + [("quantity", "long")]), bytes.fromhex("5152535455565758")),
    (7, "trades-value", 7, "Trade", _schema([("symbol", "string"), ("price", "string"), ("buySell", "string"), ("quantity", "int")]), bytes.fromhex("6162636465666768")),
    (8, "positions-value", 1, "Position", _schema([("symbol", "string"), ("lastTradePrice", "double"), ("position", "int"), ("lastTradeTime", "string")], "Position"), bytes.fromhex("7172737475767778")),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return WriterCatalog.load(spark.createDataFrame(REGISTRY, schemas.SCHEMA_REGISTRY))


def _hex_of(spark, rows, record):
    df = spark.createDataFrame(rows, record)
    return [r.h for r in df.select(avro.record_hex(avro.record_fields(record)).alias("h")).collect()]


def test_encoding_matches_avro_library_vectors(spark):
    trades = _hex_of(spark, [("AAA", 10.5, "B", 100), ("É", -0.0, "", -2147483648)], schemas.TRADE)
    assert trades == ["0641414100000000000025400242C801", "04C389000000000000008000FFFFFFFF0F"]
    assert _hex_of(spark, [("BBB", 20.0, -50, "09:00")], schemas.POSITION) == ["064242420000000000003440630A30393A3030"]
    assert _hex_of(spark, [("AAA", 11.0, 10.5, "B", 150)], schemas.OPPORTUNITY) == [
        "06414141000000000000264000000000000025400242AC02"]
    assert _hex_of(spark, [("AAA", 10.5)], schemas.PRICE) == ["064141410000000000002540"]


@pytest.mark.parametrize("value", [0.0, -0.0, 1.0, -2.5, 0.1, 1e300, -1e-300, 5e-324, 2.2250738585072014e-308,
                                   float("inf"), float("-inf"), float("nan"), 123456.789])
def test_double_bits_round_trip(spark, value):
    bits = struct.unpack(">q", struct.pack(">d", value))[0]
    row = spark.createDataFrame([(value, bits)], "d double, bits bigint").select(
        avro.double_bits_hex(F.col("d")).alias("h"), F.expr(avro.double_from_bits_sql("bits")).alias("back")
    ).collect()[0]
    expected = "7FF8000000000000" if math.isnan(value) else struct.pack(">d", value).hex().upper()
    assert row.h == expected
    if math.isnan(value):
        assert math.isnan(row.back)
    else:
        assert struct.pack(">d", row.back) == struct.pack(">d", value)


def _messages(spark, rows):
    """Wire rows (topic, offset, value hex or None) made up for the test."""
    return spark.createDataFrame(
        [(t, 0, o, None, b"k", None if h is None else bytes.fromhex(h)) for t, o, h in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )


def test_writer_versions_resolve_by_name(spark, catalog):
    body = "0641414100000000000025400242C801"
    rows = [
        ("trades", 1, "0000000001" + body),
        ("trades", 2, "0000000002" + "C8010242000000000000254006414141"),
        ("trades", 3, "0000000003" + body + "0258"),
        ("trades", 4, "0000000004" + "06414141140242C801"),
        ("trades", 5, "C3010102030405060708" + body),
    ]
    good, bad = wire.decode_trades(_messages(spark, rows), catalog)
    got = sorted((r.seq, r.symbol, r.price, r.buySell, r.quantity) for r in good.collect())
    assert got == [(o, "AAA", 10.0 if o == 4 else 10.5, "B", 100) for o in range(1, 6)]
    assert bad.count() == 0


@pytest.mark.parametrize("ids", [(1,), (1, 4), (1, 2, 4), (3, 4)])
def test_messages_decode_whichever_other_writers_are_registered(spark, ids):
    some = WriterCatalog.load(spark.createDataFrame([r for r in REGISTRY if r[0] in ids], schemas.SCHEMA_REGISTRY))
    value = f"{ids[0]:010d}" + "0641414100000000000025400242C801" + ("0258" if ids[0] == 3 else "")
    good, bad = wire.decode_trades(_messages(spark, [("trades", 1, value)]), some)
    assert [(r.symbol, r.price, r.buySell, r.quantity) for r in good.collect()] == [("AAA", 10.5, "B", 100)]
    assert bad.count() == 0


def test_failure_reasons(spark, catalog):
    body = "0641414100000000000025400242C801"
    # Broken and poison messages, made up for the test.
    rows = [
        ("trades", 1, None),
        ("trades", 2, "01" + body),
        ("trades", 3, "0000000063" + body),           # id 99 is not registered
        ("trades", 4, "C301FFFFFFFFFFFFFFFF" + body),  # unknown fingerprint
        ("trades", 5, "0000000005" + body[:-4]),       # writer lacks quantity
        ("trades", 6, "0000000006" + body),            # quantity written as long
        ("trades", 7, "0000000007" + "064141410831302E350242C801"),  # price as text
        ("trades", 8, "0000000001" + body[:-2]),       # body cut short
        ("trades", 9, "0000000001" + body + "00"),     # trailing byte
        ("trades", 10, "000000"),                      # header cut short
        ("positions", 11, None),                       # a delete, not an error
    ]
    reasons = {r.offset: r.reason for r in wire.quarantine_messages(_messages(spark, rows), catalog).collect()}
    assert reasons == {
        1: "null_value", 2: "bad_magic", 3: "unknown_schema", 4: "unknown_schema",
        5: "incompatible_schema", 6: "incompatible_schema", 7: "incompatible_schema",
        8: "bad_body", 9: "bad_body", 10: "bad_body",
    }
    unified = {r.seq: (r.schema_id, r.readable, r.quantity) for r in wire.unify_versions(_messages(spark, rows), catalog).collect()}
    assert unified == {5: (5, False, None), 6: (6, False, None), 7: (7, False, None)}


def test_fail_mode_stops_on_bad_message(spark, catalog):
    good, _ = wire.decode_trades(_messages(spark, [("trades", 1, "01")]), catalog, mode=records.FAIL)
    with pytest.raises(Exception, match="bad_magic"):
        good.collect()


def test_compatibility_matches_decoder(spark, catalog):
    registry = spark.createDataFrame(REGISTRY, schemas.SCHEMA_REGISTRY)
    flags = {r.schema_id: r.readable for r in compatibility.readable_as_subject(registry).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False, 7: False, 8: True}
    decoder = catalog.readable(TRADE_FIELDS)
    assert {k: v for k, v in decoder.items() if k != 8} == {k: v for k, v in flags.items() if k != 8}


def _as_wire(encoded, topic):
    return encoded.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), "key", "value",
    )


def test_trade_round_trip(spark, small):
    encoded = wire_jobs.encode_trades(spark, small)
    cat = wire_jobs.catalog(spark, small)
    decoded, bad = wire.decode_trades(_as_wire(encoded, "trades"), cat)
    assert bad.count() == 0
    original, _ = records.check_required(records.one_per_seq(batch.read_trades(spark, small)), schemas.TRADE_FIELDS, records.QUARANTINE)
    cols = ["key", "seq", "symbol", "price", "buySell", "quantity"]
    from tests.compare import spark_rows
    assert spark_rows(decoded, cols) == spark_rows(original, cols)


def test_position_round_trip_keeps_deletes(spark, small):
    encoded = wire_jobs.encode_positions(spark, small)
    cat = wire_jobs.catalog(spark, small)
    decoded, bad = wire.decode_positions(_as_wire(encoded, "positions"), cat)
    assert bad.count() == 0
    assert decoded.filter("tombstone").count() == encoded.filter(F.col("value").isNull()).count() > 0


def test_single_object_body_equals_registry_body(spark, small):
    reg = wire_jobs.encode_trades(spark, small).select("seq", F.expr("substring(value, 6)").alias("b"))
    single = wire_jobs.encode_trades_single_object(spark, small).select("seq", F.expr("substring(value, 11)").alias("b2"))
    assert reg.join(single, "seq").filter("b <> b2").count() == 0


def test_landing_is_idempotent(spark, small, tmp_path):
    table = str(tmp_path / "landed")
    wire_log = batch.logs.read_wire_log(spark, batch.logs.table_path(small, "wire_log"))
    first = land_messages(spark, wire_log.filter("offset < 90000"), table).count()
    land_messages(spark, wire_log, table)
    again = land_messages(spark, wire_log.filter("offset >= 50000"), table)
    distinct = wire_log.select("topic", "partition", "offset").distinct().count()
    assert 0 < first < distinct == again.count()


def test_routed_messages_land_in_topic_folders(spark, small, tmp_path):
    from tidemark.streaming.sinks import write_routed

    messages = wire_jobs.export_routed_topics(spark, small)
    write_routed(messages, str(tmp_path / "bus"))
    back = spark.read.parquet(str(tmp_path / "bus"))
    assert back.groupBy("topic").count().collect() and back.count() == messages.count()
    assert {r.topic for r in back.select("topic").distinct().collect()} == {schemas.BUY_TOPIC, schemas.SELL_TOPIC}


def test_position_fail_modes(spark, catalog):
    from tidemark.operators import records as recs

    # A position record missing a field, made up for the test; deletes are exempt.
    df = spark.createDataFrame(
        [(1, "A", None, False, "A", None, 1, "t"), (2, "A", None, True, None, None, None, None)],
        schemas.POSITION_LOG,
    )
    good, bad = recs.check_required(df, schemas.POSITION_FIELDS, recs.FAIL, exempt=F.col("tombstone"))
    assert [r.seq for r in bad.collect()] == [1]
    with pytest.raises(Exception, match="missing required field"):
        good.collect()
    decoded, _ = wire.decode_positions(_messages(spark, [("positions", 1, "C3")]), catalog, mode=records.FAIL)
    with pytest.raises(Exception, match="bad_magic"):
        decoded.collect()


def test_stored_registry_compatibility(spark, small):
    flags = {r.schema_id: r.readable for r in wire_jobs.schema_compatibility(spark, small).collect()}
    assert {k for k, v in flags.items() if not v} == {105, 106, 107}
    assert all(flags[k] for k in (101, 102, 103, 104, 201, 202, 301, 401))


def test_decoding_plan_does_not_grow_with_writer_schemas(spark, capsys):
    def steps(fields: int) -> int:
        layout = [*avro.record_fields(schemas.TRADE), *((f"more{n}", "long") for n in range(fields))]
        known = WriterCatalog({101: "trades-value"}, {}, {101: layout})
        wire.classify(spark.createDataFrame([], schemas.WIRE_LOG), known, schemas.TRADE).explain(True)
        return capsys.readouterr().out.count("Project")

    assert steps(30) == steps(0)


def test_broken_bodies_and_promoted_fields(spark):
    layouts = {1: [("a", "int"), ("b", "string"), ("c", "float"), ("d", "boolean"), ("n", "null")], 2: [("b", "bytes")]}
    good = bytes([3]) + bytes([4]) + "é".encode() + struct.pack("<f", 0.5) + b"\x01"
    bodies = [(1, good), (1, good[:-1]), (1, good + b"\x00"), (1, b"\x80" * 5 + b"\x01"), (1, b"\x03\x03ab"), (1, b""),
              (2, b"\x02x"), (3, good), (None, good), (1, None)]
    df = spark.createDataFrame([(n, w, b and bytearray(b)) for n, (w, b) in enumerate(bodies)], "n int, w int, v binary").coalesce(1)
    target = [("a", "double"), ("b", "string"), ("c", "double"), ("d", "boolean")]
    found = avro.decode_bodies(df, F.col("v"), F.col("w"), F.lit(0), layouts, target, {1: True, 2: False})
    rows = {r.n: (bool(r._decoded), r.a, r.b, r.c, r.d) for r in found.collect()}
    nothing = (None,) * 4
    assert rows == {0: (True, -2.0, "é", 0.5, True), 6: (True, *nothing), **{n: (False, *nothing) for n in (1, 2, 3, 4, 5, 7, 8, 9)}}
