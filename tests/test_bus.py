"""The app between topics: published messages, a second run, and options of a bus."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.test_restatement import _expected
from tidemark import schemas
from tidemark.functions import avro
from tidemark.operators import wire
from tidemark.plans import stream_jobs, wire_jobs
from tidemark.session import streaming_session
from tidemark.sources import streams
from tidemark.streaming import jobs, sinks



def test_published_messages_and_a_second_run(spark, small, tmp_path):
    session, work = streaming_session(spark), str(tmp_path)
    catalog, log = wire_jobs.catalog(spark, small), wire_jobs._wire(spark, small)
    partitions = log.agg(F.max("partition")).first()[0] + 1
    for _ in range(2):  # the second run finds nothing new
        jobs.publish_market(streams.read_wire_stream(session, stream_jobs._wire_source(small)), catalog, f"{work}/app", f"{work}/topics", partitions)
    got = jobs.read_published(spark, f"{work}/topics").cache()
    trades = wire.decode_trades(log, catalog)[0].cache()
    header = avro.registry_header_hex(schemas.TRADE_ID)
    value = avro.encode_message(header, avro.record_hex(avro.record_fields(schemas.TRADE)))
    side = F.when(F.col("buySell") == "B", schemas.BUY_TOPIC).otherwise(schemas.SELL_TOPIC)
    routed = trades.select(side.alias("topic"), F.col("key").cast("binary").alias("key"), value.alias("value"))
    columns = ["topic", "key", "value"]
    assert spark_rows(got.filter(F.col("topic").isin(schemas.BUY_TOPIC, schemas.SELL_TOPIC)), columns) == spark_rows(routed, columns)
    seen = spark.createDataFrame([(m[1], *v) for m, v in _expected(log, catalog).items()],
                                 "seq bigint, key string, symbol string, positionPrice double, tradePrice double, buySell string, positionQuantity int")
    wanted = wire.encode_records(seen, schemas.OPPORTUNITY, avro.registry_header_hex(schemas.OPPORTUNITY_ID))
    assert spark_rows(got.filter(F.col("topic") == schemas.OPPORTUNITIES_TOPIC), ["key", "value"]) == spark_rows(wanted, ["key", "value"])
    last = trades.filter("key IS NOT NULL").groupBy("key").agg(F.max_by(F.struct("seq", "symbol", "price"), F.struct("seq", "partition")).alias("l"))
    wanted = wire.encode_records(last.select("key", "l.*"), schemas.PRICE, avro.registry_header_hex(schemas.PRICE_ID))
    assert spark_rows(got.filter(F.col("topic") == schemas.PRICES_TOPIC), ["key", "value"]) == spark_rows(wanted, ["key", "value"])


def test_a_crowded_key_is_written_in_order_by_several_tasks(spark, tmp_path):
    rows = spark.range(40_000).select(F.lit("t").alias("topic"), F.lit("hot").cast("binary").alias("key"),
                                      F.lit(b"v").alias("value"), (39_999 - F.col("id")).alias("seq"))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a test table would become one file
    try:
        sinks.write_routed(rows, str(tmp_path / "bus"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    files = sorted((tmp_path / "bus" / "topic=t").glob("*.parquet"))
    order = [r.seq for f in files for r in spark.read.parquet(str(f)).coalesce(1).select("seq").collect()]
    assert len(files) > 1 and order == list(range(40_000))


def test_options_of_a_bus_pass_through():
    found = streams.kafka_options("host:1", "trades,positions", "earliest", **{"kafka.security.protocol": "SASL_SSL"})
    assert found == {"kafka.bootstrap.servers": "host:1", "subscribe": "trades,positions", "startingOffsets": "earliest",
                     "kafka.security.protocol": "SASL_SSL"}
