"""Streaming jobs of the app, and runs of them over the stored logs.

Each ``start_*`` function starts one streaming query and returns its handle;
outputs go to folders under an output root, each query with its own
checkpoint.  File outputs are exactly-once: each micro-batch is written to a
folder named by the batch id, so a replayed batch leaves the output as it was.

The functions taking (spark, folder) run a job once over the stored logs
(``trigger(availableNow=True)``, fresh checkpoints under the session's
checkpoint root) and return the final output read back as a batch frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark import schemas
from tidemark.functions import avro
from tidemark.functions.framing import WriterCatalog
from tidemark.operators import joins, records, routing, tables, wire
from tidemark.plans import batch
from tidemark.session import path_exists
from tidemark.sources import streams
from tidemark.streaming import enrichment, sinks
from tidemark.streaming.once import once_writer
from tidemark.streaming.tables import KeyedTable

QUARANTINE_TOPIC = "quarantine"
TRADE_COLUMNS = ["key", "seq", "ts", "symbol", "price", "buySell", "quantity"]
POSITION_COLUMNS = ["seq", "key", "ts", "tombstone", "symbol", "lastTradePrice", "position", "lastTradeTime"]


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger; raise a query's error."""
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------- plain copies

def start_copy(stream: DataFrame, out: str, checkpoint: str, key_columns: list[str], available_now: bool = True) -> StreamingQuery:
    """Copy a stream to Parquet once per distinct ``key_columns`` (copies dropped)."""
    return _trigger(once_writer(stream, out, checkpoint, key_columns), available_now).start()


# ---------------------------------------------------------------- routing

def routed_trades(trades: DataFrame, mode: str = records.QUARANTINE) -> DataFrame:
    """Trades with their destination: buy, sell, or the quarantine for broken records."""
    if mode == records.FAIL:
        good, _ = records.check_required(trades, schemas.TRADE_FIELDS, records.FAIL)
        return routing.route(good).withColumn("errors", F.lit(None).cast("array<string>"))
    marked = trades.withColumn("errors", records.missing_fields(schemas.TRADE_FIELDS))
    return marked.withColumn(
        "topic", F.when(F.size("errors") > 0, F.lit(QUARANTINE_TOPIC)).otherwise(routing.side_topic())
    )


def start_routing(trades: DataFrame, out: str, checkpoint: str, mode: str = records.QUARANTINE,
                  available_now: bool = True, copies: bool = True, framed: bool = False) -> StreamingQuery:
    """Buy, sell and quarantine outputs as folders ``out/batch_id=<n>/topic=<destination>``.

    Rows sharing a ``seq`` are copies; ``copies=False`` is for trades that hold
    each record once, where partitions may share a ``seq``.  ``framed`` writes
    registry-framed messages of the buy and sell trades.
    """
    def shape(rows: DataFrame) -> DataFrame:
        routed = routed_trades(rows, mode)
        if not framed:
            return routed.select(*TRADE_COLUMNS, "errors", "topic")
        return routed.filter(F.col("topic") != QUARANTINE_TOPIC).select(
            "topic", "seq", F.col("key").cast("binary").alias("key"),
            avro.encode_message(avro.registry_header_hex(schemas.TRADE_ID), avro.record_hex(avro.record_fields(schemas.TRADE))).alias("value"),
        )

    return _trigger(once_writer(trades, out, checkpoint, ["seq"] if copies else None, shape, ["topic"]), available_now).start()


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """Buy and sell rows of a routing output."""
    shape = "key string, seq bigint, symbol string, price double, buySell string, quantity int, topic string"
    return spark.read.schema(shape).parquet(out).filter(F.col("topic") != QUARANTINE_TOPIC).select(*batch.ROUTE_COLUMNS)


# ---------------------------------------------------------------- keyed tables

def start_keyed_table(changes: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of change rows into a keyed table."""
    writer = changes.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now).start()


def position_changes(positions: DataFrame) -> DataFrame:
    return records.keyed(records.valid_positions(positions)).select(*tables.POSITION_COLUMNS, "tombstone")


def price_changes(trades: DataFrame) -> DataFrame:
    return records.keyed(records.valid_trades(trades)).select("key", "seq", "symbol", "price")


# ---------------------------------------------------------------- price changelog

def start_price_changelog(trades: DataFrame, out: str, checkpoint: str, framed: bool = False,
                          available_now: bool = True, slot: Column | None = None) -> StreamingQuery:
    """The latest-price table's updates: per micro-batch, one row per touched key
    with its newest price, written to ``out/batch_id=<id>``.

    The table lives in the query's state (one row per key); a late, older
    trade of a key re-publishes the key's newest price.  ``slot`` adds a column
    of that name with its greatest value among the key's trades so far: the
    current slot, where trades arrive slot by slot.
    """
    slots = [] if slot is None else ["slot"]
    valid = records.keyed(records.valid_trades(trades if slot is None else trades.withColumn("slot", slot)))
    latest = valid.groupBy("key").agg(
        F.max_by(F.struct("seq", "symbol", "price"), "seq").alias("_last"), *map(F.max, slots)
    ).select(*(F.col(f"max({c})").alias(c) for c in slots), "key", "_last.seq", "_last.symbol", "_last.price")

    writer = latest.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: publish_price_updates(df, batch_id, out, framed)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def publish_price_updates(updates: DataFrame, batch_id: int, out: str, framed: bool = False) -> None:
    """Write one micro-batch of price updates to ``out/batch_id=<id>``.

    The folder is overwritten, so a replayed batch leaves the output as it was.
    """
    if framed:
        updates = wire.encode_records(updates, schemas.PRICE, avro.registry_header_hex(schemas.PRICE_ID))
    updates.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def read_changelog(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def compacted_prices(changelog: DataFrame) -> DataFrame:
    """A compacted prices topic: the last update per key."""
    return tables.latest_by_key(changelog.drop("batch_id"), tombstone=None)


# ---------------------------------------------------------------- enrichment

def start_snapshot_enrichment(trades: DataFrame, position_log: DataFrame, out: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Trades enriched against the position table as loaded at this start.

    The snapshot is computed once and checkpointed, so micro-batches join a
    stored table instead of re-aggregating the log; changes to the log after
    the start are seen only after a restart.
    """
    snapshot = tables.current_positions(position_log).checkpoint(eager=True)
    unique = records.valid_trades(trades).dropDuplicates(["seq"])
    writer = joins.enrich(unique, snapshot).writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    return _trigger(writer, available_now).start(out)


def start_live_enrichment(trades: DataFrame, positions: DataFrame, out: str, checkpoint: str,
                          seed: DataFrame | None = None, framed: bool = False,
                          available_now: bool = True,
                          copies: bool = True) -> StreamingQuery:
    """Trades enriched live with their key's position; see ``tidemark.streaming.enrichment``.

    ``seed`` is a compacted position log, known before the first trade.
    """
    header = avro.registry_header_hex(schemas.OPPORTUNITY_ID)
    encode = (lambda rows: wire.encode_records(rows, schemas.OPPORTUNITY, header)) if framed else (lambda rows: rows)
    stream = enrichment.arrivals(trades, positions)
    return _trigger(enrichment.live_writer(stream, out, checkpoint, seed, encode, copies), available_now).start()


# ---------------------------------------------------------------- decoding

TYPED = "typed"
QUARANTINED = "quarantine"
DECODED = StructType([
    StructField("topic", StringType()),
    StructField("status", StringType()),
    StructField("partition", IntegerType()),
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("key", StringType()),
    StructField("tombstone", BooleanType()),
    *schemas.TRADE.fields,
    *[f for f in schemas.POSITION.fields if f.name != "symbol"],
    StructField("reason", StringType()),
    StructField("raw_key", BinaryType()),
    StructField("raw_value", BinaryType()),
])


def decoded_messages(messages: DataFrame, catalog: WriterCatalog,
                     topics: tuple[str, ...] = (schemas.TRADES_TOPIC, schemas.POSITIONS_TOPIC),
                     mode: str = records.QUARANTINE) -> DataFrame:
    """Raw messages of the trade and position topics as one typed log.

    Good messages carry their record's fields with ``status = 'typed'``;
    bad ones keep their bytes and a reason with ``status = 'quarantine'``.
    """
    parts = []
    for topic in topics:
        target, deletes = (schemas.TRADE, False) if topic == schemas.TRADES_TOPIC else (schemas.POSITION, True)
        classified = wire.classify(messages.filter(F.col("topic") == topic), catalog, target, deletes)
        if mode == records.FAIL:
            classified = wire.fail_on_reason(classified)
        good = F.col("reason").isNull()
        parts.append(classified.select(*[
            (F.when(good, F.lit(TYPED)).otherwise(F.lit(QUARANTINED)) if f.name == "status"
             else F.col("offset") if f.name == "seq"
             else F.col("timestamp") if f.name == "ts"
             else F.col("key").cast("string") if f.name == "key"
             else F.when(~good, F.col("key")) if f.name == "raw_key"
             else F.when(~good, F.col("value")) if f.name == "raw_value"
             else F.when(good, F.col(f.name)) if f.name in target.fieldNames()
             else F.col(f.name) if f.name in ("topic", "partition", "reason", "tombstone")
             else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in DECODED.fields
        ]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_decoding(wire_stream: DataFrame, catalog: WriterCatalog, out: str, checkpoint: str,
                   topics: tuple[str, ...] = (schemas.TRADES_TOPIC, schemas.POSITIONS_TOPIC),
                   mode: str = records.QUARANTINE, available_now: bool = True) -> StreamingQuery:
    """Decode raw messages into a typed log at ``out``, partitioned by topic and status.

    Copies of a message (same topic, partition, offset) count once.  Later
    queries can stream from the output (``read_decoded_stream``) without
    decoding again.
    """
    writer = once_writer(wire_stream.filter(F.col("topic").isin(*topics)), out, checkpoint, wire.MESSAGE_ID,
                         lambda rows: decoded_messages(rows, catalog, topics, mode), ["topic", "status"])
    return _trigger(writer, available_now).start()


def _typed_columns(topic: str) -> list[str]:
    if topic == schemas.TRADES_TOPIC:
        return ["key", "seq", "ts", "partition", *schemas.TRADE_FIELDS]
    return ["key", "seq", "ts", "partition", "tombstone", *schemas.POSITION_FIELDS]


def read_decoded(spark: SparkSession, out: str, topic: str, status: str = TYPED) -> DataFrame:
    """Rows of one topic from a decoded log, as a batch frame."""
    df = spark.read.schema(DECODED).parquet(out).filter((F.col("topic") == topic) & (F.col("status") == status))
    if status == QUARANTINED:
        return df.select("topic", "partition", F.col("seq").alias("offset"), F.col("ts").alias("timestamp"),
                         F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason")
    return df.select(*_typed_columns(topic))


def read_decoded_stream(spark: SparkSession, out: str, topic: str) -> DataFrame:
    """Typed rows of one topic from a decoded log, as a stream."""
    stream = spark.readStream.schema(DECODED).parquet(out)
    return stream.filter((F.col("topic") == topic) & (F.col("status") == TYPED)).select(*_typed_columns(topic))


# ---------------------------------------------------------------- the whole app

def start_app(trades: DataFrame, positions: DataFrame, out: str, mode: str = records.QUARANTINE,
              seed: DataFrame | None = None, framed: bool = False, available_now: bool = True,
              copies: bool = True) -> list[StreamingQuery]:
    """Start the app's three queries: routing, live enrichment, price changelog.

    Outputs: ``out/routed`` (buy, sell and quarantine folders),
    ``out/opportunities`` and ``out/prices`` (updates per micro-batch; the
    prices topic is compacted by key).  Each query has its own checkpoint
    under ``out/_checkpoints`` and reads its inputs itself, so the three
    advance independently.  ``copies=False`` is for logs whose copies are
    already removed, as the decoding query does by partition and offset.
    """
    cp = f"{out}/_checkpoints"
    return [
        start_routing(trades, f"{out}/routed", f"{cp}/routed", mode, available_now, copies, framed),
        start_live_enrichment(trades, positions, f"{out}/opportunities", f"{cp}/opportunities", seed, framed, available_now, copies),
        start_price_changelog(trades, f"{out}/prices", f"{cp}/prices", framed, available_now),
    ]


def start_app_on_existing_logs(spark: SparkSession, trade_source: str, position_source: str, out: str,
                               available_now: bool = True) -> list[StreamingQuery]:
    """Start the app on logs that already hold history, or resume it.

    At the first start the ends of both logs are recorded.  Positions before
    that end are known to every trade; trades before it give no output.
    """
    cp = f"{out}/_checkpoints"
    trades = streams.read_trades_stream(spark, trade_source, f"{cp}/trades", streams.LATEST)
    existing, positions = streams.read_positions_from_first_start(spark, position_source, f"{cp}/positions")
    seed = tables.current_positions(existing, keep_deleted=True)
    return start_app(trades, positions, out, seed=seed, available_now=available_now)


def log_order(rows: DataFrame, partitions: int) -> DataFrame:
    """``rows`` of a topic with one ``seq`` for all its partitions: by offset, then partition.

    A row of partition ``partitions`` or beyond stops the job.
    """
    wrong = F.raise_error(F.concat(F.lit("unexpected topic partition "), F.col("partition").cast("string")))
    partition = F.when(F.col("partition") < partitions, F.col("partition")).otherwise(wrong.cast("int"))
    return rows.withColumn("seq", F.col("seq") * F.lit(partitions) + partition)


def publish_market(raw: DataFrame, catalog: WriterCatalog, work: str, target: str, partitions: int,
                   format: str = sinks.PARQUET, options: dict[str, str] | None = None) -> None:
    """Run the app on all raw messages that have arrived and publish its outputs to the topics of a bus.

    Four steps run one after the other, each from its own checkpoint under
    ``work``: decoding (bad messages stay in the decoded log with a reason),
    the app's three queries, and publishing.  Call it again, on a schedule or
    after a stop, and it goes on where it was.  ``partitions`` is the number of
    partitions of the widest input topic and must stay the same.  ``target``,
    ``format`` and ``options`` are those of ``sinks.write_routed``.
    """
    spark, decoded, app = raw.sparkSession, f"{work}/decoded", f"{work}/app"
    run_to_end(start_decoding(raw, catalog, decoded, f"{work}/_checkpoints/decoded"))
    trades, positions = (log_order(read_decoded_stream(spark, decoded, t), partitions) for t in (schemas.TRADES_TOPIC, schemas.POSITIONS_TOPIC))
    run_to_end(*start_app(trades, positions, app, framed=True, copies=False))
    for name, topic in (("routed", None), ("opportunities", schemas.OPPORTUNITIES_TOPIC), ("prices", schemas.PRICES_TOPIC)):
        if path_exists(spark, f"{app}/{name}"):
            messages = spark.readStream.schema("topic string, seq bigint, key binary, value binary").parquet(f"{app}/{name}")
            if topic:
                messages = messages.withColumn("topic", F.lit(topic))
            place = target if format == sinks.KAFKA else f"{target}/{name}"
            run_to_end(sinks.write_routed(messages, place, f"{work}/_checkpoints/publish-{name}", format, True, options))


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages that ``publish_market`` wrote to Parquet topics; of the compacted prices only the last per key."""
    shape = "key binary, value binary, seq bigint, topic string"
    routed, opportunities, prices = (
        spark.read.schema(shape).parquet(f"{target}/{name}") if path_exists(spark, f"{target}/{name}") else spark.createDataFrame([], shape)
        for name in ("routed", "opportunities", "prices"))
    parts = [df.select("topic", "key", "value") for df in (routed, opportunities, tables.latest_by_key(prices, tombstone=None))]
    return parts[0].union(parts[1]).union(parts[2])


def read_app_outputs(spark: SparkSession, out: str) -> DataFrame:
    """The typed outputs of ``start_app`` as one frame, tagged by topic."""
    routed = read_routed(spark, f"{out}/routed")
    opportunities = enrichment.read_opportunities(spark, f"{out}/opportunities")
    prices = compacted_prices(read_changelog(spark, f"{out}/prices"))
    return batch.app_outputs(routed, opportunities, prices)


def read_framed_app_outputs(spark: SparkSession, out: str, catalog: WriterCatalog) -> DataFrame:
    """The framed outputs of ``start_app`` decoded back to typed rows, tagged by topic.

    Each output was written under one known schema id, so only that writer
    schema is looked up.
    """
    def decode(df: DataFrame, target, schema_id: int) -> DataFrame:
        msgs = df.select(
            (F.col("topic") if "topic" in df.columns else F.lit(None).cast("string")).alias("topic"),
            F.lit(0).alias("partition"), F.col("seq").alias("offset"),
            F.lit(None).cast("timestamp").alias("timestamp"), "key", "value",
        )
        good = wire.classify(msgs, catalog.only([schema_id]), target)
        return good.filter(F.col("reason").isNull()).select(
            "topic", F.col("key").cast("string").alias("key"), F.col("offset").alias("seq"), *target.fieldNames()
        )

    routed = decode(spark.read.parquet(f"{out}/routed").filter(F.col("topic") != QUARANTINE_TOPIC),
                    schemas.TRADE, schemas.TRADE_ID)
    opportunities = decode(spark.read.parquet(f"{out}/opportunities"), schemas.OPPORTUNITY,
                           schemas.OPPORTUNITY_ID).drop("topic")
    prices = compacted_prices(
        decode(spark.read.parquet(f"{out}/prices"), schemas.PRICE, schemas.PRICE_ID).drop("topic")
    )
    return batch.app_outputs(routed, opportunities, prices)
