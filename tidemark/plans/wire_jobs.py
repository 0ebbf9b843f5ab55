"""Jobs over the raw message log and the schema registry.

Decoders read ``wire_log.parquet`` and ``schema_registry.parquet`` from the
tables folder; encoders turn the decoded logs back into key/value messages
that the app's consumers read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import avro
from tidemark.functions.framing import WriterCatalog
from tidemark.operators import audit, compatibility, joins, prices, records, wire
from tidemark.plans import batch
from tidemark.session import fresh_folder, path_exists
from tidemark.sources import logs
from tidemark.streaming.sinks import write_routed, write_topic


def _wire(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_wire_log(spark, logs.table_path(folder, "wire_log"))


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_schema_registry(spark, logs.table_path(folder, "schema_registry"))


def catalog(spark: SparkSession, folder: str) -> WriterCatalog:
    return WriterCatalog.load(_registry(spark, folder))


def _write_both(good: DataFrame, bad: DataFrame, out: str | None) -> DataFrame:
    """Write the result of a job and what it set aside to new folders under ``out``, if given."""
    if out:
        good.write.mode("errorifexists").parquet(f"{out}/accepted")
        bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return good


def decode_trades(spark: SparkSession, folder: str, mode: str = records.QUARANTINE, out: str | None = None) -> DataFrame:
    """Typed trades from the raw trades topic; undecodable messages go to ``out/quarantine``, or stop the job in fail mode."""
    return _write_both(*wire.decode_trades(_wire(spark, folder), catalog(spark, folder), mode=mode), out)


def decode_positions(spark: SparkSession, folder: str, mode: str = records.QUARANTINE, out: str | None = None) -> DataFrame:
    """Typed position updates and deletes from the raw positions topic; see ``decode_trades``."""
    return _write_both(*wire.decode_positions(_wire(spark, folder), catalog(spark, folder), mode=mode), out)


def migrate_wire_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The raw log with every readable message under its topic's current schema."""
    return _write_both(*wire.migrate_messages(_wire(spark, folder), catalog(spark, folder)), out)


def redrive_quarantine_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Messages that fail while only first schema versions are registered and can be read with the whole registry.

    First the log is decoded with version 1 of each subject and all failures
    are written, bytes unchanged, to ``out/quarantine``.  These are tried again
    with the whole registry.  What can be read now is merged into the table
    ``out/recovered``, each message once; the rest is written to
    ``out/remaining`` with its present reason.  ``out`` defaults to a new folder
    under the session's checkpoint root.
    """
    out = out or fresh_folder(spark, "redrive")
    first = WriterCatalog.load(_registry(spark, folder).filter("version = 1"))
    wire.quarantine_messages(_wire(spark, folder), first).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return retry_quarantine(spark, f"{out}/quarantine", catalog(spark, folder), out)


def retry_quarantine(spark: SparkSession, quarantine: str, known: WriterCatalog, out: str) -> DataFrame:
    """Try the quarantined messages again and merge those that can be read by now; returns all recovered so far.

    Trying again under the same registry adds nothing.
    """
    recovered, rest = wire.retry_messages(spark.read.parquet(quarantine), known)
    table = f"{out}/recovered"
    if path_exists(spark, table):
        merged = spark.read.schema(recovered.schema).parquet(table).select(*wire.MESSAGE_ID)
        recovered = recovered.join(merged, wire.MESSAGE_ID, "left_anti")
    recovered.write.mode("append").parquet(table)
    rest.write.mode("overwrite").parquet(f"{out}/remaining")
    return spark.read.parquet(table)


MESSAGE = ["partition", "seq"]


def restate_opportunities_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Corrections of opportunities published while only first schema versions were registered.

    The raw log is decoded once; messages of later writer schemas are those
    recovered since.  Opportunities as of each trade's time are first formed
    without them (``out/published``).  Only keys with a recovered trade or
    position can come out differently, so only these are formed again.  The
    corrections go to ``out/corrections`` and, applied, give
    ``out/opportunities``.  ``out`` defaults to a new folder under the
    session's checkpoint root.
    """
    out = out or fresh_folder(spark, "restated")
    known = catalog(spark, folder)
    first = WriterCatalog.load(_registry(spark, folder).filter("version = 1"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    log = _wire(spark, folder)
    trades, positions = (
        stored(records.keyed(wire.decode_with_history(log, known, first, topic)), f"decoded/{topic}") for topic in wire.TARGETS)
    widest = trades.select("partition").union(positions.select("partition")).agg(F.max("partition")).first()[0]
    partitions = (widest or 0) + 1

    def formed(trades: DataFrame, positions: DataFrame) -> DataFrame:
        """Opportunities by partition and offset; messages are ordered by offset, then partition."""
        order = F.col("seq") * F.lit(partitions) + F.col("partition")
        found = joins.enrich_asof(trades.withColumn("seq", order), positions.withColumn("seq", order), seq_block=partitions << 20)
        return found.withColumn("partition", (F.col("seq") % partitions).cast("int")).withColumn("seq", F.expr(f"seq DIV {partitions}"))

    published = stored(formed(trades.filter("known"), positions.filter("known")), "published")
    touched = trades.filter("NOT known").select("key").union(positions.filter("NOT known").select("key")).distinct()
    trades, positions, old = (df.join(touched, "key", "left_semi") for df in (trades, positions, published))
    corrections = stored(audit.opportunity_corrections(old, formed(trades, positions), MESSAGE), "corrections")
    stored(audit.apply_corrections(published, corrections, MESSAGE), "opportunities")
    return corrections.withColumn("key", F.col("key").cast("binary"))


def quarantine_wire_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every raw message that cannot become a current Trade or Position, with its reason."""
    bad = wire.quarantine_messages(_wire(spark, folder), catalog(spark, folder))
    if out:
        bad.write.mode("errorifexists").partitionBy("topic").parquet(out)
    return bad.select("topic", "partition", "offset", "reason")


def unify_trade_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages of every registered writer version, marked readable or not."""
    return wire.unify_versions(_wire(spark, folder), catalog(spark, folder))


def schema_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    """For each registered schema, whether it reads as its subject's current record."""
    return compatibility.readable_as_subject(_registry(spark, folder))


def _valid(log: DataFrame, fields: list[str], mode: str, exempt=None) -> tuple[DataFrame, DataFrame]:
    return records.check_required(records.one_per_seq(log), fields, mode, exempt)


def encode_trades(spark: SparkSession, folder: str, schema_id: int = schemas.TRADE_ID, mode: str = records.QUARANTINE, out: str | None = None) -> DataFrame:
    """Valid trade records as registry-framed messages: seq, key bytes, value bytes.

    Records that miss a field go to ``out/quarantine``, or stop the job in fail mode.
    """
    good, bad = _valid(batch.read_trades(spark, folder), schemas.TRADE_FIELDS, mode)
    return _write_both(wire.encode_records(good, schemas.TRADE, avro.registry_header_hex(schema_id)), bad, out)


def encode_trades_single_object(spark: SparkSession, folder: str, schema_id: int = schemas.TRADE_ID, mode: str = records.QUARANTINE, out: str | None = None) -> DataFrame:
    """Valid trade records as single-object messages carrying the schema's fingerprint; see ``encode_trades``."""
    header = avro.single_object_header_hex(catalog(spark, folder).fingerprint_of(schema_id))
    good, bad = _valid(batch.read_trades(spark, folder), schemas.TRADE_FIELDS, mode)
    return _write_both(wire.encode_records(good, schemas.TRADE, header), bad, out)


def encode_positions(spark: SparkSession, folder: str, schema_id: int = schemas.POSITION_ID, mode: str = records.QUARANTINE, out: str | None = None) -> DataFrame:
    """Position updates as registry-framed messages and deletes as null values; see ``encode_trades``."""
    good, bad = _valid(batch.read_positions(spark, folder), schemas.POSITION_FIELDS, mode, F.col("tombstone"))
    return _write_both(wire.encode_records(good, schemas.POSITION, avro.registry_header_hex(schema_id), tombstone="tombstone"), bad, out)


def export_routed_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Routed trades re-encoded as Trade messages, tagged with their buy or sell topic."""
    routed, _ = batch.route_trade_log(batch.read_trades(spark, folder))
    messages = routed.select(
        "topic", "seq", F.col("key").cast("binary").alias("key"),
        avro.encode_message(avro.registry_header_hex(schemas.TRADE_ID), avro.record_hex(avro.record_fields(schemas.TRADE))).alias("value"),
    )
    if out:
        write_routed(messages, out)
    return messages


def export_opportunities_topic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """As-of opportunities as TradeOpportunity messages keyed by the trade's key."""
    opp = joins.enrich_asof(batch.read_trades(spark, folder), batch.read_positions(spark, folder))
    messages = wire.encode_records(opp, schemas.OPPORTUNITY, avro.registry_header_hex(schemas.OPPORTUNITY_ID))
    if out:
        write_topic(messages, schemas.OPPORTUNITIES_TOPIC, out)
    return messages


def export_prices_topic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The full price changelog as Price messages keyed by record key."""
    changelog = prices.price_changelog(batch.read_trades(spark, folder))
    messages = wire.encode_records(changelog, schemas.PRICE, avro.registry_header_hex(schemas.PRICE_ID))
    if out:
        write_topic(messages, schemas.PRICES_TOPIC, out)
    return messages


def land_wire_log(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Land the raw message log into a keyed table, once per message.

    ``table`` defaults to a new folder under the session's checkpoint root.
    """
    from tidemark.sources.landing import land_messages

    return land_messages(spark, _wire(spark, folder), table or fresh_folder(spark, "landed-wire-log"))
