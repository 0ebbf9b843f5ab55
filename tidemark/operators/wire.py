"""Raw message logs: decode framed Avro messages to typed rows and back.

Decoding checks each message in a fixed order and gives the first failure as
its reason: ``null_value`` (a null value where a record is required),
``bad_magic`` (neither framing), ``bad_body`` for a header cut short,
``unknown_schema`` (id or fingerprint not registered),
``incompatible_schema`` (the writer schema does not read as the target
record) and ``bad_body`` (the body does not decode to exactly its length).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.functions import avro
from tidemark.functions.framing import REGISTRY, WriterCatalog, frame_columns
from tidemark.operators import records

MESSAGE_ID = ["topic", "partition", "offset"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value", "reason"]


def one_per_message(wire: DataFrame) -> DataFrame:
    """One row per message: copies share (topic, partition, offset)."""
    return wire.dropDuplicates(MESSAGE_ID)


def _failure_reason(deletes_allowed: bool, readable: dict[int, bool]) -> Column:
    writer = F.col("_writer")
    readable_writer = F.lit(False)
    for w, ok in readable.items():
        if ok:
            readable_writer = readable_writer | (writer == F.lit(w))
    return (
        F.when(F.col("value").isNull(), F.lit(None) if deletes_allowed else F.lit("null_value"))
        .when(F.col("_framing").isNull(), F.lit("bad_magic"))
        .when(~F.col("_header_ok"), F.lit("bad_body"))
        .when(writer.isNull(), F.lit("unknown_schema"))
        .when(~readable_writer, F.lit("incompatible_schema"))
        .when(~F.col("_decoded"), F.lit("bad_body"))
    )


def classify(
    messages: DataFrame, catalog: WriterCatalog, target: StructType, deletes_allowed: bool = False
) -> DataFrame:
    """Decode each message's value as ``target`` and add its failure ``reason``.

    Adds the target's fields (null unless the message decodes), ``tombstone``
    (a null value where deletes are allowed), ``_writer`` (the writer schema
    id) and ``reason`` (null for a good message).
    """
    target_fields = avro.record_fields(target)
    readable = catalog.readable(target_fields)
    framed = messages.select("*", *frame_columns(F.col("value"), catalog))
    decoded = avro.decode_bodies(
        framed, F.col("value"), F.col("_writer"), F.col("_body_start"),
        catalog.layouts, target_fields, readable,
    )
    return decoded.withColumn("reason", _failure_reason(deletes_allowed, readable)).withColumn(
        "tombstone", F.col("value").isNull()
    )


def typed_rows(classified: DataFrame, target: StructType, with_tombstone: bool, *more: str) -> DataFrame:
    envelope = [
        F.col("key").cast("string").alias("key"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        "partition",
    ]
    if with_tombstone:
        envelope.append("tombstone")
    return classified.select(*envelope, *target.fieldNames(), *more)


def fail_on_reason(classified: DataFrame) -> DataFrame:
    message = F.concat(
        F.lit("undecodable message "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
        F.lit("@"), F.col("offset").cast("string"), F.lit(": "), F.col("reason"),
    )
    return classified.filter(F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def decode_topic(
    wire: DataFrame,
    catalog: WriterCatalog,
    target: StructType,
    topic: str,
    deletes_allowed: bool = False,
    mode: str = records.QUARANTINE,
    dedupe: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Typed rows of one topic, and its quarantined messages with their reason.

    Good rows are key (UTF-8 text of the key bytes), seq (offset), ts
    (timestamp), partition, ``tombstone`` when deletes are allowed, then the
    target's fields.  In ``fail`` mode the first bad message an executor meets
    stops the job.
    """
    messages = wire.filter(F.col("topic") == F.lit(topic))
    if dedupe:
        messages = one_per_message(messages)
    classified = classify(messages, catalog, target, deletes_allowed)
    quarantine = classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    if mode == records.FAIL:
        classified = fail_on_reason(classified)
    good = typed_rows(classified.filter(F.col("reason").isNull()), target, deletes_allowed)
    return good, quarantine


def decode_trades(wire: DataFrame, catalog: WriterCatalog, **kwargs) -> tuple[DataFrame, DataFrame]:
    return decode_topic(wire, catalog, schemas.TRADE, schemas.TRADES_TOPIC, False, **kwargs)


def decode_positions(wire: DataFrame, catalog: WriterCatalog, **kwargs) -> tuple[DataFrame, DataFrame]:
    return decode_topic(wire, catalog, schemas.POSITION, schemas.POSITIONS_TOPIC, True, **kwargs)


def quarantine_messages(wire: DataFrame, catalog: WriterCatalog) -> DataFrame:
    """Every message of the trade and position topics that cannot become its record."""
    messages = one_per_message(wire)
    trades = classify(messages.filter(F.col("topic") == schemas.TRADES_TOPIC), catalog, schemas.TRADE)
    positions = classify(
        messages.filter(F.col("topic") == schemas.POSITIONS_TOPIC), catalog, schemas.POSITION, True
    )
    return (
        trades.select(*QUARANTINE_COLUMNS)
        .unionByName(positions.select(*QUARANTINE_COLUMNS))
        .filter(F.col("reason").isNotNull())
    )


TARGETS = {  # topic: current record, its schema id, whether a null value is a delete
    schemas.TRADES_TOPIC: (schemas.TRADE, schemas.TRADE_ID, False),
    schemas.POSITIONS_TOPIC: (schemas.POSITION, schemas.POSITION_ID, True),
}


def migrate_messages(wire: DataFrame, catalog: WriterCatalog) -> tuple[DataFrame, DataFrame]:
    """Every readable trade and position message under its topic's current schema, and the unreadable rest.

    Message id, time and key stay as they are, bytes and nulls included; a
    delete keeps its null value.  All others are registry-framed.  Migrating
    the result again changes nothing.
    """
    migrated, broken = [], []
    for topic, (record, schema_id, deletes) in TARGETS.items():
        found = classify(one_per_message(wire.filter(F.col("topic") == topic)), catalog, record, deletes)
        value = avro.encode_message(avro.registry_header_hex(schema_id), avro.record_hex(avro.record_fields(record)))
        migrated.append(found.filter("reason IS NULL").select(*MESSAGE_ID, "timestamp", "key", F.when(~F.col("tombstone"), value).alias("value")))
        broken.append(found.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS))
    return migrated[0].unionByName(migrated[1]), broken[0].unionByName(broken[1])


def retry_messages(quarantined: DataFrame, catalog: WriterCatalog) -> tuple[DataFrame, DataFrame]:
    """Quarantined messages that can be read by now, as typed rows, and the rest with its present reason.

    Typed rows carry the message id, the writer's ``schema_id``, the key as
    text and the fields of both records; those of the other record are null.
    """
    recovered, rest = [], []
    for topic, (record, _, deletes) in TARGETS.items():
        messages = one_per_message(quarantined.filter(F.col("topic") == topic).select(*MESSAGE_ID, "timestamp", "key", "value"))
        found = classify(messages, catalog, record, deletes)
        recovered.append(found.filter("reason IS NULL").select(*MESSAGE_ID, F.col("_writer").alias("schema_id"), F.col("key").cast("string").alias("key"), *record.fieldNames()))
        rest.append(found.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS))
    both = recovered[0].unionByName(recovered[1], allowMissingColumns=True)
    return both.select(*MESSAGE_ID, "schema_id", "key", *schemas.TRADE_FIELDS, *schemas.POSITION_FIELDS[1:]), rest[0].unionByName(rest[1])


def decode_with_history(wire: DataFrame, catalog: WriterCatalog, older: WriterCatalog, topic: str) -> DataFrame:
    """Typed rows of one topic, with ``known``: whether the message could be read under the ``older`` catalog too.

    ``older`` is an earlier state of the same registry, so one pass over the
    log serves both.
    """
    record, _, deletes = TARGETS[topic]
    found = classify(one_per_message(wire.filter(F.col("topic") == topic)), catalog, record, deletes).filter("reason IS NULL")
    by_print = [catalog.fingerprints[p] for p in older.fingerprints if p in catalog.fingerprints]
    known = F.when(F.col("_framing") == REGISTRY, F.col("_writer").isin([*older.subjects])).otherwise(F.col("_writer").isin(by_print))
    return typed_rows(found.withColumn("_known", F.col("tombstone") | known), record, deletes, "_known").withColumnRenamed("_known", "known")


def unify_versions(wire: DataFrame, catalog: WriterCatalog, target: StructType = schemas.TRADE,
                   topic: str = schemas.TRADES_TOPIC) -> DataFrame:
    """Messages under any registered writer version that decode, with ``readable``.

    One row per message whose writer schema is registered and whose body
    decodes to exactly its length under it: partition, seq, schema_id,
    readable (the writer resolves to ``target``) and the target's fields,
    null where not readable.
    """
    target_fields = avro.record_fields(target)
    readable = catalog.readable(target_fields)
    readable_col = F.lit(False)
    for w, ok in readable.items():
        if ok:
            readable_col = readable_col | (F.col("_writer") == F.lit(w))
    classified = classify(one_per_message(wire.filter(F.col("topic") == topic)), catalog, target)
    return classified.filter(F.col("_decoded")).select(
        "partition", F.col("offset").alias("seq"), F.col("_writer").alias("schema_id"),
        readable_col.alias("readable"), *target.fieldNames(),
    )


# ---------------------------------------------------------------- encoding

def encode_records(
    df: DataFrame,
    record: StructType,
    header_hex: str,
    tombstone: str | None = None,
    key: str = "key",
) -> DataFrame:
    """Key/value messages: key as UTF-8 bytes, value as a framed Avro record.

    With ``tombstone`` set, rows flagged as deletes get a null value.
    """
    body = avro.record_hex(avro.record_fields(record))
    value = avro.encode_message(header_hex, body)
    if tombstone is not None:
        value = F.when(~F.col(tombstone), value)
    return df.select("seq", F.col(key).cast("binary").alias("key"), value.alias("value"))
