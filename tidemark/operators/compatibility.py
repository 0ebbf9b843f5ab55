"""Whether data written with a registered writer schema reads as a current record.

Computed with Spark expressions over the registry table itself: each schema's
JSON is parsed with ``from_json`` and every field of the subject's target
record must exist in the writer under the same name, with the same type or
one that widens to it.  Field order and extra writer fields do not matter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.functions import avro

_SCHEMA_SHAPE = "struct<type:string, fields:array<struct<name:string, type:string>>>"


def _promotable(writer: Column, reader: Column) -> Column:
    cond = writer == reader
    for w, readers in avro.PROMOTIONS.items():
        cond = cond | ((writer == F.lit(w)) & reader.isin(*sorted(readers)))
    return cond


def _target_fields(targets: Mapping[str, StructType]) -> Column:
    """Subject -> array of (name, Avro type) of its target record."""
    pairs = []
    for subject, record in targets.items():
        fields = F.array(*[
            F.struct(F.lit(name).alias("name"), F.lit(t).alias("type"))
            for name, t in avro.record_fields(record)
        ])
        pairs += [F.lit(subject), fields]
    return F.create_map(*pairs)


def writer_fields(schema_json: Column) -> Column:
    """(name, type) of each field of a record schema; a type given as an object
    without a logical type is taken by its ``type``."""
    parsed = F.from_json(schema_json, _SCHEMA_SHAPE)
    return F.transform(
        parsed["fields"],
        lambda f: F.struct(
            f["name"].alias("name"),
            F.coalesce(
                F.when(~F.get_json_object(f["type"], "$.logicalType").isNotNull(),
                       F.get_json_object(f["type"], "$.type")),
                f["type"],
            ).alias("type"),
        ),
    )


def readable_as_subject(registry: DataFrame, targets: Mapping[str, StructType] = schemas.SUBJECT_TARGETS) -> DataFrame:
    """schema_id, subject, version, readable for every registered schema."""
    wf = writer_fields(F.col("schema"))
    target = _target_fields(targets)[F.col("subject")]
    readable = F.coalesce(
        F.forall(
            target,
            lambda tf: F.exists(wf, lambda w: (w["name"] == tf["name"]) & _promotable(w["type"], tf["type"])),
        ),
        F.lit(False),
    )
    return registry.select("schema_id", "subject", "version", readable.alias("readable"))
