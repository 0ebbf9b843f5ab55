"""Message framing and the catalog of registered writer schemas.

Two framings carry an Avro body:

* registry framing: byte 0x00, the schema id as 4 big-endian bytes, the body;
* single-object framing: bytes 0xC3 0x01, the writer schema's 8-byte
  fingerprint, the body.

The writer schemas come from a schema registry table.  The catalog reads it
once on the driver: decoding needs each writer's field list to build its
expressions, just as a reader needs a schema before it can read.  The table
holds one row per registered schema (not per message), and ``load`` refuses
more than ``max_schemas`` rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import avro

REGISTRY = "registry"
SINGLE_OBJECT = "single_object"


@dataclass
class WriterCatalog:
    """Registered writer schemas: id -> subject, fingerprint and field layout."""

    subjects: dict[int, str] = field(default_factory=dict)
    fingerprints: dict[str, int] = field(default_factory=dict)
    layouts: dict[int, list[tuple[str, str]]] = field(default_factory=dict)

    @classmethod
    def load(cls, registry: DataFrame, max_schemas: int = 10_000) -> WriterCatalog:
        rows = registry.select("schema_id", "subject", "schema", "fingerprint").limit(max_schemas + 1).collect()
        if len(rows) > max_schemas:
            raise ValueError(f"schema registry holds more than {max_schemas} schemas")
        catalog = cls()
        for r in rows:
            catalog.subjects[r.schema_id] = r.subject
            if r.fingerprint is not None:
                catalog.fingerprints[bytes(r.fingerprint).hex().upper()] = r.schema_id
            layout = flat_layout(r.schema)
            if layout is not None:
                catalog.layouts[r.schema_id] = layout
        return catalog

    def only(self, schema_ids) -> WriterCatalog:
        """The catalog restricted to ``schema_ids``: messages naming others count as unknown."""
        keep = set(schema_ids)
        return WriterCatalog(
            {k: v for k, v in self.subjects.items() if k in keep},
            {k: v for k, v in self.fingerprints.items() if v in keep},
            {k: v for k, v in self.layouts.items() if k in keep},
        )

    def readable(self, target: list[tuple[str, str]]) -> dict[int, bool]:
        """Writer id -> whether its data reads as ``target``."""
        return {w: avro.resolvable(fields, target) for w, fields in self.layouts.items()}

    def fingerprint_of(self, schema_id: int) -> bytes:
        for fp, sid in self.fingerprints.items():
            if sid == schema_id:
                return bytes.fromhex(fp)
        raise KeyError(f"schema {schema_id} has no fingerprint")


def flat_layout(schema_json: str) -> list[tuple[str, str]] | None:
    """(field, Avro type) pairs of a flat record schema; None for any other schema."""
    try:
        schema = json.loads(schema_json)
    except (TypeError, ValueError):
        return None
    if not isinstance(schema, dict) or schema.get("type") != "record":
        return None
    out = []
    for f in schema.get("fields", []):
        t = f.get("type")
        if isinstance(t, dict) and "logicalType" not in t:
            t = t.get("type")
        if t not in avro.AVRO_TO_SPARK:
            return None
        out.append((f["name"], t))
    return out


def _looked_up(ids: dict, name: Column, kind: str) -> Column:
    """The schema id that ``ids`` holds for ``name``, which is evaluated once however many there are; null if none."""
    known = F.create_map(*(F.lit(v).cast(t) for pair in sorted(ids.items()) for v, t in zip(pair, (kind, "int"))))
    return F.try_element_at(known, name) if ids else F.lit(None).cast("int")


def frame_columns(value: Column, catalog: WriterCatalog) -> list[Column]:
    """Columns describing each message's frame.

    ``_framing`` is 'registry', 'single_object' or null (other leading bytes);
    ``_header_ok`` says whether the whole header is present; ``_writer`` is the
    registered schema id the frame names, null if unknown; ``_body_start`` is
    the byte offset of the body.
    """
    h = F.hex(value)
    n = F.octet_length(value)
    framing = (
        F.when(h.startswith("00"), F.lit(REGISTRY))
        .when(h.startswith("C301"), F.lit(SINGLE_OBJECT))
    )
    header_ok = F.when(framing == REGISTRY, n >= 5).when(framing == SINGLE_OBJECT, n >= 10)
    frame_id = F.conv(F.substring(h, 3, 8), 16, 10).cast("bigint")
    registered = _looked_up({sid: sid for sid in catalog.subjects}, frame_id, "bigint")
    by_fingerprint = _looked_up(catalog.fingerprints, F.substring(h, 5, 16), "string")
    writer = F.when(header_ok & (framing == REGISTRY), registered).when(
        header_ok & (framing == SINGLE_OBJECT), by_fingerprint
    )
    start = F.when(framing == REGISTRY, F.lit(5)).when(framing == SINGLE_OBJECT, F.lit(10))
    return [
        framing.alias("_framing"),
        header_ok.alias("_header_ok"),
        writer.alias("_writer"),
        start.alias("_body_start"),
    ]
