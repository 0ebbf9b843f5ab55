"""Avro binary encoding of flat records, written as Spark column expressions.

The records of this app are flat records of primitive types, so their Avro
binary form is a plain concatenation: ``int`` and ``long`` are zigzag
varints, ``float`` and ``double`` are IEEE 754 bits in little-endian order,
``string`` and ``bytes`` are a varint length followed by the bytes,
``boolean`` is one byte and ``null`` is nothing.

Encoding runs inside the JVM.  It builds upper-case hex text (``hex``,
``lpad``) and ends with ``unhex``, because Spark SQL has no byte-level functions on binary values.  Doubles are
converted to and from their IEEE 754 bits with exact arithmetic on powers of
two, so NaN, infinities, subnormals and -0.0 keep their bits.

Decoding reads whole Arrow batches of messages field by field, see
``tidemark.functions.bodies``; its cost does not depend on how many writer
schemas are registered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
)

from tidemark.functions import bodies

# Avro primitive type names and the Spark types they decode to.
AVRO_TO_SPARK: dict[str, DataType] = {
    "null": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}
SPARK_TO_AVRO = {
    "boolean": "boolean", "int": "int", "bigint": "long", "float": "float",
    "double": "double", "binary": "bytes", "string": "string",
}
# Promotions a reader may apply to a writer's value (Avro schema resolution).
PROMOTIONS = {
    "int": {"long", "float", "double"},
    "long": {"float", "double"},
    "float": {"double"},
}


# ---------------------------------------------------------------- encoding

def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint_hex(unsigned: Column, max_bytes: int) -> Column:
    """Base-128 varint of a value read as unsigned 64 bits, as hex text."""
    pieces = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(unsigned, 7 * i)
        more = F.shiftrightunsigned(unsigned, 7 * (i + 1)) != 0
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        emit = F.lit(True) if i == 0 else rest != 0
        pieces.append(F.when(emit, _hex_byte(byte)).otherwise(F.lit("")))
    return F.concat(*pieces)


def zigzag(n: Column) -> Column:
    """Zigzag form of a signed 64-bit value (also right for 32-bit ints)."""
    v = n.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def int_hex(n: Column) -> Column:
    return varint_hex(zigzag(n), 5)


def long_hex(n: Column) -> Column:
    return varint_hex(zigzag(n), 10)


def string_hex(s: Column) -> Column:
    """UTF-8 byte length as a varint, then the UTF-8 bytes."""
    return F.concat(long_hex(F.octet_length(s)), F.hex(s))


def bytes_hex(b: Column) -> Column:
    return F.concat(long_hex(F.octet_length(b)), F.hex(b))


def _little_endian(hex_be: Column, n_bytes: int) -> Column:
    return F.concat(*[F.substring(hex_be, 2 * i + 1, 2) for i in reversed(range(n_bytes))])


def double_bits(d: Column) -> Column:
    """IEEE 754 bits of a double as a long, exactly; NaN as 0x7FF8000000000000.

    The exponent starts from ``log2`` and is corrected against exact powers
    of two (Java's pow is exact for them); dividing by that power and scaling
    the fraction to 52 bits are exact too.  Subnormals scale by 2^1022 * 2^52.
    """
    a = F.abs(d)
    guess = F.floor(F.log2(a)).cast("int")
    exp = (
        F.when(F.pow(F.lit(2.0), guess) > a, guess - 1)
        .when(F.pow(F.lit(2.0), guess + 1) <= a, guess + 1)
        .otherwise(guess)
    )
    normal_frac = ((a / F.pow(F.lit(2.0), exp) - F.lit(1.0)) * F.lit(float(1 << 52))).cast("bigint")
    subnormal_frac = (a * F.lit(2.0 ** 1022) * F.lit(float(1 << 52))).cast("bigint")
    magnitude = F.when(exp >= -1022, F.shiftleft((exp + 1023).cast("bigint"), 52).bitwiseOR(normal_frac)).otherwise(
        subnormal_frac
    )
    negative = F.when(d == 0, d.cast("string").startswith("-")).otherwise(d < 0)
    sign = F.when(negative, F.lit(-(1 << 63))).otherwise(F.lit(0).cast("bigint"))
    return (
        F.when(F.isnan(d), F.lit(0x7FF8000000000000))
        .when(d == F.lit(float("inf")), F.lit(0x7FF0000000000000))
        .when(d == F.lit(float("-inf")), F.lit(-(1 << 63) | 0x7FF0000000000000))
        .when(d == 0, sign)
        .otherwise(sign.bitwiseOR(magnitude))
    )


def double_bits_hex(d: Column) -> Column:
    """IEEE 754 bits of a double as 16 big-endian hex digits."""
    return F.lpad(F.hex(double_bits(d)), 16, "0")


def double_hex(d: Column) -> Column:
    """A double's Avro encoding: its 8 IEEE 754 bytes, little-endian."""
    return _little_endian(double_bits_hex(d), 8)


def boolean_hex(b: Column) -> Column:
    return F.when(b, F.lit("01")).otherwise(F.lit("00"))


_ENCODERS = {
    "int": int_hex, "long": long_hex, "double": double_hex,
    "string": string_hex, "bytes": bytes_hex, "boolean": boolean_hex,
}


def record_hex(fields: Sequence[tuple[str, str]]) -> Column:
    """Avro body of a flat record as hex; ``fields`` are (column, Avro type) in order."""
    parts = []
    for name, avro_type in fields:
        if avro_type not in _ENCODERS:
            raise ValueError(f"cannot encode Avro type {avro_type!r} of field {name!r}")
        parts.append(_ENCODERS[avro_type](F.col(name)))
    return F.concat(*parts)


def record_fields(schema) -> list[tuple[str, str]]:
    """(name, Avro type) pairs of a flat Spark StructType."""
    return [(f.name, SPARK_TO_AVRO[f.dataType.simpleString()]) for f in schema.fields]


def registry_header_hex(schema_id: int) -> str:
    """Registry framing: magic byte 0x00, then the schema id as 4 big-endian bytes."""
    return f"00{schema_id & 0xFFFFFFFF:08X}"


def single_object_header_hex(fingerprint: bytes) -> str:
    """Single-object framing: bytes 0xC3 0x01, then the 8-byte schema fingerprint."""
    if len(fingerprint) != 8:
        raise ValueError("a single-object fingerprint has 8 bytes")
    return "C301" + fingerprint.hex().upper()


def encode_message(header_hex: str, body_hex: Column) -> Column:
    """Framed message bytes."""
    return F.unhex(F.concat(F.lit(header_hex), body_hex))


# ---------------------------------------------------------------- decoding

def _magnitude_sql(bits: str, exp_bits: int, frac_bits: int) -> str:
    """SQL: absolute value of an IEEE 754 number with the given field widths.

    (2^f + fraction) * 2^(exponent - bias - f) is exact: Java's pow is exact
    for representable powers of two, and the product is representable.
    """
    top = (1 << exp_bits) - 1
    bias = (1 << (exp_bits - 1)) - 1
    exp = f"(shiftrightunsigned({bits}, {frac_bits}) & {top})"
    frac = f"({bits} & {(1 << frac_bits) - 1})"
    return (
        f"CASE WHEN {exp} = {top} THEN (CASE WHEN {frac} = 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END)"
        f" WHEN {exp} = 0 THEN CAST({frac} AS DOUBLE) * pow(2.0D, {float(1 - bias - frac_bits)}D)"
        f" ELSE CAST({frac} + {1 << frac_bits} AS DOUBLE) * pow(2.0D, CAST({exp} - {bias + frac_bits} AS DOUBLE)) END"
    )


def double_from_bits_sql(bits: str) -> str:
    """SQL: the double whose IEEE 754 bits are the long ``bits``, exactly (NaN, -0.0 and all)."""
    mag = f"({_magnitude_sql(bits, 11, 52)})"
    return f"(CASE WHEN shiftrightunsigned({bits}, 63) = 1 AND NOT isnan({mag}) THEN -{mag} ELSE {mag} END)"


def resolvable(writer: Sequence[tuple[str, str]], target: Sequence[tuple[str, str]]) -> bool:
    """Whether data written with ``writer`` reads as ``target`` (fields by name)."""
    by_name = dict(writer)
    for name, t in target:
        w = by_name.get(name)
        if w is None or (w != t and t not in PROMOTIONS.get(w, set())):
            return False
    return True


def decode_bodies(
    df: DataFrame,
    value: Column,
    writer: Column,
    body_start: Column,
    layouts: Mapping[int, Sequence[tuple[str, str]]],
    target: Sequence[tuple[str, str]],
    readable: Mapping[int, bool],
) -> DataFrame:
    """Decode Avro bodies of many writer schemas into the ``target`` fields.

    ``writer`` names each row's writer schema (a key of ``layouts``, which
    lists that schema's (field, Avro type) pairs in order); the body starts at
    byte ``body_start`` of ``value``.  Adds ``_decoded`` (true when the body
    decodes to exactly its length under its writer schema) and one column per
    target field, filled where the writer is ``readable`` as the target.
    Writers with other than primitive field types must be left out of
    ``layouts``; their rows do not decode.
    """
    names = [name for name, _ in target]
    shape = ", ".join(["_decoded boolean", *(f"`{name}` {AVRO_TO_SPARK[kind].simpleString()}" for name, kind in target)])

    def decode(values: pa.Array, writers: pa.Array, starts: pa.Array) -> pa.Array:
        return bodies.decode(values, writers, starts, layouts, target, readable)

    keep = [c for c in df.columns if c not in names]
    found = df.select(*keep, F.arrow_udf(decode, shape)(value, writer.cast("int"), body_start.cast("bigint")).alias("_body"))
    # The partition-id test is always true; being non-deterministic, it keeps
    # filters above this projection, so that no body is decoded twice.
    whole = F.when(F.spark_partition_id() >= 0, F.col("_body._decoded")).alias("_decoded")
    return found.select(*keep, whole, *(F.col("_body")[name].alias(name) for name in names))
