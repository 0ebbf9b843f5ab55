"""Batch readers for the stored logs, always under the declared schemas.

Schemas are never inferred: a log that does not match its declared columns
fails at read time instead of flowing on with surprising types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_trade_log(spark: SparkSession, path: str) -> DataFrame:
    """Decoded trade log: seq, key, ts, symbol, price, buySell, quantity."""
    return spark.read.schema(schemas.TRADE_LOG).parquet(path)


def read_position_log(spark: SparkSession, path: str) -> DataFrame:
    """Decoded position log: seq, key, ts, tombstone and the Position fields."""
    return spark.read.schema(schemas.POSITION_LOG).parquet(path)


def read_wire_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw key/value messages with topic, partition, offset and timestamp."""
    return spark.read.schema(schemas.WIRE_LOG).parquet(path)


def read_schema_registry(spark: SparkSession, path: str) -> DataFrame:
    """Registered writer schemas: id, subject, version, name, JSON, fingerprint."""
    return spark.read.schema(schemas.SCHEMA_REGISTRY).parquet(path)
