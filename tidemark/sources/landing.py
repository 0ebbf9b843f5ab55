"""Idempotent landing of raw messages into a keyed table.

A message bus delivers at least once, so the same message can arrive in
several rows or runs.  Landing inserts only messages whose
(topic, partition, offset) is not yet in the table, so re-running over the
same or overlapping input adds nothing and no message is ever dropped.

The table is partitioned by topic and by offset block (``offset`` divided by
``block``).  A run reads back only the blocks its incoming messages fall in:
the semi-join on the partition columns lets Spark prune the other blocks'
files at run time, so the cost of a run follows its input, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark import schemas
from tidemark.operators.wire import MESSAGE_ID, one_per_message
from tidemark.session import path_exists

COLUMNS = [f.name for f in schemas.WIRE_LOG.fields]
BLOCK = 1 << 20


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed messages, in the raw message log's columns."""
    schema = StructType([*schemas.WIRE_LOG.fields, StructField("offset_block", LongType())])
    return spark.read.schema(schema).parquet(table)


def land_messages(spark: SparkSession, messages: DataFrame, table: str, block: int = BLOCK) -> DataFrame:
    """Merge ``messages`` into the landed table at ``table``: insert only new ones.

    One writer per table at a time.  Returns the whole landed table.
    """
    incoming = one_per_message(messages.select(*COLUMNS)).withColumn(
        "offset_block", F.floor(F.col("offset") / F.lit(block))
    )
    if path_exists(spark, table):
        touched = incoming.select("topic", "offset_block").distinct()
        existing = read_landed(spark, table).select(*MESSAGE_ID, "offset_block").join(
            touched, ["topic", "offset_block"], "left_semi"
        )
        incoming = incoming.join(existing, [*MESSAGE_ID, "offset_block"], "left_anti")
    incoming.write.mode("append").partitionBy("topic", "offset_block").parquet(table)
    return read_landed(spark, table).select(*COLUMNS)
