"""Writers of keyed messages to topics: a message bus, or Parquet folders standing in for it.

Both write ``key`` and ``value`` bytes.  ``write_routed`` sends each row to
the topic named in its ``topic`` column; ``write_topic`` sends every row to
one topic.  With ``format="kafka"`` (needs the Spark Kafka connector) the
rows go to the bus: the connector routes by the ``topic`` column and is
at-least-once.  With ``format="parquet"`` each topic is a folder
``topic=<name>``: under the given path for a batch, and for a stream under
``batch_id=<n>`` there, which a replayed micro-batch overwrites.

Messages of a key keep their ``seq`` order within a batch or micro-batch.  On
a bus a key belongs to one partition, so one task sends all its messages, read
from a sort that spills to disk.  Files are cut by ranges of (topic, key, seq)
instead: a key with very many messages is spread over several tasks, and its
order continues from file to file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

KAFKA = "kafka"
PARQUET = "parquet"


def _send(df: DataFrame, target: str, format: str, options: dict[str, str] | None, mode: str = "append") -> None:
    """Write one batch of messages in key order; ``target`` is the servers of a bus or a folder."""
    messages = df.select("topic", "key", "value", *(c for c in df.columns if c == "seq"))
    if format == KAFKA:
        if "seq" in messages.columns:
            messages = messages.repartition("topic", "key").sortWithinPartitions("seq").drop("seq")
        messages.write.format("kafka").options(**{"kafka.bootstrap.servers": target, **(options or {})}).save()
    elif format == PARQUET:
        if "seq" in messages.columns:
            order = ["topic", "key", "seq"]
            messages = messages.repartitionByRange(*order).sortWithinPartitions(*order)
        messages.write.mode(mode).partitionBy("topic").parquet(target)
    else:
        raise ValueError(f"format must be {KAFKA!r} or {PARQUET!r}")


def write_routed(df: DataFrame, path_or_servers: str, checkpoint: str | None = None, format: str = PARQUET,
                 available_now: bool = False, options: dict[str, str] | None = None) -> StreamingQuery | None:
    """Write each message to the topic in its ``topic`` column (a stream needs ``checkpoint``)."""
    if not df.isStreaming:
        return _send(df, path_or_servers, format, options)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _send(batch, path_or_servers if format == KAFKA else f"{path_or_servers}/batch_id={batch_id}", format, options, "overwrite")

    writer = df.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def write_topic(df: DataFrame, topic: str, path_or_servers: str, checkpoint: str | None = None,
                format: str = PARQUET, available_now: bool = False, options: dict[str, str] | None = None):
    """Write every message to ``topic``."""
    return write_routed(df.withColumn("topic", F.lit(topic)), path_or_servers, checkpoint, format,
                        available_now, options)
