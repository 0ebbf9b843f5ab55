"""Streaming readers for the stored logs, always under the declared schemas.

The file source stands in for a message bus here: each new file in a log
folder is new messages.  A log can also be a single Parquet file, read as one
micro-batch.  With a Kafka connector on the classpath, ``kafka_options``
gives the reader options for the same topics.

Trades can start at the end of their log (``start="latest"``).  A file
source has no such option, so the greatest ``seq`` present at the first start
is recorded once, beside the checkpoint, and later runs reuse it; a restart
never moves it.  Positions always load from the start of their log, since the
position table must know every key.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.session import path_exists

EARLIEST = "earliest"
LATEST = "latest"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file source accepts: a folder as is, a single file as a one-file glob."""
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_log_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stored log as a stream of new rows, under ``schema``.

    The two limits bound a micro-batch (in whole files).  Keyed state
    operators handle all of a key's rows of one micro-batch in one task, so
    a bounded micro-batch bounds that task however hot the key.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(stream_path(spark, source))


def start_marker(checkpoint: str) -> str:
    """Where the end of the trade log at the first start is recorded."""
    return checkpoint.rstrip("/") + "-start"


def recorded_start(spark: SparkSession, source: str, checkpoint: str, schema: StructType = schemas.TRADE_LOG) -> int | None:
    """The greatest seq of the log when the query first started; recorded once.

    None means the log was empty then, so every row counts.  A record that a
    crash left half-written does not count: the next free name is taken.
    """
    tries = (start_marker(checkpoint) + (f"-{k}" if k else "") for k in count())
    marker = next(m for m in tries if path_exists(spark, f"{m}/_SUCCESS") or not path_exists(spark, m))
    if not path_exists(spark, marker):
        end = spark.read.schema(schema).parquet(source).agg(F.max("seq").alias("end"))
        end.coalesce(1).write.mode("errorifexists").json(marker)
    row = spark.read.schema("end bigint").json(marker).first()
    return None if row is None else row.end


def read_trades_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    start: str = LATEST,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The trade log as a stream: seq, key, ts and the Trade fields.

    With ``start="latest"`` only rows after the log's end at the first start
    are read.  Rows are as stored, copies and broken records included; the
    jobs downstream drop or quarantine them.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}")
    stream = read_log_stream(spark, source, schemas.TRADE_LOG, max_files_per_trigger, max_bytes_per_trigger)
    if start == LATEST:
        end = recorded_start(spark, source, checkpoint)
        if end is not None:
            stream = stream.filter(F.col("seq") > F.lit(end))
    return stream


def read_positions_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The position log as a stream from its first row, deletes carried as ``tombstone``."""
    return read_log_stream(spark, source, schemas.POSITION_LOG, max_files_per_trigger, max_bytes_per_trigger)


def read_positions_from_first_start(spark: SparkSession, source: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """The position log cut at its end when the app first started: the rows before as a table, those after as a stream.

    The end is recorded once, so both stay the same after a restart.
    """
    end = recorded_start(spark, source, checkpoint, schemas.POSITION_LOG)
    before = F.lit(False) if end is None else F.col("seq") <= end
    existing = spark.read.schema(schemas.POSITION_LOG).parquet(source).filter(before)
    return existing, read_positions_stream(spark, source).filter(~before)


def read_wire_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Raw key/value messages as a stream, with topic, partition, offset and timestamp."""
    return read_log_stream(spark, source, schemas.WIRE_LOG, max_files_per_trigger, max_bytes_per_trigger)


def kafka_options(servers: str, topics: str, start: str = LATEST, **extra: str) -> dict[str, str]:
    """Reader options for the Kafka source (needs the Spark Kafka connector).

    The Kafka source gives key and value bytes plus topic, partition, offset
    and timestamp: the columns of the raw message log, so the wire decoders
    apply unchanged.  Options such as ``kafka.security.protocol`` pass through.
    """
    return {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": start, **extra}


def read_bus_stream(spark: SparkSession, servers: str, topics: str, start: str = EARLIEST, **options: str) -> DataFrame:
    """Raw messages of the comma-separated ``topics`` of a message bus, with the columns of ``read_wire_stream``."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topics, start, **options)).load().select(*schemas.WIRE_LOG.fieldNames())
