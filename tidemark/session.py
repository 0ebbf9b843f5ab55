"""Session settings the jobs rely on, and where they keep their working files.

Jobs read settings from the session they are given and change only what they
need.  Working folders (streaming checkpoints, landed tables, keyed outputs)
live under ``spark.checkpoint.dir``, the shared folder a cluster names for
reliable checkpoints.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session with none configured gets a fresh temporary folder,
    which is also registered as the checkpoint folder of the context.  A
    cluster session must name one: a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a shared folder before running streaming or landing jobs")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set(CHECKPOINT_DIR, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed streaming state in RocksDB: disk-backed, so state larger than memory works."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a working folder, if it is not there yet."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a working folder that the running job itself has written."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def rename_folder(spark: SparkSession, path: str, to: str) -> None:
    """Give a working folder of this job its new name."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(to)
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot rename {path} to {to}")


def streaming_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session for this library's streaming jobs, sharing ``spark``'s context.

    Keyed state is split into ``spark.sql.shuffle.partitions`` parts, fixed
    when a query first starts.  The child session takes the caller's number
    unless ``partitions`` is given, and sets the RocksDB state store, leaving
    the caller's session settings untouched.
    """
    child = spark.newSession()
    checkpoint_root(spark)
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if root and not child.conf.get(CHECKPOINT_DIR, None):
        child.conf.set(CHECKPOINT_DIR, root)
    child.conf.set("spark.sql.shuffle.partitions", str(partitions or spark.conf.get("spark.sql.shuffle.partitions")))
    use_rocksdb_state(child)
    return child
