"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tidemark.session import fresh_folder


def stored(df: DataFrame, name: str, work: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs the repeat of a few tasks, not of the whole lineage.  With
    ``work``, a new folder of the calling job, the table becomes its folder
    ``name``, which the job can remove once it needs it no more.
    """
    folder = f"{work}/{name}" if work else fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def widened(df: DataFrame, name: str, kind: str) -> StructType:
    """The columns of ``df`` and one more, for functions that add a column to every batch."""
    return StructType([*df.schema, StructField(name, StructType.fromDDL(f"x {kind}")[0].dataType)])
