"""Each record of a stream written once, however often and however late its copies arrive.

Copies within a micro-batch are found by counting; only the few records that
have some are shuffled whole.  For copies that come later, the ids of each
micro-batch are filed beside the checkpoint in the order of the log.  A
micro-batch is compared with those of its own range of offsets, which Parquet
finds by its statistics, so records arriving in order are compared with little.

Output goes to ``out/batch_id=<n>``.  A folder appears there complete, by a
rename, and is never written again, so a replayed micro-batch adds nothing and
other streams can read ``out`` while it grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.session import make_folder, path_exists, rename_folder


def _matching(rows: DataFrame, ids: DataFrame, by: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``by``, where null equals null."""
    other = ids.select(*(F.col(c).alias(f"_id{n}") for n, c in enumerate(by)))
    same = F.lit(True)
    for n, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_id{n}"))
    return rows.join(other, same, how)


def one_of_each(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """``rows`` without copies, which are equal in ``by``; made for stored rows with few copies."""
    repeated = rows.groupBy(*by).count().filter("count > 1")
    return _matching(rows, repeated, by, "left_anti").unionByName(_matching(rows, repeated, by, "left_semi").dropDuplicates([*by]))


class SeenRecords:
    """The ids ``by`` of all records that a query has taken in; the last of them is the log offset."""

    def __init__(self, spark: SparkSession, checkpoint: str, by: Sequence[str]):
        self.spark, self.by, self.path = spark, [*by], f"{checkpoint.rstrip('/')}-seen"

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The ``rows`` of a micro-batch that no earlier one has brought; copies among themselves stay."""
        ids, offset = rows.select(*self.by), self.by[-1]
        ids.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if batch_id == 0:
            return rows
        first, last = self.spark.read.schema(ids.schema).parquet(f"{self.path}/batch_id={batch_id}").agg(F.min(offset), F.max(offset)).first()
        earlier = self.spark.read.schema(ids.schema).parquet(self.path).filter(F.col("batch_id") < batch_id)
        # Stored, as they are few as a rule: the join then knows their size and need not shuffle the rows.
        near = f"{self.path}/_near-{batch_id}"
        earlier.filter(F.col(offset).isNull() | F.col(offset).between(first, last)).select(*self.by).write.mode("overwrite").parquet(near)
        return _matching(rows, self.spark.read.schema(ids.schema).parquet(near), self.by, "left_anti")


def once_writer(stream: DataFrame, out: str, checkpoint: str, by: Sequence[str] | None,
                shape: Callable[[DataFrame], DataFrame] = lambda rows: rows, folders: Sequence[str] = ()) -> DataStreamWriter:
    """A writer of the records of ``stream``, each once by its id ``by`` and then shaped, to ``out/batch_id=<n>``.

    Without ``by`` the stream holds no copies.  ``folders`` names columns to partition by.
    """
    spark = stream.sparkSession
    make_folder(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        done, writing = f"{out}/batch_id={batch_id}", f"{out}/_writing-{batch_id}"
        if path_exists(spark, done):
            return
        rows = one_of_each(SeenRecords(spark, checkpoint, by).unseen(batch, batch_id), by) if by else batch
        shape(rows).write.mode("overwrite").partitionBy(*folders).parquet(writing)
        rename_folder(spark, writing, done)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
