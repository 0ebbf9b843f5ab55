"""Keyed tables maintained by micro-batches: upserts, deletes, safe replays.

A ``KeyedTable`` stores each micro-batch's newest row per key as a small change
set, dealt into buckets by key, so a batch costs what it changed.  After
``merge_every`` change sets, the buckets they touched are merged, each into a
new file set; all others stay as they are.  Readers combine a bucket's merged
rows with the change sets since.

Of a key's rows the one with the greatest ``seq`` counts; an update that is not
newer changes nothing.  Deletes are kept, so a stale update cannot bring a
deleted key back, and readers drop them.  Everything is filed under the batch's
number and built from earlier numbers only, so a replayed batch writes the same
again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import tables

CHANGES, MERGED, NEWEST = "changes", "merged", "newest"


class KeyedTable:
    """A table at ``path`` with one current row per ``key``.

    ``combine`` reduces rows to one per key; by default the greatest ``seq``
    wins.  The number of buckets is fixed when the table is first written.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "key", tombstone: str | None = None,
                 combine: Callable[[DataFrame], DataFrame] | None = None, buckets: int = 64, merge_every: int = 16):
        self.spark, self.key, self.tombstone, self.merge_every = spark, key, tombstone, merge_every
        self.combine = combine or (lambda rows: tables.latest_by_key(rows, key=key, keep_deleted=True, tombstone=tombstone))
        self.path = path.rstrip("/")
        found = [m for m in (re.fullmatch(r"buckets-(\d+)", name) for name in self._names(self.path)) if m]
        self.buckets = int(found[0].group(1)) if found else buckets
        self.path += f"/buckets-{self.buckets}"

    def _names(self, path: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []

    def _committed(self, kind: str, before: int | None) -> list[int]:
        """Numbers of the batches whose ``kind`` is written completely, in order."""
        numbers = sorted(int(n) for n in self._names(f"{self.path}/{kind}") if re.fullmatch(r"-?\d+", n))
        return [n for n in numbers if (before is None or n < before) and "_SUCCESS" in self._names(f"{self.path}/{kind}/{n}")]

    def _buckets_of(self, batch: int) -> dict[int, str]:
        folder = f"{self.path}/{CHANGES}/{batch}"
        return {int(name.split("=")[1]): f"{folder}/{name}" for name in self._names(folder) if name.startswith("bucket=")}

    def _files(self, before: int | None = None) -> tuple[dict[int, int], dict[int, list[str]], int]:
        """The batch that each bucket was last merged at, the folders holding its rows, and how many change sets are not merged."""
        merges = self._committed(NEWEST, before)
        merged = {}
        if merges:  # one row for each bucket
            merged = {r.bucket: r.batch for r in self.spark.read.schema("bucket int, batch long").json(f"{self.path}/{NEWEST}/{merges[-1]}").collect()}
        folders = {bucket: [f"{self.path}/{MERGED}/{batch}/bucket={bucket}"] for bucket, batch in merged.items()}
        changes = [n for n in self._committed(CHANGES, before) if not merges or n > merges[-1]]
        for batch in changes:
            for bucket, folder in self._buckets_of(batch).items():
                folders.setdefault(bucket, []).append(folder)
        return merged, folders, len(changes)

    def bucket(self):
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        """Whether any batch has been merged."""
        return bool(self._committed(CHANGES, None))

    def read(self, keep_deleted: bool = False, before: int | None = None, buckets: set[int] | None = None) -> DataFrame | None:
        """The current row per key, as of the batches ``before`` a number if given; None if there was none.

        ``buckets`` limits it to keys of these buckets, and the reading to their files.
        """
        _, folders, _ = self._files(before)
        wanted = [f for bucket, found in folders.items() if buckets is None or bucket in buckets for f in found]
        if not wanted:
            return None
        rows = self.combine(self.spark.read.parquet(*wanted))
        if self.tombstone and not keep_deleted:
            rows = rows.filter(~F.col(self.tombstone)).drop(self.tombstone)
        return rows

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of change rows."""
        self._write(self.combine(updates), f"{CHANGES}/{batch_id}")
        merged, folders, waiting = self._files(batch_id + 1)
        if waiting >= self.merge_every:
            touched = {b: found for b, found in folders.items() if b not in merged or len(found) > 1}
            if touched:
                rows = self.spark.read.parquet(*(f for found in touched.values() for f in found))
                self._write(self.combine(rows), f"{MERGED}/{batch_id}")
                merged |= dict.fromkeys(touched, batch_id)
            newest = self.spark.createDataFrame(list(merged.items()), "bucket int, batch long")
            newest.coalesce(1).write.mode("overwrite").json(f"{self.path}/{NEWEST}/{batch_id}")

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.withColumn("bucket", self.bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{name}")
