"""Stored logs handed to streaming queries in stated parts.

A file stream takes whatever lies in its folder.  ``Arrivals`` keeps the parts
of a log aside and lets one after the other appear in that folder, each at once
by a rename, while no query runs.  Several logs advanced in step reach a query
that reads them all in one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tidemark.session import path_exists, rename_folder


class Arrivals:
    """``log`` in parts by the whole number ``slot``; ``source`` is the path for a stream reader."""

    def __init__(self, log: DataFrame, slot: Column, folder: str):
        self.spark, self.folder = log.sparkSession, folder
        log.withColumn("slot", slot).write.partitionBy("slot").parquet(f"{folder}/held")
        log.limit(0).write.parquet(f"{folder}/log/start")  # the log exists before its first row
        self.source = f"{folder}/log/*"

    def arrive(self, slot: int) -> None:
        """Append the rows of ``slot`` to the log, if there are any."""
        held = f"{self.folder}/held/slot={slot}"
        if path_exists(self.spark, held):
            rename_folder(self.spark, held, f"{self.folder}/log/{slot}")
