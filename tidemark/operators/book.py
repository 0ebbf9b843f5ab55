"""The book at the end of each trading date: every key's position, valued at its latest trade price.

A date is closed in UTC.  Dates can be closed together or one by one, and
closed again: the stored book keeps each closing apart and shows the last one.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import records, tables
from tidemark.session import path_exists

DAY = 86_400_000_000  # microseconds
BOOK = "date date, key string, position int, lastTradePrice double, price double, value double"


def _day(ts: str) -> Column:
    """Days since 1970-01-01 in UTC, whatever the session's time zone."""
    return F.expr(f"CAST((unix_micros({ts}) - pmod(unix_micros({ts}), {DAY})) DIV {DAY} AS INT)")


def trading_dates(trades: DataFrame) -> DataFrame:
    """Every UTC date with a valid trade, once."""
    return records.valid_trades(trades).select(_day("ts").alias("_day")).distinct().select(F.date_from_unix_date("_day").alias("date"))


def _last_of_day(log: DataFrame, fields: list[str], name: str, seq_block: int) -> DataFrame:
    """Per key and day on which rows of it become visible, the last of them in log order."""
    seen = tables.visible_times(records.keyed(log).select("key", "seq", "ts", F.struct(*fields).alias(name)), seq_block=seq_block)
    return seen.groupBy("key", _day("visible_at").alias("_day")).agg(F.max_by(name, "seq").alias(name))


def daily_book(trades: DataFrame, positions: DataFrame, dates: list[date] | None = None, seq_block: int = 1 << 20) -> DataFrame:
    """One row per trading date (or those of ``dates``) and key that holds a position at its end.

    Both logs first shrink to one row per key and day with news.  Days are then
    numbered by the trading dates before them, so that each row is repeated for
    just the trading dates until the key's next news.  ``price`` and ``value``
    are null where the key has not traded yet.
    """
    held = _last_of_day(records.valid_positions(positions), ["tombstone", "position", "lastTradePrice"], "_held", seq_block)
    sold = _last_of_day(records.valid_trades(trades), ["price"], "_sold", seq_block)
    news = held.join(sold, ["key", "_day"], "full")
    traded = trading_dates(trades).select(F.unix_date("date").alias("_day"), F.lit(1).alias("_open"))
    # One row per calendar day, so a single task numbers them.
    calendar = traded.unionByName(news.select("_day", F.lit(0).alias("_open"))).groupBy("_day").agg(F.max("_open").alias("_open"))
    numbered = calendar.select(
        "_day", "_open",
        (F.sum("_open").over(Window.orderBy("_day")) - F.col("_open")).alias("_from"),
        F.sum("_open").over(Window.partitionBy()).alias("_end"),
    )
    so_far = Window.partitionBy("key").orderBy("_day")
    state = news.join(numbered.drop("_open"), "_day").select(
        "key", "_from", F.last("_held", ignorenulls=True).over(so_far).alias("_held"), F.last("_sold", ignorenulls=True).over(so_far).alias("_sold"),
        F.coalesce(F.lead("_from").over(so_far), "_end").alias("_until"),
    )
    each = state.filter("NOT _held.tombstone AND _from < _until").select("key", "_held", "_sold", F.explode(F.sequence("_from", F.col("_until") - 1)).alias("_from"))
    closed = numbered.filter("_open = 1").select("_from", F.date_from_unix_date("_day").alias("date"))
    if dates is not None:
        closed = closed.filter(F.col("date").isin(dates))
    return each.join(closed, "_from").select(
        "date", "key", "_held.position", "_held.lastTradePrice", "_sold.price", (F.col("_held.position") * F.col("_sold.price")).alias("value"))


def store_closing(book: DataFrame, dates: DataFrame, out: str) -> None:
    """Add a closing of ``dates (date)`` to the book stored at ``out``; it replaces what was stored for these dates.

    Rows go to a folder of their own.  They count once the closing is listed,
    which is the last step, so a job that stops before leaves the book as it was.
    """
    spark, run = book.sparkSession, f"r{uuid.uuid4().hex}"
    number = 1
    if path_exists(spark, f"{out}/closings"):
        number += spark.read.parquet(f"{out}/closings").agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    book.hint("rebalance", "date").write.partitionBy("date").parquet(f"{out}/rows/run={run}")
    dates.select("date", F.lit(run).alias("run"), F.lit(number).alias("number")).write.mode("append").parquet(f"{out}/closings")


def read_book(spark: SparkSession, out: str) -> DataFrame:
    """The stored book: of each date, the rows of its last closing."""
    last = spark.read.schema("date date, run string, number int").parquet(f"{out}/closings").groupBy("date").agg(F.max_by("run", "number").alias("run"))
    rows = spark.read.schema(f"{BOOK}, run string").parquet(f"{out}/rows")
    return rows.join(last, ["date", "run"]).select("date", "key", "position", "lastTradePrice", "price", "value")
