"""Streaming jobs over logs that arrive in stated parts, with a stop after each.

The stored logs are handed to the queries part by part (``sources.arrivals``).
Each part is one micro-batch, and every query resumes from its checkpoint for
the next one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit
from tidemark.plans import batch
from tidemark.session import fresh_folder, path_exists, streaming_session
from tidemark.sources import streams
from tidemark.sources.arrivals import Arrivals
from tidemark.streaming import enrichment, jobs

FIRST_START = datetime(2026, 3, 4, 12, 0, 0, tzinfo=timezone.utc)
HALF_DAY = 12 * 3600 * 1_000_000


def half_day() -> Column:
    """The number of the half day in UTC that ``ts`` falls in, whatever the session's time zone."""
    return F.floor(F.unix_micros("ts") / F.lit(HALF_DAY))


def _slots(*logs: tuple[DataFrame, Column]) -> list[int]:
    """All slots of the logs in order: two a day at most."""
    return sorted({r[0] for log, slot in logs for r in log.select(slot).distinct().collect()})


def opportunities_stream_batched(spark: SparkSession, folder: str) -> DataFrame:
    """Trades enriched live while both logs arrive by half days, each day's positions with its morning trades.

    An afternoon trade therefore sees that day's last position, also a newer one.
    """
    spark = streaming_session(spark)
    work = fresh_folder(spark, "half-days")
    trade_log, position_log = batch.read_trades(spark, folder), batch.read_positions(spark, folder)
    morning = half_day() - half_day() % 2
    trades, positions = Arrivals(trade_log, half_day(), f"{work}/trades"), Arrivals(position_log, morning, f"{work}/positions")
    for slot in _slots((trade_log, half_day()), (position_log, morning)):
        for log in (trades, positions):
            log.arrive(slot)
        jobs.run_to_end(jobs.start_live_enrichment(
            streams.read_trades_stream(spark, trades.source, f"{work}/checkpoint", streams.EARLIEST),
            streams.read_positions_stream(spark, positions.source), f"{work}/out", f"{work}/checkpoint"))
    return enrichment.read_opportunities(spark, f"{work}/out")


def audit_live_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose live opportunity, with logs arriving by half days, differs from the one without any lag."""
    return audit.opportunity_differences(opportunities_stream_batched(spark, folder), batch.opportunities_asof(spark, folder))


def price_changelog_stream_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-price table's updates, one micro-batch for each half day: every key traded in it with its newest price."""
    spark = streaming_session(spark)
    work = fresh_folder(spark, "price-half-days")
    log = batch.read_trades(spark, folder)
    trades = Arrivals(log, half_day(), f"{work}/trades")
    for slot in _slots((log, half_day())):
        trades.arrive(slot)
        stream = streams.read_trades_stream(spark, trades.source, f"{work}/checkpoint", streams.EARLIEST)
        jobs.run_to_end(jobs.start_price_changelog(stream, f"{work}/out", f"{work}/checkpoint", slot=F.timestamp_micros(half_day() * HALF_DAY)))
    if not path_exists(spark, f"{work}/out"):
        return spark.createDataFrame([], "slot timestamp, key string, seq bigint, symbol string, price double")
    return jobs.read_changelog(spark, f"{work}/out").select("slot", "key", "seq", "symbol", "price")


def _cut(log: DataFrame, at: datetime) -> Column:
    """Part 0 for the rows before the first ``seq`` that is as late as ``at``, part 1 for the rest."""
    cut = log.filter(F.col("ts") >= F.lit(at)).agg(F.min("seq")).first()[0]
    return F.lit(0) if cut is None else (F.col("seq") >= cut).cast("int")


def latest_start_trades_stream(spark: SparkSession, folder: str, at: datetime = FIRST_START, parts: int = 3) -> DataFrame:
    """The trade log read from its end at ``at``; the rest arrives in ``parts`` with a stop after each."""
    spark = streaming_session(spark)
    work = fresh_folder(spark, "latest-start")
    log = batch.read_trades(spark, folder)
    later = _cut(log, at)
    first, last = log.filter(later == 1).agg(F.min("seq"), F.max("seq")).first()
    part = F.lit(0) if first is None else F.when(later == 1, 1 + F.floor((F.col("seq") - first) * parts / (last - first + 1))).otherwise(0)
    trades = Arrivals(log, part, f"{work}/trades")
    for number in range(parts + 1):
        trades.arrive(number)
        stream = streams.read_trades_stream(spark, trades.source, f"{work}/checkpoint", streams.LATEST)
        jobs.run_to_end(jobs.start_copy(stream, f"{work}/out", f"{work}/checkpoint", ["seq"]))
    return spark.read.schema(log.schema).parquet(f"{work}/out").select("seq", "key", "ts", "symbol", "price", "buySell", "quantity")


def market_first_start_job(spark: SparkSession, folder: str, at: datetime = FIRST_START) -> DataFrame:
    """The whole app first started at ``at``, on logs that hold history; only trades that arrive later give output."""
    spark = streaming_session(spark)
    work = fresh_folder(spark, "first-start")
    logs = [Arrivals(log, _cut(log, at), f"{work}/{name}") for name, log in
            (("trades", batch.read_trades(spark, folder)), ("positions", batch.read_positions(spark, folder)))]
    for part in (0, 1):
        for log in logs:
            log.arrive(part)
        jobs.run_to_end(*jobs.start_app_on_existing_logs(spark, *(log.source for log in logs), f"{work}/app"))
    return jobs.read_app_outputs(spark, f"{work}/app")
