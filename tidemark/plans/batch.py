"""Batch jobs over the stored trade and position logs.

Each job takes a session and the folder that holds the tables
(``trade_log.parquet``, ``position_log.parquet``, ...) and returns a
DataFrame; nothing is collected.  Jobs that also write their outputs take an
optional output folder.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import audit, book, joins, prices, records, routing, tables
from tidemark.session import fresh_folder
from tidemark.sources import logs

ROUTE_COLUMNS = ["key", "seq", "symbol", "price", "buySell", "quantity", "topic"]
AS_OF_CHECK_TIME = datetime(2026, 3, 4, 12, 0, 0, tzinfo=timezone.utc)


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The trade log stored in ``folder``."""
    return logs.read_trade_log(spark, logs.table_path(folder, "trade_log"))


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The position log stored in ``folder``."""
    return logs.read_position_log(spark, logs.table_path(folder, "position_log"))


def route_trade_log(trades: DataFrame, mode: str = records.QUARANTINE) -> tuple[DataFrame, DataFrame]:
    """Valid trade records with their destination topic, and the quarantined rest."""
    good, bad = records.check_required(records.one_per_seq(trades), schemas.TRADE_FIELDS, mode)
    return routing.route(good).select(*ROUTE_COLUMNS), bad


def write_by_topic(df: DataFrame, out: str, topic: str = "topic") -> None:
    """Write each row to the folder ``out/topic=<destination>``; ``out`` must not exist yet."""
    df.write.mode("errorifexists").partitionBy(topic).parquet(out)


def route_trades(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every valid trade with topic trades.stream.buy (side exactly 'B') or trades.stream.sell."""
    routed, bad = route_trade_log(read_trades(spark, folder))
    if out:
        write_by_topic(routed, f"{out}/routed")
        bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return routed


def positions_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current position per key, in log order, deleted keys removed."""
    return tables.current_positions(read_positions(spark, folder))


def compact_position_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Last valid record per key, deletes kept: the seed of live enrichment."""
    compacted = tables.current_positions(read_positions(spark, folder), keep_deleted=True)
    if out:
        compacted.write.mode("errorifexists").parquet(out)
    return compacted


def positions_as_of(spark: SparkSession, folder: str, at: datetime = AS_OF_CHECK_TIME) -> DataFrame:
    """The position table as it stood at ``at`` (default 2026-03-04 12:00 UTC)."""
    return tables.positions_as_of(read_positions(spark, folder), at)


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each position row with the interval [valid_from, valid_to) in which it was current."""
    return tables.position_history(read_positions(spark, folder))


def opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid keyed trade enriched with the current position under its key."""
    return joins.opportunities_snapshot(read_trades(spark, folder), read_positions(spark, folder))


def opportunities_on_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid trade enriched with the current position keyed by the trade's symbol."""
    return joins.opportunities_snapshot(read_trades(spark, folder), read_positions(spark, folder), on="symbol")


def opportunities_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid keyed trade enriched with its key's position as of the trade's time."""
    return joins.enrich_asof(read_trades(spark, folder), read_positions(spark, folder))


def unmatched_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid trade without an opportunity as of its time, with the reason."""
    return audit.unmatched_trades(read_trades(spark, folder), read_positions(spark, folder))


def daily_book_job(spark: SparkSession, folder: str, out: str | None = None, dates: list[date] | None = None) -> DataFrame:
    """Close the book of every trading date, or only of ``dates``, and return the stored book.

    Closing a date again replaces its rows and no others.  ``out`` defaults to
    a new folder under the session's checkpoint root.
    """
    out = out or fresh_folder(spark, "daily-book")
    trades = read_trades(spark, folder)
    closed = book.trading_dates(trades) if dates is None else spark.createDataFrame([(d,) for d in dates], "date date")
    book.store_closing(book.daily_book(trades, read_positions(spark, folder), dates), closed, out)
    return book.read_book(spark, out)


def price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One price tick per valid trade record, keeping its record key."""
    return prices.price_ticks(read_trades(spark, folder))


def prices_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest traded price per record key, in log order."""
    return prices.prices_latest(read_trades(spark, folder))


def price_changelog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every update of the latest-price table, replayed from the trade log."""
    changelog = prices.price_changelog(read_trades(spark, folder))
    if out:
        changelog.write.mode("errorifexists").parquet(out)
    return changelog


def _checked(log: DataFrame, fields: list[str], mode: str, out: str | None, exempt: Column | None = None) -> DataFrame:
    """Records of ``log`` that miss a field.  With ``out``, the complete ones are passed on and the others written apart."""
    if out or mode == records.FAIL:
        good, bad = records.check_required(records.one_per_seq(log), fields, mode, exempt)
        if out:
            good.write.mode("errorifexists").parquet(f"{out}/passed")
            bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
        else:
            good.write.format("noop").mode("overwrite").save()  # stops at the first bad record
    return records.required_field_errors(log, fields, exempt=exempt)


def check_required_trades(spark: SparkSession, folder: str, mode: str = records.QUARANTINE, out: str | None = None) -> DataFrame:
    """Trade records that miss a required field: key, seq, errors.  In fail mode the first one stops the job."""
    return _checked(read_trades(spark, folder), schemas.TRADE_FIELDS, mode, out)


def check_required_positions(spark: SparkSession, folder: str, mode: str = records.QUARANTINE, out: str | None = None) -> DataFrame:
    """Position records, deletes exempt, that miss a required field: key, seq, errors; see ``check_required_trades``."""
    return _checked(read_positions(spark, folder), schemas.POSITION_FIELDS, mode, out, F.col("tombstone"))


def app_outputs(routed: DataFrame, opportunities_df: DataFrame, changelog: DataFrame) -> DataFrame:
    """The app's outputs as one frame, one row per written record, tagged by topic.

    Columns a record lacks are null: opportunities carry the trade's price in
    ``price`` and no quantity; price updates carry only key, seq, symbol, price.
    """
    out = [f.name for f in schemas.APP_OUTPUT.fields]
    typed = {f.name: f.dataType for f in schemas.APP_OUTPUT.fields}

    def shape(df: DataFrame) -> DataFrame:
        return df.select(*[
            (F.col(c) if c in df.columns else F.lit(None)).cast(typed[c]).alias(c) for c in out
        ])

    opp = opportunities_df.select(
        F.lit(schemas.OPPORTUNITIES_TOPIC).alias("topic"), "key", "seq", "symbol",
        F.col("tradePrice").alias("price"), "buySell", "positionPrice", "positionQuantity",
    )
    prc = changelog.select(F.lit(schemas.PRICES_TOPIC).alias("topic"), "key", "seq", "symbol", "price")
    return shape(routed).unionByName(shape(opp)).unionByName(shape(prc))


def replay_outputs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Backfill buy, sell, opportunities and the full price changelog with no lag."""
    trades = read_trades(spark, folder)
    routed, bad = route_trade_log(trades)
    combined = app_outputs(
        routed, joins.enrich_asof(trades, read_positions(spark, folder)), prices.price_changelog(trades)
    )
    if out:
        write_by_topic(combined, f"{out}/outputs")
        bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return combined
