"""Streaming jobs run once over the stored logs, returning their final output.

Each function starts the job's streaming queries on the tables in ``folder``
with an available-now trigger and fresh checkpoints under the session's
checkpoint root, waits for them, and reads the final content of the outputs
back as a batch DataFrame.  The same ``start_*`` functions of
``tidemark.streaming.jobs`` run continuously against a live log folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.operators import records
from tidemark.plans import batch
from tidemark.session import fresh_folder, streaming_session, use_rocksdb_state
from tidemark.sources import logs, streams
from tidemark.streaming import enrichment, jobs
from tidemark.streaming.tables import KeyedTable
from tidemark.plans.wire_jobs import catalog


# Row shapes of the keyed tables, for a table that has received nothing yet.
CURRENT_POSITION = "key string, seq bigint, symbol string, lastTradePrice double, position int, lastTradeTime string"
LATEST_PRICE = "key string, seq bigint, symbol string, price double"


def _trade_source(folder: str) -> str:
    return logs.table_path(folder, "trade_log")


def _position_source(folder: str) -> str:
    return logs.table_path(folder, "position_log")


def _wire_source(folder: str) -> str:
    return logs.table_path(folder, "wire_log")


def read_trades_stream(spark: SparkSession, folder: str, start: str = streams.EARLIEST) -> DataFrame:
    """The trade log read as a stream (from its start by default), copies once."""
    spark = streaming_session(spark)
    use_rocksdb_state(spark)
    work = fresh_folder(spark, "trades-stream")
    stream = streams.read_trades_stream(spark, _trade_source(folder), f"{work}/checkpoint", start)
    jobs.run_to_end(jobs.start_copy(stream, f"{work}/out", f"{work}/checkpoint", ["seq"]))
    return spark.read.parquet(f"{work}/out").select("seq", "key", "ts", "symbol", "price", "buySell", "quantity")


def read_positions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The position log read as a stream from its start, copies once."""
    spark = streaming_session(spark)
    use_rocksdb_state(spark)
    work = fresh_folder(spark, "positions-stream")
    stream = streams.read_positions_stream(spark, _position_source(folder))
    jobs.run_to_end(jobs.start_copy(stream, f"{work}/out", f"{work}/checkpoint", ["seq"]))
    return spark.read.parquet(f"{work}/out").select(*jobs.POSITION_COLUMNS)


def route_trades_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Routing of the trade stream to buy and sell folders, exactly once."""
    spark = streaming_session(spark)
    use_rocksdb_state(spark)
    work = fresh_folder(spark, "route-stream")
    stream = streams.read_trades_stream(spark, _trade_source(folder), f"{work}/checkpoint", streams.EARLIEST)
    jobs.run_to_end(jobs.start_routing(stream, f"{work}/out", f"{work}/checkpoint"))
    return jobs.read_routed(spark, f"{work}/out")


def positions_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current-position table, upserted and deleted per micro-batch."""
    spark = streaming_session(spark)
    work = fresh_folder(spark, "positions-table")
    table = KeyedTable(spark, f"{work}/table", tombstone="tombstone")
    stream = jobs.position_changes(streams.read_positions_stream(spark, _position_source(folder)))
    jobs.run_to_end(jobs.start_keyed_table(stream, table, f"{work}/checkpoint"))
    result = table.read()
    if result is None:
        return spark.createDataFrame([], CURRENT_POSITION)
    return result.select(*batch.tables.POSITION_COLUMNS)


def prices_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-price table, upserted per micro-batch."""
    spark = streaming_session(spark)
    work = fresh_folder(spark, "prices-table")
    table = KeyedTable(spark, f"{work}/table")
    stream = jobs.price_changes(streams.read_trades_stream(spark, _trade_source(folder), f"{work}/checkpoint", streams.EARLIEST))
    jobs.run_to_end(jobs.start_keyed_table(stream, table, f"{work}/checkpoint"))
    result = table.read()
    if result is None:
        return spark.createDataFrame([], LATEST_PRICE)
    return result.select("key", "seq", "symbol", "price")


def price_changelog_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch, one row per touched key with its newest price, tagged with the batch id."""
    spark = streaming_session(spark)
    use_rocksdb_state(spark)
    work = fresh_folder(spark, "price-changelog")
    stream = streams.read_trades_stream(spark, _trade_source(folder), f"{work}/checkpoint", streams.EARLIEST)
    jobs.run_to_end(jobs.start_price_changelog(stream, f"{work}/out", f"{work}/checkpoint"))
    return jobs.read_changelog(spark, f"{work}/out").select("batch_id", "key", "seq", "symbol", "price")


def opportunities_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The trade stream enriched against the position table loaded at the start."""
    spark = streaming_session(spark)
    use_rocksdb_state(spark)
    work = fresh_folder(spark, "snapshot-enrichment")
    stream = streams.read_trades_stream(spark, _trade_source(folder), f"{work}/checkpoint", streams.EARLIEST)
    position_log = logs.read_position_log(spark, _position_source(folder))
    jobs.run_to_end(jobs.start_snapshot_enrichment(stream, position_log, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def opportunities_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Trades enriched live with the position of their key while both logs stream in."""
    spark = streaming_session(spark)
    work = fresh_folder(spark, "live-enrichment")
    trades = streams.read_trades_stream(spark, _trade_source(folder), f"{work}/checkpoint", streams.EARLIEST)
    positions = streams.read_positions_stream(spark, _position_source(folder))
    jobs.run_to_end(jobs.start_live_enrichment(trades, positions, f"{work}/out", f"{work}/checkpoint"))
    return enrichment.read_opportunities(spark, f"{work}/out")


def _decode_stream(spark: SparkSession, folder: str, topic: str, mode: str) -> DataFrame:
    work = fresh_folder(spark, f"decode-{topic}")
    stream = streams.read_wire_stream(spark, _wire_source(folder))
    jobs.run_to_end(jobs.start_decoding(
        stream, catalog(spark, folder), f"{work}/out", f"{work}/checkpoint", (topic,), mode
    ))
    return jobs.read_decoded(spark, f"{work}/out", topic)


def decode_trades_stream(spark: SparkSession, folder: str, mode: str = records.QUARANTINE) -> DataFrame:
    """The raw trades topic decoded continuously; poison goes to the quarantine output."""
    spark = streaming_session(spark)
    return _decode_stream(spark, folder, schemas.TRADES_TOPIC, mode)


def decode_positions_stream(spark: SparkSession, folder: str, mode: str = records.QUARANTINE) -> DataFrame:
    """The raw positions topic decoded continuously into updates and deletes."""
    spark = streaming_session(spark)
    return _decode_stream(spark, folder, schemas.POSITIONS_TOPIC, mode)


def market_fanout_job(spark: SparkSession, folder: str, start: str = streams.EARLIEST) -> DataFrame:
    """The whole app over the two stored logs: buy, sell, opportunities, compacted prices."""
    spark = streaming_session(spark)
    work = fresh_folder(spark, "market-app")
    trades = streams.read_trades_stream(spark, _trade_source(folder), f"{work}/_checkpoints/trades", start)
    positions = streams.read_positions_stream(spark, _position_source(folder))
    jobs.run_to_end(*jobs.start_app(trades, positions, work))
    return jobs.read_app_outputs(spark, work)


def wire_market_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole app from raw bytes: decoded once into a typed log, outputs registry-framed.

    The decoding query and the app's three queries form a chain through the
    typed log folder, as topics would between services; here they run one
    after the other to the end of the input.
    """
    spark = streaming_session(spark)
    work = fresh_folder(spark, "wire-app")
    cat = catalog(spark, folder)
    raw = streams.read_wire_stream(spark, _wire_source(folder))
    decoded = f"{work}/decoded"
    jobs.run_to_end(jobs.start_decoding(raw, cat, decoded, f"{work}/_checkpoints/decoded"))
    trades = jobs.read_decoded_stream(spark, decoded, schemas.TRADES_TOPIC)
    positions = jobs.read_decoded_stream(spark, decoded, schemas.POSITIONS_TOPIC)
    jobs.run_to_end(*jobs.start_app(trades, positions, f"{work}/app", framed=True, copies=False))
    return jobs.read_framed_app_outputs(spark, f"{work}/app", cat)


def broker_market_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole app between topics: raw messages in, framed buy, sell, opportunity and price messages out.

    Stored messages stand in for the bus here.  On a bus, give
    ``jobs.publish_market`` a stream of ``streams.read_bus_stream`` and
    ``format="kafka"``.
    """
    spark = streaming_session(spark)
    work = fresh_folder(spark, "bus-app")
    widest = logs.read_wire_log(spark, _wire_source(folder)).agg({"partition": "max"}).first()[0]
    raw = streams.read_wire_stream(spark, _wire_source(folder))
    jobs.publish_market(raw, catalog(spark, folder), work, f"{work}/topics", (widest or 0) + 1)
    return jobs.read_published(spark, f"{work}/topics")
