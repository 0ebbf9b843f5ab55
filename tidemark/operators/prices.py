"""Price ticks, the latest-price table and its changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators import records, tables

TICK_COLUMNS = ["key", "seq", "symbol", "price"]


def price_ticks(trades: DataFrame) -> DataFrame:
    """One (key, seq, symbol, price) tick per valid trade record, null keys kept."""
    return records.one_per_seq(records.valid_trades(trades)).select(*TICK_COLUMNS)


def prices_latest(trades: DataFrame) -> DataFrame:
    """Latest traded price per record key, in log order (greatest ``seq``)."""
    ticks = records.valid_trades(trades).select(*TICK_COLUMNS)
    return tables.latest_by_key(ticks, tombstone=None).select(*TICK_COLUMNS)


def price_changelog(trades: DataFrame) -> DataFrame:
    """Every update of the latest-price table: one row per valid keyed record.

    An unchanged price is still an update.  The last row of each key is that
    key's row of ``prices_latest``.
    """
    keyed = records.keyed(records.valid_trades(trades))
    return records.one_per_seq(keyed).select(*TICK_COLUMNS)
