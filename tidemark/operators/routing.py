"""Routing of trades to the buy or the sell destination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas


def side_topic(
    side: str = "buySell",
    buy_code: str = "B",
    buy_topic: str = schemas.BUY_TOPIC,
    sell_topic: str = schemas.SELL_TOPIC,
) -> Column:
    """Destination of a trade: exactly ``buy_code`` is a buy, anything else a sell.

    The comparison is exact, so ``b``, ``BUY``, ``B `` and the empty string are
    sells.  Run the required-field check first: a null side would otherwise
    silently become a sell.
    """
    return F.when(F.col(side) == F.lit(buy_code), F.lit(buy_topic)).otherwise(F.lit(sell_topic))


def route(trades: DataFrame, topic: str = "topic", **kwargs) -> DataFrame:
    """Add the destination topic of every trade; no row is dropped."""
    return trades.withColumn(topic, side_topic(**kwargs))
