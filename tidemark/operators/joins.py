"""Enrichment of trades with the position held under their key.

Three meanings of "the current position" give three joins, all ending in the
same opportunity projection:

* ``enrich``: against a fixed table (a snapshot of the position log);
* ``enrich_asof``: against the log's history, as of each trade's time;
* the live stream-table join in ``tidemark.streaming.enrichment``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import records, tables

OPPORTUNITY_COLUMNS = ["key", "seq", "symbol", "positionPrice", "tradePrice", "buySell", "positionQuantity"]


def to_opportunities(joined: DataFrame) -> DataFrame:
    """Opportunity record from a trade joined to a position.

    The symbol, price and side are the trade's; the position gives its last
    trade price and its size.  The trade's quantity and the position's symbol
    are dropped, and there is no condition on prices or sizes.
    """
    return joined.select(
        "key", "seq", "symbol",
        F.col("lastTradePrice").alias("positionPrice"),
        F.col("price").alias("tradePrice"),
        "buySell",
        F.col("position").alias("positionQuantity"),
    )


def enrich(trades: DataFrame, table: DataFrame, on: str = "key", table_key: str = "key") -> DataFrame:
    """Inner join of trades to a position table on ``on`` = the table's key.

    The table holds one row per key, so its size is the number of keys.  The
    join type is left to the planner: with adaptive execution the table is
    broadcast only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise both sides are
    shuffled by key, where adaptive skew handling splits a hot key.
    """
    t = trades.filter(F.col(on).isNotNull())
    p = table.select(
        F.col(table_key).alias("_pkey"), "lastTradePrice", "position"
    )
    return to_opportunities(t.join(p, t[on] == p["_pkey"], "inner"))


def opportunities_snapshot(trades: DataFrame, positions: DataFrame, on: str = "key") -> DataFrame:
    """Each valid trade enriched with the current position of the whole log.

    ``on="symbol"`` looks positions up by the trade's own symbol instead of
    its record key; the output still carries the trade's key.
    """
    valid = records.one_per_seq(records.keyed(records.valid_trades(trades), on))
    return enrich(valid, tables.current_positions(positions), on=on)


HISTORY_COLUMNS = ["key", "at", "seq", "tombstone", "lastTradePrice", "position"]


def visible_positions(positions: DataFrame, seq_block: int = 1 << 20) -> DataFrame:
    """Valid keyed position rows with ``at``, the microsecond from which trades see them."""
    valid = records.keyed(records.valid_positions(positions)).select("key", "seq", "ts", "tombstone", "lastTradePrice", "position")
    return tables.visible_times(valid, seq_block=seq_block).withColumn("at", F.unix_micros("visible_at")).select(*HISTORY_COLUMNS)


def seen_positions(trades: DataFrame, history: DataFrame, bucket_seconds: int = 3600, crowded: int = 1 << 20) -> DataFrame:
    """``trades`` with ``seen``, the last row of ``history`` under their key at or before their ``ts``.

    ``trades (key, seq, ts, ...)`` keep all their columns, once per key and
    ``seq``; ``seen`` is null where the key has no such row.  ``history`` holds
    ``HISTORY_COLUMNS``; along a key ``at`` never decreases with ``seq``.

    The search is a sort of both by time within (key, time bucket): each trade
    takes the last row before it in its bucket or, if there is none, the last
    one of the key's earlier buckets, carried in from a table with one row per
    key and bucket that holds trades.  A bucket lasts ``bucket_seconds``; where
    a key has more than ``crowded`` trades in one, it is cut into as many equal
    parts as bring them below that, so a hot key is spread over many tasks
    while all others carry little.
    """
    whole = int(bucket_seconds * 1_000_000)
    trd = trades.select("key", F.unix_micros("ts").alias("_at"), F.lit(1).alias("_side"), "seq", F.struct(*(c for c in trades.columns if c not in ("key", "seq"))).alias("_trade"))
    pos = history.select("key", F.col("at").alias("_at"), F.lit(0).alias("_side"), "seq", F.struct("seq", "tombstone", "lastTradePrice", "position").alias("_pos"))
    hour = (F.col("_at") - F.pmod("_at", F.lit(whole))).alias("_hour")
    busy = trd.groupBy("key", hour).agg(F.ceil(F.count("*") / F.lit(crowded)).alias("_parts")).where("_parts > 1")
    busy = F.broadcast(busy)  # at most one row for every ``crowded`` trades

    def bucketed(rows: DataFrame) -> DataFrame:
        part = F.floor(F.lit(whole) / F.coalesce("_parts", F.lit(1)))
        inside = F.col("_at") - F.col("_hour")
        return rows.withColumn("_hour", hour).join(busy, ["key", "_hour"], "left").withColumn("_b", F.col("_hour") + inside - inside % F.greatest(part, F.lit(1))).drop("_hour", "_parts")

    trd, pos = bucketed(trd), bucketed(pos)
    last_in_bucket = pos.groupBy("key", "_b").agg(F.max_by("_pos", "seq").alias("_pos"))
    trade_buckets = trd.select("key", "_b").distinct().withColumn("_pos", F.lit(None).cast(last_in_bucket.schema["_pos"].dataType))
    earlier = Window.partitionBy("key").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        last_in_bucket.unionByName(trade_buckets)
        .withColumn("_carry", F.last("_pos", ignorenulls=True).over(earlier))
        .filter(F.col("_pos").isNull() & F.col("_carry").isNotNull())
        .select("key", "_b", F.lit(-(1 << 63)).cast("bigint").alias("_at"), F.lit(0).alias("_side"),
                F.lit(None).cast("bigint").alias("seq"), F.col("_carry").alias("_pos"))
    )
    events = pos.unionByName(carried).unionByName(trd, allowMissingColumns=True)
    order = Window.partitionBy("key", "_b").orderBy("_at", "_side", "seq")
    return (
        events.withColumn("seen", F.last("_pos", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_copy", F.lag(F.struct("_side", "seq")).over(order) == F.struct("_side", "seq"))
        .filter((F.col("_side") == 1) & ~F.coalesce("_copy", F.lit(False)))
        .select("key", "seq", "_trade.*", "seen")
    )


def seen_opportunities(seen: DataFrame) -> DataFrame:
    """Opportunities of the trades that see a position that is not a delete."""
    return to_opportunities(seen.filter(~F.col("seen.tombstone")).select("key", "seq", "symbol", "price", "buySell", "seen.lastTradePrice", "seen.position"))


def enrich_asof(trades: DataFrame, positions: DataFrame, bucket_seconds: int = 3600, seq_block: int = 1 << 20, crowded: int = 1 << 20) -> DataFrame:
    """Each trade enriched with its key's position as of the trade's time.

    A position row is visible from its visible time (``tables.visible_times``)
    on.  A trade sees, among its key's valid rows visible at or before its
    ``ts``, the one with the greatest ``seq``; if that is a delete there is no
    row.  Because visible times never decrease along a key's log, that row is
    also the last one in (visible time, seq) order.  See ``seen_positions`` for
    how the log is split.
    """
    keyed = records.keyed(records.valid_trades(trades)).select("key", "seq", "ts", "symbol", "price", "buySell")
    return seen_opportunities(seen_positions(keyed, visible_positions(positions, seq_block), bucket_seconds, crowded))
