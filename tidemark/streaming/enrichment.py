"""Live enrichment: each trade sees its key's position as both logs stream in.

A trade sees, among its key's positions, the one with the greatest ``seq`` that
came in an earlier micro-batch, or in its own and visible at or before the
trade's time.  The visible time of a position is the greatest ``ts`` of its key
up to its ``seq``, so log order beats late timestamps.  Later positions never
revise earlier output.

The current position of each key is kept in a ``KeyedTable`` beside the
checkpoint.  Every micro-batch is an as-of join of its trades to that table and
to its own positions: one sort by key and time.  Only keys with too many rows
for one task are also cut by time.  Table and output are filed by batch number:
a replayed batch writes the same again, and a restart goes on from the table
without the seed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators import joins, records, tables
from tidemark.session import path_exists, remove_folder
from tidemark.streaming.once import SeenRecords
from tidemark.streaming.tables import KeyedTable

POSITION = ["seq", "tombstone", "lastTradePrice", "position"]
ARRIVED = """side int, key string, seq bigint, ts timestamp, tombstone boolean, lastTradePrice double, position int,
symbol string, price double, buySell string"""
SEED_BATCH = -1
CROWDED = 1 << 20  # rows of a key in one micro-batch above which several tasks share them
TASK_ROWS = 1 << 17  # rows sorted in one task: small enough to keep all cores busy to the end


def newest_positions(rows: DataFrame) -> DataFrame:
    """One row per key: its position of greatest ``seq``, and ``latest``, the greatest time of all its rows."""
    newest = rows.groupBy("key").agg(F.max_by(F.struct(*POSITION), "seq").alias("_last"), F.max("latest").alias("latest"))
    return newest.select("key", "_last.*", "latest")


def position_table(spark, checkpoint: str, **options) -> KeyedTable:
    """The current positions of the live enrichment that runs under ``checkpoint``."""
    return KeyedTable(spark, f"{checkpoint.rstrip('/')}-positions", combine=newest_positions, **options)


def arrivals(trades: DataFrame, positions: DataFrame) -> DataFrame:
    """Valid keyed trades (``side`` 1) and positions (``side`` 0) of two streams as one."""
    trades = records.keyed(records.valid_trades(trades)).select("key", "seq", "ts", "symbol", "price", "buySell")
    positions = records.keyed(records.valid_positions(positions)).select("key", "ts", *POSITION)
    return trades.withColumn("side", F.lit(1)).unionByName(positions.withColumn("side", F.lit(0)), allowMissingColumns=True)


def _seen_by_key(trades: DataFrame, positions: DataFrame, current: DataFrame | None, tasks: int) -> DataFrame:
    """``trades`` with ``seen``, the position that each sees; one task takes all rows of a key."""
    def shaped(rows: DataFrame, time: Column, known: bool) -> DataFrame:
        return rows.select("key", time.alias("_time"), F.struct(*POSITION).alias("_pos"), F.lit(known).alias("_known"))

    log = shaped(positions, F.unix_micros("ts"), False)
    if current is not None:
        log = log.unionByName(shaped(current, F.col("latest"), True))
    visible = F.max("_time").over(Window.partitionBy("key").orderBy("_pos.seq"))
    # Known positions have no time and so come before every trade.
    log = log.select("key", F.when(~F.col("_known"), visible).alias("_at"), F.lit(0).alias("_side"), F.col("_pos.seq").alias("seq"), "_pos")
    trades = trades.select("key", F.unix_micros("ts").alias("_at"), F.lit(1).alias("_side"), "seq", F.struct("symbol", "price", "buySell").alias("_trade"))
    order = Window.partitionBy("key").orderBy("_at", "_side", "seq")
    return (
        log.unionByName(trades, allowMissingColumns=True).repartition(tasks, "key")
        .withColumn("seen", F.max("_pos").over(order.rowsBetween(Window.unboundedPreceding, 0)))  # the greatest seq
        .withColumn("_copy", F.lag(F.struct("_side", "seq")).over(order) == F.struct("_side", "seq"))
        .filter((F.col("_side") == 1) & ~F.coalesce("_copy", F.lit(False)))
        .select("key", "seq", "_trade.*", "seen")
    )


def _seen_by_time(trades: DataFrame, positions: DataFrame, current: DataFrame | None) -> DataFrame:
    """The same for a few keys with many rows, which are cut by time."""
    history = tables.visible_times(positions.select("key", "ts", *POSITION)).withColumn("at", F.unix_micros("visible_at")).drop("ts", "visible_at")
    if current is not None:
        before = F.broadcast(current.select("key", F.col("seq").alias("_newest"), "latest"))
        history = history.join(before, "key", "left").filter("_newest IS NULL OR seq > _newest").withColumn("at", F.greatest("at", "latest"))
        known = current.withColumn("at", F.lit(0).cast("long"))
        history = history.select(*joins.HISTORY_COLUMNS).union(known.select(*joins.HISTORY_COLUMNS))
    return joins.seen_positions(trades, history.select(*joins.HISTORY_COLUMNS)).drop("ts")


def enrich_batch(trades: DataFrame, positions: DataFrame, current: DataFrame | None, crowded: Sequence[str] = (), tasks: int = 1) -> DataFrame:
    """Opportunities of one micro-batch, given the positions ``current`` before it.

    ``crowded`` names the keys that one task cannot hold; the others are dealt out to ``tasks``.
    """
    if not crowded:
        return joins.seen_opportunities(_seen_by_key(trades, positions, current, tasks))
    many = F.col("key").isin(*crowded)

    def only(those: Column) -> list[DataFrame | None]:
        return [None if rows is None else rows.filter(those) for rows in (trades, positions, current)]

    return joins.seen_opportunities(_seen_by_key(*only(~many), tasks).unionByName(_seen_by_time(*only(many))))


def live_writer(stream: DataFrame, out: str, checkpoint: str, seed: DataFrame | None = None,
                encode: Callable[[DataFrame], DataFrame] = lambda rows: rows, copies: bool = True, crowded: int = CROWDED) -> DataStreamWriter:
    """A writer of the opportunities of ``stream``, from ``arrivals``, to ``out/batch_id=<n>``.

    ``seed`` is a compacted position log, deletes included.  Its rows are known
    before the first trade and are taken in only when the table is new.  Copies
    of a trade, if there can be any, are told by key and ``seq``, however late
    they come.  Keys with more than ``crowded`` rows in a micro-batch are spread
    over several tasks.
    """
    spark = stream.sparkSession
    table = position_table(spark, checkpoint)
    if seed is not None and not table.exists():
        table.merge(records.keyed(seed).select("key", *POSITION, F.lit(None).cast("long").alias("latest")), SEED_BATCH)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        # Stored first: the stream is then read once, and the joins see real sizes.
        arrived = f"{table.path}/arrived/{batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        rows = spark.read.schema(ARRIVED).parquet(arrived)
        trades, positions = (rows.filter(F.col("side") == side) for side in (1, 0))
        many = F.collect_list(F.when(F.col("count") > crowded, F.col("key"))).alias("many")
        touched = rows.groupBy("key").count().groupBy(table.bucket().alias("bucket")).agg(many, F.sum("count").alias("rows")).collect()  # at most all buckets
        current = table.read(keep_deleted=True, before=batch_id, buckets={r.bucket for r in touched})
        if copies:
            trades = SeenRecords(spark, checkpoint, ["key", "seq"]).unseen(trades, batch_id)
        found = enrich_batch(trades.select("key", "seq", "ts", "symbol", "price", "buySell"), positions, current,
                             [key for r in touched for key in r.many], 1 + sum(r.rows for r in touched) // TASK_ROWS)
        encode(found).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        table.merge(positions.select("key", *POSITION, F.unix_micros("ts").alias("latest")), batch_id)
        remove_folder(spark, arrived)

    return stream.writeStream.foreachBatch(enrich).option("checkpointLocation", checkpoint)


def read_opportunities(spark, out: str) -> DataFrame:
    """All opportunities written to ``out``; none if no micro-batch has run."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], "key string, seq bigint, symbol string, positionPrice double, tradePrice double, buySell string, positionQuantity int")
    return spark.read.parquet(out).drop("batch_id")
