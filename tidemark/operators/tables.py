"""Tables kept from change logs: the latest row per key, now or as of a time.

A change log holds upserts and deletes (``tombstone``) per key; the latest
row in log order (greatest ``seq``) wins, never the latest timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import records

POSITION_COLUMNS = ["key", "seq", "symbol", "lastTradePrice", "position", "lastTradeTime"]


def latest_by_key(
    log: DataFrame,
    key: str = "key",
    order: str = "seq",
    keep_deleted: bool = False,
    tombstone: str | None = "tombstone",
) -> DataFrame:
    """Collapse a change log to its last row per key, in log order.

    Null keys are dropped first.  The last row is chosen first and deletes are
    dropped second (unless ``keep_deleted``), so a key whose last row is a
    delete is absent and a later re-insert brings it back.  ``max_by`` over
    one struct is a partial aggregation: each input task reduces its rows to
    one per key before the shuffle, so a hot key costs one row per task.
    """
    others = [c for c in log.columns if c != key]
    latest = (
        records.keyed(log, key)
        .groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
        .select(key, *[F.col("_last")[c].alias(c) for c in others])
    )
    if tombstone is not None and not keep_deleted:
        latest = latest.filter(~F.col(tombstone))
    return latest


def current_positions(positions: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Current position per key from a position log.

    Rows with a null key, and non-delete rows that miss a Position field, are
    ignored.  With ``keep_deleted`` the result is the compacted log (deletes
    included, with ``tombstone``), the starting state for live enrichment.
    """
    needed = records.valid_positions(positions).select("key", "seq", "tombstone", *POSITION_COLUMNS[2:])
    latest = latest_by_key(needed, keep_deleted=keep_deleted)
    if keep_deleted:
        return latest.select("key", "seq", "tombstone", *POSITION_COLUMNS[2:])
    return latest.select(*POSITION_COLUMNS)


def positions_as_of(positions: DataFrame, at: datetime | str) -> DataFrame:
    """The position table as it stood at time ``at``.

    A row becomes visible at the greatest ``ts`` among its key's rows up to its
    own ``seq``, so a late timestamp cannot make a row visible before an
    earlier one.  Equivalently, a row is visible at ``at`` exactly when its
    ``seq`` is below the first ``seq`` of its key whose ``ts`` is after
    ``at``.  That cut-off is one partial aggregation per key, so no window
    has to sort a hot key's rows.
    """
    cutoff_time = F.lit(at).cast("timestamp")
    valid = records.keyed(records.valid_positions(positions))
    cutoff = valid.groupBy("key").agg(F.min(F.when(F.col("ts") > cutoff_time, F.col("seq"))).alias("_cut"))
    visible = valid.join(cutoff, "key").filter(F.col("_cut").isNull() | (F.col("seq") < F.col("_cut")))
    return latest_by_key(visible.drop("_cut")).select(*POSITION_COLUMNS)


def visible_times(
    positions: DataFrame,
    key: str = "key",
    seq: str = "seq",
    ts: str = "ts",
    out: str = "visible_at",
    seq_block: int = 1 << 20,
    block: str | None = None,
) -> DataFrame:
    """Add each row's visible time: the greatest ``ts`` of its key up to its ``seq``.

    This is a running maximum per key in log order.  To keep a hot key from
    landing in one task, the log is cut into blocks of ``seq_block`` offsets:
    the running maximum is taken within each (key, block) and the maximum of
    all earlier blocks of the key is carried in from a small per-block table.
    With ``block`` set, the block number is kept under that name; the rows
    are then partitioned by (key, block) for later steps to reuse.
    """
    blocked = positions.withColumn("_blk", F.floor(F.col(seq) / F.lit(seq_block)))
    per_block = blocked.groupBy(key, "_blk").agg(F.max(ts).alias("_blk_max"))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(key, "_blk", F.max("_blk_max").over(earlier).alias("_carry"))
    running = Window.partitionBy(key, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.withColumn("_run", F.max(ts).over(running))
        .join(carry, [key, "_blk"])
        .withColumn(out, F.greatest(F.col("_run"), F.col("_carry")))
        .drop("_run", "_carry")
        .withColumnRenamed("_blk", block or "_blk")
        .drop(*([] if block else ["_blk"]))
    )



def position_history(positions: DataFrame, seq_block: int = 1 << 20) -> DataFrame:
    """Every position row with the interval in which it was its key's current row.

    ``valid_from`` is the row's visible time; ``valid_to`` is the visible time
    of the key's next row in log order (an update or a delete), null while
    the row is still current.  Intervals are half-open, so the table as of
    time T is exactly the rows with ``valid_from <= T < valid_to``; rows that
    share a visible time with a later row get an empty interval.  Deletes
    only close intervals and give no row of their own.

    The next row is found within (key, block of ``seq_block`` offsets); the
    last row of a block takes the first row of the key's next block from a
    per-block table, so a hot key is spread over its blocks.
    """
    valid = records.keyed(records.valid_positions(positions)).select(
        "key", "seq", "ts", "tombstone", *POSITION_COLUMNS[2:]
    )
    # Copies share key, block and seq, so removing them reuses the
    # (key, block) partitioning of the visible-time pass.
    visible = visible_times(valid, seq_block=seq_block, block="_blk").dropDuplicates(["key", "_blk", "seq"])
    firsts = visible.groupBy("key", "_blk").agg(F.min("visible_at").alias("_first"))
    following = Window.partitionBy("key").orderBy("_blk")
    next_block = firsts.select("key", "_blk", F.lead("_first").over(following).alias("_next_block"))
    in_block = Window.partitionBy("key", "_blk").orderBy("seq")
    return (
        visible.withColumn("_next", F.lead("visible_at").over(in_block))
        .join(next_block, ["key", "_blk"])
        .filter(~F.col("tombstone"))
        .select(
            *POSITION_COLUMNS,
            F.col("visible_at").alias("valid_from"),
            F.coalesce("_next", "_next_block").alias("valid_to"),
        )
    )
