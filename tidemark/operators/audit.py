"""Comparison of published opportunities with those that a replay expects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def opportunity_differences(live: DataFrame, expected: DataFrame, by: tuple[str, ...] = ("key", "seq")) -> DataFrame:
    """Trades whose outcome differs, with both outcomes; null where one has no row.

    ``problem`` is ``missing`` (only ``expected`` has a row), ``extra`` (only
    ``live`` has one) or ``changed`` (price or size of the position differ).
    Prices compare as numbers: NaN equals NaN and 0.0 equals -0.0.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*by, F.lit(True).alias(f"_{name}"), F.col("positionPrice").alias(f"{name}Price"), F.col("positionQuantity").alias(f"{name}Quantity"))

    both = side(live, "live").join(side(expected, "expected"), [*by], "full")
    same = F.col("livePrice").eqNullSafe(F.col("expectedPrice")) & F.col("liveQuantity").eqNullSafe(F.col("expectedQuantity"))
    problem = F.when(F.col("_live").isNull(), "missing").when(F.col("_expected").isNull(), "extra").when(~same, "changed")
    return both.withColumn("problem", problem).filter("problem IS NOT NULL").select(
        *by, "problem", "livePrice", "liveQuantity", "expectedPrice", "expectedQuantity")


def opportunity_corrections(published: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """What must change for ``published`` opportunities to equal the ``right`` ones, one row per trade ``by``.

    ``change`` is ``added``, ``removed`` or ``changed`` (price or size of the
    position differ, compared as in ``opportunity_differences``).  The other
    columns are those of ``right``, null if removed, but for the key.
    """
    fields = [c for c in right.columns if c not in by]
    old, new = published.select(*by, F.struct(*fields).alias("_old")), right.select(*by, F.struct(*fields).alias("_new"))
    same = F.col("_old.positionPrice").eqNullSafe(F.col("_new.positionPrice")) & F.col("_old.positionQuantity").eqNullSafe(F.col("_new.positionQuantity"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "changed")
    return old.join(new, by, "full").withColumn("change", change).filter("change IS NOT NULL").select(
        *by, F.coalesce("_new.key", "_old.key").alias("key"), "change", *(F.col(f"_new.{c}") for c in fields if c != "key"))


def apply_corrections(published: DataFrame, corrections: DataFrame, by: list[str]) -> DataFrame:
    """``published`` opportunities with ``corrections`` applied; applying them again changes nothing."""
    put = corrections.filter("change <> 'removed'").select(*published.columns)
    return published.join(corrections.select(*by), by, "left_anti").select(*published.columns).unionByName(put)


def unmatched_trades(trades: DataFrame, positions: DataFrame) -> DataFrame:
    """Valid trades that see no position as of their time, with the reason.

    ``reason`` is ``no_key``, ``no_position`` (nothing under the key anywhere in
    the log), ``not_yet`` (nothing visible by then) or ``deleted``.
    ``bySymbol`` tells whether the trade's symbol as key would have matched.
    """
    from tidemark.operators import joins, records

    history = joins.visible_positions(positions)
    valid = records.valid_trades(trades).select("key", "seq", "ts", "symbol")
    keyed = joins.seen_positions(records.keyed(valid), history)
    known = history.select("key").distinct().withColumn("_known", F.lit(True))
    reason = F.when(F.col("seen.tombstone"), "deleted").when(F.col("_known"), "not_yet").otherwise("no_position")
    lost = keyed.filter("seen IS NULL OR seen.tombstone").join(known, "key", "left").select("key", "seq", "ts", "symbol", reason.alias("reason"))
    nameless = records.one_per_seq(valid.filter("key IS NULL")).withColumn("reason", F.lit("no_key"))
    lost = lost.unionByName(nameless).select(F.col("symbol").alias("key"), "seq", "ts", F.col("key").alias("_own"), "reason")
    found = joins.seen_positions(lost, history)
    return found.select(F.col("_own").alias("key"), "seq", F.col("key").alias("symbol"), "reason",
                        F.coalesce(~F.col("seen.tombstone"), F.lit(False)).alias("bySymbol"))
