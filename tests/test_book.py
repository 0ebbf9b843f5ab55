"""The daily book against reference SQL, and dates closed on their own."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, spark_rows
from tidemark import schemas
from tidemark.operators import book, tables
from tidemark.plans import batch, oracle_sql


def test_book_matches_reference_sql(spark, small):
    assert_same_rows(batch.daily_book_job(spark, small), duck(small), oracle_sql.DAILY_BOOK)


def test_positions_are_those_at_the_last_microsecond(spark, small):
    positions = batch.read_positions(spark, small)
    found = book.daily_book(batch.read_trades(spark, small), positions).cache()
    day = found.agg(F.min("date")).first()[0]
    end = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1, microseconds=-1)
    columns = ["key", "position", "lastTradePrice"]
    assert spark_rows(found.filter(F.col("date") == day), columns) == spark_rows(tables.positions_as_of(positions, end), columns) != []


def _at(day: int, hour: int = 12) -> datetime:
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up logs: no trades on the 3rd and 4th, a delete, a key never traded, late times, news after the last trade."""
    trades = [(1, "A", _at(2), "A", 5.0, "B", 1), (2, None, _at(5), "A", 6.0, "B", 1), (3, "A", _at(6), "A", float("nan"), "S", 1),
              (4, "A", _at(1), "A", 8.0, "S", 1), (5, "B", _at(7), "B", None, "S", 1)]
    positions = [(1, "A", _at(2), False, "A", 4.0, 10, ""), (2, "B", _at(3), False, "B", 7.0, 0, ""), (3, "A", _at(4), False, "A", 4.5, 20, ""),
                 (4, "B", _at(6), True, None, None, None, None), (5, "A", _at(8), False, "A", 4.6, 30, "")]
    return spark.createDataFrame(trades, schemas.TRADE_LOG), spark.createDataFrame(positions, schemas.POSITION_LOG)


@pytest.mark.parametrize("seq_block", [2, 1 << 20])
def test_quiet_days_keep_positions(made_up, seq_block):
    found = {(r.date.day, r.key): (r.position, r.price, r.value) for r in book.daily_book(*made_up, seq_block=seq_block).collect()}
    # Trade 4 has the older time but is later in the log, so it is the price of the 6th.
    # The trade of the 1st is a trading date on which nobody held anything yet.
    assert found == {(2, "A"): (10, 5.0, 50.0), (5, "A"): (20, 5.0, 100.0), (5, "B"): (0, None, None), (6, "A"): (20, 8.0, 160.0)}


def test_closing_a_date_again_replaces_only_that_date(spark, made_up, tmp_path):
    out, (trades, positions) = str(tmp_path / "book"), made_up
    book.store_closing(book.daily_book(trades, positions), book.trading_dates(trades), out)
    before = {(r.date.day, r.key): r.position for r in book.read_book(spark, out).collect()}
    again = spark.createDataFrame([(date(2026, 1, 5),)], "date date")
    only_a = book.daily_book(trades, positions.filter("key = 'A'").withColumn("position", F.lit(1)), [date(2026, 1, 5)])
    book.store_closing(only_a, again, out)
    after = {(r.date.day, r.key): r.position for r in book.read_book(spark, out).collect()}
    assert after == {k: v for k, v in before.items() if k[0] != 5} | {(5, "A"): 1}
    book.store_closing(only_a.limit(0), again, out)  # a date may end up empty
    assert {r.date.day for r in book.read_book(spark, out).collect()} == {2, 6}
