"""Record validity, log copies and the required-field check.

Every record field is required.  A stored row that misses one cannot be
encoded as its record, so it never reaches an output: jobs either stop on it
(``mode="fail"``) or write it apart (``mode="quarantine"``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas

FAIL = "fail"
QUARANTINE = "quarantine"


def one_per_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row of each group of copies that share a log offset.

    Copies are identical, so any one serves.  This is a hash aggregation with
    a map-side partial step, so even a very large group of copies is reduced
    inside each input task before anything is shuffled.
    """
    return df.dropDuplicates([seq])


def missing_fields(fields: Sequence[str]) -> Column:
    """Names of the null fields among ``fields``, in the order given."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))


def is_complete(fields: Sequence[str]) -> Column:
    """True when none of ``fields`` is null."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trade rows that carry every Trade field."""
    return trades.filter(is_complete(schemas.TRADE_FIELDS))


def position_is_valid() -> Column:
    """A delete carries no record; any other row must carry every Position field."""
    return F.col("tombstone") | is_complete(schemas.POSITION_FIELDS)


def valid_positions(positions: DataFrame) -> DataFrame:
    """Deletes plus position rows that carry every Position field."""
    return positions.filter(position_is_valid())


def keyed(df: DataFrame, key: str = "key") -> DataFrame:
    """Rows with a record key; a null key never joins and never enters a table."""
    return df.filter(F.col(key).isNotNull())


def _violations(df: DataFrame, fields: Sequence[str], exempt: Column | None) -> DataFrame:
    with_errors = df.withColumn("errors", missing_fields(fields))
    bad = F.size("errors") > 0
    if exempt is not None:
        bad = bad & ~F.coalesce(exempt, F.lit(False))
    return with_errors.withColumn("_bad", bad)


def check_required(
    df: DataFrame,
    fields: Sequence[str],
    mode: str = FAIL,
    exempt: Column | None = None,
    seq: str = "seq",
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into records that carry every field and records that do not.

    Returns ``(good, bad)``.  ``bad`` holds the input columns plus ``errors``,
    the names of the null fields in schema order.  Rows matching ``exempt``
    (such as deletes) are never errors.  In ``fail`` mode ``good`` raises an
    error naming the first bad record that an executor evaluates, so the job
    that consumes it stops; ``bad`` is then only informative.
    """
    if mode not in (FAIL, QUARANTINE):
        raise ValueError(f"mode must be {FAIL!r} or {QUARANTINE!r}, not {mode!r}")
    marked = _violations(df, fields, exempt)
    bad = marked.filter("_bad").drop("_bad")
    if mode == QUARANTINE:
        good = marked.filter(~F.col("_bad")).drop("_bad", "errors")
    else:
        message = F.concat(
            F.lit("record at seq "), F.col(seq).cast("string"),
            F.lit(" is missing required field(s): "), F.array_join("errors", ","),
        )
        good = (
            marked.withColumn("_ok", F.when(F.col("_bad"), F.raise_error(message)).otherwise(F.lit(True)))
            .filter(F.col("_ok"))
            .drop("_ok", "_bad", "errors")
        )
    return good, bad


def required_field_errors(
    df: DataFrame, fields: Sequence[str], exempt: Column | None = None, key: str = "key", seq: str = "seq"
) -> DataFrame:
    """One row per record with a null required field: key, seq, errors.

    Copies are identical, so they are removed among the few bad rows only and
    the log itself is never shuffled.
    """
    _, bad = check_required(df, fields, QUARANTINE, exempt, seq)
    return one_per_seq(bad.select(key, seq, "errors"), seq)
