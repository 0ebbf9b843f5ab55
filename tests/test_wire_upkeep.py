"""Migration of raw logs, retry of quarantined messages, and the outputs of decoding, encoding and checking."""

from __future__ import annotations

import pytest

from tests.compare import spark_rows
from tidemark.operators import records, wire
from tidemark.plans import batch, wire_jobs


def _decoded(log, catalog):
    return [spark_rows(decode(log, catalog)[0], decode(log, catalog)[0].columns) for decode in (wire.decode_trades, wire.decode_positions)]


def test_migrated_log_decodes_the_same_and_stays(spark, small, tmp_path):
    catalog = wire_jobs.catalog(spark, small)
    wire_jobs.migrate_wire_log(spark, small, str(tmp_path / "out"))
    migrated = spark.read.parquet(str(tmp_path / "out" / "accepted"))
    current = catalog.only([101, 201])
    assert _decoded(migrated, current) == _decoded(wire_jobs._wire(spark, small), catalog)
    again, broken = wire.migrate_messages(migrated, current)
    assert spark_rows(again, migrated.columns) == spark_rows(migrated, migrated.columns)
    assert broken.isEmpty()


def test_retried_messages_complete_the_first_pass(spark, small, tmp_path):
    out = str(tmp_path / "out")
    catalog, first = wire_jobs.catalog(spark, small), wire_jobs.WriterCatalog.load(wire_jobs._registry(spark, small).filter("version = 1"))
    found = spark_rows(wire_jobs.redrive_quarantine_job(spark, small, out), ["topic", "partition", "offset"])
    log = wire_jobs._wire(spark, small)
    for topic, decode in (("trades", wire.decode_trades), ("positions", wire.decode_positions)):
        before, after = ({(r.partition, r.seq) for r in decode(log, known)[0].collect()} for known in (first, catalog))
        assert {(p, o) for t, p, o in found if t == topic} == after - before
    assert spark_rows(wire_jobs.retry_quarantine(spark, f"{out}/quarantine", catalog, out), ["topic", "partition", "offset"]) == found
    remaining = spark.read.parquet(f"{out}/remaining")
    assert spark_rows(remaining, ["topic", "partition", "offset", "reason"]) == spark_rows(
        wire_jobs.quarantine_wire_log(spark, small), ["topic", "partition", "offset", "reason"])


def test_jobs_write_what_they_set_aside(spark, small, tmp_path):
    wire_jobs.encode_trades(spark, small, out=str(tmp_path / "encoded"))
    errors = batch.check_required_trades(spark, small, out=str(tmp_path / "checked"))
    for name in ("encoded", "checked"):
        bad = spark.read.parquet(str(tmp_path / name / "quarantine"))
        assert spark_rows(bad, ["seq", "errors"]) == spark_rows(errors, ["seq", "errors"]) != []
    passed = spark.read.parquet(str(tmp_path / "checked" / "passed"))
    assert passed.count() == spark.read.parquet(str(tmp_path / "encoded" / "accepted")).count()
    with pytest.raises(Exception, match="missing required field"):
        batch.check_required_trades(spark, small, mode=records.FAIL)
