"""Jobs over logs that arrive in parts, with the query stopped in between."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tidemark.operators import audit
from tidemark.plans import arrival_jobs, batch, oracle_sql

JOBS = [
    (arrival_jobs.opportunities_stream_batched, oracle_sql.OPPORTUNITIES_BY_HALF_DAY),
    (arrival_jobs.price_changelog_stream_batches, oracle_sql.PRICE_UPDATES_BY_HALF_DAY),
    (arrival_jobs.latest_start_trades_stream, oracle_sql.TRADES_AFTER_START),
    (arrival_jobs.market_first_start_job, oracle_sql.OUTPUTS_AFTER_START),
    (arrival_jobs.audit_live_opportunities, oracle_sql.LIVE_DIFFERENCES),
    (batch.unmatched_trades, oracle_sql.UNMATCHED_TRADES),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_its_statement(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small), sql)


def test_differences_compare_prices_as_numbers(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "key string, seq long, positionPrice double, positionQuantity int")
    live = rows(("a", 1, float("nan"), 1), ("a", 2, 0.0, 1), ("a", 3, 1.0, 1), ("a", 4, 1.0, 1), ("a", 5, 1.0, 1))
    expected = rows(("a", 1, float("nan"), 1), ("a", 2, -0.0, 1), ("a", 3, 1.0, 2), ("a", 4, float("nan"), 1), ("a", 6, 1.0, 1))
    found = {r.seq: r.problem for r in audit.opportunity_differences(live, expected).collect()}
    assert found == {3: "changed", 4: "changed", 5: "extra", 6: "missing"}
