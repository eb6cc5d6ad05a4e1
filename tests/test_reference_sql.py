"""Every job that has reference SQL returns the same rows as that SQL, on the
smallest scale and on the table copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_frame
from tradeflow.plans import jobs
from tradeflow.plans.sql import oracle_queries

ORACLES = oracle_queries()
# Running statistics accumulate doubles in a different order in each engine.
LOOSE = {"running_stats": 1e-6, "running_stats_any_legs": 1e-6, "rolling_stddev": 1e-6, "cross_rate_alerts": 1e-6}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = jobs.JOBS[name](spark, data_dir).toPandas()
    expected = duckdb_frame(ORACLES[name], data_dir)
    assert_same_rows(actual, expected, rel=LOOSE.get(name, 1e-9))
