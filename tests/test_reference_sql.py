"""Every job with reference SQL returns the same rows as DuckDB on the small and the odd-rows data."""

from __future__ import annotations

import pytest

from tickforge.plans.catalog import JOBS
from tests.sqlcheck import assert_matches, run_sql

CHECKED = [job for job in JOBS if job.sql is not None]


@pytest.mark.parametrize("job", CHECKED, ids=[job.name for job in CHECKED])
def test_small_data(spark, small_dir, job):
    actual = job.run(spark, small_dir).toPandas()
    expected = run_sql(job.sql, small_dir)
    assert_matches(actual, expected, list(job.key))


@pytest.mark.parametrize("job", CHECKED, ids=[job.name for job in CHECKED])
def test_odd_rows(spark, odd_dir, job):
    actual = job.run(spark, odd_dir).toPandas()
    expected = run_sql(job.sql, odd_dir)
    assert_matches(actual, expected, list(job.key))
