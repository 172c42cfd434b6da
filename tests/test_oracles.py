"""Every job that has oracle SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from jobs import job
from oracle import PLANS_DIR, data_dir, diff, oracle_sql

NAMES = sorted(p.stem for p in PLANS_DIR.glob("*.sql") if job(p.stem) is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_oracle(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    report = diff(job(name)(spark, tables), tables, oracle_sql(name))
    assert report == "", report
