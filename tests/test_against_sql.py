"""Every job that has an SQL statement of its result returns the same rows as that SQL."""

import pytest

from clickscope.plans import sqlref
from clickscope.plans.catalog import JOBS
from tests.conftest import assert_same_rows, duck

NAMES = [n for n in sqlref.available() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001)
    want = duck(sf001).execute(sqlref.load(name)).fetchdf()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql_on_odd_rows(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir)
    want = duck(odd_dir).execute(sqlref.load(name)).fetchdf()
    assert_same_rows(got, want)
