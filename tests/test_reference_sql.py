"""Every query with reference SQL returns exactly the rows DuckDB gives for that SQL."""

import glob
import os

import pytest

from feedwatch import jobs
from oracle import assert_same_rows, duck

SQL_FILES = sorted(glob.glob(os.path.join(os.path.dirname(__file__), "..", "feedwatch", "*", "*.sql")))
NAMES = [os.path.basename(p)[:-4] for p in SQL_FILES]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("path", SQL_FILES, ids=NAMES)
def test_matches_reference_sql(spark, sf001, duck_sf001, path):
    name = os.path.basename(path)[:-4]
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck_sf001, open(path, encoding="utf-8").read())


@pytest.mark.parametrize("path", SQL_FILES, ids=NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, path):
    name = os.path.basename(path)[:-4]
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_odd, open(path, encoding="utf-8").read())
