"""Each job that has a SQL restatement returns exactly the SQL's rows."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from sparkcare import jobs
from sparkcare.plans import sql_restatements

SQL = sql_restatements()


@pytest.fixture(scope="module")
def duck_sf01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, sf01, duck_sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    a = spark_rows(df)
    b = duck_rows(duck_sf01, SQL[name], df.columns)
    assert a == b, diff(a, b)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(spark, odd)
    a = spark_rows(df)
    b = duck_rows(duck(odd), SQL[name], df.columns)
    assert a == b, diff(a, b)
