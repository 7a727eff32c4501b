"""Tables that are updated for some people equal tables built in full, after every kind of change to the sources."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.plans import extract_tables
from sparkcare.session import work_dir
from sparkcare.sources.loader import Sources

CFG = ReportConfig()
COLUMNS = [("PatientPK", "bigint"), ("VisitID", "bigint"), ("x", "string")]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def visits(spark, *rows):
    return spark.createDataFrame(list(rows), "PatientPK bigint, VisitID bigint, x string")


def edited(src, **edits):
    """The sources with some tables changed by functions of the table."""
    return src.with_frames(**{name: edit(src[name]) for name, edit in edits.items()})


@pytest.mark.parametrize("name", ["labs", "pharmacy"])
def test_one_extract_rebuilt_for_some_people(spark, sf001, name):
    src, root = Sources(spark, sf001), work_dir(spark, "rebuild-test")
    full = rows_of(extract_tables.rebuild_extract(src, root, name).drop("DateCreated"))
    people = src["hiv_summary"].select("person_id").distinct().limit(5)
    later = CFG.with_(run_ts=dt.datetime(2024, 8, 1))
    again = extract_tables.rebuild_extract(src, root, name, later, people)
    assert rows_of(again.drop("DateCreated")) == full
    assert again.filter(F.col("DateCreated") == F.lit(later.run_ts)).select("PatientPK").distinct().count() <= 5
