"""Changes since an earlier delivery, applied to it, give today's dockets."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.plans import exports
from sparkcare.plans.delivery import pin_patients, site_column, write_docket
from sparkcare.plans.docket_changes import docket_changes, site_docket_changes, sources_before
from sparkcare.session import work_dir
from sparkcare.sources.loader import Sources

CFG = ReportConfig()


def test_new_gone_and_changed_rows(spark):
    columns = "VisitID bigint, SiteCode int, x string"
    before = spark.createDataFrame([(1, 5, "same"), (2, 5, "old"), (3, 6, "gone"), (4, None, None), (5, 5, "moved")], columns)
    today = spark.createDataFrame([(1, 5, "same"), (2, 5, None), (4, None, None), (5, 7, "moved"), (9, 8, "new")], columns)
    found = docket_changes(before, today, "VisitID").select("id", "change", "SiteCode").collect()
    assert sorted(map(tuple, found)) == [(2, "changed", 5), (3, "gone", 6), (5, "changed", 7), (9, "new", 8)]


def test_changes_lead_from_the_earlier_docket_to_todays(spark, sf001):
    src, since, out = Sources(spark, sf001), dt.datetime(2024, 1, 1), work_dir(spark, "changes-test")
    found = site_docket_changes(src, CFG, out, since=since)
    earlier = sources_before(src, since)
    pin_patients(earlier, CFG)
    previous = work_dir(spark, "delivered-test")
    for docket, key in (("visits", "VisitID"), ("patients", "PatientPK")):
        name = f"{docket}_export"
        before, today = (site_column(exports.DOCKETS[name](s, CFG)) for s in (earlier, src))
        rows = spark.read.parquet(os.path.join(out, "rows", name)).select(*today.columns)
        deleted = spark.read.parquet(os.path.join(out, "deletions", name)).select(F.col("id").alias(key))
        applied = before.join(rows.select(key).union(deleted), key, "left_anti").select(*today.columns).union(rows)
        assert rows.count() > 0 and sorted(map(str, applied.collect())) == sorted(map(str, today.collect()))
        assert found.filter(F.col("docket") == docket).count() == rows.count() + deleted.count()
        write_docket(today, os.path.join(previous, name))
        delivered = spark.read.schema(today.schema).parquet(os.path.join(previous, name))
        assert docket_changes(delivered, today, key).count() == 0
