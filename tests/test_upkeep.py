"""Keeping the patient extract current, and delivering it, over small sources cut from the test tables."""

import datetime as dt
import os

import pytest

from sparkcare.config import ReportConfig
from sparkcare.functions.expressions import whole_number_text
from sparkcare.operators.obs import unpack_obs
from sparkcare.plans.clinical import pharmacy_extract, visits_extract
from sparkcare.plans.delivery import write_docket
from sparkcare.plans.forms import tb_screening_extract
from sparkcare.plans.indicators import month_ends
from sparkcare.plans.patients import care_status_counts, patients_extract
from sparkcare.session import work_dir
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

CFG = ReportConfig()


def same_rows(a, b):
    key = lambda r: str(tuple(r))
    columns = [c for c in a.columns if c != "DateCreated"]
    return sorted(map(key, a.select(*columns).collect())) == sorted(map(key, b.select(*columns).collect()))


def test_numbers_are_plain_decimals(spark):
    values = {0.0005: "0.0005", 12345678.5: "12345678.5", 1e15: "1000000000000000", 1e22: "1" + "0" * 22, -0.00012: "-0.00012", 3.0: "3", 2.5: "2.5"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r.v: r.t for r in df.select("v", whole_number_text("v").alias("t")).collect()} == values


def test_only_decimals_are_results(spark):
    df = spark.createDataFrame([("!!1=12d!! ## !!2=NaN!! ## !!3=350.0!! ## !!4=-.5!!",)], "obs string")
    assert {r.concept_id: r.value_number for r in unpack_obs(df).collect()} == {1: None, 2: None, 3: 350.0, 4: -0.5}


def test_values_that_do_not_fit_become_null(spark):
    df = spark.createDataFrame([("12",), ("x",)], "a string")
    assert [r.a for r in conform(df, [("a", "int")]).collect()] == [12, None]


def test_a_rerun_replaces_all_site_folders(spark):
    path = os.path.join(work_dir(spark, "docket-test"), "visits")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "SiteCode int, x string")
    write_docket(rows, path)
    write_docket(rows.where("SiteCode = 2"), path)
    assert [tuple(r) for r in spark.read.parquet(path).select("SiteCode", "x").collect()] == [(2, "b")]


def test_month_ends():
    assert month_ends(dt.date(2024, 3, 15)) == (dt.date(2024, 2, 29), dt.date(2024, 3, 31))


def test_care_status_reads_few_timeline_columns(spark, sf001):
    plan = care_status_counts(Sources(spark, sf001), CFG)._jdf.queryExecution().executedPlan().toString()
    assert "cur_arv_meds" not in plan and "vl_1" not in plan


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_visits_are_not_shuffled_by_regimen(spark, sf001):
    for extract in (visits_extract, pharmacy_extract, patients_extract):
        plan = plan_of(extract(Sources(spark, sf001), CFG))
        assert "hashpartitioning(cur_arv_meds" not in plan and "hashpartitioning(arv_first_regimen" not in plan


def test_tb_screening_writes_nothing_to_disk(spark, sf001):
    assert "ExistingRDD" not in plan_of(tb_screening_extract(Sources(spark, sf001), CFG))
