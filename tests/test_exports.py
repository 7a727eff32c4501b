"""Site docket laws and delivery, on the smallest table set."""

import os
import shutil
import tempfile
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.plans import clinical, delivery, exports, forms, patients
from sparkcare.session import work_dir
from sparkcare.sources.loader import Sources, load_sources

CFG = ReportConfig()


@pytest.fixture(scope="module")
def src(spark, sf001):
    return load_sources(spark, sf001)


def _keys_unique(df, key):
    return df.count() == df.select(key).distinct().count()


def test_patients_export_is_a_deduplicated_subset(src):
    pe = patients.patients_extract(src, CFG)
    site = pe.select("SiteCode").filter("SiteCode IS NOT NULL").first()[0]
    out = exports.patients_export(src, CFG, sites=[site])
    assert _keys_unique(out, "PatientPK")
    assert out.join(pe, "PatientPK", "left_anti").count() == 0
    assert out.filter(F.col("SiteCode") != site).count() == 0
    assert out.filter(F.col("PatientID").isNull()).count() == 0
    assert out.filter(F.to_date("DateConfirmedHIVPositive") == F.lit("1900-01-01")).count() == 0


def test_form_dockets_have_one_row_per_visit_and_labels(src):
    gbv = exports.gbv_screening_export(src, CFG)
    assert _keys_unique(gbv, "visitID")
    values = {r[0] for r in gbv.select("ipv").distinct().collect()}
    assert values <= {"Yes", "NO", None}
    phq = exports.depression_screening_export(src, CFG)
    ratings = {r[0] for r in phq.select("PHQ9Rating").distinct().collect()}
    assert ratings <= {None, "Depression unlikely", "Mild depression", "Moderate depression",
                       "Moderate severe depression", "Severe depression"}
    assert exports.tb_screening_export(src, CFG, enabled=False).count() == 0


def test_labs_and_contacts_keep_highest_source_id(src):
    labs = clinical.labs_extract(src, CFG)
    exported = exports.labs_export(src, CFG)
    expected = labs.groupBy("VisitID").agg(F.max("obs_id").alias("obs_id"))
    assert exported.count() == expected.count()
    assert exports.labs_export(src, CFG, dedupe=False).count() == labs.count()
    contacts = forms.contact_listing_extract(src, CFG)
    assert exports.contact_listing_export(src, CFG).count() == contacts.select("VisitID").distinct().count()


def test_site_delivery_writes_each_site_and_is_repeatable(spark, sf001):
    out = tempfile.mkdtemp(prefix="sparkcare-dockets-")
    try:
        s = load_sources(spark, sf001)
        summary = delivery.site_docket_delivery(s, CFG, out, enabled={"gbv_screening_export": False})
        rows = {(r["export"], r["SiteCode"]): r["rows"] for r in summary.collect()}
        pe_rows = exports.patients_export(load_sources(spark, sf001), CFG).count()
        assert sum(v for (e, _), v in rows.items() if e == "patients_export") == pe_rows
        assert not any(e == "gbv_screening_export" for e, _ in rows)
        written = spark.read.parquet(os.path.join(out, "patients_export"))
        assert "SiteCode" in written.columns and written.count() == pe_rows
        again = delivery.site_docket_delivery(load_sources(spark, sf001), CFG, out,
                                              enabled={"gbv_screening_export": False})
        assert {(r["export"], r["SiteCode"]): r["rows"] for r in again.collect()} == rows
    finally:
        shutil.rmtree(out, ignore_errors=True)


def test_dockets_are_delivered_at_the_same_time(spark, monkeypatch):
    both = Barrier(2, timeout=60)  # each docket waits for the other
    rows = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "PatientPK bigint, SiteCode int")

    def build(src, cfg, sites):
        both.wait()
        return rows

    monkeypatch.setattr(exports, "DOCKETS", {"first_export": build, "second_export": build})
    src = Sources(spark, frames={})
    src.put(f"patients_extract:{CFG}", rows)
    counts = delivery.site_docket_delivery(src, CFG, work_dir(spark, "dockets-test"))
    assert sorted(map(tuple, counts.collect())) == [(e, s, n) for e in ("first_export", "second_export") for s, n in ((7, 2), (8, 1))]


def test_monthly_run_dockets_equal_direct_dockets(spark, sf001):
    from compare import spark_rows
    from sparkcare.config import Period

    out = tempfile.mkdtemp(prefix="sparkcare-monthly-")
    try:
        log = delivery.monthly_reporting_run(load_sources(spark, sf001), CFG, Period(), out)
        steps = {r["step"] for r in log.collect()}
        assert {"patients_extract", "covid_vaccination_history", "site_docket_delivery"} <= steps
        fresh = load_sources(spark, sf001)
        for name in ["gbv_screening_export", "visits_export", "covid_export"]:
            written = spark.read.parquet(os.path.join(out, "dockets", name))
            direct = exports.DOCKETS[name](fresh, CFG, None)
            assert spark_rows(written.select(*sorted(written.columns))) == \
                spark_rows(delivery.site_column(direct).select(*sorted(written.columns))), name
    finally:
        shutil.rmtree(out, ignore_errors=True)
