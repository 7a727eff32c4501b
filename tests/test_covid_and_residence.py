"""COVID-19 answers carried along a person's assessments, tied dispensing records and residence, with expected rows by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sparkcare.plans.clinical import labs_extract, pharmacy_extract
from sparkcare.plans.covid import covid_assessments, covid_extract
from sparkcare.plans.delivery import all_sites_export
from sparkcare.plans.exports import covid_assessment_export
from sparkcare.plans.forms import contact_listing_extract, tb_screening_extract
from sparkcare.plans.mnch import mnch_patients_extract, residences
from sparkcare.sources.loader import Sources
from test_findings import frame


def assessed(spark, location):
    """A patient with four assessments made up for the test, each with some answers."""
    src = Sources(spark, location)
    person = src["hiv_summary"].filter("is_clinical_encounter = 1 and next_clinical_datetime_hiv is null").join(
        src["locations"].filter("mfl_code is not null"), "location_id").agg(F.min("person_id")).first()[0]
    visits = [{"encounter_id": n, "patient_id": person, "encounter_type": 208, "voided": 0, "location_id": 1,
               "encounter_datetime": dt.datetime(2023, n, 1)} for n in (1, 2, 3, 4)]
    given = [
        (1, 10, 1390, None, {}), (1, 11, 10485, 10, {"value_numeric": 1.0}), (1, 12, 11906, 10, {"value_coded": 1066}),
        (1, 13, 11911, None, {"value_coded": 1066}), (1, 14, 11909, None, {}), (1, 15, 11908, None, {"value_coded": 703}),
        (2, 20, 1390, None, {}), (2, 21, 10485, 20, {"value_numeric": 2.0}), (2, 22, 11906, 20, {"value_coded": 2300}),
        (2, 23, 11908, None, {"value_coded": 664}), (2, 24, 11912, None, {"value_coded": 5}),
        (3, 30, 1944, None, {}), (3, 31, 10485, 30, {"value_numeric": 1.0}), (3, 32, 984, 30, {"value_coded": 11903}),
        (3, 33, 11911, None, {"value_coded": 1065}), (3, 34, 11909, None, {}), (3, 35, 11899, None, {"value_coded": 1066}),
        (4, 43, 11911, None, {"value_coded": 1066}), (4, 44, 11912, None, {"value_coded": 6}),
    ]
    obs = [{"encounter_id": e, "obs_id": i, "concept_id": c, "obs_group_id": g, "person_id": person, "voided": 0} | v for e, i, c, g, v in given]
    return src.with_frames(encounter=frame(spark, "encounter", *visits), obs=frame(spark, "obs", *obs),
                           person_attribute=frame(spark, "person_attribute"))


def test_answers_so_far(spark, sf001):
    src = assessed(spark, sf001)
    rows = covid_assessments(src).orderBy("VisitID").drop("PatientPK", "Covid19AssessmentDate", "COVID19TestDate", "SupplementalOxygenReceived").collect()
    assert [tuple(r) for r in rows] == [
        # visit, vaccinated, verified, booster, its vaccine, its verification, test result, unit
        (1, 1065, 1066, 1066, None, None, 703, None),
        (2, 1065, 2300, 1066, None, None, 703, 5),  # a result without a test is no result
        (3, 1066, 2300, 1065, 11903, None, None, 5),  # tested again, without a result yet
        (4, 1066, 2300, 1065, 11903, None, None, 6),
    ]
    labelled = covid_assessment_export(src).orderBy("VisitID").collect()
    assert [(r.ReceivedCOVID19Vaccine, r.VaccineVerification, r.BoosterGiven, r.BoosterVaccine) for r in labelled] == [
        ("Yes", None, "No", None), ("Yes", "Yes", "No", None), ("No", "Yes", "Yes", "PFIZER"), ("No", "Yes", "Yes", "PFIZER")]
    full = covid_extract(src).orderBy("VisitID").collect()
    assert [r.SecondDoseVaccineVerified for r in full] == [None, 2300, 2300, 2300]
    assert [r.NextCovidAssessmentDate and r.NextCovidAssessmentDate.month for r in full] == [2, 3, 4, None]


def test_the_smallest_of_tied_dispensing_records_counts(spark, sf001):
    src = Sources(spark, sf001)
    first = pharmacy_extract(src).orderBy("VisitID").first()
    row = src["hiv_summary"].filter((F.col("encounter_id") == first.VisitID) & F.col("cur_arv_meds").isNotNull()).limit(1)
    def variant(created, rtc):
        return row.withColumn("date_created", F.lit(created).cast("timestamp_ntz")).withColumn("rtc_date", F.lit(rtc).cast("timestamp_ntz"))
    others = src["hiv_summary"].filter(F.col("encounter_id") != first.VisitID)
    tied = [variant("2024-01-02", "2030-01-01"), variant("2024-01-02", "2029-01-01"), variant("2024-01-01", None), variant(None, None)]
    def expected_return(*rows):
        table = others
        for r in rows:
            table = table.union(r)
        found = pharmacy_extract(src.with_frames(hiv_summary=table)).filter(F.col("VisitID") == first.VisitID).collect()
        assert len(found) == 1
        return found[0].ExpectedReturn
    assert expected_return(*tied) == dt.datetime(2029, 1, 1)
    assert expected_return(*tied, variant("2024-01-02", None)) is None


def test_residence_is_the_latest_address(spark, sf001):
    def address(i, person, county, sub, voided=0, month=1):
        return {"person_address_id": i, "person_id": person, "address1": county, "address2": sub, "voided": voided, "date_created": dt.datetime(2020, month, 1)}
    addresses = frame(spark, "person_address", address(1, 1, "OLD", "x"), address(2, 1, "NAIROBI ", "Westlands", month=2), address(3, 1, "gone", "y", 1, 3),
                      address(4, 2, " ", None), address(5, 3, "void", "z", 1))
    found = residences(Sources(spark, sf001, {"person_address": addresses})).orderBy("person_id").collect()
    assert [tuple(r) for r in found] == [(1, "NAIROBI", "Westlands"), (2, None, None)]
    assert mnch_patients_extract(Sources(spark, sf001)).filter("PatientResidentCounty is not null").count() > 0


def test_all_sites_export_shows_codes_or_labels(spark, sf001):
    src = assessed(spark, sf001)
    def assessments(codes):
        rows = all_sites_export(src, codes=codes).filter("export = 'covid_assessment_export'").collect()
        return sorted((json.loads(r.record) | {"site": r.SiteCode, "person": r.PatientPK} for r in rows), key=lambda r: r["VisitID"])
    coded, labelled = assessments(True), assessments(False)
    assert [(r["BoosterGiven"], r.get("BoosterVaccine")) for r in coded] == [("1066", None)] * 2 + [("1065", "11903")] * 2
    assert [(r["BoosterGiven"], r.get("BoosterVaccine")) for r in labelled] == [("No", None)] * 2 + [("Yes", "PFIZER")] * 2
    assert all(r["site"] == r["SiteCode"] and r["person"] == r["PatientPK"] for r in coded + labelled)


def test_all_sites_export_leaves_out_no_row(spark, sf001):
    src = Sources(spark, sf001)
    counts = {r.export: r["count"] for r in all_sites_export(src).groupBy("export").count().collect()}
    for name, build in (("labs_export", labs_extract), ("contact_listing_export", contact_listing_extract), ("tb_screening_export", tb_screening_extract)):
        assert counts[name] == build(src).count()
