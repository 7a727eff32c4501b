"""Findings per visit, linked registrations and infants, with expected rows written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from sparkcare.plans.clinical import visit_clinical_findings, visits_extract
from sparkcare.plans.forms import tb_prevention_outcomes
from sparkcare.plans.mnch import latest_follow_ups, mother_baby_pairs_extract
from sparkcare.plans.registrations import linked_registrations
from sparkcare.sources.loader import Sources
from sparkcare.sources.schemas import SCHEMAS


def frame(spark, name, *rows):
    """Rows of a source table; columns that a row leaves out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def answers(spark, encounter, *given):
    return frame(spark, "obs", *[{"obs_id": i, "encounter_id": encounter, "voided": 0} | a for i, a in enumerate(given)])


CONCEPTS = [{"concept_name_id": i, "concept_id": c, "name": n, "locale_preferred": 1, "voided": 0}
            for i, (c, n) in enumerate([(1, "THRUSH"), (2, "HERPES"), (3, "NORMAL")])]


def test_findings_of_a_visit(spark, sf001):
    visit = visits_extract(Sources(spark, sf001)).orderBy("VisitID").first()
    obs = answers(
        spark, visit.VisitID,
        {"concept_id": 374, "value_coded": 780}, {"concept_id": 7240, "value_coded": 5275},
        {"concept_id": 7240, "value_coded": 8134},  # a sponge counts as an answer to 374 only
        {"concept_id": 6042, "value_coded": 1}, {"concept_id": 6042, "value_coded": 2}, {"concept_id": 6042, "value_coded": 1},
        {"concept_id": 7222, "value_text": " first "}, {"concept_id": 7222, "value_text": "second"},
        {"concept_id": 2061, "value_coded": 5990, "voided": 1})
    src = Sources(spark, sf001).with_frames(obs=obs, concepts=frame(spark, "concepts", *CONCEPTS))
    found = visit_clinical_findings(src)
    rows = found.where(F.col("VisitID") == visit.VisitID).collect()
    assert [tuple(r)[4:] for r in rows] == [(None, "INTRAUTERINE DEVICE", "HERPES  |  THRUSH", visit.VisitDate, " first ")]
    assert found.where("OI is not null or ClinicalNotes is not null").count() == 1
    assert found.count() == visits_extract(src).select("PatientPK", "SiteCode", "VisitID", "VisitDate").distinct().count()


def test_tb_tests_and_their_results(spark, sf001):
    visit = tb_prevention_outcomes(Sources(spark, sf001)).orderBy("VisitID").first()
    obs = answers(spark, visit.VisitID, {"concept_id": 12, "value_coded": 3}, {"concept_id": 8070, "value_coded": 703},
                  {"concept_id": 10304})
    src = Sources(spark, sf001).with_frames(obs=obs, concepts=frame(spark, "concepts", *CONCEPTS))
    row = tb_prevention_outcomes(src).where(F.col("VisitID") == visit.VisitID).first()
    assert (row.ICFActionTaken, row.TestResult) == ("Gene Expert | Chest Xray ", "Chest XRay :NORMALChest XRay :POSITIVE")


def test_registrations_are_linked_through_any_chain(spark):
    # People made up for the test: 1-2 by number, 2-3 by name, 4 and 5 by nothing, 6 is voided.
    born = dt.date(1980, 5, 1)
    people = [(1, "M", dt.date(1970, 1, 1), 0), (2, "f ", born, 0), (3, "F", dt.date(1980, 9, 9), 0), (4, "M", born, 0),
              (5, "F", dt.date(1900, 1, 1), 0), (6, "F", born, 1), (7, None, born, 0), (8, "F", dt.date(1900, 1, 1), 0)]
    names = [(1, "Otis", "Hall"), (2, "Robert", "Smith"), (3, "RUPERT", "smyth"), (4, "Robert", "Smith"), (5, "Robert", "Smith"),
             (6, "Robert", "Smith"), (7, "Robert", "Smith"), (8, "Robert", "Smith")]
    numbers = [(1, "12-3 4"), (2, "1234"), (4, " - "), (5, "-"), (6, "1234")]
    src = Sources(spark, frames={
        "person": frame(spark, "person", *[dict(zip(("person_id", "gender", "birthdate", "voided"), p)) for p in people]),
        "person_name": frame(spark, "person_name", *[{"person_id": p, "given_name": g, "family_name": f, "voided": 0} for p, g, f in names]),
        "patient_identifier": frame(spark, "patient_identifier", *[
            {"patient_id": p, "identifier": n, "identifier_type": 28, "voided": 0} for p, n in numbers])})
    assert sorted(map(tuple, linked_registrations(src).collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_infants_use_their_latest_follow_up(spark, sf001):
    site = Sources(spark, sf001)["locations"].where("mfl_code is not null").first().location_id
    row = {"location_id": site, "is_clinical_encounter": 1, "person_id": 1}
    src = Sources(spark, sf001).with_frames(hei_summary=frame(
        spark, "hei_summary",
        row | {"encounter_id": 1, "encounter_datetime": dt.datetime(2024, 1, 1), "mother_person_id": 8},
        row | {"encounter_id": 2, "encounter_datetime": dt.datetime(2024, 2, 1), "mother_person_id": 9},
        row | {"encounter_id": 3, "encounter_datetime": dt.datetime(2024, 3, 1), "is_clinical_encounter": 0},
        row | {"encounter_id": 4, "encounter_datetime": dt.datetime(2024, 3, 1), "person_id": 2}))
    assert sorted(r.encounter_id for r in latest_follow_ups(src).collect()) == [2, 4]
    assert [(r.PatientPK, r.MotherPatientPK) for r in mother_baby_pairs_extract(src).collect()] == [(1, 9)]
