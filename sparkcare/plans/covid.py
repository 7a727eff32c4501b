"""COVID-19 assessment extracts.

Dose and booster answers sit in observation groups: a parent obs (1390
dose, 1944 booster) whose children carry the dose number, date, vaccine
and status. Children are joined to their parent once, pivoted per
encounter, and then folded over each person's assessments in time order
with the bucketed running scans, so one patient with many assessments
never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.functions.expressions import obs_value_text
from sparkcare.operators.dimensions import site_map
from sparkcare.operators.obs import first_answer, form_answers, has_answer
from sparkcare.operators.windows import next_value, running
from sparkcare.plans.patients import patient_header, test_patients
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

COVID_ASSESSMENT = 208
DOSE_GROUP, BOOSTER_GROUP = 1390, 1944
DOSE_NUMBER, DOSE_DATE, VACCINE, STATUS, VERIFICATION = 10485, 10958, 984, 2300, 11906
FULLY_VACCINATED = 2208
DEFAULT_SINCE = dt.date(2022, 4, 1)


def assessments(src: Sources, cfg: ReportConfig, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Non-voided COVID assessments of patients in the extract, test patients excluded."""
    enc = src["encounter"].filter(
        (F.col("voided") == 0) & (F.col("encounter_type") == COVID_ASSESSMENT)
        & (F.col("encounter_datetime") >= F.lit(since).cast("timestamp_ntz")))
    header = patient_header(src, cfg).select("PatientPK", "PatientID")
    sites = site_map(src["locations"]).select("location_id", F.col("mfl_code").alias("SiteCode"),
                                              F.col("facility_name").alias("FacilityName"))
    return (
        enc.join(header, enc["patient_id"] == header["PatientPK"], "inner")
        .join(test_patients(src).withColumnRenamed("person_id", "PatientPK"), "PatientPK", "left_anti")
        .join(sites, "location_id", "left")
        .select("PatientPK", "SiteCode", "FacilityName", "PatientID", F.col("encounter_id").alias("VisitID"),
                F.col("encounter_datetime").alias("Covid19AssessmentDate"))
    )


def dose_groups(src: Sources, visits: DataFrame) -> DataFrame:
    """Per assessment: dose 1/2 dates, vaccines, status and verification, booster date and vaccine."""
    obs = src["obs"].filter(F.col("voided") == 0)
    parents = obs.filter(F.col("concept_id").isin(DOSE_GROUP, BOOSTER_GROUP)).select(
        F.col("obs_id").alias("group_id"), F.col("concept_id").alias("group_concept"),
        F.col("encounter_id").alias("VisitID")).join(visits.select("VisitID"), "VisitID", "left_semi")
    children = obs.filter(F.col("obs_group_id").isNotNull()
                          & F.col("concept_id").isin(DOSE_NUMBER, DOSE_DATE, VACCINE, STATUS, VERIFICATION))
    kids = children.join(parents, children["obs_group_id"] == parents["group_id"], "inner")
    numbers = kids.groupBy("group_id").agg(first_answer(DOSE_NUMBER, "value_numeric").alias("dose"))
    kids = kids.join(numbers, "group_id", "left")

    def pick(group: int, concept: int, value: str, dose: int | None = None):
        cond = (F.col("group_concept") == group) & (F.col("concept_id") == concept)
        if dose is not None:
            cond = cond & (F.col("dose") == dose)
        return F.min_by(F.when(cond, F.col(value)), F.when(cond, F.col("obs_id")))

    return kids.groupBy("VisitID").agg(
        pick(DOSE_GROUP, DOSE_DATE, "value_datetime", 1).alias("DateGivenFirstDose"),
        pick(DOSE_GROUP, VACCINE, "value_coded", 1).cast("string").alias("FirstDoseVaccineAdministered"),
        pick(DOSE_GROUP, DOSE_DATE, "value_datetime", 2).alias("DateGivenSecondDose"),
        pick(DOSE_GROUP, VACCINE, "value_coded", 2).cast("string").alias("SecondDoseVaccineAdministered"),
        pick(BOOSTER_GROUP, DOSE_DATE, "value_datetime").alias("BoosterDoseDate"),
        pick(BOOSTER_GROUP, VACCINE, "value_coded").cast("string").alias("BoosterVaccine"),
        F.coalesce(pick(DOSE_GROUP, STATUS, "value_coded", 2),
                   pick(DOSE_GROUP, STATUS, "value_coded", 1)).cast("string").alias("_status"),
        pick(DOSE_GROUP, VERIFICATION, "value_coded", 1).alias("FirstDoseVerified"),
        pick(DOSE_GROUP, VERIFICATION, "value_coded", 2).alias("SecondDoseVerified"),
        pick(BOOSTER_GROUP, VERIFICATION, "value_coded").alias("BoosterDoseVerified"),
        pick(BOOSTER_GROUP, VACCINE, "value_coded", 1).alias("FirstBoosterVaccine"),
        pick(BOOSTER_GROUP, VERIFICATION, "value_coded", 1).alias("FirstBoosterVerified"),
    )


STICKY_DOSE_FIELDS = ["DateGivenFirstDose", "FirstDoseVaccineAdministered", "DateGivenSecondDose",
                      "SecondDoseVaccineAdministered", "BoosterDoseDate"]

HISTORY_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("VisitID", "bigint"),
    ("Covid19AssessmentDate", "timestamp_ntz"), ("NextCovidAssessmentDate", "timestamp_ntz"),
    ("DateGivenFirstDose", "timestamp_ntz"), ("FirstDoseVaccineAdministered", "string"),
    ("DateGivenSecondDose", "timestamp_ntz"), ("SecondDoseVaccineAdministered", "string"),
    ("BoosterDoseDate", "timestamp_ntz"), ("VaccinationStatus", "string"),
]


def _history(src: Sources, cfg: ReportConfig, since: dt.date, answers: DataFrame | None = None,
             extra: dict | None = None) -> DataFrame:
    visits = assessments(src, cfg, since)
    rows = visits.join(dose_groups(src, visits), "VisitID", "left")
    if answers is not None:
        rows = rows.join(answers, "VisitID", "left")
    order = ["Covid19AssessmentDate", "VisitID"]
    folds = {f"_s_{c}": ("first", F.col(c)) for c in STICKY_DOSE_FIELDS}
    folds["_first_status"] = ("first", F.col("_status"))
    folds["_ever_full"] = ("max", (F.col("_status") == str(FULLY_VACCINATED)).cast("int"))
    folds.update(extra or {})
    # Both passes read the same checkpoint.
    rows = next_value(rows, "PatientPK", order, "Covid19AssessmentDate", "NextCovidAssessmentDate")
    rows = running(rows, "PatientPK", order, folds, materialize=False)
    for c in STICKY_DOSE_FIELDS:
        rows = rows.withColumn(c, F.col(f"_s_{c}")).drop(f"_s_{c}")
    return rows.withColumn("VaccinationStatus", F.when(F.col("_ever_full") == 1, F.lit(str(FULLY_VACCINATED)))
                           .otherwise(F.col("_first_status")))


def covid_vaccination_history(src: Sources, cfg: ReportConfig = ReportConfig(),
                              since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Per assessment: dose dates and vaccines, booster date and status as known so far."""
    return conform(_history(src, cfg, since), HISTORY_COLUMNS)


# Carried-forward assessment answers: output column and concept.
CARRIED = [("Vaccinated", 11899), ("BoosterGiven", 11911), ("TestDate", 9728), ("Admitted", 6419),
           ("AdmissionUnit", 11912), ("OnOxygen", 11916)]
TEST_RESULT, TEST_DONE = 11908, 11909

COVID_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("Emr", "string"),
    ("Project", "string"), ("FacilityName", "string"), ("VisitID", "bigint"),
    ("Covid19AssessmentDate", "timestamp_ntz"), ("NextCovidAssessmentDate", "timestamp_ntz"),
    ("ReceivedCOVID19Vaccine", "string"), ("DateGivenFirstDose", "timestamp_ntz"),
    ("FirstDoseVaccineAdministered", "string"), ("FirstDoseVaccineVerified", "int"),
    ("DateGivenSecondDose", "timestamp_ntz"), ("SecondDoseVaccineAdministered", "string"),
    ("SecondDoseVaccineVerified", "int"), ("VaccinationStatus", "string"), ("BoosterGiven", "string"),
    ("BoosterVaccine", "string"), ("BoosterDoseDate", "timestamp_ntz"), ("BoosterDoseVerified", "int"),
    ("COVID19TestResult", "string"), ("COVID19TestDate", "timestamp_ntz"), ("AdmissionStatus", "string"),
    ("AdmissionUnit", "string"), ("SupplementalOxygenReceived", "string"), ("DateCreated", "timestamp_ntz"),
]


def covid_extract(src: Sources, cfg: ReportConfig = ReportConfig(), since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """The full COVID-19 assessment extract.

    Adds to the vaccination history the carried-forward answers (vaccinated,
    booster given, test result set only where a test was done, test date,
    admission, unit, oxygen), sticky booster vaccine and verifications, and
    'yes' for vaccinated once dose 1 or 2 is recorded.
    """
    concepts = [c for _, c in CARRIED] + [TEST_RESULT, TEST_DONE]
    answers = form_answers(src["obs"], concepts).groupBy(F.col("encounter_id").alias("VisitID")).agg(
        *[first_answer(c, obs_value_text()).alias(f"_a_{n}") for n, c in CARRIED],
        F.when(has_answer(TEST_DONE), F.struct(first_answer(TEST_RESULT, obs_value_text()).alias("v")))
        .alias("_a_result"),
    )
    visits_extra = {f"_c_{n}": ("last", F.col(f"_a_{n}")) for n, _ in CARRIED}
    visits_extra["_c_result"] = ("last", F.col("_a_result"))
    for c in ["BoosterVaccine", "FirstDoseVerified", "SecondDoseVerified", "BoosterDoseVerified"]:
        visits_extra[f"_k_{c}"] = ("first", F.col(c))
    visits_extra["_ever_booster_yes"] = ("max", (F.col("_a_BoosterGiven") == "1065").cast("int"))
    rows = _history(src, cfg, since, answers, visits_extra)
    dosed = F.col("DateGivenFirstDose").isNotNull() | F.col("DateGivenSecondDose").isNotNull()
    out = rows.select(
        "PatientPK", "SiteCode", "PatientID", F.lit(cfg.emr).alias("Emr"), F.lit(cfg.project).alias("Project"),
        "FacilityName", "VisitID", "Covid19AssessmentDate", "NextCovidAssessmentDate",
        F.when(dosed, F.lit("1065")).otherwise(F.col("_c_Vaccinated")).alias("ReceivedCOVID19Vaccine"),
        "DateGivenFirstDose", "FirstDoseVaccineAdministered",
        F.col("_k_FirstDoseVerified").alias("FirstDoseVaccineVerified"),
        "DateGivenSecondDose", "SecondDoseVaccineAdministered",
        F.col("_k_SecondDoseVerified").alias("SecondDoseVaccineVerified"), "VaccinationStatus",
        F.when(F.col("_ever_booster_yes") == 1, F.lit("1065")).otherwise(F.col("_c_BoosterGiven"))
        .alias("BoosterGiven"),
        F.col("_k_BoosterVaccine").alias("BoosterVaccine"), "BoosterDoseDate",
        F.col("_k_BoosterDoseVerified").alias("BoosterDoseVerified"),
        F.col("_c_result.v").alias("COVID19TestResult"), F.col("_c_TestDate").alias("COVID19TestDate"),
        F.col("_c_Admitted").alias("AdmissionStatus"), F.col("_c_AdmissionUnit").alias("AdmissionUnit"),
        F.col("_c_OnOxygen").alias("SupplementalOxygenReceived"), F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, COVID_COLUMNS)


ASSESSMENT_COLUMNS = [
    ("PatientPK", "bigint"), ("VisitID", "bigint"), ("Covid19AssessmentDate", "timestamp_ntz"), ("ReceivedCOVID19Vaccine", "int"),
    ("VaccineVerification", "int"), ("BoosterGiven", "int"), ("BoosterVaccine", "int"), ("BoosterDoseVerified", "int"),
    ("COVID19TestResult", "int"), ("COVID19TestDate", "timestamp_ntz"), ("AdmissionUnit", "int"), ("SupplementalOxygenReceived", "int"),
]
YES, VERIFIED = 1065, 2300


def covid_assessments(src: Sources, cfg: ReportConfig = ReportConfig(), since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """What each COVID-19 assessment and those before it say of vaccination, tests and admission, as codes.

    A later answer replaces an earlier one for tests, admission and oxygen.
    Vaccination answers keep their first value, except that a yes and a
    verification, once given, hold from then on. A test result belongs to the
    latest assessment that reports a test, also if it is still missing.
    """
    coded = {"received": 11899, "unit": 11912, "oxygen": 11916, "booster": 11911, "result": TEST_RESULT}
    answers = form_answers(src["obs"], [*coded.values(), 9728, TEST_DONE, DOSE_NUMBER]).groupBy(F.col("encounter_id").alias("VisitID")).agg(
        *[first_answer(concept, "value_coded").alias(f"_{name}") for name, concept in coded.items()],
        first_answer(9728, "value_datetime").alias("_test_date"), has_answer(TEST_DONE).alias("_tested"),
        F.max(F.when((F.col("concept_id") == DOSE_NUMBER) & F.col("value_numeric").isin(1, 2), F.lit(YES))).alias("_dosed"))
    verified = F.coalesce("SecondDoseVerified", "FirstDoseVerified")
    rows = _history(src, cfg, since, answers, {
        "ReceivedCOVID19Vaccine": ("last", F.coalesce("_received", "_dosed")),
        "COVID19TestDate": ("last", F.col("_test_date")), "AdmissionUnit": ("last", F.col("_unit")),
        "SupplementalOxygenReceived": ("last", F.col("_oxygen")),
        "_last_test": ("last", F.when(F.col("_tested"), F.struct(F.col("_result").alias("code")))),
        "_first_booster": ("first", F.col("_booster")), "_boosted": ("max", (F.col("_booster") == YES).cast("int")),
        "_first_verified": ("first", verified), "_ever_verified": ("max", (verified == VERIFIED).cast("int")),
        "_booster_vaccine": ("first", F.col("FirstBoosterVaccine")), "_booster_verified": ("first", F.col("FirstBoosterVerified")),
    })
    return conform(rows.withColumns({
        "BoosterGiven": F.when(F.col("_boosted") == 1, F.lit(YES)).otherwise(F.col("_first_booster")),
        "VaccineVerification": F.when(F.col("_ever_verified") == 1, F.lit(VERIFIED)).otherwise(F.col("_first_verified")),
        "BoosterVaccine": F.col("_booster_vaccine"), "BoosterDoseVerified": F.col("_booster_verified"),
        "COVID19TestResult": F.col("_last_test.code"),
    }), ASSESSMENT_COLUMNS)
