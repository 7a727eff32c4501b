"""Extracts that extend the patient extract: exits, ART summary, visits,
pharmacy, labs and the adverse-event placeholder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.functions.expressions import UNKNOWN_DATE, EARLIEST_REPORTABLE, add_days, at_midnight, round_int
from sparkcare.operators.aggregates import sorted_label_list
from sparkcare.operators.obs import first_answer, form_answers, has_answer
from sparkcare.operators.selection import decode
from sparkcare.plans.forms import timeline_rows, timeline_visits
from sparkcare.plans.patients import patient_header, patients_extract, with_regimen_names
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

EXIT_STATUSES = ("dead", "ltfu", "transfer_out")

PATIENT_STATUS_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("Emr", "string"),
    ("Project", "string"), ("FacilityName", "string"), ("ExitDescription", "string"),
    ("ExitDate", "timestamp_ntz"), ("ExitReason", "string"), ("TOVerified", "int"),
    ("TOVerifiedDate", "timestamp_ntz"), ("ReEnrollmentDate", "timestamp_ntz"),
    ("EffectiveDiscontinuationDate", "timestamp_ntz"), ("DateCreated", "timestamp_ntz"),
]


def patient_status_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Exit records of dead, lost and transferred-out patients."""
    pe = patients_extract(src, cfg).filter(F.col("StatusAtCCC").isin(*EXIT_STATUSES))
    month_end = F.last_day(F.lit(cfg.as_of))
    snap = src["monthly_snapshots"].filter(F.col("endDate") == month_end).select(
        F.col("person_id").alias("PatientPK"), "death_date", "rtc_date")
    discontinued = pe.select("PatientPK", "StatusAtCCC").join(snap, "PatientPK", "inner") \
        .groupBy("PatientPK").agg(F.min(F.when(F.col("StatusAtCCC") == "dead", F.col("death_date"))
                                        .otherwise(F.col("rtc_date"))).alias("_edd"))
    out = pe.join(discontinued, "PatientPK", "left").select(
        "PatientPK", "SiteCode", "PatientID", "Emr", "Project", "FacilityName",
        F.col("StatusAtCCC").alias("ExitDescription"), F.col("LastVisit").alias("ExitDate"),
        F.col("StatusAtCCC").alias("ExitReason"), at_midnight("_edd").alias("EffectiveDiscontinuationDate"),
        F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, PATIENT_STATUS_COLUMNS)


PATIENT_ART_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("Emr", "string"),
    ("Project", "string"), ("FacilityName", "string"), ("DOB", "timestamp_ntz"), ("AgeEnrollment", "int"),
    ("AgeARTStart", "int"), ("AgeLastVisit", "int"), ("RegistrationDate", "timestamp_ntz"),
    ("Gender", "string"), ("StartARTDate", "timestamp_ntz"), ("PreviousARTStartDate", "timestamp_ntz"),
    ("PreviousARTRegimen", "string"), ("StartARTAtThisFacility", "date"), ("StartRegimen", "string"),
    ("StartRegimenLine", "string"), ("StartRegimenLineCategory", "string"), ("LastARTDate", "timestamp_ntz"),
    ("LastRegimen", "string"), ("LastRegimenLine", "string"), ("Duration", "int"),
    ("ExpectedReturn", "date"), ("Provider", "string"), ("LastVisit", "timestamp_ntz"),
    ("ExitReason", "string"), ("ExitDate", "timestamp_ntz"), ("DateCreated", "timestamp_ntz"),
]


def _age(since, until):
    return F.datediff(until, since) / F.lit(365.25)


def patient_art_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """ART summary per patient of the patient extract."""
    pe = patients_extract(src, cfg)
    first = F.col("arv_first_regimen_start_date")
    first_fixed = F.when(first == F.lit(UNKNOWN_DATE), F.lit(EARLIEST_REPORTABLE)).otherwise(first) \
        .cast("timestamp_ntz")
    reg = F.col("RegistrationDate")
    start = F.when(reg.isNull() | first_fixed.isNull(), None) \
        .when(reg <= first_fixed, reg).otherwise(add_days(reg, 30))
    age_enrol = _age("DOB", "RegistrationDate")
    age_art = _age("DOB", "arv_first_regimen_start_date")
    age_last = _age("DOB", "LastVisit")
    line = F.col("cur_arv_line")
    category = F.concat(
        F.when(age_last >= 25, F.lit("Adult ")).otherwise(F.lit("Child ")),
        decode(line, [(1, "FirstLine"), (2, "SecondLine"), (3, "ThirdLine")]),
    )
    exited = F.col("StatusAtCCC").isin(*EXIT_STATUSES)
    out = pe.select(
        "PatientPK", "SiteCode", "PatientID", "Emr", "Project", "FacilityName", "DOB",
        round_int(age_enrol).alias("AgeEnrollment"),
        round_int(F.when(age_art < 0, age_enrol).otherwise(age_art)).alias("AgeARTStart"),
        round_int(age_last).alias("AgeLastVisit"), "RegistrationDate", "Gender",
        start.alias("StartARTDate"), start.alias("PreviousARTStartDate"),
        F.col("arv_first_regimen").alias("PreviousARTRegimen"),
        F.col("arv_start_date").alias("StartARTAtThisFacility"),
        F.col("arv_first_regimen").alias("StartRegimen"), line.cast("string").alias("StartRegimenLine"),
        category.alias("StartRegimenLineCategory"), F.col("LastVisit").alias("LastARTDate"),
        F.col("cur_arv_meds").alias("LastRegimen"), line.cast("string").alias("LastRegimenLine"),
        F.datediff("rtc_date", "LastVisit").alias("Duration"), F.col("rtc_date").alias("ExpectedReturn"),
        F.lit("Government").alias("Provider"), "LastVisit",
        F.when(exited, F.col("StatusAtCCC")).alias("ExitReason"),
        F.when(exited, F.col("LastVisit")).alias("ExitDate"), "DateCreated",
    )
    return conform(out, PATIENT_ART_COLUMNS)


VISITS_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("Emr", "string"),
    ("Project", "string"), ("FacilityName", "string"), ("VisitID", "bigint"), ("VisitDate", "timestamp_ntz"),
    ("VisitType", "string"), ("VisitBy", "string"), ("Height", "int"), ("Weight", "int"), ("Temp", "int"),
    ("PulseRate", "int"), ("RespiratoryRate", "int"), ("OxygenSaturation", "int"), ("MUAC", "int"),
    ("BP", "string"), ("WHOStage", "int"), ("LMP", "timestamp_ntz"), ("Pregnant", "int"),
    ("Breastfeeding", "int"), ("EDD", "timestamp_ntz"), ("CurrentRegimen", "string"),
    ("NextAppointmentDate", "timestamp_ntz"), ("DateCreated", "timestamp_ntz"),
]
# Scheduled-visit codes and their labels.
VISIT_TYPES = [(1246, "SCHEDULED VISIT"), (1838, "UNSCHEDULED VISIT LATE"), (1837, "UNSCHEDULED VISIT EARLY"),
               (8914, "UNSCHEDULED OUTPATIENT VISIT"), (2345, "FOLLOW-UP"), (7850, "INITIAL VISIT")]
# Visit types on which a treatment supporter came instead of the patient.
SUPPORTER_VISIT_TYPES = (43, 80, 104, 118, 120, 123)
# Vital-sign concepts: output column and concept.
VITALS = [("Temp", 5088), ("PulseRate", 5087), ("RespiratoryRate", 5242), ("OxygenSaturation", 5092),
          ("MUAC", 1343), ("_systolic", 5085), ("_diastolic", 5086)]
OUTREACH_ENCOUNTER_TYPE, REFILL_ENCOUNTER_TYPE = 21, 186


def visits_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per HIV care visit with vitals, pregnancy fields and regimen."""
    hs = src["hiv_summary"].filter(F.col("encounter_type") != OUTREACH_ENCOUNTER_TYPE)
    rows = timeline_visits(src, cfg, hs)
    vitals = form_answers(src["obs"], [c for _, c in VITALS]).groupBy("encounter_id").agg(
        *[round_int(first_answer(c, "value_numeric")).alias(n) for n, c in VITALS])
    rows = rows.join(vitals, "encounter_id", "left")
    rows = with_regimen_names(rows, src, "cur_arv_meds", "CurrentRegimen")
    bp = F.when(F.col("_systolic").isNotNull() & F.col("_diastolic").isNotNull(),
                F.concat_ws("/", F.col("_systolic").cast("string"), F.col("_diastolic").cast("string")))
    visit_by = (F.when(F.col("visit_type").isin(*SUPPORTER_VISIT_TYPES), F.lit("Treatment Supporter"))
                .when((F.col("encounter_type") == REFILL_ENCOUNTER_TYPE) & F.col("visit_type").isNotNull(),
                      F.lit("Drug Re-fill"))
                .otherwise(F.lit("Self")))
    out = rows.select(
        "PatientPK", "SiteCode", "PatientID", F.lit(cfg.emr).alias("Emr"), F.lit(cfg.project).alias("Project"),
        "FacilityName", F.col("encounter_id").alias("VisitID"), F.col("encounter_datetime").alias("VisitDate"),
        decode("scheduled_visit", VISIT_TYPES, "Unknown").alias("VisitType"), visit_by.alias("VisitBy"),
        round_int("height").alias("Height"), round_int("weight").alias("Weight"),
        "Temp", "PulseRate", "RespiratoryRate", "OxygenSaturation", "MUAC", bp.alias("BP"),
        F.col("cur_who_stage").alias("WHOStage"), add_days("edd", -280).alias("LMP"),
        F.col("is_pregnant").alias("Pregnant"), F.col("is_mother_breastfeeding").alias("Breastfeeding"),
        F.col("edd").alias("EDD"), "CurrentRegimen",
        F.coalesce(F.col("rtc_date"), add_days("encounter_datetime", 21)).alias("NextAppointmentDate"),
        F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, VISITS_COLUMNS)


FINDINGS_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("VisitID", "bigint"), ("VisitDate", "timestamp_ntz"),
    ("Menopausal", "int"), ("FamilyPlanningMethod", "string"), ("OI", "string"), ("OIDate", "timestamp_ntz"),
    ("ClinicalNotes", "string"),
]
FAMILY_PLANNING, FAMILY_PLANNING_IN_USE, INFECTION, MENOPAUSE, NOTES = 374, 7240, 6042, 2061, 7222
# Family planning answers and their labels as receivers expect them; the first one answered counts.
FAMILY_PLANNING_METHODS = [
    (5279, "INJECTABLE CONTRACEPTIVES"), (5278, "DIAPHRAGM"), (5275, "INTRAUTERINE DEVICE"),
    (5276, "FEMALE STERILIZATION"), (190, "CONDOMS"), (780, "ORAL CONTRACEPTION"),
    (5277, "NATURAL FAMILY PLANNING"), (907, "MEDROXYPROGESTERONE ACETATE"), (6220, "CONTRACEPTIVE IMPLANT"),
    (6218, "COMBINED HORMONE ORAL CONTRACEPTIVE PILL"), (6219, "ABSTINENCE"), (6217, "PROGESTIN PILLS"),
    (6700, "TUBAL LIGATION"), (6701, "VASECTOMY"), (5841, "HERBAL TRADITIONAL MEDICATIONS"),
    (6717, "FEMALE CONDOMS"), (6718, "MALE CONDOMS"), (6725, "EMERGENCY CONTRACEPTIVE PILLS"),
    (8134, "CONTRACEPTIVE SPONGE"), (5274, "FAMILY PLANNING VIA ORAL CONTRACEPTIVE PILLS"),
    (8300, "LACTATIONAL AMENORRHEA METHOD"), (9510, "3-YEAR CONTRACEPTIVE IMPLANT"),
    (9511, "5-YEAR CONTRACEPTIVE IMPLANT"), (9734, "COPPER INTRAUTERINE DEVICE"),
    (9735, "HORMONAL INTRAUTERINE DEVICE"), (10956, "CONTRACEPTION METHOD UNDECIDED"),
    (10817, "NORPLANT (IMPLANTABLE CONTRACEPTIVE"),
]
# Methods that only the general family planning question offers.
GENERAL_METHODS = (8134, 5274, 8300, 10956, 10817)


def visit_clinical_findings(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Family planning, menopause, opportunistic infections and notes, one row per HIV care visit."""
    visits = timeline_visits(src, cfg, src["hiv_summary"].filter(F.col("encounter_type") != OUTREACH_ENCOUNTER_TYPE).select(
        "person_id", "encounter_id", "encounter_datetime", "location_id"))
    names = src["concepts"].filter((F.col("voided") == 0) & (F.col("locale_preferred") == 1)).select(
        F.col("concept_id").alias("value_coded"), "name").distinct()
    answers = form_answers(src["obs"], [FAMILY_PLANNING, FAMILY_PLANNING_IN_USE, INFECTION, MENOPAUSE, NOTES])
    infections = answers.filter(F.col("concept_id") == INFECTION).join(names, "value_coded", "left").groupBy("encounter_id").agg(
        sorted_label_list(F.col("name"), "  |  ").alias("OI"), F.lit(True).alias("infected"))
    methods = [F.when(has_answer([FAMILY_PLANNING] if code in GENERAL_METHODS else [FAMILY_PLANNING, FAMILY_PLANNING_IN_USE], code),
                      F.lit(label)) for code, label in FAMILY_PLANNING_METHODS]
    found = answers.filter(F.col("concept_id") != INFECTION).groupBy("encounter_id").agg(
        F.when(has_answer(MENOPAUSE, 5990), 1).alias("Menopausal"), F.coalesce(*methods).alias("FamilyPlanningMethod"),
        first_answer(NOTES, "value_text").alias("ClinicalNotes"))
    out = visits.select("PatientPK", "SiteCode", "encounter_id", "encounter_datetime").distinct() \
        .join(found, "encounter_id", "left").join(infections, "encounter_id", "left")
    return conform(out.withColumns({"VisitID": F.col("encounter_id"), "VisitDate": F.col("encounter_datetime"),
                                    "OIDate": F.when(F.col("infected"), F.col("encounter_datetime"))}), FINDINGS_COLUMNS)


PHARMACY_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("Emr", "string"),
    ("Project", "string"), ("FacilityName", "string"), ("VisitID", "bigint"), ("Drug", "string"),
    ("Provider", "string"), ("DispenseDate", "timestamp_ntz"), ("Duration", "int"),
    ("ExpectedReturn", "timestamp_ntz"), ("TreatmentType", "string"), ("RegimenLine", "string"),
    ("DateCreated", "timestamp_ntz"),
]


def pharmacy_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One dispensing record per encounter with a current regimen.

    Of several rows of an encounter the latest created counts, and among
    those the smallest in the order of the extract's columns.
    """
    hs = src["hiv_summary"].filter(F.col("cur_arv_meds").isNotNull()).select(
        "person_id", "encounter_id", "location_id", "encounter_datetime", "rtc_date", "cur_arv_meds", "date_created")
    rows = with_regimen_names(timeline_rows(src, cfg, hs), src, "cur_arv_meds", "Drug")
    out = rows.select(
        "PatientPK", "SiteCode", "PatientID", F.lit(cfg.emr).alias("Emr"), F.lit(cfg.project).alias("Project"),
        "FacilityName", F.col("encounter_id").alias("VisitID"), "Drug", F.lit("Government").alias("Provider"),
        F.col("encounter_datetime").alias("DispenseDate"),
        F.datediff(F.to_date("rtc_date"), F.to_date("encounter_datetime")).alias("Duration"),
        F.col("rtc_date").alias("ExpectedReturn"), F.lit("HIV Treatment").alias("TreatmentType"), "date_created",
    )
    found = conform(out, [*PHARMACY_COLUMNS, ("date_created", "timestamp_ntz")])
    age = -F.coalesce(F.unix_micros(F.col("date_created").cast("timestamp")), F.lit(-2 ** 62))
    latest = found.groupBy("VisitID").agg(F.min(F.struct(age.alias("age"), F.struct(*[c for c, _ in PHARMACY_COLUMNS]).alias("row"))).alias("first"))
    return latest.select("first.row.*").withColumn("DateCreated", F.lit(cfg.run_ts))


LABS_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("Emr", "string"),
    ("Project", "string"), ("FacilityName", "string"), ("obs_id", "bigint"), ("VisitID", "bigint"),
    ("OrderedbyDate", "timestamp_ntz"), ("ReportedbyDate", "timestamp_ntz"), ("TestName", "string"),
    ("TestResult", "int"), ("LabReason", "string"), ("DateSampleTaken", "timestamp_ntz"),
    ("DateCreated", "timestamp_ntz"),
]
# Lab result concepts and their test names.
LAB_TESTS = [(856, "VL"), (730, "CD4 %"), (5497, "CD4 Count")]


def labs_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every viral load and CD4 result of patients in the patient extract."""
    obs = src["obs"].filter((F.col("voided") == 0) & F.col("concept_id").isin([c for c, _ in LAB_TESTS]))
    pe = patient_header(src, cfg)
    rows = obs.join(pe, obs["person_id"] == pe["PatientPK"], "inner")
    out = rows.select(
        "PatientPK", "SiteCode", "PatientID", F.lit(cfg.emr).alias("Emr"), F.lit(cfg.project).alias("Project"),
        "FacilityName", "obs_id", F.coalesce("encounter_id", "obs_id").alias("VisitID"),
        F.col("obs_datetime").alias("OrderedbyDate"), F.col("obs_datetime").alias("ReportedbyDate"),
        decode("concept_id", LAB_TESTS).alias("TestName"), round_int("value_numeric").alias("TestResult"),
        at_midnight("obs_datetime").alias("DateSampleTaken"), F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, LABS_COLUMNS)


ADVERSE_EVENTS_COLUMNS = [
    ("PatientPK", "bigint"), ("PatientID", "string"), ("FacilityID", "int"), ("SiteCode", "int"),
    ("EMR", "string"), ("Project", "string"), ("AdverseEvent", "string"),
    ("AdverseEventStartDate", "timestamp_ntz"), ("AdverseEventEndDate", "timestamp_ntz"),
    ("Severity", "string"), ("VisitDate", "timestamp_ntz"), ("AdverseEventActionTaken", "string"),
    ("AdverseEventClinicalOutcome", "string"), ("AdverseEventIsPregnant", "string"),
    ("AdverseEventCause", "string"), ("AdverseEventRegimen", "string"), ("DateCreated", "timestamp_ntz"),
]


def adverse_events_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The patient header with empty event fields: events are not captured at source."""
    out = patients_extract(src, cfg).select(
        "PatientPK", "PatientID", F.col("SiteCode").alias("FacilityID"), "SiteCode",
        F.col("Emr").alias("EMR"), "Project", "DateCreated")
    return conform(out, ADVERSE_EVENTS_COLUMNS)
