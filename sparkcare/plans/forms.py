"""Form extracts: one row per encounter (or contact) from coded answers.

Each builder filters ``obs`` to its form's concepts, aggregates once per
encounter with conditional aggregates, joins the encounter, the patient
header (person must be in the patient extract) and the site of the
encounter's location. Codes are matched whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.functions.expressions import obs_value_text, round_int
from sparkcare.operators.aggregates import sorted_label_list
from sparkcare.operators.dimensions import concept_names, mapped_sites
from sparkcare.operators.obs import (
    answered_encounters,
    coded_label,
    first_answer,
    form_answers,
    has_answer,
    joined_answers,
    yes_no_flag,
)
from sparkcare.operators.selection import drop_empty, pseudonym
from sparkcare.operators.windows import highest_so_far, running
from sparkcare.plans.patients import patient_header
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

HEADER = [("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("Emr", "string"),
          ("Project", "string"), ("FacilityName", "string"), ("VisitID", "bigint"),
          ("VisitDate", "timestamp_ntz")]


def form_encounters(src: Sources, cfg: ReportConfig, types: Iterable[int]) -> DataFrame:
    """Non-voided encounters of the given types, with header and site columns."""
    enc = src["encounter"].filter((F.col("voided") == 0) & F.col("encounter_type").isin(list(types)))
    header = patient_header(src, cfg).select("PatientPK", "PatientID")
    return (
        enc.join(header, enc["patient_id"] == header["PatientPK"], "inner")
        .join(mapped_sites(src["locations"]), "location_id", "inner")
        .select("PatientPK", "SiteCode", "PatientID", F.lit(cfg.emr).alias("Emr"),
                F.lit(cfg.project).alias("Project"), "FacilityName",
                F.col("encounter_id").alias("VisitID"), F.col("encounter_datetime").alias("VisitDate"),
                "encounter_type")
    )


def _pivot(answers: DataFrame, aggs: Sequence[Column], key: str | Sequence[str] = "encounter_id") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return answers.groupBy(*keys).agg(*aggs)


def _with_names(answers: DataFrame, src: Sources) -> DataFrame:
    """Add ``answer_name``: the preferred name of the coded answer."""
    names = concept_names(src["concepts"]).select(F.col("concept_id").alias("_code"),
                                                  F.col("concept_name").alias("answer_name"))
    return answers.join(names, answers["value_coded"] == names["_code"], "left").drop("_code")


# Cause-of-death answers to concept 1573, in rule order.
CAUSE_OF_DEATH = [
    (58, "TUBERCULOSIS"),
    (6483, "CANCER"),
    (123, "Infectious and parasitic disease (malaria, typhoid, cholera)"),
    (10365, "NON INFECTIOUS HIV RELATED DISEASE"),
    (903, "Other natural causes (heart disease, diabetes, hypertension)"),
    (1572, "Non-natural causes (accident, murder, suicide, war, trauma)"),
]

DEFAULTER_TRACING_COLUMNS = HEADER + [
    ("EncounterId", "bigint"), ("TracingType", "string"), ("TracingOutcome", "string"),
    ("AttemptNumber", "int"), ("IsFinalTrace", "int"), ("TrueStatus", "string"),
    ("ReasonForMissedAppointment", "string"), ("CauseOfDeath", "string"), ("Comments", "string"),
    ("BookingDate", "timestamp_ntz"), ("DateCreated", "timestamp_ntz"),
]


def defaulter_tracing_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per answered outreach (type 21) encounter."""
    enc = form_encounters(src, cfg, [21]).join(
        answered_encounters(src["obs"]).withColumnRenamed("encounter_id", "VisitID"), "VisitID", "left_semi")
    answers = _with_names(
        form_answers(src["obs"], [1558, 9600, 1559, 10350, 10354, 10359, 1573, 9467, 5096]), src)
    outcome = (
        F.when(has_answer(9600, 1065), F.lit("Contact")).when(has_answer(9600, 1066), F.lit("No Contact"))
        .when(has_answer(1559, 1065), F.lit("Contact")).when(has_answer(1559, 1066), F.lit("No Contact"))
    )
    piv = _pivot(answers, [
        coded_label(1558, [(1555, "Phone follow up"), (7066, "Home visit")]).alias("TracingType"),
        outcome.alias("TracingOutcome"),
        sorted_label_list(F.when(F.col("concept_id").isin(10350, 10354, 10359), F.col("answer_name")),
                          "  |  ").alias("ReasonForMissedAppointment"),
        coded_label(1573, CAUSE_OF_DEATH).alias("CauseOfDeath"),
        joined_answers(9467).alias("Comments"),
        first_answer(5096, "value_datetime").alias("BookingDate"),
    ]).withColumnRenamed("encounter_id", "VisitID")
    out = enc.join(piv, "VisitID", "left").select(
        "*", F.col("VisitID").alias("EncounterId"), F.lit(1).alias("AttemptNumber"),
        F.lit(cfg.run_ts).alias("DateCreated"))
    return conform(out, DEFAULTER_TRACING_COLUMNS)


# TB screening outcome answers to concept 8292, in rule order.
TB_SCREENING = [(1107, "No Signs"), (6176, "On TB treatment"), (6971, "Suspect"),
                (6137, "Confirmed"), (1118, "Not assessed")]

TB_SCREENING_COLUMNS = [
    ("PatientPK", "bigint"), ("PatientPKHash", "string"), ("SiteCode", "int"), ("PatientID", "string"),
    ("PatientIDHash", "string"), ("Emr", "string"), ("Project", "string"), ("FacilityName", "string"),
    ("VisitID", "bigint"), ("VisitDate", "timestamp_ntz"), ("OnTBDrugs", "int"), ("OnIPT", "int"),
    ("EverOnIPT", "int"), ("Cough", "int"), ("Fever", "int"), ("NoticeableWeightLoss", "int"),
    ("NightSweats", "int"), ("ChestXrayResults", "string"), ("SputumSmearResults", "string"),
    ("GeneExpertResults", "string"), ("EvaluatedForIPT", "int"), ("TBScreening", "string"),
    ("DateCreated", "timestamp_ntz"),
]


def timeline_rows(src: Sources, cfg: ReportConfig, rows: DataFrame) -> DataFrame:
    """Timeline rows of patients in the extract at mapped sites, with header columns."""
    header = patient_header(src, cfg).select("PatientPK", "PatientID")
    return rows.join(header, F.col("person_id") == header["PatientPK"], "inner") \
        .join(mapped_sites(src["locations"]), "location_id", "inner")


def timeline_visits(src: Sources, cfg: ReportConfig, rows: DataFrame) -> DataFrame:
    """``timeline_rows`` without repeats, which are removed only after unwanted patients are gone."""
    return timeline_rows(src, cfg, rows).distinct()


def _tb_results() -> list[Column]:
    """Aggregates: the results of X-ray, sputum and molecular tests by name."""
    gene = F.when(F.col("value_coded") == 703, F.lit("POSITIVE")) \
        .when(F.col("value_coded") == 1304, F.lit("POOR SAMPLE QUALITY")).otherwise(F.col("answer_name"))
    return [first_answer(12, "answer_name").alias("ChestXrayResults"),
            first_answer(307, "answer_name").alias("SputumSmearResults"),
            first_answer(8070, gene).alias("GeneExpertResults")]


def tb_screening_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """TB screening and preventive therapy per clinical encounter."""
    hs = src["hiv_summary"].filter(F.col("is_clinical_encounter") == 1)
    rows = timeline_visits(src, cfg, hs)
    answers = _with_names(form_answers(src["obs"], [6174, 12, 307, 8070, 9742, 8292]), src)
    piv = _pivot(answers, [
        F.when(has_answer(6174, 6171), 1).alias("Cough"),
        F.when(has_answer(6174, 8065), 1).alias("Fever"),
        F.when(has_answer(6174, 832), 1).alias("NoticeableWeightLoss"),
        F.when(has_answer(6174, 8061), 1).alias("NightSweats"),
        *_tb_results(),
        has_answer(9742, 1065).alias("_evaluated"),
        coded_label(8292, TB_SCREENING).alias("TBScreening"),
    ])
    order = ["encounter_datetime", "encounter_id", "date_created"]
    timeline = timeline_rows(src, cfg, hs.select("person_id", "location_id", "on_ipt", *order))
    joined = highest_so_far(rows.join(piv, "encounter_id", "left"), timeline, "person_id", order, "on_ipt", "EverOnIPT")
    out = joined.select(
        "PatientPK", pseudonym("PatientPK").alias("PatientPKHash"), "SiteCode", "PatientID",
        pseudonym("PatientID").alias("PatientIDHash"), F.lit(cfg.emr).alias("Emr"),
        F.lit(cfg.project).alias("Project"), "FacilityName", F.col("encounter_id").alias("VisitID"),
        F.col("encounter_datetime").alias("VisitDate"), F.col("on_tb_tx").alias("OnTBDrugs"),
        F.col("on_ipt").alias("OnIPT"), "EverOnIPT", "Cough", "Fever", "NoticeableWeightLoss",
        "NightSweats", "ChestXrayResults", "SputumSmearResults", "GeneExpertResults",
        F.when(F.col("_evaluated"), 1).otherwise(0).alias("EvaluatedForIPT"), "TBScreening",
        F.col("encounter_datetime").alias("DateCreated"),
    )
    return conform(out, TB_SCREENING_COLUMNS)


TB_PREVENTION_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("VisitID", "bigint"), ("VisitDate", "timestamp_ntz"),
    ("ICFActionTaken", "string"), ("TestResult", "string"), ("StartAntiTBs", "int"),
    ("TBRxStartDate", "timestamp_ntz"), ("StartIPT", "string"), ("TPTDiscontinuation", "int"),
    ("DateOfDiscontinuation", "timestamp_ntz"), ("Date_Last_Modified", "timestamp_ntz"),
]
# Tests done: concept and text. Results: column and text before it; receivers expect the X-ray text for both.
TB_ACTIONS = [(10304, "Gene Expert | "), (307, "Sputum Smear | "), (12, "Chest Xray ")]
TB_RESULTS = [("ChestXrayResults", "Chest XRay :"), ("SputumSmearResults", "Sputum Smear :"),
              ("GeneExpertResults", "Chest XRay :")]


def tb_prevention_outcomes(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """TB tests and their combined result, treatment start and preventive therapy, per clinical visit.

    Preventive therapy counts as started in the month of the report.
    """
    visits = src["hiv_summary"].filter(F.col("is_clinical_encounter") == 1)
    answers = _with_names(form_answers(src["obs"], [12, 307, 8070, 10304]), src)
    actions = [F.when(has_answer(concept), F.lit(text)).otherwise(F.lit("")) for concept, text in TB_ACTIONS]
    tests = _pivot(answers, [F.concat(*actions).alias("actions"), *_tb_results()])
    results = [F.coalesce(F.concat(F.lit(text), F.col(column)), F.lit("")) for column, text in TB_RESULTS]
    this_month = F.trunc("tb_tx_start_date", "month") == F.trunc(F.lit(cfg.as_of), "month")
    out = timeline_visits(src, cfg, visits).join(tests, "encounter_id", "left").select(
        "PatientPK", "SiteCode", F.col("encounter_id").alias("VisitID"), F.col("encounter_datetime").alias("VisitDate"),
        F.coalesce("actions", F.lit("")).alias("ICFActionTaken"), F.concat(*results).alias("TestResult"),
        F.when(F.col("on_tb_tx").isin(0, 1), F.col("on_tb_tx")).alias("StartAntiTBs"),
        F.col("tb_tx_start_date").alias("TBRxStartDate"),
        F.when((F.col("on_ipt") == 0) & this_month, F.lit("yes")).otherwise(F.lit("no")).alias("StartIPT"),
        F.col("on_tb_tx").alias("TPTDiscontinuation"), F.col("ipt_stop_date").alias("DateOfDiscontinuation"),
        F.col("date_created").alias("Date_Last_Modified"),
    )
    return conform(out, TB_PREVENTION_COLUMNS)


ADHERENCE_COLUMNS = HEADER + [
    ("SessionNumber", "int"), ("FirstSessionDate", "timestamp_ntz"), ("MMAS4_1", "int"),
    ("MMAS4_2", "int"), ("MMAS4_3", "int"), ("MMAS4_4", "int"), ("MMSA8_1", "int"), ("MMSA4_2", "int"),
    ("MMSA4_3", "int"), ("MMSA4_4", "double"), ("MMSAScore", "double"), ("EACCognitiveBarrier", "string"),
    ("EACReviewStrategy", "string"), ("EACAdherencePlan", "string"), ("DateCreated", "timestamp_ntz"),
]
ADHERENCE_TRIGGERS = [10102, 10518, 10520, 10521, 10522, 10523, 10526, 10527, 10530]
# Morisky items 10102-10108, in output column order.
MORISKY_ITEMS = [("MMAS4_1", 10102), ("MMAS4_2", 10103), ("MMAS4_3", 10104), ("MMAS4_4", 10105),
                 ("MMSA8_1", 10106), ("MMSA4_2", 10107), ("MMSA4_3", 10108)]


def adherence_counselling_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Enhanced adherence counselling sessions per encounter."""
    enc = form_encounters(src, cfg, [2, 106, 110, 129])
    concepts = list(range(10102, 10112)) + list(range(10518, 10533))
    answers = form_answers(src["obs"], concepts)
    def _text(*concept_order: int) -> Column:
        expr = None
        for c in concept_order:
            j = joined_answers(c)
            expr = j if expr is None else F.coalesce(expr, j)
        return expr
    piv = _pivot(answers, [
        has_answer(ADHERENCE_TRIGGERS).alias("_triggered"),
        has_answer(10532).alias("_s4"), has_answer(range(10527, 10532)).alias("_s3"),
        has_answer(range(10523, 10527)).alias("_s2"), has_answer(range(10518, 10523)).alias("_s1"),
        *[first_answer(c, "value_coded").alias(n) for n, c in MORISKY_ITEMS],
        first_answer(10109, "value_numeric").alias("MMSA4_4"),
        first_answer(10111, "value_numeric").alias("MMSAScore"),
        _text(10518).alias("EACCognitiveBarrier"),
        _text(10527, 10523).alias("EACReviewStrategy"),
        _text(10530, 10526, 10522).alias("EACAdherencePlan"),
    ]).filter(F.col("_triggered")).withColumnRenamed("encounter_id", "VisitID")
    rows = enc.join(piv, "VisitID", "inner")
    on_110 = F.col("encounter_type") == 110
    marker = (F.when(on_110 & F.col("_s4"), 4).when(on_110 & F.col("_s3"), 3)
              .when(on_110 & F.col("_s2"), 2).when(on_110 & F.col("_s1"), 1))
    rows = running(rows, "PatientPK", ["VisitDate", "VisitID"], {
        "SessionNumber": ("last", marker),
        "FirstSessionDate": ("min", F.when(marker.isNotNull(), F.col("VisitDate"))),
    })
    out = rows.withColumn("DateCreated", F.lit(cfg.run_ts))
    return conform(out, ADHERENCE_COLUMNS)


DEPRESSION_COLUMNS = HEADER + [(f"PHQ9_{i}", "int") for i in range(1, 10)] + [
    ("PHQ9Score", "int"), ("PHQ9Rating", "int"), ("DateCreated", "timestamp_ntz")]


def depression_screening_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """PHQ-9 items and the recorded total per screening encounter."""
    enc = form_encounters(src, cfg, [105, 106, 110, 129, 140, 163, 191])
    answers = form_answers(src["obs"], range(7806, 7816))
    piv = _pivot(answers, [
        has_answer(range(7806, 7815)).alias("_answered"),
        *[round_int(first_answer(7806 + i, "value_numeric")).alias(f"PHQ9_{i + 1}") for i in range(9)],
        round_int(first_answer(7815, "value_numeric")).alias("PHQ9Score"),
    ]).filter(F.col("_answered")).withColumnRenamed("encounter_id", "VisitID")
    out = enc.join(piv, "VisitID", "inner").withColumn("PHQ9Rating", F.col("PHQ9Score")) \
        .withColumn("DateCreated", F.lit(cfg.run_ts))
    return conform(out, DEPRESSION_COLUMNS)


GBV_COLUMNS = HEADER + [("IPV", "int"), ("PhysicalIPV", "string"), ("EmotionalIPV", "string"),
                        ("SexualIPV", "string"), ("IPVRelationship", "string"),
                        ("DateCreated", "timestamp_ntz")]


def gbv_screening_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Violence screening flags for every answered initial or return encounter."""
    enc = form_encounters(src, cfg, [1, 2]).join(
        answered_encounters(src["obs"]).withColumnRenamed("encounter_id", "VisitID"), "VisitID", "left_semi")
    answers = form_answers(src["obs"], [11866, 11565, 11865, 9303, 11867])
    piv = _pivot(answers, [
        yes_no_flag(11866).alias("IPV"),
        yes_no_flag(11565).cast("string").alias("PhysicalIPV"),
        yes_no_flag(11865).cast("string").alias("EmotionalIPV"),
        yes_no_flag(9303).cast("string").alias("SexualIPV"),
        yes_no_flag(11867).cast("string").alias("IPVRelationship"),
    ]).withColumnRenamed("encounter_id", "VisitID")
    out = enc.join(piv, "VisitID", "left").withColumn("DateCreated", F.lit(cfg.run_ts))
    return conform(out, GBV_COLUMNS)


ALCOHOL_COLUMNS = HEADER + [("DrinkAlcohol", "int"), ("Smoking", "int"), ("DrugUse", "int"),
                            ("DateCreated", "timestamp_ntz")]


def alcohol_screening_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Drinking-frequency code on initial encounters that recorded it."""
    enc = form_encounters(src, cfg, [1])
    piv = _pivot(form_answers(src["obs"], [5319]), [
        first_answer(5319, "value_coded").alias("DrinkAlcohol")]).withColumnRenamed("encounter_id", "VisitID")
    out = enc.join(piv, "VisitID", "inner").withColumn("DateCreated", F.lit(cfg.run_ts))
    return conform(out, ALCOHOL_COLUMNS)


ALLERGIES_COLUMNS = HEADER + [
    ("ChronicIllness", "string"), ("knownAllergies", "int"), ("AllergyCausativeAgent", "string"),
    ("AllergicReaction", "string"), ("Skin", "string"), ("ENT", "string"), ("Chest", "string"),
    ("CVS", "string"), ("Abdomen", "string"), ("CNS", "string"), ("Genitourinary", "string"),
    ("DateCreated", "timestamp_ntz"),
]
# Examination findings listed by name: output column and concept.
FINDING_LISTS = [("Skin", 1120), ("AllergicReaction", 2085), ("ENT", 1122), ("CVS", 1124),
                 ("Abdomen", 1125), ("CNS", 1129)]
FINDING_FIRST = [("Chest", 1123), ("Genitourinary", 1126)]
FINDING_COLUMNS = ["ChronicIllness", "knownAllergies", "AllergyCausativeAgent", "AllergicReaction",
                   "Skin", "ENT", "Chest", "CVS", "Abdomen", "CNS", "Genitourinary"]


def allergies_chronic_illness_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Allergies, examination findings and chronic illnesses per encounter with any finding."""
    enc = form_encounters(src, cfg, [1, 106])
    concepts = [c for _, c in FINDING_LISTS + FINDING_FIRST] + [6042, 6011, 6012]
    answers = _with_names(form_answers(src["obs"], concepts, extra=["obs_group_id"]), src)
    pen, sulfa = has_answer(6011, 1065), has_answer(6012, 1065)
    piv = _pivot(answers, [
        *[sorted_label_list(F.when(F.col("concept_id") == c, F.col("answer_name")), " | ").alias(n)
          for n, c in FINDING_LISTS],
        *[first_answer(c, "answer_name").alias(n) for n, c in FINDING_FIRST],
        sorted_label_list(F.when((F.col("concept_id") == 6042) & F.col("obs_group_id").isNotNull(),
                                 F.col("answer_name")), " | ").alias("ChronicIllness"),
        F.when(pen | sulfa, 1)
        .when(has_answer(6011, 1066) | has_answer(6012, 1066), 0).alias("knownAllergies"),
        F.when(pen & sulfa, F.lit("Penicillin | Sulfa")).when(pen, F.lit("Penicillin"))
        .when(sulfa, F.lit("Sulfa")).alias("AllergyCausativeAgent"),
    ]).withColumnRenamed("encounter_id", "VisitID")
    out = drop_empty(enc.join(piv, "VisitID", "inner"), FINDING_COLUMNS) \
        .withColumn("DateCreated", F.lit(cfg.run_ts))
    return conform(out, ALLERGIES_COLUMNS)


CONTACT_COLUMNS = HEADER + [
    ("obs_group_id", "bigint"), ("PartnerPersonID", "string"), ("ContactAge", "int"),
    ("ContactSex", "int"), ("ContactMaritalStatus", "int"), ("RelationshipWithPatient", "int"),
    ("ScreenedForIpv", "int"), ("IpvScreening", "int"), ("IpvScreeningOutcome", "int"),
    ("CurrentlyLivingWithIndexClient", "int"), ("KnowledgeOfHivStatus", "int"), ("PnsApproach", "int"),
    ("DateCreated", "timestamp_ntz"),
]
CONTACT_CODED = [("ContactMaritalStatus", 1054), ("RelationshipWithPatient", 1675),
                 ("ScreenedForIpv", 11740), ("IpvScreeningOutcome", 11739),
                 ("CurrentlyLivingWithIndexClient", 11674), ("KnowledgeOfHivStatus", 7001),
                 ("PnsApproach", 11735)]


def contact_listing_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per named contact (answer group) on contact-listing encounters."""
    enc = form_encounters(src, cfg, [243])
    concepts = [9775, 11729, 10981] + [c for _, c in CONTACT_CODED]
    answers = form_answers(src["obs"], concepts, extra=["obs_group_id"]).filter(
        F.col("obs_group_id").isNotNull())
    # Every answer group counts, also one holding none of the fields read here.
    groups = src["obs"].filter((F.col("voided") == 0) & F.col("obs_group_id").isNotNull()
                               & F.col("encounter_id").isNotNull()) \
        .select(F.col("encounter_id").alias("VisitID"), "obs_group_id").distinct()
    piv = _pivot(answers, [
        first_answer(9775, obs_value_text()).alias("PartnerPersonID"),
        round_int(first_answer(11729, "value_numeric")).alias("ContactAge"),
        coded_label(10981, [(6226, "1"), (6227, "2")]).cast("int").alias("ContactSex"),
        *[first_answer(c, "value_coded").alias(n) for n, c in CONTACT_CODED],
    ], key=["encounter_id", "obs_group_id"]).withColumnRenamed("encounter_id", "VisitID")
    out = enc.join(groups, "VisitID", "inner").join(piv, ["VisitID", "obs_group_id"], "left") \
        .withColumn("IpvScreening", F.col("IpvScreeningOutcome")) \
        .withColumn("DateCreated", F.lit(cfg.run_ts))
    return conform(out, CONTACT_COLUMNS)


OVC_COLUMNS = HEADER + [
    ("OVCEnrollmentDate", "timestamp_ntz"), ("RelationshipToClient", "string"),
    ("EnrolleInCPIMS", "string"), ("CPIMSUniqueIdentifier", "string"),
    ("PartnerOfferingOVCServices", "string"), ("OVCExitReason", "string"), ("ExitDate", "timestamp_ntz"),
    ("DateCreated", "timestamp_ntz"),
]
# Programme exit reasons, answers to concept 1596.
OVC_EXIT_REASONS = [(8204, "Graduated"), (11292, "Attrition"), (10119, "Transfer out"),
                    (8640, "Wrong enrollment")]
OVC_PROGRAM, OVC_EXCLUDED_LOCATION, EXIT_ENCOUNTER_TYPE = 2, 195, 220


def ovc_visits_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Visits of enrolled children from enrolment up to their programme exit."""
    enrol = (
        src["patient_program"]
        .filter((F.col("program_id") == OVC_PROGRAM) & (F.col("voided") == 0)
                & ~F.col("location_id").eqNullSafe(OVC_EXCLUDED_LOCATION))
        .groupBy(F.col("patient_id").alias("PatientPK"))
        .agg(F.min("date_enrolled").alias("OVCEnrollmentDate"))
        .filter(F.col("OVCEnrollmentDate").isNotNull())
    )
    enc_all = src["encounter"].filter(F.col("voided") == 0)
    exits = enc_all.filter(F.col("encounter_type") == EXIT_ENCOUNTER_TYPE) \
        .groupBy(F.col("patient_id").alias("PatientPK")).agg(F.max("encounter_datetime").alias("_last_exit"))
    visits = enc_all.select("encounter_id", "patient_id", "encounter_type", "encounter_datetime", "location_id")
    header = patient_header(src, cfg).select("PatientPK", "PatientID")
    rows = (
        visits.join(enrol, visits["patient_id"] == enrol["PatientPK"], "inner")
        .filter(F.col("encounter_datetime") >= F.col("OVCEnrollmentDate"))
        .join(exits, "PatientPK", "left")
        .filter(F.col("_last_exit").isNull() | (F.col("_last_exit") >= F.col("encounter_datetime")))
        .join(header.select("PatientPK", "PatientID"), "PatientPK", "inner")
        .join(mapped_sites(src["locations"]), "location_id", "inner")
    )
    reasons = _pivot(form_answers(src["obs"], [1596]), [
        coded_label(1596, OVC_EXIT_REASONS).alias("_reason")])
    is_exit = F.col("encounter_type") == EXIT_ENCOUNTER_TYPE
    out = rows.join(reasons, "encounter_id", "left").select(
        "PatientPK", "SiteCode", "PatientID", F.lit(cfg.emr).alias("Emr"), F.lit(cfg.project).alias("Project"),
        "FacilityName", F.col("encounter_id").alias("VisitID"), F.col("encounter_datetime").alias("VisitDate"),
        "OVCEnrollmentDate", F.when(is_exit, F.col("_reason")).alias("OVCExitReason"),
        F.when(is_exit, F.col("encounter_datetime")).alias("ExitDate"), F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, OVC_COLUMNS)
