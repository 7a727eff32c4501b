"""Maternal and child health extracts.

MNCH patients are the people enrolled (non-voided) in the maternal care
(4) or exposed-infant (29) programme. Their latest and first non-voided
encounters give the latest visit with its site and the first visit,
taken as enrolment. The ART extract adds each one's latest clinical HIV
timeline row. Exposed infants, their PCR results and their mothers come from
each infant's latest clinical follow-up row.

Every step is an aggregate or a join on person_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.operators.aggregates import top_per_key
from sparkcare.operators.dimensions import mapped_sites
from sparkcare.operators.selection import care_status
from sparkcare.plans.patients import attributes, identifiers, latest_clinical_rows, linkage_keys
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

MATERNAL_PROGRAM, EXPOSED_INFANT_PROGRAM = 4, 29


def mnch_people(src: Sources, programs=(MATERNAL_PROGRAM, EXPOSED_INFANT_PROGRAM)) -> DataFrame:
    return src["patient_program"].filter((F.col("voided") == 0) & F.col("program_id").isin(list(programs))) \
        .select(F.col("patient_id").alias("person_id")).distinct()


def _visits(src: Sources, people: DataFrame) -> DataFrame:
    enc = src["encounter"].filter(F.col("voided") == 0).select(
        F.col("patient_id").alias("person_id"), "encounter_id", "encounter_datetime", "location_id")
    return enc.join(people, "person_id", "left_semi")


def residences(src: Sources) -> DataFrame:
    """person_id -> county and sub-county of the latest non-voided address; blank parts are null."""
    latest = top_per_key(src["person_address"].filter(F.col("voided") == 0), "person_id", ["date_created", "person_address_id"])
    return latest.select("person_id", *[F.nullif(F.trim(part), F.lit("")).alias(name) for part, name in (
        ("address1", "PatientResidentCounty"), ("address2", "PatientResidentSubCounty"))])


MNCH_PATIENTS_COLUMNS = [
    ("Pkv", "string"), ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientMNCH_ID", "string"),
    ("EncounterID", "bigint"), ("VisitDate", "timestamp_ntz"), ("PatientHEI_ID", "string"), ("Emr", "string"),
    ("Project", "string"), ("FacilityName", "string"), ("Gender", "string"), ("DOB", "date"),
    ("FirstEnrollmentAtMNCH", "timestamp_ntz"), ("Occupation", "string"), ("MaritalStatus", "string"),
    ("EducationLevel", "string"), ("PatientResidentCounty", "string"), ("PatientResidentSubCounty", "string"),
    ("PatientResidentWard", "string"), ("Inschool", "string"), ("DateCreated", "timestamp_ntz"),
]


def mnch_patients_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per MNCH patient whose latest visit is at a mapped site.

    Residence is the county and sub-county of the person's latest address.
    """
    people = mnch_people(src)
    visits = _visits(src, people)
    latest = top_per_key(visits, "person_id", ["encounter_datetime", "encounter_id"])
    first = visits.groupBy("person_id").agg(F.min("encounter_datetime").alias("FirstEnrollmentAtMNCH"))
    person = src["person"].filter(F.col("voided") == 0).select("person_id", "gender", "birthdate")
    rows = (
        latest.join(mapped_sites(src["locations"]), "location_id", "inner")
        .join(first, "person_id", "inner")
        .join(person, "person_id", "left")
        .join(linkage_keys(src), "person_id", "left")
        .join(identifiers(src), "person_id", "left")
        .join(attributes(src), "person_id", "left")
        .join(residences(src), "person_id", "left")
    )
    out = rows.select(
        "Pkv", F.col("person_id").alias("PatientPK"), "SiteCode", F.col("mnch_id").alias("PatientMNCH_ID"),
        F.col("encounter_id").alias("EncounterID"), F.col("encounter_datetime").alias("VisitDate"),
        F.col("infant_id").alias("PatientHEI_ID"), F.lit(cfg.emr).alias("Emr"),
        F.lit(cfg.project).alias("Project"), "FacilityName", F.col("gender").alias("Gender"),
        F.col("birthdate").alias("DOB"), "FirstEnrollmentAtMNCH", F.col("occupation").alias("Occupation"),
        F.col("education").alias("EducationLevel"), "PatientResidentCounty", "PatientResidentSubCounty", F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, MNCH_PATIENTS_COLUMNS)


MNCH_ART_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientMNCH_ID", "string"), ("PatientHEI_ID", "string"),
    ("PatientID", "string"), ("Emr", "string"), ("Project", "string"), ("FacilityName", "string"),
    ("RegistrationAtCCC", "timestamp_ntz"), ("StartARTDate", "timestamp_ntz"), ("StartRegimen", "string"),
    ("StartRegimenLine", "int"), ("StatusAtCCC", "string"), ("DateStartedCurrentRegimen", "timestamp_ntz"),
    ("LastRegimen", "string"), ("LastRegimenLine", "int"), ("DateCreated", "timestamp_ntz"),
]


def mnch_art_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """ART fields of MNCH patients from their latest clinical timeline row.

    Dates and regimen codes are reported as recorded (not repaired or named).
    """
    people = mnch_people(src)
    latest = latest_clinical_rows(src["hiv_summary"].join(people, "person_id", "left_semi"))
    header = mnch_patients_extract(src, cfg).select(
        F.col("PatientPK").alias("person_id"), "SiteCode", "PatientMNCH_ID", "PatientHEI_ID", "FacilityName")
    rows = latest.join(header, "person_id", "left").join(
        identifiers(src).select("person_id", "clinic_number"), "person_id", "left")
    out = rows.select(
        F.col("person_id").alias("PatientPK"), "SiteCode", "PatientMNCH_ID", "PatientHEI_ID",
        F.col("clinic_number").alias("PatientID"), F.lit(cfg.emr).alias("Emr"),
        F.lit(cfg.project).alias("Project"), "FacilityName", F.col("enrollment_date").alias("RegistrationAtCCC"),
        F.col("arv_first_regimen_start_date").alias("StartARTDate"), F.col("arv_first_regimen").alias("StartRegimen"),
        F.col("cur_arv_line").alias("StartRegimenLine"),
        care_status("death_date", "transfer_out_date", "rtc_date", "encounter_datetime", cfg.as_of)
        .alias("StatusAtCCC"),
        F.col("arv_start_date").alias("DateStartedCurrentRegimen"), F.col("cur_arv_meds").alias("LastRegimen"),
        F.col("cur_arv_line").alias("LastRegimenLine"), F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, MNCH_ART_COLUMNS)


MNCH_INFANTS_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("Emr", "string"), ("Project", "string"),
    ("FacilityName", "string"), ("PatientMNCH_ID", "string"), ("PatientHEI_ID", "string"),
    ("1stDNAPCRDate", "timestamp_ntz"), ("2ndDNAPCRDate", "timestamp_ntz"), ("3rdDNAPCRDate", "timestamp_ntz"),
    ("ConfirmatoryPCRDate", "timestamp_ntz"), ("1stDNAPCR", "int"), ("2ndDNAPCR", "int"), ("3rdDNAPCR", "int"),
    ("ConfirmatoryPCR", "int"), ("DateCreated", "timestamp_ntz"),
]
#: PCR columns of a follow-up row and their names in the extract; the fourth test is the confirmatory one.
PCR_TESTS = [("hiv_dna_pcr_1", "1stDNAPCR"), ("hiv_dna_pcr_2", "2ndDNAPCR"), ("hiv_dna_pcr_3", "3rdDNAPCR"),
             ("hiv_dna_pcr_4", "ConfirmatoryPCR")]


def latest_follow_ups(src: Sources) -> DataFrame:
    """Each exposed infant's latest clinical follow-up row, with its site.

    It is the last of those that no later clinical visit follows.
    """
    rows = src["hei_summary"].filter((F.col("is_clinical_encounter") == 1) & F.col("next_clinical_datetime_hiv").isNull())
    latest = top_per_key(rows, "person_id", ["encounter_datetime", "encounter_id"])
    return latest.join(mapped_sites(src["locations"]), "location_id", "inner")


def mnch_infants_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """HIV-exposed infants at the site of their latest clinical follow-up, with the PCR results known by then."""
    tests = [c for found, name in PCR_TESTS
             for c in (F.col(found).alias(name), F.col(f"{found}_date").alias(f"{name}Date"))]
    out = latest_follow_ups(src).join(identifiers(src), "person_id", "left").select(
        F.col("person_id").alias("PatientPK"), "SiteCode", F.lit(cfg.emr).alias("Emr"),
        F.lit(cfg.project).alias("Project"), "FacilityName", F.col("mnch_id").alias("PatientMNCH_ID"),
        F.col("infant_id").alias("PatientHEI_ID"), *tests, F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, MNCH_INFANTS_COLUMNS)


MOTHER_BABY_COLUMNS = [
    ("PatientPK", "bigint"), ("MotherPatientPK", "bigint"), ("SiteCode", "int"), ("PatientHEI_ID", "string"),
    ("MotherMNCH_ID", "string"), ("PatientIDCCC", "string"), ("Emr", "string"), ("Project", "string"),
    ("FacilityName", "string"), ("DateCreated", "timestamp_ntz"),
]


def mother_baby_pairs_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Each exposed infant linked to the mother named in the latest clinical follow-up row.

    The site is that of the follow-up; the mother's ids are her
    maternal-programme id (type 8 only) and clinic number.
    """
    ids = src["patient_identifier"].filter(F.col("voided") == 0)
    mother_ids = ids.filter(F.col("identifier_type").isin(8, 28)).groupBy(F.col("patient_id").alias("mother_person_id")) \
        .agg(F.min(F.when(F.col("identifier_type") == 8, F.col("identifier"))).alias("MotherMNCH_ID"),
             F.replace(F.min(F.when(F.col("identifier_type") == 28, F.col("identifier"))), F.lit("-"), F.lit(""))
             .alias("PatientIDCCC"))
    rows = (
        latest_follow_ups(src).filter(F.col("mother_person_id").isNotNull())
        .join(identifiers(src).select("person_id", "infant_id"), "person_id", "left")
        .join(mother_ids, "mother_person_id", "left")
    )
    out = rows.select(
        F.col("person_id").alias("PatientPK"), F.col("mother_person_id").alias("MotherPatientPK"), "SiteCode",
        F.col("infant_id").alias("PatientHEI_ID"), "MotherMNCH_ID", "PatientIDCCC", F.lit(cfg.emr).alias("Emr"),
        F.lit(cfg.project).alias("Project"), "FacilityName", F.lit(cfg.run_ts).alias("DateCreated"),
    )
    return conform(out, MOTHER_BABY_COLUMNS)
