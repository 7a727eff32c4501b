"""Site dockets: the per-site export of each extract.

Each docket filters an extract to the selected sites, keeps one row per
key (the smallest by its columns in output order, or the row with the
highest source id), fills defaults, decodes coded answers into labels and
renames columns to the receiving system's names. Deduplication is a
grouped ``min`` over a struct of the output columns, which Spark reduces
partially in each task before the shuffle, so a key repeated many times
never lands whole in one task.

``write_docket`` writes any docket split by site (``SiteCode=<code>/``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.functions.expressions import add_days, at_midnight
from sparkcare.operators.aggregates import one_per_key, top_per_key
from sparkcare.operators.selection import band, decode, from_reportable, id_fallback, yes_no
from sparkcare.plans import baselines, clinical, covid, forms, indicators, patients
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

Sites = Iterable[int] | None


def _at_sites(df: DataFrame, sites: Sites, site_col: str = "SiteCode") -> DataFrame:
    if sites is None:
        return df
    return df.filter(F.col(site_col).isin([int(s) for s in sites]))


def _finish(df: DataFrame, columns: Sequence[tuple[str, str]], key: str | None,
            enabled: bool = True, dedupe: bool = True) -> DataFrame:
    """Conform to the docket's columns, then keep the smallest row per key."""
    out = conform(df, columns)
    if key is not None and dedupe:
        out = one_per_key(out, key)
    return out if enabled else out.limit(0)


def written_key(build, cfg: ReportConfig) -> str:
    """Key under which a run registers an extract it has written."""
    return f"{build.__name__}:{cfg}"


def _extract(src: Sources, cfg: ReportConfig, build) -> DataFrame:
    """The extract as written earlier in this run if registered, else built from the sources."""
    key = written_key(build, cfg)
    return src.memo(key, lambda: None) if src.has(key) else build(src, cfg)


def _highest(df: DataFrame, key: str, by: str) -> DataFrame:
    """One row per key: the row with the highest ``by`` (ties: greatest row)."""
    return top_per_key(df, key, [by])


def _fallback(blank_too: bool = False) -> Column:
    return id_fallback("PatientID", "PatientPK", blank_too).alias("PatientID")


PATIENTS_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("FacilityName", "string"),
    ("Gender", "string"), ("DOB", "timestamp_ntz"), ("RegistrationDate", "timestamp_ntz"),
    ("DateConfirmedHIVPositive", "timestamp_ntz"), ("LastVisit", "timestamp_ntz"),
    ("StatusAtCCC", "string"), ("Region", "string"), ("Occupation", "string"),
    ("PopulationType", "string"), ("Pkv", "string"),
]


def patients_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                    dedupe: bool = True) -> DataFrame:
    pe = _at_sites(patients.patients_extract(src, cfg), sites)
    confirmed = F.col("DateConfirmedHIVPositive")
    out = pe.select(
        "*", _fallback().alias("_pid"),
        F.when(F.to_date(confirmed) == F.lit(dt.date(1900, 1, 1)), F.lit(dt.datetime(1997, 1, 1)))
        .otherwise(confirmed).alias("_confirmed"),
    ).drop("PatientID", "DateConfirmedHIVPositive") \
        .withColumnRenamed("_pid", "PatientID").withColumnRenamed("_confirmed", "DateConfirmedHIVPositive")
    return _finish(out, PATIENTS_EXPORT, "PatientPK", True, dedupe)


PATIENT_STATUS_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("FacilityName", "string"),
    ("ExitDescription", "string"), ("ExitDate", "timestamp_ntz"), ("ExitReason", "string"),
    ("ReasonForDeath", "string"), ("SpecificDeathReason", "string"), ("ReEnrollmentDate", "timestamp_ntz"),
    ("EffectiveDiscontinuationDate", "timestamp_ntz"), ("DeathDate", "timestamp_ntz"),
    ("TOVerified", "int"), ("TOVerifiedDate", "timestamp_ntz"),
]


def patient_status_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                          dedupe: bool = True) -> DataFrame:
    ps = _at_sites(_extract(src, cfg, clinical.patient_status_extract), sites)
    out = ps.withColumn("PatientID", _fallback()).drop("ReEnrollmentDate")
    return _finish(out, PATIENT_STATUS_EXPORT, "PatientPK", True, dedupe)


PATIENT_ART_EXPORT = [
    ("PatientPK", "bigint"), ("PatientID", "string"), ("SiteCode", "int"), ("StartRegimenLine", "string"),
    ("LastARTDate", "timestamp_ntz"), ("LastRegimen", "string"), ("LastRegimenLine", "string"),
    ("Duration", "int"), ("ExpectedReturn", "timestamp_ntz"), ("Provider", "string"),
    ("LastVisit", "timestamp_ntz"), ("ExitReason", "string"), ("ExitDate", "timestamp_ntz"),
]


def patient_art_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                       dedupe: bool = True) -> DataFrame:
    art = _at_sites(_extract(src, cfg, clinical.patient_art_extract), sites)
    still_here = patients.patient_header(src, cfg).select("PatientPK", "SiteCode").distinct()
    art = art.join(still_here, ["PatientPK", "SiteCode"], "left_semi") \
        .filter(F.col("LastVisit") >= F.col("StartARTDate"))
    out = art.select(
        "PatientPK", _fallback(blank_too=True), "SiteCode",
        F.coalesce("StartRegimenLineCategory", F.lit("unknown")).alias("StartRegimenLine"),
        "LastARTDate", F.coalesce("LastRegimen", F.lit("unknown")).alias("LastRegimen"),
        F.coalesce("LastRegimenLine", F.lit("1")).alias("LastRegimenLine"), "Duration",
        F.coalesce(at_midnight("ExpectedReturn"), add_days("LastVisit", 21)).alias("ExpectedReturn"),
        "Provider", "LastVisit", "ExitReason", "ExitDate",
    )
    return _finish(out, PATIENT_ART_EXPORT, "PatientPK", True, dedupe)


VISITS_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("FacilityName", "string"),
    ("VisitID", "bigint"), ("VisitDate", "timestamp_ntz"), ("VisitType", "string"), ("VisitBy", "string"),
    ("Temp", "int"), ("PulseRate", "int"), ("BP", "string"), ("Weight", "int"), ("Height", "int"),
    ("WHOStage", "int"), ("Pregnant", "int"), ("CurrentRegimen", "string"),
    ("NextAppointmentDate", "timestamp_ntz"), ("PopulationType", "string"), ("KeyPopulationType", "string"),
]


def visits_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                  dedupe: bool = True) -> DataFrame:
    v = _at_sites(_extract(src, cfg, clinical.visits_extract), sites).filter(from_reportable("VisitDate"))
    out = v.withColumn("PatientID", _fallback()).withColumn(
        "NextAppointmentDate", F.coalesce("NextAppointmentDate", add_days("VisitDate", 21))
    ).withColumn("PopulationType", F.lit("GeneralPopulation"))
    return _finish(out, VISITS_EXPORT, "VisitID", True, dedupe)


PHARMACY_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("FacilityName", "string"),
    ("VisitID", "bigint"), ("Drug", "string"), ("Provider", "string"), ("DispenseDate", "timestamp_ntz"),
    ("Duration", "int"), ("ExpectedReturn", "timestamp_ntz"), ("TreatmentType", "string"),
    ("RegimenLine", "string"),
]


def pharmacy_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                    same_site_only: bool = False, dedupe: bool = True) -> DataFrame:
    p = _at_sites(_extract(src, cfg, clinical.pharmacy_extract), sites).filter(from_reportable("DispenseDate"))
    if same_site_only:
        here = patients.patient_header(src, cfg).select("PatientPK", "SiteCode").distinct()
        p = p.join(here, ["PatientPK", "SiteCode"], "left_semi")
    out = p.withColumn("PatientID", _fallback()).withColumn(
        "ExpectedReturn", F.coalesce("ExpectedReturn", add_days("DispenseDate", 21)))
    return _finish(out, PHARMACY_EXPORT, "VisitID", True, dedupe)


LABS_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("FacilityName", "string"),
    ("VisitID", "bigint"), ("OrderedbyDate", "timestamp_ntz"), ("ReportedbyDate", "timestamp_ntz"),
    ("TestName", "string"), ("TestResult", "int"), ("Reason", "string"), ("DateSampleTaken", "timestamp_ntz"),
]


def labs_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                dedupe: bool = True) -> DataFrame:
    labs = _at_sites(_extract(src, cfg, clinical.labs_extract), sites)
    if dedupe:
        labs = _highest(labs, "VisitID", "obs_id")
    out = labs.withColumn("PatientID", _fallback()).withColumnRenamed("LabReason", "Reason")
    return _finish(out, LABS_EXPORT, None)


BASELINES_EXPORT = [
    ("PatientPK", "bigint"), ("PatientID", "string"), ("SiteCode", "int"),
    *[(c, t) for c, t in baselines.BASELINES_COLUMNS if c not in
      ("PatientPK", "SiteCode", "PatientID", "EMR", "Project", "DateCreated")],
]


def baselines_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                     dedupe: bool = False) -> DataFrame:
    """Every baseline row of the selected sites (``dedupe`` keeps one per patient)."""
    b = _at_sites(_extract(src, cfg, baselines.baselines_extract), sites)
    return _finish(b.withColumn("PatientID", _fallback(blank_too=True)), BASELINES_EXPORT, "PatientPK",
                   True, dedupe)


# Vaccine answers to concept 984 and their names.
VACCINES = [("11900", "ASTRAZENECA"), ("11901", "JOHNSON AND JOHNSON"), ("11902", "MODERNA"),
            ("11903", "PFIZER"), ("11904", "SPUTNIK"), ("11905", "SINOPHARM"), ("1067", "UNKNOWN")]
VACCINATION_STATUS = [("11907", "Partially Vaccinated"), ("2208", "Fully Vaccinated")]
COVID_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("FacilityName", "string"), ("VisitID", "bigint"),
    ("Covid19AssessmentDate", "timestamp_ntz"), ("DateGivenFirstDose", "timestamp_ntz"),
    ("FirstDoseVaccineAdministered", "string"), ("DateGivenSecondDose", "timestamp_ntz"),
    ("SecondDoseVaccineAdministered", "string"), ("BoosterDoseDate", "timestamp_ntz"),
    ("VaccinationStatus", "string"),
]


def covid_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                 dedupe: bool = True) -> DataFrame:
    hist = _extract(src, cfg, covid.covid_vaccination_history).drop("SiteCode")
    site = _at_sites(patients.patient_header(src, cfg).select("PatientPK", "SiteCode", "FacilityName"), sites)
    rows = hist.join(site, "PatientPK", "inner")
    out = rows.select(
        "PatientPK", "SiteCode", "FacilityName", "VisitID", "Covid19AssessmentDate", "DateGivenFirstDose",
        decode("FirstDoseVaccineAdministered", VACCINES).alias("FirstDoseVaccineAdministered"),
        "DateGivenSecondDose",
        decode("SecondDoseVaccineAdministered", VACCINES).alias("SecondDoseVaccineAdministered"),
        "BoosterDoseDate", decode("VaccinationStatus", VACCINATION_STATUS).alias("VaccinationStatus"),
    )
    return _finish(out, COVID_EXPORT, "VisitID", True, dedupe)


COVID_ASSESSMENT_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("VisitID", "bigint"), ("Covid19AssessmentDate", "timestamp_ntz"),
    ("ReceivedCOVID19Vaccine", "string"), ("VaccineVerification", "string"), ("BoosterGiven", "string"), ("BoosterVaccine", "string"),
    ("BoosterDoseVerified", "int"), ("COVID19TestResult", "int"), ("COVID19TestDate", "timestamp_ntz"), ("AdmissionUnit", "int"),
    ("SupplementalOxygenReceived", "int"),
]
YES_OR_NO = [(1065, "Yes"), (1066, "No")]


def covid_assessment_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                            dedupe: bool = True) -> DataFrame:
    """Booster, verification, test and admission as known up to each assessment, at the patient's site."""
    site = _at_sites(patients.patient_header(src, cfg).select("PatientPK", "SiteCode"), sites)
    rows = _extract(src, cfg, covid.covid_assessments).join(site, "PatientPK", "inner")
    out = rows.withColumns({
        "ReceivedCOVID19Vaccine": decode("ReceivedCOVID19Vaccine", YES_OR_NO), "BoosterGiven": decode("BoosterGiven", YES_OR_NO),
        "VaccineVerification": decode("VaccineVerification", [(covid.VERIFIED, "Yes")]),
        "BoosterVaccine": decode(F.col("BoosterVaccine").cast("string"), VACCINES)})
    return _finish(out, COVID_ASSESSMENT_EXPORT, "VisitID", True, dedupe)


DEFAULTER_TRACING_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("FacilityName", "string"),
    ("VisitID", "bigint"), ("VisitDate", "timestamp_ntz"), ("EncounterId", "bigint"),
    ("TracingType", "string"), ("TracingOutcome", "string"), ("AttemptNumber", "int"),
    ("IsFinalTrace", "int"), ("TrueStatus", "string"), ("CauseOfDeath", "string"), ("Comments", "string"),
    ("BookingDate", "string"),
]


def defaulter_tracing_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                             dedupe: bool = True) -> DataFrame:
    d = _at_sites(_extract(src, cfg, forms.defaulter_tracing_extract), sites)
    out = d.withColumn("BookingDate", F.date_format("BookingDate", "yyyy-MM-dd"))
    return _finish(out, DEFAULTER_TRACING_EXPORT, "VisitID", True, dedupe)


GBV_EXPORT = [
    ("patientPK", "bigint"), ("siteCode", "int"), ("patientID", "string"), ("FacilityName", "string"),
    ("visitID", "bigint"), ("visitDate", "timestamp_ntz"), ("ipv", "string"), ("physicalIPV", "string"),
    ("emotionalIPV", "string"), ("sexualIPV", "string"), ("ipvRelationship", "string"),
]


def gbv_screening_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                         dedupe: bool = True) -> DataFrame:
    g = _at_sites(_extract(src, cfg, forms.gbv_screening_extract), sites)
    out = g.select(
        F.col("PatientPK").alias("patientPK"), F.col("SiteCode").alias("siteCode"),
        F.col("PatientID").alias("patientID"), "FacilityName", F.col("VisitID").alias("visitID"),
        F.col("VisitDate").alias("visitDate"),
        *[yes_no(src_col, "Yes", "NO").alias(out_col) for src_col, out_col in [
            ("IPV", "ipv"), ("PhysicalIPV", "physicalIPV"), ("EmotionalIPV", "emotionalIPV"),
            ("SexualIPV", "sexualIPV"), ("IPVRelationship", "ipvRelationship")]],
    )
    return _finish(out, GBV_EXPORT, "visitID", True, dedupe)


# Answer labels of the last Morisky item (how often pills are hard to remember).
MORISKY_FREQUENCY = [(0.0, "Never/Rarely"), (0.25, "Once in a while"), (0.5, "Sometimes"),
                     (0.75, "Usually"), (1.0, "All the time")]
MORISKY_BANDS = [(0, 0.25, "Good"), (0.5, 2, "Inadequate"), (3, 8, "Poor")]
ADHERENCE_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("VisitID", "bigint"),
    ("VisitDate", "timestamp_ntz"), ("SessionNumber", "int"), ("FirstSessionDate", "timestamp_ntz"),
    ("MMAS4_1", "string"), ("MMAS4_2", "string"), ("MMAS4_3", "string"), ("MMAS4_4", "string"),
    ("MMSA8_1", "string"), ("MMSA4_2", "string"), ("MMSA4_3", "string"), ("MMSA4_4", "string"),
    ("MMSAScore", "double"), ("MMSAScoreCategory", "string"),
]


def adherence_counselling_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                                 enabled: bool = True, dedupe: bool = True) -> DataFrame:
    a = _at_sites(_extract(src, cfg, forms.adherence_counselling_extract), sites)
    items = ["MMAS4_1", "MMAS4_2", "MMAS4_3", "MMAS4_4", "MMSA8_1", "MMSA4_2", "MMSA4_3"]
    out = a.select(
        "PatientPK", "SiteCode", "PatientID", "VisitID", "VisitDate", "SessionNumber", "FirstSessionDate",
        *[yes_no(c).alias(c) for c in items],
        decode(F.col("MMSA4_4").cast("double"), MORISKY_FREQUENCY).alias("MMSA4_4"), "MMSAScore",
        band("MMSAScore", MORISKY_BANDS, "Unknown").alias("MMSAScoreCategory"),
    )
    return _finish(out, ADHERENCE_EXPORT, "VisitID", enabled, dedupe)


PHQ9_ITEM_LABELS = [(0, "Not at all"), (1, "Several days"), (2, "More than half"), (3, "Nearly everyday")]
PHQ9_BANDS = [(0, 4, "Depression unlikely"), (5, 9, "Mild depression"), (10, 14, "Moderate depression"),
              (15, 19, "Moderate severe depression"), (20, 27, "Severe depression")]
DEPRESSION_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("VisitID", "bigint"),
    ("VisitDate", "timestamp_ntz"), *[(f"PHQ9_{i}", "string") for i in range(1, 10)],
    ("PHQ9Score", "int"), ("PHQ9Rating", "string"),
]


def depression_screening_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                                enabled: bool = True, dedupe: bool = True) -> DataFrame:
    d = _at_sites(_extract(src, cfg, forms.depression_screening_extract), sites)
    out = d.select(
        "PatientPK", "SiteCode", "PatientID", "VisitID", "VisitDate",
        *[decode(f"PHQ9_{i}", PHQ9_ITEM_LABELS).alias(f"PHQ9_{i}") for i in range(1, 10)],
        "PHQ9Score", band("PHQ9Score", PHQ9_BANDS).alias("PHQ9Rating"),
    )
    return _finish(out, DEPRESSION_EXPORT, "VisitID", enabled, dedupe)


TB_EXPORT_FLAGS = [("OnTBDrugs", "onTBDrugs"), ("OnIPT", "onIPT"), ("EverOnIPT", "everOnIPT"),
                   ("Cough", "cough"), ("Fever", "fever"), ("NoticeableWeightLoss", "noticeableWeightLoss"),
                   ("NightSweats", "nightSweats"), ("EvaluatedForIPT", "evaluatedForIPT")]
TB_EXPORT = [
    ("patientPK", "bigint"), ("siteCode", "int"), ("patientID", "string"), ("facilityName", "string"),
    ("visitID", "bigint"), ("visitDate", "timestamp_ntz"), *[(o, "string") for _, o in TB_EXPORT_FLAGS],
    ("tbScreening", "string"),
]


def tb_screening_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                        enabled: bool = True, dedupe: bool = True) -> DataFrame:
    t = _at_sites(_extract(src, cfg, forms.tb_screening_extract), sites)
    out = t.select(
        F.col("PatientPK").alias("patientPK"), F.col("SiteCode").alias("siteCode"),
        F.col("PatientID").alias("patientID"), F.col("FacilityName").alias("facilityName"),
        F.col("VisitID").alias("visitID"), F.col("VisitDate").alias("visitDate"),
        *[yes_no(s).alias(o) for s, o in TB_EXPORT_FLAGS], F.col("TBScreening").alias("tbScreening"),
    )
    return _finish(out, TB_EXPORT, "visitID", enabled, dedupe)


# Drinking-frequency answers (to concept 5319) and their labels.
DRINKING_FREQUENCY = [(1090, "Never"), (1091, "Monthly or less"), (1092, "2 to 4 times a month"),
                      (1093, "2 to 3 times a week"), (1094, "4 or More Times a Week"),
                      (1095, "4 or More Times a Week")]
ALCOHOL_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("VisitID", "bigint"),
    ("VisitDate", "timestamp_ntz"), ("DrinkingAlcohol", "string"), ("Smoking", "int"), ("DrugUse", "int"),
]


def alcohol_screening_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                             enabled: bool = True, dedupe: bool = True) -> DataFrame:
    a = _at_sites(_extract(src, cfg, forms.alcohol_screening_extract), sites)
    out = a.withColumn("DrinkingAlcohol", decode("DrinkAlcohol", DRINKING_FREQUENCY))
    return _finish(out, ALCOHOL_EXPORT, "VisitID", enabled, dedupe)


CONTACT_SEX = [(1, "Male"), (2, "Female")]
MARITAL_STATUS = [(5555, "Married monogamous"), (6290, "Married polygamous"), (1058, "Divorced"),
                  (1059, "Widowed"), (1057, "Single"), (1175, "N/A (Child)")]
RELATIONSHIP = [(970, "Mother"), (971, "Father"), (972, "Sibling"), (1565, "Child"),
                (1669, "Sexual partner-spouse"), (1670, "Sexual partner-other"), (7246, "Co-wife"),
                (105, "Injectable drug user")]
IPV_OUTCOME = [(9303, "Sexual"), (1789, "Physical"), (7020, "Emotional"), (1107, "No IPV"),
               (1175, "N/A (Child)")]
PNS_APPROACH = [(11734, "Dual referral"), (11733, "Provider referral"), (9025, "Contract referral"),
                (10648, "Passive referral")]
CONTACT_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("VisitID", "bigint"),
    ("VisitDate", "timestamp_ntz"), ("PartnerPersonID", "string"), ("ContactAge", "int"),
    ("ContactSex", "string"), ("ContactMaritalStatus", "string"), ("RelationshipWithPatient", "string"),
    ("IpvScreeningOutcome", "string"), ("PnsApproach", "string"),
]


def contact_listing_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                           enabled: bool = True, dedupe: bool = True) -> DataFrame:
    c = _at_sites(_extract(src, cfg, forms.contact_listing_extract), sites)
    if dedupe:
        c = _highest(c, "VisitID", "obs_group_id")
    out = c.select(
        "PatientPK", "SiteCode", "PatientID", "VisitID", "VisitDate",
        F.coalesce("PartnerPersonID", F.lit("")).alias("PartnerPersonID"), "ContactAge",
        decode("ContactSex", CONTACT_SEX).alias("ContactSex"),
        decode("ContactMaritalStatus", MARITAL_STATUS).alias("ContactMaritalStatus"),
        decode("RelationshipWithPatient", RELATIONSHIP).alias("RelationshipWithPatient"),
        decode("IpvScreeningOutcome", IPV_OUTCOME).alias("IpvScreeningOutcome"),
        decode("PnsApproach", PNS_APPROACH).alias("PnsApproach"),
    )
    return _finish(out, CONTACT_EXPORT, None, enabled)


ALLERGIES_EXPORT = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("VisitID", "bigint"),
    ("VisitDate", "timestamp_ntz"), ("ChronicIllness", "string"), ("knownAllergies", "string"),
    ("AllergyCausativeAgent", "string"), ("AllergicReaction", "string"), ("Skin", "string"),
    ("ENT", "string"), ("Chest", "string"), ("CVS", "string"), ("Abdomen", "string"), ("CNS", "string"),
    ("Genitourinary", "string"),
]


def allergies_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                     enabled: bool = True, dedupe: bool = True) -> DataFrame:
    a = _at_sites(_extract(src, cfg, forms.allergies_chronic_illness_extract), sites)
    out = a.withColumn("PatientID", _fallback()) \
        .withColumn("knownAllergies", yes_no("knownAllergies", "Yes", "No"))
    return _finish(out, ALLERGIES_EXPORT, "VisitID", enabled, dedupe)


OVC_RENAMES = [("PatientPK", "patientPK"), ("SiteCode", "siteCode"), ("PatientID", "patientID"),
               ("FacilityName", "facilityName"), ("VisitID", "visitID"), ("VisitDate", "visitDate"),
               ("OVCEnrollmentDate", "ovcEnrollmentDate"), ("RelationshipToClient", "relationshipToClient"),
               ("EnrolleInCPIMS", "enrolledinCPIMS"), ("CPIMSUniqueIdentifier", "cpimsUniqueIdentifier"),
               ("PartnerOfferingOVCServices", "partnerOfferingOVCServices"), ("OVCExitReason", "ovcExitReason"),
               ("ExitDate", "exitDate")]
_OVC_TYPES = dict(forms.OVC_COLUMNS)
OVC_EXPORT = [(o, _OVC_TYPES[s]) for s, o in OVC_RENAMES]


def ovc_visits_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                      enabled: bool = True, dedupe: bool = True) -> DataFrame:
    o = _at_sites(_extract(src, cfg, forms.ovc_visits_extract), sites)
    out = o.select(*[F.col(s).alias(t) for s, t in OVC_RENAMES])
    return _finish(out, OVC_EXPORT, "visitID", enabled, dedupe)


# Adolescent (OTZ) visit columns: extract name -> docket name.
OTZ_RENAMES = [("PatientPK", "patientPK"), ("SiteCode", "siteCode"), ("PatientID", "patientID"),
               ("FacilityName", "facilityName"), ("VisitID", "visitID"), ("VisitDate", "visitDate"),
               ("OTZEnrollmentDate", "otzEnrollmentDate"), ("TransferInStatus", "transferInStatus"),
               ("ModulesPreviouslyCovered", "modulesPreviouslyCovered"),
               ("ModulesCompletedToday", "modulesCompletedToday"),
               ("SupportGroupInvolvement", "supportGroupInvolvement"), ("Remarks", "remarks"),
               ("TransitionAttritionReason", "transitionAttritionReason"), ("OutcomeDate", "outcomeDate")]


def otz_visits_export(visits: DataFrame, sites: Sites = None, enabled: bool = True) -> DataFrame:
    """Adolescent programme visits from a caller-supplied table, renamed to camel case.

    ``delivery.adolescent_visits`` gives such a table. Missing columns come
    out NULL. One row per visit, the smallest by its columns.
    """
    v = _at_sites(visits, sites)
    present = set(v.columns)
    out = v.select(*[(F.col(s) if s in present else F.lit(None)).alias(t) for s, t in OTZ_RENAMES])
    types = {"patientPK": "bigint", "siteCode": "int", "visitID": "bigint", "visitDate": "timestamp_ntz",
             "otzEnrollmentDate": "timestamp_ntz", "outcomeDate": "timestamp_ntz"}
    return _finish(out, [(t, types.get(t, "string")) for _, t in OTZ_RENAMES], "visitID", enabled)


ADVERSE_EVENTS_EXPORT = [
    ("PatientPK", "bigint"), ("PatientID", "string"), ("SiteCode", "int"), ("AdverseEvent", "string"),
    ("AdverseEventStartDate", "timestamp_ntz"), ("AdverseEventEndDate", "timestamp_ntz"),
    ("Severity", "string"), ("VisitDate", "timestamp_ntz"), ("AdverseEventActionTaken", "string"),
    ("AdverseEventClinicalOutcome", "string"), ("AdverseEventIsPregnant", "string"),
    ("AdverseEventCause", "string"), ("AdverseEventRegimen", "string"),
]


def adverse_events_export(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None,
                          enabled: bool = True, dedupe: bool = False) -> DataFrame:
    """Every placeholder row of the selected sites (``dedupe`` keeps one per patient)."""
    a = _at_sites(_extract(src, cfg, clinical.adverse_events_extract), sites)
    return _finish(a, ADVERSE_EVENTS_EXPORT, "PatientPK", enabled, dedupe)


def facility_metrics_docket(src: Sources, cfg: ReportConfig = ReportConfig(), sites: Sites = None) -> DataFrame:
    """The indicators of the run's reporting month."""
    return indicators.facility_metrics_export(src, *indicators.month_ends(cfg.as_of), sites=sites)


# Every docket in delivery order: name -> builder(src, cfg, sites).
DOCKETS = {
    "patients_export": patients_export,
    "patient_status_export": patient_status_export,
    "patient_art_export": patient_art_export,
    "visits_export": visits_export,
    "pharmacy_export": pharmacy_export,
    "labs_export": labs_export,
    "baselines_export": baselines_export,
    "covid_export": covid_export,
    "covid_assessment_export": covid_assessment_export,
    "defaulter_tracing_export": defaulter_tracing_export,
    "gbv_screening_export": gbv_screening_export,
    "adherence_counselling_export": adherence_counselling_export,
    "depression_screening_export": depression_screening_export,
    "tb_screening_export": tb_screening_export,
    "alcohol_screening_export": alcohol_screening_export,
    "contact_listing_export": contact_listing_export,
    "allergies_export": allergies_export,
    "ovc_visits_export": ovc_visits_export,
    "adverse_events_export": adverse_events_export,
    "facility_metrics_export": facility_metrics_docket,
}

# Dockets that show labels: the extract that holds the codes behind them, and the docket's columns.
CODED_DOCKETS = {
    "covid_export": (covid.covid_vaccination_history, COVID_EXPORT),
    "covid_assessment_export": (covid.covid_assessments, COVID_ASSESSMENT_EXPORT),
    "gbv_screening_export": (forms.gbv_screening_extract, GBV_EXPORT),
    "adherence_counselling_export": (forms.adherence_counselling_extract, ADHERENCE_EXPORT),
    "depression_screening_export": (forms.depression_screening_extract, DEPRESSION_EXPORT),
    "tb_screening_export": (forms.tb_screening_extract, TB_EXPORT),
    "alcohol_screening_export": (forms.alcohol_screening_extract, ALCOHOL_EXPORT),
    "contact_listing_export": (forms.contact_listing_extract, CONTACT_EXPORT),
    "allergies_export": (forms.allergies_chronic_illness_extract, ALLERGIES_EXPORT),
}
# Docket columns whose codes have another name in the extract.
CODE_NAMES = {"DrinkingAlcohol": "DrinkAlcohol", "MMSAScoreCategory": "MMSAScore"}


def coded_docket(src: Sources, cfg: ReportConfig, name: str) -> DataFrame:
    """All rows of a docket at all sites, with the recorded codes where the docket shows labels."""
    build, columns = CODED_DOCKETS[name]
    rows = _extract(src, cfg, build)
    if name.startswith("covid"):  # reported at the patient's site, not at that of the assessment
        rows = rows.drop("SiteCode").join(patients.patient_header(src, cfg).select("PatientPK", "SiteCode", "FacilityName"), "PatientPK")
    return rows.select(*[F.col(CODE_NAMES.get(c, c)).cast(kind).alias(c) for c, kind in columns])
