"""The patient extract and the person-level building blocks it joins:
latest clinical row, care status, person profile, linkage keys, regimen
names and the test-patient flag.

Everything here is one row per person, reached with aggregates that have a
map-side partial step, then joined on person_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.functions.expressions import at_midnight, soundex
from sparkcare.operators.aggregates import top_per_key
from sparkcare.operators.dimensions import bounded_broadcast, concept_names, site_map
from sparkcare.operators.selection import TRANSIT_VISIT_TYPES, care_status, repair_dates
from sparkcare.session import checkpointed
from sparkcare.sources.loader import Sources

# Person attribute and identifier type codes.
ATTR_TEST_PATIENT, ATTR_OCCUPATION, ATTR_EDUCATION = 28, 42, 73
ID_CLINIC_NUMBER, ID_UNIVERSAL, ID_MATERNAL, ID_INFANT = 28, 3, 8, 38
CONCEPT_OTHER_NON_CODED = 5622


# Timeline columns that the care status needs, and those that the patient extract adds.
STATUS_COLUMNS = ["person_id", "encounter_datetime", "encounter_id", "date_created", "location_id",
                  "last_non_transit_location_id", "visit_type", "death_date", "transfer_out_date", "rtc_date"]
TREATMENT_COLUMNS = ["enrollment_date", "arv_first_regimen", "arv_first_regimen_start_date", "cur_arv_meds",
                     "cur_arv_line", "cur_arv_line_strict"]


def latest_clinical_rows(hiv_summary: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each person's latest clinical timeline row.

    The upstream timeline marks the latest clinical row with a NULL
    next_clinical_datetime_hiv; among several such rows the latest
    encounter_datetime, then the highest encounter_id, then the latest
    date_created wins (exact repeats collapse). Only ``columns`` are read if given.
    """
    rows = hiv_summary.filter(
        (F.col("is_clinical_encounter") == 1) & F.col("next_clinical_datetime_hiv").isNull()
    )
    return top_per_key(rows.select(*columns) if columns else rows, "person_id",
                       ["encounter_datetime", "encounter_id", "date_created"])


def patient_care_status(src: Sources, cfg: ReportConfig = ReportConfig(),
                        with_row: bool = False) -> DataFrame:
    """Care status of every HIV patient at the end of ``cfg.as_of``'s month.

    One row per patient with a latest clinical row whose location maps to a
    site and whose last non-transit location is known. Transit visits are
    reported at the home site's code but the visited site's name.
    """
    def build():
        latest = latest_clinical_rows(src["hiv_summary"], STATUS_COLUMNS + (TREATMENT_COLUMNS if with_row else []))
        sites = site_map(src["locations"])
        here = sites.select("location_id", F.col("mfl_code").alias("_here_code"),
                            F.col("facility_name").alias("FacilityName"),
                            F.col("state_province").alias("Region"))
        home = sites.select(F.col("location_id").alias("last_non_transit_location_id"),
                            F.col("mfl_code").alias("_home_code"))
        rows = (
            latest.join(here, "location_id", "inner")
            .filter(F.col("_here_code").isNotNull())
            .join(home, "last_non_transit_location_id", "inner")
        )
        transit = F.col("visit_type").isin(list(TRANSIT_VISIT_TYPES))
        return rows.select(
            "*",
            F.col("person_id").alias("PatientPK"),
            F.when(transit, F.col("_home_code")).otherwise(F.col("_here_code")).alias("SiteCode"),
            F.col("encounter_datetime").alias("LastVisit"),
            care_status("death_date", "transfer_out_date", "rtc_date", "encounter_datetime",
                        cfg.as_of).alias("StatusAtCCC"),
        )

    full = src.memo(f"care_status:{cfg.as_of}:{with_row}", build)
    if with_row:
        return full
    return full.select("PatientPK", "SiteCode", "FacilityName", "LastVisit", "rtc_date", "StatusAtCCC")


def care_status_counts(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Patients per site and care status at month end."""
    return (
        patient_care_status(src, cfg)
        .groupBy("SiteCode", "StatusAtCCC")
        .agg(F.count_distinct("PatientPK").alias("patients"))
    )


def test_patients(src: Sources) -> DataFrame:
    """People flagged as test patients (attribute 28 = 'true', any case)."""
    return (
        src["person_attribute"]
        .filter((F.col("voided") == 0) & (F.col("person_attribute_type_id") == ATTR_TEST_PATIENT)
                & (F.lower(F.col("value")) == "true"))
        .select("person_id")
        .distinct()
    )


def _smallest_by_type(df: DataFrame, key: str, type_col: str, value_col: str,
                      types: dict[int, str]) -> DataFrame:
    """One row per person: the smallest non-voided value of each type, pivoted."""
    return (
        df.filter((F.col("voided") == 0) & F.col(type_col).isin(list(types)))
        .groupBy(F.col(key).alias("person_id"))
        .agg(*[F.min(F.when(F.col(type_col) == t, F.col(value_col))).alias(name)
               for t, name in types.items()])
    )


def identifiers(src: Sources) -> DataFrame:
    """person_id -> clinic_number (dashes removed), infant_id, mnch_id."""
    def build():
        ids = _smallest_by_type(
            src["patient_identifier"], "patient_id", "identifier_type", "identifier",
            {ID_CLINIC_NUMBER: "_clinic", ID_INFANT: "infant_id", ID_MATERNAL: "_mat", ID_UNIVERSAL: "_univ"},
        )
        return ids.select(
            "person_id",
            F.replace(F.col("_clinic"), F.lit("-"), F.lit("")).alias("clinic_number"),
            "infant_id",
            F.coalesce("_mat", "_univ").alias("mnch_id"),
        )
    return src.memo("identifiers", build)


def _named_attribute(attr: DataFrame, names: DataFrame, col: str) -> DataFrame:
    code = F.col(f"_{col}").try_cast("int")
    joined = attr.withColumn("_code", F.when(code != CONCEPT_OTHER_NON_CODED, code))
    return joined.join(names.withColumnRenamed("concept_id", "_code"), "_code", "left") \
        .withColumnRenamed("concept_name", col).drop("_code", f"_{col}")


def attributes(src: Sources) -> DataFrame:
    """person_id -> occupation and education names (NULL for 'other', unknown or non-numeric)."""
    def build():
        attr = _smallest_by_type(src["person_attribute"], "person_id", "person_attribute_type_id", "value",
                                 {ATTR_OCCUPATION: "_occupation", ATTR_EDUCATION: "_education"})
        names = concept_names(src["concepts"])
        out = _named_attribute(attr, names, "occupation")
        return _named_attribute(out, names, "education")
    return src.memo("attributes", build)


def person_profile(src: Sources) -> DataFrame:
    """One row per person: gender, birthdate, ids, occupation and education."""
    person = src["person"].select(
        "person_id",
        F.when(F.col("voided") == 0, F.col("gender")).alias("gender"),
        F.when(F.col("voided") == 0, F.col("birthdate")).alias("birthdate"),
    )
    return (
        person.join(identifiers(src), "person_id", "left")
        .join(attributes(src), "person_id", "left")
        .select("person_id", "gender", "birthdate", "clinic_number", "infant_id", "mnch_id",
                "occupation", "education")
    )


def linkage_keys(src: Sources) -> DataFrame:
    """Record-linkage key Pkv per non-voided person.

    gender || given name || Soundex(given) || Soundex(family) || birth year,
    from the person's non-voided name with the smallest id; NULL if any
    part is missing.
    """
    names = top_per_key(
        src["person_name"].filter(F.col("voided") == 0)
        .select("person_id", "person_name_id", "given_name", "family_name"),
        "person_id", ["person_name_id"], latest=False,
    )
    person = src["person"].filter(F.col("voided") == 0).select("person_id", "gender", "birthdate")
    joined = person.join(names, "person_id", "left")
    pkv = F.concat(
        F.col("gender"), F.col("given_name"), soundex(F.col("given_name")),
        soundex(F.col("family_name")), F.date_format(F.col("birthdate"), "yyyy"),
    )
    return joined.select("person_id", pkv.alias("Pkv"))


def regimen_names(src: Sources) -> DataFrame:
    """Each distinct stored regimen (drug codes joined by '##') -> drug names joined by ' + '.

    Works on the distinct regimen texts only (one scan of the timeline), so
    the explode and the join to drug names touch a small table; callers join
    the result back by text. A text without items keeps its row via the
    outer explode and gets ''.
    """
    def build():
        codes = (
            src["hiv_summary"]
            .select(F.explode(F.array("arv_first_regimen", "cur_arv_meds")).alias("codes"))
            .filter(F.col("codes").isNotNull())
            .distinct()
        )
        items = codes.select("codes", F.posexplode_outer(F.split(F.col("codes"), "##")).alias("pos", "item")) \
            .withColumn("item", F.trim(F.col("item")))
        names = concept_names(src["concepts"])
        named = items.join(names, F.col("item").try_cast("int") == F.col("concept_id"), "left").select(
            "codes", "pos",
            F.when(F.col("item") != "", F.coalesce(F.col("concept_name"), F.col("item"))).alias("name"))
        kept = F.collect_list(F.when(F.col("name").isNotNull(), F.struct("pos", "name")))
        return named.groupBy("codes").agg(
            F.array_join(F.transform(F.array_sort(kept), lambda x: x["name"]), " + ").alias("names"))
    return src.memo("regimen_names", build)


def with_regimen_names(df: DataFrame, src: Sources, codes_col: str, out: str) -> DataFrame:
    """Add ``out`` = regimen names of ``codes_col`` (NULL when the codes are NULL).

    Many rows share few regimens, so a join by their text would put all
    patients on one regimen in one task. The names are written once and
    broadcast if there are as few of them as expected.
    """
    names = src.memo("regimen_lookup", lambda: bounded_broadcast(checkpointed(regimen_names(src)))).alias("_regimen")
    joined = df.join(names, F.col(codes_col) == F.col("_regimen.codes"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.col("_regimen.names").alias(out))


PATIENTS_COLUMNS = [
    ("Pkv", "string"), ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"),
    ("Emr", "string"), ("Project", "string"), ("FacilityName", "string"), ("FacilityID", "int"),
    ("Gender", "string"), ("DOB", "timestamp_ntz"), ("RegistrationDate", "timestamp_ntz"),
    ("RegistrationAtCCC", "timestamp_ntz"), ("DateConfirmedHIVPositive", "timestamp_ntz"),
    ("Region", "string"), ("LastVisit", "timestamp_ntz"), ("StatusAtCCC", "string"),
    ("arv_first_regimen_start_date", "date"), ("rtc_date", "date"), ("arv_first_regimen", "string"),
    ("arv_start_date", "date"), ("cur_arv_meds", "string"), ("cur_arv_line_strict", "int"),
    ("cur_arv_line", "int"), ("PopulationType", "string"), ("Occupation", "string"),
    ("DateCreated", "timestamp_ntz"),
]


def patients_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The patient extract: one row per patient with a care status."""
    from sparkcare.sources.sinks import conform

    def build():
        status = patient_care_status(src, cfg, with_row=True)
        person = src["person"].filter(F.col("voided") == 0) \
            .select("person_id", F.col("gender").alias("Gender"), F.col("birthdate").alias("_dob"))
        rows = (
            status.join(linkage_keys(src), "person_id", "left")
            .join(identifiers(src).select("person_id", F.col("clinic_number").alias("PatientID")),
                  "person_id", "left")
            .join(person, "person_id", "left")
            .join(attributes(src).select("person_id", F.col("occupation").alias("Occupation")),
                  "person_id", "left")
        )
        rows = with_regimen_names(rows, src, "arv_first_regimen", "_first_names")
        rows = with_regimen_names(rows, src, "cur_arv_meds", "_cur_names")
        dob = F.col("_dob").cast("timestamp_ntz")
        registered = repair_dates("enrollment_date", dob)
        art_start = F.to_date(F.coalesce("arv_first_regimen_start_date", "enrollment_date"))
        out = rows.select(
            "Pkv", "PatientPK", "SiteCode", "PatientID",
            F.lit(cfg.emr).alias("Emr"), F.lit(cfg.project).alias("Project"),
            "FacilityName", F.col("SiteCode").alias("FacilityID"), "Gender", dob.alias("DOB"),
            registered.alias("RegistrationDate"), registered.alias("RegistrationAtCCC"),
            registered.alias("DateConfirmedHIVPositive"), "Region",
            at_midnight("LastVisit").alias("LastVisit"), "StatusAtCCC",
            art_start.alias("arv_first_regimen_start_date"), F.to_date("rtc_date").alias("rtc_date"),
            F.when(F.col("_first_names").isNull() | (F.col("_first_names") == ""), F.lit("unknown"))
            .otherwise(F.col("_first_names")).alias("arv_first_regimen"),
            art_start.alias("arv_start_date"), F.col("_cur_names").alias("cur_arv_meds"),
            "cur_arv_line_strict", "cur_arv_line",
            F.lit("GeneralPopulation").alias("PopulationType"), "Occupation",
            F.lit(cfg.run_ts).alias("DateCreated"),
        )
        return conform(out, PATIENTS_COLUMNS)
    return src.memo(f"patients_extract:{cfg}", build)


def patient_header(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """PatientPK, PatientID, SiteCode and FacilityName of every patient in the patient extract.

    Read from the written extract when there is one; otherwise built from
    the care status and the clinic numbers alone, which is the same rows
    without the joins the full extract needs for its other columns.
    """
    key = f"patients_extract:{cfg}"
    if src.has(key):
        return src.memo(key, lambda: None).select("PatientPK", "PatientID", "SiteCode", "FacilityName")
    status = patient_care_status(src, cfg).select("PatientPK", "SiteCode", "FacilityName")
    ids = identifiers(src).select(F.col("person_id").alias("PatientPK"), F.col("clinic_number").alias("PatientID"))
    return status.join(ids, "PatientPK", "left").select("PatientPK", "PatientID", "SiteCode", "FacilityName")
