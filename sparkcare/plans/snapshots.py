"""Period snapshots: one row per person summarising the timeline within a
reporting period. Each column independently takes the latest (or
earliest) non-NULL value, via one ``max_by``/``min_by`` aggregate per
person, which Spark pre-reduces in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.config import Period
from sparkcare.functions.expressions import UNKNOWN_DATE, add_days, whole_number_text
from sparkcare.operators.aggregates import collapse_history
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

ORDER = ["encounter_datetime", "encounter_id"]


def _between(c: str, period: Period) -> Column:
    return F.col(c).between(F.lit(period.start).cast("timestamp_ntz"), F.lit(period.end).cast("timestamp_ntz"))


CURRENT_COLUMNS = {
    "last_vl_1": "vl_1", "last_vl_1_date": "vl_1_date", "vl_2": "vl_2", "vl_2_date": "vl_2_date",
    "cd4_1_latest": "cd4_1", "cd4_1_date_latest": "cd4_1_date", "enrollment_date": "enrollment_date",
    "arv_first_regimen_start_date": "arv_first_regimen_start_date", "cur_arv_adherence": "cur_arv_adherence",
    "cur_arv_meds": "cur_arv_meds", "cur_who_stage": "cur_who_stage", "last_location": "location_id",
    "last_encounter_type": "encounter_type",
}
CURRENT_TYPES = [
    ("person_id", "bigint"), ("last_vl_1", "int"), ("last_vl_1_date", "timestamp_ntz"), ("vl_2", "int"),
    ("vl_2_date", "timestamp_ntz"), ("cd4_1_latest", "double"), ("cd4_1_date_latest", "timestamp_ntz"),
    ("enrollment_date", "timestamp_ntz"), ("arv_first_regimen_start_date", "timestamp_ntz"),
    ("cur_arv_adherence", "string"), ("cur_arv_meds", "string"), ("cur_who_stage", "int"),
    ("last_location", "int"), ("last_encounter_type", "int"),
]


def _latest_values(rows: DataFrame) -> DataFrame:
    return conform(collapse_history(rows, "person_id", ORDER, CURRENT_COLUMNS), CURRENT_TYPES)


def art_cohort_current(src: Sources, period: Period = Period()) -> DataFrame:
    """Latest clinical values of people who started ART in the period."""
    return _latest_values(src["hiv_summary"].filter(_between("arv_first_regimen_start_date", period)))


def patients_current(src: Sources, period: Period = Period()) -> DataFrame:
    """Latest clinical values of everyone with a return date on or after the period start."""
    return _latest_values(src["hiv_summary"].filter(
        F.col("rtc_date") >= F.lit(period.start).cast("timestamp_ntz")))


def patients_initial(src: Sources, period: Period = Period()) -> DataFrame:
    """First CD4, first regimen and ART-start location per person in the period."""
    rows = src["hiv_summary"].filter(_between("encounter_datetime", period))
    o = F.struct(*ORDER)
    sentinel = F.to_date("arv_first_regimen_start_date") == F.lit(UNKNOWN_DATE)
    firsts = rows.groupBy("person_id").agg(
        F.min_by("cd4_1", F.when(F.col("cd4_1").isNotNull(), o)).alias("enrollment_cd4_1"),
        F.min_by("cd4_1_date", F.when(F.col("cd4_1_date").isNotNull(), o)).alias("enrollment_cd4_1_date"),
        F.min_by("cur_arv_meds", F.when(F.col("cur_arv_meds").isNotNull(), o)).alias("first_arv_meds"),
        F.max(F.when(sentinel, o)).alias("_cutoff"),
    )
    located = rows.filter(F.col("location_id").isNotNull()).select("person_id", "location_id", o.alias("_o"))
    start_loc = located.join(firsts.select("person_id", "_cutoff"), "person_id", "inner") \
        .filter(F.col("_cutoff").isNull() | (F.col("_o") > F.col("_cutoff"))) \
        .groupBy("person_id").agg(F.min_by("location_id", "_o").alias("arv_start_location"))
    out = firsts.join(start_loc, "person_id", "left")
    return conform(out, [("person_id", "bigint"), ("enrollment_cd4_1", "double"),
                         ("enrollment_cd4_1_date", "timestamp_ntz"), ("first_arv_meds", "string"),
                         ("arv_start_location", "int")])


def second_visit(src: Sources, period: Period = Period()) -> DataFrame:
    """First clinical encounter after the ART start day within the period."""
    rows = src["hiv_summary"].filter(
        (F.col("is_clinical_encounter") == 1) & _between("encounter_datetime", period)
        & (F.to_date("encounter_datetime") > F.to_date("arv_first_regimen_start_date")))
    out = rows.groupBy("person_id").agg(
        F.min_by("scheduled_visit", F.when(F.col("scheduled_visit").isNotNull(), F.struct(*ORDER)))
        .alias("tx_second_visit_status"),
        F.min("encounter_datetime").alias("tx_second_visit_date_time"))
    return conform(out, [("person_id", "bigint"), ("tx_second_visit_status", "int"),
                         ("tx_second_visit_date_time", "timestamp_ntz")])


OUTREACH = 21


def last_outreach(src: Sources, period: Period = Period()) -> DataFrame:
    """Latest outreach encounter in the period and its latest recorded care-status code."""
    rows = src["hiv_summary"].filter((F.col("encounter_type") == OUTREACH) & _between("encounter_datetime", period))
    out = rows.groupBy("person_id").agg(
        F.max_by("patient_care_status", F.when(F.col("patient_care_status").isNotNull(), F.struct(*ORDER)))
        .alias("last_out_reach_visit_status"),
        F.max("encounter_datetime").alias("last_out_reach_visit_date"))
    return conform(out, [("person_id", "bigint"), ("last_out_reach_visit_status", "int"),
                         ("last_out_reach_visit_date", "timestamp_ntz")])


# Care-status codes of the timeline used by the loss-to-follow-up rule.
STATUS_DECEASED, STATUS_TRANSFER_OUT = 159, 9887


def ltfu_details(src: Sources, period: Period = Period()) -> DataFrame:
    """Loss-to-follow-up line list with a period-end care status."""
    rows = src["hiv_summary"].filter(_between("encounter_datetime", period))
    latest = collapse_history(rows, "person_id", ORDER, {
        "last_rtc_date": "rtc_date", "last_encounter_datetime": "encounter_datetime",
        "patient_care_status": "patient_care_status", "last_death_date": "death_date"})
    latest = latest.filter(F.col("last_rtc_date").isNotNull())
    after = add_days("last_rtc_date", 28)
    end = F.lit(period.end).cast("timestamp_ntz")
    out = latest.select(
        "person_id", "last_encounter_datetime", "last_rtc_date", after.alias("after_28"), "last_death_date",
        F.when(F.col("last_death_date") < F.col("last_encounter_datetime"), F.lit("Wrong")).otherwise(F.lit(""))
        .alias("death_status"),
        F.when((F.col("patient_care_status") == STATUS_DECEASED) | F.col("last_death_date").isNotNull(),
               F.lit("DECEASED"))
        .when(F.col("patient_care_status") == STATUS_TRANSFER_OUT, F.lit("Transfer Out"))
        .when(end > after, F.lit("LTFU")).otherwise(F.lit("Active")).alias("care_status"),
    )
    return conform(out, [("person_id", "bigint"), ("last_encounter_datetime", "timestamp_ntz"),
                         ("last_rtc_date", "timestamp_ntz"), ("after_28", "timestamp_ntz"),
                         ("last_death_date", "timestamp_ntz"), ("death_status", "string"),
                         ("care_status", "string")])


# Demographic concepts: output column and concept.
DEMOGRAPHICS = [("last_education_level", 1605), ("last_marital_status", 1054), ("last_occupation", 1972),
                ("last_number_of_siblings", 5573), ("last_child_disclosure_status", 6596),
                ("last_nutrition_status", 7369), ("last_discordant_couple", 6096)]
SIBLINGS = 5573
NOT_ANSWERS = (1175, 1067)  # not applicable, unknown


def latest_demographics(src: Sources, period: Period = Period()) -> DataFrame:
    """Latest usable demographic answers per person from forms in the period."""
    enc = src["encounter"].filter((F.col("voided") == 0) & _between("encounter_datetime", period)).select(
        "encounter_id", F.col("patient_id").alias("person_id"), "encounter_datetime")
    obs = src["obs"].filter((F.col("voided") == 0) & F.col("concept_id").isin([c for _, c in DEMOGRAPHICS]))
    usable = (F.col("concept_id") == SIBLINGS) | F.col("value_coded").isNull() | \
        ~F.col("value_coded").isin(*NOT_ANSWERS)
    value = F.when(F.col("concept_id") == SIBLINGS, whole_number_text("value_numeric")) \
        .otherwise(F.col("value_coded").cast("string"))
    answers = obs.filter(usable & value.isNotNull()).select("encounter_id", "concept_id", "obs_id", value.alias("v")) \
        .join(enc, "encounter_id", "inner")
    o = F.struct("encounter_datetime", "encounter_id")
    latest_enc = answers.groupBy("person_id", "concept_id").agg(F.max(o).alias("_latest"))
    chosen = answers.join(latest_enc, ["person_id", "concept_id"], "inner").filter(o == F.col("_latest"))
    texts = chosen.groupBy("person_id", "concept_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("obs_id", "v"))), lambda x: x["v"]),
                     " ## ").alias("v"))
    wide = texts.groupBy("person_id").agg(
        *[F.max(F.when(F.col("concept_id") == c, F.col("v"))).alias(n) for n, c in DEMOGRAPHICS])
    others = [n for n, c in DEMOGRAPHICS if c != 1605]
    out = wide.dropna(how="all", subset=others)
    return conform(out, [("person_id", "bigint"), ("last_number_of_siblings", "string"),
                         ("last_marital_status", "string"), ("last_occupation", "string"),
                         ("last_nutrition_status", "string"), ("last_child_disclosure_status", "string"),
                         ("last_discordant_couple", "string"), ("last_education_level", "string")])

