"""How care went on over time: interruptions, monthly care statuses, high
viral loads and what became of exposed infants.

Windows run over a person's days or months, never over single rows, so the
largest partition is bounded by the length of the record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.functions.expressions import add_days
from sparkcare.operators.dimensions import site_map
from sparkcare.operators.selection import TRANSIT_VISIT_TYPES, care_status
from sparkcare.plans.clinical import OUTREACH_ENCOUNTER_TYPE, labs_extract
from sparkcare.plans.forms import adherence_counselling_extract
from sparkcare.plans.mnch import PCR_TESTS
from sparkcare.plans.patients import patient_header
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

#: Days past the expected return after which a patient counts as away.
GRACE_DAYS = 28
#: A viral load from here on is high.
HIGH_VIRAL_LOAD = 1000
POSITIVE, NEGATIVE = 703, 664

INTERRUPTION_COLUMNS = [
    ("person_id", "bigint"), ("last_visit", "date"), ("expected_return", "date"), ("return_visit", "date"), ("days_late", "int"),
    ("location_id", "int"), ("tracing_attempts", "bigint"), ("first_tracing", "date"), ("outcome", "string"),
]


def care_interruptions(src: Sources, as_of: dt.date = ReportConfig.as_of) -> DataFrame:
    """Every time a patient stayed away more than 28 days past the expected return, up to ``as_of``."""
    rows = src["hiv_summary"].select("person_id", "encounter_id", "encounter_type", "encounter_datetime", "location_id", "rtc_date",
                                     "death_date", "transfer_out_date", F.to_date("encounter_datetime").alias("day")).filter(F.col("day") <= F.lit(as_of))
    seen = F.col("encounter_type") != OUTREACH_ENCOUNTER_TYPE
    days = rows.groupBy("person_id", "day").agg(
        F.max(F.when(seen, F.to_date(F.coalesce("rtc_date", add_days("encounter_datetime", GRACE_DAYS))))).alias("expected_return"),
        F.min(F.when(seen, F.col("location_id"))).alias("location_id"), F.max(seen).alias("visited"))
    by_person = Window.partitionBy("person_id").orderBy("day")
    visit_day = F.when(F.col("visited"), F.col("day"))
    days = days.withColumn("return_visit", F.min(visit_day).over(by_person.rowsBetween(1, Window.unboundedFollowing))) \
        .withColumn("last_visit", F.max(visit_day).over(by_person.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A tracing day belongs to the visit before it; one that is a visit day too belongs to none.
    traced = rows.filter(~seen).select("person_id", "day", "encounter_id").join(
        days.filter(~F.col("visited")).select("person_id", "day", "last_visit"), ["person_id", "day"]) \
        .groupBy("person_id", "last_visit").agg(F.count_distinct("encounter_id").alias("tracing_attempts"), F.min("day").alias("first_tracing"))
    ends = rows.groupBy("person_id").agg(F.count("death_date").alias("deaths"), F.count("transfer_out_date").alias("transfers"))
    away = days.filter("visited").withColumn("days_late", F.datediff(F.coalesce("return_visit", F.lit(as_of)), "expected_return")) \
        .filter(F.col("days_late") > GRACE_DAYS)
    outcome = (F.when(F.col("return_visit").isNotNull(), F.lit("returned")).when(F.col("deaths") > 0, F.lit("dead"))
               .when(F.col("transfers") > 0, F.lit("transfer_out")).otherwise(F.lit("lost")))
    out = away.join(traced, ["person_id", "last_visit"], "left").join(ends, "person_id").withColumns({
        "tracing_attempts": F.coalesce("tracing_attempts", F.lit(0)), "outcome": outcome})
    return conform(out, INTERRUPTION_COLUMNS)


STATUS_HISTORY_COLUMNS = [
    ("PatientPK", "bigint"), ("endDate", "date"), ("SiteCode", "int"), ("StatusAtCCC", "string"), ("PreviousStatus", "string"),
    ("LastVisit", "timestamp_ntz"), ("rtc_date", "timestamp_ntz"), ("OnART", "int"),
]
#: Of several rows of one visit, the smallest in these columns counts.
VISIT_COLUMNS = ["location_id", "last_non_transit_location_id", "visit_type", "rtc_date", "death_date", "transfer_out_date", "cur_arv_meds"]


def care_status_history(src: Sources, as_of: dt.date = ReportConfig.as_of) -> DataFrame:
    """Care status of every patient at each month end from the first clinical visit to ``as_of``'s month.

    A month without visits shows the latest visit before it. One row per
    month is kept of each patient's visits and then repeated until the next.
    """
    month = F.trunc("encounter_datetime", "month")
    rows = src["hiv_summary"].filter((F.col("is_clinical_encounter") == 1) & (month <= F.lit(as_of))).select(
        "person_id", month.alias("month"), "encounter_datetime", "encounter_id", "date_created", *VISIT_COLUMNS)
    age = [-F.unix_micros(F.col("encounter_datetime").cast("timestamp")), -F.col("encounter_id"),
           -F.coalesce(F.unix_micros(F.col("date_created").cast("timestamp")), F.lit(-2 ** 62))]
    latest = rows.groupBy("person_id", "month").agg(F.min(F.struct(
        *[a.alias(f"age{i}") for i, a in enumerate(age)], F.struct(*VISIT_COLUMNS, "encounter_datetime").alias("visit"))).alias("first"))
    following = F.lead("month").over(Window.partitionBy("person_id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.trunc(F.lit(as_of), "month"))
    months = latest.withColumn("until", until).select(
        "person_id", "first.visit.*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"))

    sites = site_map(src["locations"])
    here = sites.select("location_id", F.col("mfl_code").alias("here")).filter(F.col("here").isNotNull())
    home = sites.select(F.col("location_id").alias("last_non_transit_location_id"), F.col("mfl_code").alias("home"))
    status = months.join(here, "location_id").join(home, "last_non_transit_location_id").select(
        F.col("person_id").alias("PatientPK"), F.last_day("month").alias("endDate"),
        F.when(F.col("visit_type").isin(*TRANSIT_VISIT_TYPES), F.col("home")).otherwise(F.col("here")).alias("SiteCode"),
        care_status("death_date", "transfer_out_date", "rtc_date", "encounter_datetime", F.last_day("month")).alias("StatusAtCCC"),
        F.col("encounter_datetime").alias("LastVisit"), "rtc_date", F.col("cur_arv_meds").isNotNull().cast("int").alias("OnART"))
    before = Window.partitionBy("PatientPK").orderBy("endDate")
    one_month = F.lag("endDate").over(before) == F.last_day(F.add_months("endDate", -1))
    return conform(status.withColumn("PreviousStatus", F.when(one_month, F.lag("StatusAtCCC").over(before))), STATUS_HISTORY_COLUMNS)


VIRAL_LOAD_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("StartDate", "date"), ("StartResult", "int"), ("RepeatDate", "date"),
    ("RepeatResult", "int"), ("SuppressedDate", "date"), ("Sessions", "bigint"), ("FirstSession", "date"), ("Outcome", "string"),
]


def viral_load_followup(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """One row per time that a patient's viral load was high: repeat test, counselling and whether it was suppressed again."""
    results = labs_extract(src, cfg).filter((F.col("TestName") == "VL") & F.col("TestResult").isNotNull()) \
        .groupBy("PatientPK", F.to_date("OrderedbyDate").alias("day")).agg(F.max("TestResult").alias("result"))
    by_patient = Window.partitionBy("PatientPK").orderBy("day")
    high = F.col("result") >= HIGH_VIRAL_LOAD
    episodes = results.select(
        "PatientPK", F.col("day").alias("StartDate"), F.col("result").alias("StartResult"), F.lag("result").over(by_patient).alias("before"),
        F.lead("day").over(by_patient).alias("RepeatDate"), F.lead("result").over(by_patient).alias("RepeatResult"),
        F.min(F.when(~high, F.col("day"))).over(by_patient.rowsBetween(1, Window.unboundedFollowing)).alias("SuppressedDate"),
    ).filter((F.col("StartResult") >= HIGH_VIRAL_LOAD) & (F.col("before").isNull() | (F.col("before") < HIGH_VIRAL_LOAD)))
    held = adherence_counselling_extract(src, cfg).select("PatientPK", F.to_date("VisitDate").alias("session"))
    sessions = held.join(episodes.select("PatientPK", "StartDate", "SuppressedDate"), "PatientPK").filter(
        (F.col("session") >= F.col("StartDate")) & (F.col("SuppressedDate").isNull() | (F.col("session") < F.col("SuppressedDate")))) \
        .groupBy("PatientPK", "StartDate").agg(F.count("*").alias("Sessions"), F.min("session").alias("FirstSession"))
    outcome = (F.when(F.col("SuppressedDate").isNotNull(), F.lit("suppressed")).when(F.col("RepeatDate").isNotNull(), F.lit("still high"))
               .otherwise(F.lit("no repeat test")))
    out = episodes.join(sessions, ["PatientPK", "StartDate"], "left").join(patient_header(src, cfg).select("PatientPK", "SiteCode"), "PatientPK")
    return conform(out.withColumns({"Sessions": F.coalesce("Sessions", F.lit(0)), "Outcome": outcome}), VIRAL_LOAD_COLUMNS)


INFANT_COLUMNS = [
    ("InfantPK", "bigint"), ("BirthDate", "date"), ("FirstTestAgeDays", "int"), ("Outcome", "string"), ("MotherPK", "bigint"),
    ("MotherOnART", "int"), ("MotherVL", "int"),
]


def infant_hiv_outcomes(src: Sources) -> DataFrame:
    """Each exposed infant's HIV outcome and age at the first test, with the mother's treatment before the birth.

    The fourth test confirms: its result decides if it is positive or negative.
    """
    order = ["encounter_datetime", "encounter_id"]

    def latest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order, column))).alias(column)

    tests = [test for test, _ in PCR_TESTS]
    infants = src["hei_summary"].groupBy(F.col("person_id").alias("InfantPK")).agg(
        *[latest(c) for t in tests for c in (t, f"{t}_date")], latest("mother_person_id"))
    born = src["person"].filter((F.col("voided") == 0) & (F.col("birthdate") != F.lit(dt.date(1900, 1, 1)))).select(
        F.col("person_id").alias("InfantPK"), F.col("birthdate").alias("BirthDate"))
    infants = infants.join(born, "InfantPK", "left").withColumnRenamed("mother_person_id", "MotherPK")

    def any_is(code: int) -> Column:
        return F.coalesce(F.greatest(*[(F.col(t) == code).cast("int") for t in tests]), F.lit(0)) == 1

    confirmed = F.col(tests[-1])
    outcome = (F.when(confirmed == POSITIVE, F.lit("positive")).when(confirmed == NEGATIVE, F.lit("negative"))
               .when(any_is(POSITIVE), F.lit("positive")).when(any_is(NEGATIVE), F.lit("negative")).otherwise(F.lit("unknown")))
    mothers = src["hiv_summary"].select(F.col("person_id").alias("MotherPK"), *order, "vl_1", F.col("cur_arv_meds").isNotNull().cast("int").alias("on_art"))
    before = infants.select("InfantPK", "MotherPK", "BirthDate").join(mothers, "MotherPK").filter(F.to_date("encounter_datetime") < F.col("BirthDate"))
    mother = before.groupBy("InfantPK").agg(F.max(F.struct("encounter_datetime", "on_art"))["on_art"].alias("MotherOnART"),
                                            latest("vl_1").alias("MotherVL"))
    age = F.datediff(F.to_date(F.least(*[F.col(f"{t}_date") for t in tests])), "BirthDate")
    return conform(infants.join(mother, "InfantPK", "left").withColumns({"Outcome": outcome, "FirstTestAgeDays": age}), INFANT_COLUMNS)
