"""Delivering the site dockets and the monthly reporting run.

``site_docket_delivery`` writes every enabled docket under
``out/<export>/SiteCode=<code>/`` (Parquet, CSV or JSON), replacing
earlier output, and returns how many rows each site folder got, counted
from the written files. ``monthly_reporting_run`` first writes the patient
extract, which every other extract joins, then the other extracts, the
period snapshots and indicators, then the dockets, logging each step.

Writing the patient extract once and reading it back cuts the lineage the
other extracts share: they no longer recompute it, and a lost executor
re-reads files instead of replaying the whole plan.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkcare.config import Period, ReportConfig
from sparkcare.plans import baselines, clinical, covid, exports, forms, indicators, mnch, patients, snapshots
from sparkcare.sources.loader import Sources
from sparkcare.session import checkpointed

SITE = "SiteCode"
SITE_ALIASES = ("SiteCode", "siteCode")
#: Dockets built at the same time: while one waits for its last tasks, others keep the cluster busy.
AT_ONCE = 6


def site_column(df: DataFrame) -> DataFrame:
    """Name the docket's site column SiteCode for the folder layout."""
    for c in SITE_ALIASES:
        if c in df.columns and c != SITE:
            return df.withColumnRenamed(c, SITE)
    return df


def write_docket(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a docket split by site, replacing earlier output at ``path``.

    Rows are clustered by site before the write so each site folder gets
    few files; adaptive execution splits a large site over several tasks.
    """
    df = site_column(df)
    writer = df.hint("rebalance", F.col(SITE)).write.mode("overwrite").partitionBy(SITE).format(fmt)
    writer = writer.option("partitionOverwriteMode", "static")  # sites without rows now lose their old folders
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def _written_counts(spark, path: str, fmt: str, export: str, schema: T.StructType) -> DataFrame:
    """Rows per site as read back from the written folder (an empty folder reads as no rows)."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true")
    return reader.load(path).groupBy(F.col(SITE).cast("int").alias(SITE)).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(export).alias("export"), SITE, "rows")


SUMMARY_SCHEMA = T.StructType([T.StructField("export", T.StringType()), T.StructField(SITE, T.IntegerType()),
                               T.StructField("rows", T.LongType())])


def use_written_patients(src: Sources, cfg: ReportConfig, folder: str) -> DataFrame:
    """Write the patient extract to ``folder`` and make every later extract read it."""
    patients.patients_extract(src, cfg).write.mode("overwrite").parquet(folder)
    written = src.spark.read.parquet(folder)
    src.put(f"patients_extract:{cfg}", written)
    return written


def site_docket_delivery(src: Sources, cfg: ReportConfig, out: str, sites: Iterable[int] | None = None,
                         fmt: str = "parquet", enabled: Mapping[str, bool] | None = None) -> DataFrame:
    """Write every enabled docket for the selected sites; return rows per export and site.

    A disabled docket is written empty (its folder holds no site folders).
    """
    spark = src.spark
    enabled = dict(enabled or {})
    if not src.has(f"patients_extract:{cfg}"):
        use_written_patients(src, cfg, os.path.join(out, "_patients_extract"))

    def deliver(name: str) -> DataFrame:
        df = exports.DOCKETS[name](src, cfg, sites)
        if not enabled.get(name, True):
            df = df.limit(0)
        path = os.path.join(out, name)
        write_docket(df, path, fmt)
        return _written_counts(spark, path, fmt, name, site_column(df).schema)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        counts = list(pool.map(deliver, exports.DOCKETS))
    result = spark.createDataFrame([], SUMMARY_SCHEMA)
    for c in counts:
        result = result.unionByName(c)
    return result.filter(F.col("rows") > 0)


def all_sites_dockets(src: Sources, cfg: ReportConfig = ReportConfig(), codes: bool = False, same_site_only: bool = True) -> dict[str, DataFrame]:
    """Every docket for all sites with all its rows, none removed as repeats.

    codes:          leave answers as the recorded codes instead of labels
    same_site_only: keep dispensing records only at the patient's own site
    """
    out = {}
    for name, build in exports.DOCKETS.items():
        if codes and name in exports.CODED_DOCKETS:
            out[name] = exports.coded_docket(src, cfg, name)
        elif name == "pharmacy_export":
            out[name] = exports.pharmacy_export(src, cfg, None, same_site_only=same_site_only, dedupe=False)
        elif name == "facility_metrics_export":
            out[name] = build(src, cfg, None)
        else:
            out[name] = build(src, cfg, None, dedupe=False)
    return out


def pin_patients(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Checkpoint the patient extract (into spark.checkpoint.dir) for the extracts that join it."""
    key = f"patients_extract:{cfg}"
    if not src.has(key):
        src.put(key, checkpointed(patients.patients_extract(src, cfg)))
    return src.memo(key, lambda: None)


def all_sites_export(src: Sources, cfg: ReportConfig = ReportConfig(), codes: bool = True) -> DataFrame:
    """The rows of all dockets at all sites in one table: (export, SiteCode, PatientPK, record).

    ``record`` is the row as JSON under the docket's column names, without
    empty fields. Indicators belong to a site and have no patient.
    """
    pin_patients(src, cfg)
    result = None
    for name, df in all_sites_dockets(src, cfg, codes).items():
        df = site_column(df)
        record = F.to_json(F.struct(*df.columns))
        person = F.col("PatientPK") if "patientpk" in map(str.lower, df.columns) else F.lit(None)
        rows = df.select(F.lit(name).alias("export"), F.col(SITE).cast("int").alias(SITE), person.cast("bigint").alias("PatientPK"), record.alias("record"))
        result = rows if result is None else result.union(rows)
    return result


def adolescent_visits(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Visits of the adolescent programme (OTZ), by patients in the patient extract at sites with a code."""
    return forms.timeline_visits(src, cfg, src["otz_visits"]).select(
        "PatientPK", "SiteCode", "PatientID", "FacilityName", F.col("encounter_id").alias("VisitID"),
        F.col("encounter_datetime").alias("VisitDate"), F.col("otz_enrollment_date").alias("OTZEnrollmentDate"),
        F.col("transfer_in_status").alias("TransferInStatus"), F.col("modules_previously_covered").alias("ModulesPreviouslyCovered"),
        F.col("modules_completed_today").alias("ModulesCompletedToday"),
        F.col("support_group_involvement").alias("SupportGroupInvolvement"), F.col("remarks").alias("Remarks"),
        F.col("transition_attrition_reason").alias("TransitionAttritionReason"), F.col("outcome_date").alias("OutcomeDate"))


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("started_at", T.TimestampNTZType()),
])

# Extract builders in dependency order: the patient extract first, then the
# extracts that join it, then those that read only the sources.
EXTRACTS = {
    "patient_status_extract": clinical.patient_status_extract,
    "patient_art_extract": clinical.patient_art_extract,
    "visits_extract": clinical.visits_extract,
    "pharmacy_extract": clinical.pharmacy_extract,
    "labs_extract": clinical.labs_extract,
    "adverse_events_extract": clinical.adverse_events_extract,
    "baselines_extract": baselines.baselines_extract,
    "baselines_detail_extract": baselines.baselines_detail_extract,
    "covid_extract": covid.covid_extract,
    "defaulter_tracing_extract": forms.defaulter_tracing_extract,
    "tb_screening_extract": forms.tb_screening_extract,
    "adherence_counselling_extract": forms.adherence_counselling_extract,
    "depression_screening_extract": forms.depression_screening_extract,
    "gbv_screening_extract": forms.gbv_screening_extract,
    "alcohol_screening_extract": forms.alcohol_screening_extract,
    "allergies_chronic_illness_extract": forms.allergies_chronic_illness_extract,
    "contact_listing_extract": forms.contact_listing_extract,
    "ovc_visits_extract": forms.ovc_visits_extract,
    "mnch_patients_extract": mnch.mnch_patients_extract,
    "mnch_art_extract": mnch.mnch_art_extract,
    "mnch_infants_extract": mnch.mnch_infants_extract,
}
SNAPSHOTS = {
    "art_cohort_current": snapshots.art_cohort_current,
    "patients_current": snapshots.patients_current,
    "patients_initial": snapshots.patients_initial,
    "second_visit": snapshots.second_visit,
    "last_outreach": snapshots.last_outreach,
    "ltfu_details": snapshots.ltfu_details,
    "latest_demographics": snapshots.latest_demographics,
}


def monthly_reporting_run(src: Sources, cfg: ReportConfig, period: Period, out: str,
                          sites: Iterable[int] | None = None, fmt: str = "parquet") -> DataFrame:
    """Build every extract, snapshot and indicator table under ``out``, then the dockets.

    Returns the run log: one row per step with the rows written and seconds taken.
    """
    spark = src.spark
    log = []

    def step(name: str, write):
        started = dt.datetime.now()
        t0 = time.time()
        rows = write()
        log.append((name, int(rows), time.time() - t0, started))

    def write_table(name: str, df: DataFrame) -> int:
        path = os.path.join(out, "tables", name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()

    step("patients_extract", lambda: use_written_patients(src, cfg, os.path.join(out, "tables", "patients_extract"))
         .count())
    def write_extract(name: str, build) -> int:
        rows = write_table(name, build(src, cfg))
        src.put(exports.written_key(build, cfg), spark.read.parquet(os.path.join(out, "tables", name)))
        return rows

    for name, build in EXTRACTS.items():
        step(name, lambda b=build, n=name: write_extract(n, b))
    step("covid_vaccination_history",
         lambda: write_extract("covid_vaccination_history", covid.covid_vaccination_history))
    for name, build in SNAPSHOTS.items():
        step(name, lambda b=build, n=name: write_table(n, b(src, period)))
    step("facility_indicators", lambda: write_table("facility_indicators", indicators.facility_indicators(
        src, *indicators.month_ends(cfg.as_of))))
    summary = site_docket_delivery(src, cfg, os.path.join(out, "dockets"), sites, fmt)
    step("site_docket_delivery", lambda: summary.agg(F.sum("rows")).first()[0] or 0)
    run_log = spark.createDataFrame(log, RUN_LOG_SCHEMA)
    run_log.coalesce(1).write.mode("append").parquet(os.path.join(out, "_run_log"))
    return run_log
