"""What receivers have to load since the last delivery of the site dockets.

Every docket is compared with the one delivered before, row by row under the
docket's key. New and changed rows are written split by site, and the keys of
rows that are gone as a deletion list; applied to the earlier docket, they
give today's.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.plans import exports
from sparkcare.plans.delivery import AT_ONCE, SITE, pin_patients, site_column, write_docket
from sparkcare.plans.refresh import DEFAULT_WATERMARK
from sparkcare.session import checkpointed
from sparkcare.sources.loader import Sources

# Dockets with a row per patient or visit, and the column that tells their rows apart.
KEYS = dict.fromkeys(("patients", "patient_status", "patient_art", "baselines", "adverse_events"), "PatientPK") | dict.fromkeys(
    ("visits", "pharmacy", "labs", "covid", "defaulter_tracing", "gbv_screening", "adherence_counselling", "depression_screening",
     "tb_screening", "alcohol_screening", "contact_listing", "allergies", "ovc_visits"), "VisitID")


def sources_before(src: Sources, since: dt.datetime) -> Sources:
    """The sources without rows created from ``since`` on, as a stand-in for those of an earlier delivery.

    The latest clinical encounter left to each person is marked as the latest.
    """
    frames = {}
    for name in src:
        if "date_created" in src[name].columns:
            frames[name] = src[name].filter(F.col("date_created").isNull() | (F.col("date_created") < F.lit(since)))
    timeline = frames["hiv_summary"]
    latest = timeline.filter(F.col("is_clinical_encounter") == 1).groupBy("person_id").agg(
        F.max(F.struct("encounter_datetime", "encounter_id"))["encounter_id"].alias("encounter_id")).withColumn("_latest", F.lit(True))
    frames["hiv_summary"] = timeline.join(latest, ["person_id", "encounter_id"], "left").withColumn(
        "next_clinical_datetime_hiv", F.when(F.col("_latest").isNull(), F.col("next_clinical_datetime_hiv"))).select(*timeline.columns)
    return src.with_frames(**frames)


def docket_changes(before: DataFrame, today: DataFrame, key: str) -> DataFrame:
    """(id, change, SiteCode, row): the rows that are new, gone or changed; ``row`` is today's."""
    old = before.select(F.col(key).cast("bigint").alias("id"), F.struct(*today.columns).alias("old"))
    new = today.select(F.col(key).cast("bigint").alias("id"), F.struct("*").alias("row"))
    change = F.when(F.col("old").isNull(), F.lit("new")).when(F.col("row").isNull(), F.lit("gone")) \
        .when(~F.col("old").eqNullSafe(F.col("row")), F.lit("changed"))
    return old.join(new, "id", "full").select("id", change.alias("change"), F.coalesce(f"row.{SITE}", f"old.{SITE}").cast("int").alias(SITE), "row") \
        .filter(F.col("change").isNotNull())


def site_docket_changes(src: Sources, cfg: ReportConfig, out: str, previous: str | None = None,
                        since: dt.datetime = DEFAULT_WATERMARK, sites: exports.Sites = None) -> DataFrame:
    """Write what changed in each docket to the folder ``out``; return (docket, id, change, SiteCode).

    previous: a folder of dockets delivered before as Parquet. Without one, today's
              dockets are compared with those of the rows created before ``since``.
    """
    pin_patients(src, cfg)
    earlier = None if previous else sources_before(src, since)
    if earlier is not None:
        pin_patients(earlier, cfg)

    def compare(docket: str) -> DataFrame:
        name = f"{docket}_export"
        today = site_column(exports.DOCKETS[name](src, cfg, sites))
        before = (src.spark.read.schema(today.schema).parquet(os.path.join(previous, name)) if previous
                  else site_column(exports.DOCKETS[name](earlier, cfg, sites)))
        found = checkpointed(docket_changes(before, today, KEYS[docket]))
        write_docket(found.filter(F.col("change") != "gone").select("row.*"), os.path.join(out, "rows", name))
        found.filter(F.col("change") == "gone").select("id", SITE).write.parquet(os.path.join(out, "deletions", name))
        return found.select(F.lit(docket).alias("docket"), "id", "change", SITE)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        parts = list(pool.map(compare, KEYS))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
