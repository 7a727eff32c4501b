"""Monthly facility indicators from the frozen monthly snapshots.

Two month partitions are read (``endDate`` filters reach the Parquet
scan). Last month is reduced to per-person counts of on-ART and off-ART
rows, joined to this month's rows, and all eight indicators come from a
single aggregate per site. Sites without rows get zeros.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.operators.aggregates import unpivot_metrics
from sparkcare.operators.dimensions import bounded_broadcast
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

DEFAULT_PREV_END = dt.date(2024, 5, 31)
DEFAULT_END = dt.date(2024, 6, 30)

INDICATOR_COLUMNS = [
    ("MFL_CODE", "int"), ("HTS_TESTED", "bigint"), ("HTS_TESTED_POS", "bigint"), ("HTS_LINKED", "bigint"),
    ("HTS_INDEX", "bigint"), ("HTS_INDEX_POS", "bigint"), ("TX_NEW", "bigint"), ("TX_CURR", "bigint"),
    ("TX_RTT", "bigint"), ("TX_ML", "bigint"), ("TX_PVLS", "decimal(10,4)"), ("MMD", "bigint"),
    ("RETENTION_ON_ART_12_MONTHS", "bigint"), ("RETENTION_ON_ART_VL_1000_12_MONTHS", "bigint"),
    ("LAST_ENCOUNTER_CREATE_DATE", "date"), ("EMR_ETL_Refresh", "date"),
]
COUNTS = ["TX_NEW", "TX_CURR", "TX_RTT", "TX_ML", "MMD", "RETENTION_ON_ART_12_MONTHS",
          "RETENTION_ON_ART_VL_1000_12_MONTHS"]


def month_ends(day: dt.date) -> tuple[dt.date, dt.date]:
    """The last days of the month before ``day``'s and of ``day``'s month."""
    first = day.replace(day=1)
    return first - dt.timedelta(days=1), (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)


def facility_indicators(src: Sources, prev_end: dt.date = DEFAULT_PREV_END,
                        end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per site code with the month's treatment indicators."""
    snaps = src["monthly_snapshots"]
    loc = src["locations"].filter(F.col("mfl_code").isNotNull()).select("location_id", "mfl_code")
    sites = bounded_broadcast(loc.select(F.col("mfl_code").alias("MFL_CODE")).distinct())
    now = snaps.filter(F.col("endDate") == F.lit(end)).join(bounded_broadcast(loc), "location_id", "inner")
    before = snaps.filter(F.col("endDate") == F.lit(prev_end)).groupBy("person_id").agg(
        F.count_if(F.col("on_art_this_month") == 1).alias("_prev_on"),
        F.count_if(F.col("on_art_this_month") == 0).alias("_prev_off"))
    rows = now.join(before, "person_id", "left")
    on = F.col("on_art_this_month") == 1
    retained = on & (F.datediff(F.lit(end), F.col("enrollment_date")) <= 365)
    agg = rows.groupBy(F.col("mfl_code").alias("MFL_CODE")).agg(
        F.count_if(F.col("started_art_this_month") == 1).alias("TX_NEW"),
        F.count_if(on & (F.lower(F.col("status")) == "active")).alias("TX_CURR"),
        F.sum(F.when(on, F.col("_prev_off")).otherwise(0)).alias("TX_RTT"),
        F.sum(F.when(F.col("on_art_this_month") == 0, F.col("_prev_on")).otherwise(0)).alias("TX_ML"),
        F.count_if(F.col("days_since_rtc_date") <= -90).alias("MMD"),
        F.count_if(retained).alias("RETENTION_ON_ART_12_MONTHS"),
        F.count_if(F.col("vl_suppressed_12_month_cohort") == 1).alias("RETENTION_ON_ART_VL_1000_12_MONTHS"),
        F.count(F.lit(1)).alias("_rows"),
    )
    out = sites.join(agg, "MFL_CODE", "left").fillna(0, subset=COUNTS + ["_rows"])
    pvls = F.when(F.col("_rows") > 0, F.round(
        F.col("RETENTION_ON_ART_VL_1000_12_MONTHS").cast("decimal(20,4)") * 100 / F.col("_rows"), 4)
    ).otherwise(F.lit(0))
    out = out.select(
        "MFL_CODE", *[F.lit(0).alias(c) for c in ["HTS_TESTED", "HTS_TESTED_POS", "HTS_LINKED", "HTS_INDEX",
                                                  "HTS_INDEX_POS"]],
        *COUNTS, pvls.alias("TX_PVLS"), F.lit(end).alias("LAST_ENCOUNTER_CREATE_DATE"),
        F.lit(end).alias("EMR_ETL_Refresh"))
    return conform(out, INDICATOR_COLUMNS)


EXPORTED = ["TX_CURR", "TX_NEW", "TX_ML", "TX_RTT", "RETENTION_ON_ART_12_MONTHS",
            "RETENTION_ON_ART_VL_1000_12_MONTHS", "TX_PVLS", "MMD"]


def facility_metrics_export(src: Sources, prev_end: dt.date = DEFAULT_PREV_END, end: dt.date = DEFAULT_END,
                            sites: Iterable[int] | None = None) -> DataFrame:
    """The eight indicators of the selected sites in long form."""
    ind = facility_indicators(src, prev_end, end)
    if sites is not None:
        ind = ind.filter(F.col("MFL_CODE").isin(list(sites)))
    long = unpivot_metrics(ind.withColumnRenamed("MFL_CODE", "SiteCode"),
                           ["SiteCode", "LAST_ENCOUNTER_CREATE_DATE"], {m: F.col(m) for m in EXPORTED})
    return long.select("SiteCode", "INDICATOR", "INDICATOR_VALUE",
                       F.col("LAST_ENCOUNTER_CREATE_DATE").alias("INDICATOR_DATE"))
