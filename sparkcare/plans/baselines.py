"""Baseline readings around each patient's ART start (an as-of join).

Every reading is joined once to its patient's single anchor row, then one
aggregate per patient picks, for each measure, the reading before, on or
nearest the anchor, the latest, the first after it and the one nearest to
anchor + 6 or + 12 months. The work is linear in the readings; there is
no reading-by-reading pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.functions.expressions import UNKNOWN_DATE, round_int
from sparkcare.operators.aggregates import top_per_key
from sparkcare.operators.obs import unpack_obs
from sparkcare.plans.patients import patient_header, patients_extract
from sparkcare.sources.loader import Sources
from sparkcare.sources.sinks import conform

CD4_COUNT, CD4_PERCENT, VIRAL_LOAD = 5497, 730, 856


def lab_results_long(src: Sources) -> DataFrame:
    """Packed lab results as one row per recorded concept and value."""
    cols = ["person_id", "location_id", "test_datetime", "position", "concept_id", "value",
            "value_number", "date_created"]
    return unpack_obs(src["lab_obs"], "obs", keep=["person_id", "location_id", "test_datetime",
                                                   "date_created"]).select(*cols)


def anchors(src: Sources) -> DataFrame:
    """person_id -> anchor date: ART start, else enrolment, from the latest row having one."""
    def known(c: str) -> Column:
        return F.when(F.to_date(c) != F.lit(UNKNOWN_DATE), F.to_date(c))
    hs = src["hiv_summary"].select(
        "person_id", "encounter_datetime", "encounter_id",
        F.coalesce(known("arv_first_regimen_start_date"), known("enrollment_date")).alias("anchor"))
    rows = hs.filter(F.col("anchor").isNotNull())
    return rows.groupBy("person_id").agg(
        F.max_by("anchor", F.struct("encounter_datetime", "encounter_id", "anchor")).alias("anchor"))


def readings(src: Sources, measures: dict[int, str]) -> DataFrame:
    """(person_id, measure, ts, value) from lab results with a numeric value, and WHO stages."""
    labs = lab_results_long(src).filter(F.col("concept_id").isin(list(measures))
                                        & F.col("value_number").isNotNull())
    lab = labs.select(
        "person_id", F.element_at(F.create_map(*[x for c, m in measures.items() for x in (F.lit(c), F.lit(m))]),
                                  F.col("concept_id")).alias("measure"),
        F.col("test_datetime").alias("ts"), F.col("value_number").alias("value"))
    who = src["hiv_summary"].filter(F.col("cur_who_stage").isNotNull()).select(
        "person_id", F.lit("who").alias("measure"), F.col("encounter_datetime").alias("ts"),
        F.col("cur_who_stage").cast("double").alias("value"))
    return lab.unionByName(who)


def _pick(measure: str, cond: Column, order: Column, latest: bool = False) -> tuple[Column, Column]:
    """(value, ts) aggregates of the reading of ``measure`` meeting ``cond`` with the smallest order."""
    m = (F.col("measure") == measure) & cond
    o = F.when(m, order)
    pick = F.max_by if latest else F.min_by
    return pick(F.col("value"), o), pick(F.col("ts"), o)


def _aggregates(kinds: dict[str, tuple[str, str]]) -> list[Column]:
    """kinds = {prefix: (measure, rule)} -> value and date aggregate columns."""
    day = F.to_date("ts")
    anchor_ts = F.col("anchor").cast("timestamp_ntz")
    def dist(target: Column) -> Column:
        return F.abs(F.unix_micros(F.col("ts").cast("timestamp")) - F.unix_micros(target.cast("timestamp")))
    out = []
    for prefix, (measure, rule) in kinds.items():
        if rule == "before":
            v, t = _pick(measure, day < F.col("anchor"),
                         F.struct(F.col("ts"), -F.col("value")), latest=True)
        elif rule == "at":
            v, t = _pick(measure, F.lit(True),
                         F.struct((day != F.col("anchor")).cast("int"), dist(anchor_ts), F.col("ts"), F.col("value")))
        elif rule == "last":
            v, t = _pick(measure, F.lit(True), F.struct(F.col("ts"), -F.col("value")), latest=True)
        elif rule == "first_after":
            v, t = _pick(measure, day > F.col("anchor"), F.struct(F.col("ts"), F.col("value")))
        elif rule == "last_after":
            v, t = _pick(measure, day > F.col("anchor"), F.struct(F.col("ts"), -F.col("value")), latest=True)
        elif rule.startswith("month"):
            months = int(rule[5:])
            target = F.add_months(F.col("anchor"), months).cast("timestamp_ntz")
            v, t = _pick(measure, day > F.col("anchor"), F.struct(dist(target), F.col("ts"), F.col("value")))
        else:
            raise ValueError(rule)
        out += [v.alias(f"{prefix}_v"), t.alias(f"{prefix}_t")]
    return out


def _baseline_table(src: Sources, cfg: ReportConfig, measures: dict[int, str],
                    kinds: dict[str, tuple[str, str]]) -> DataFrame:
    pe = patient_header(src, cfg)
    anchored = pe.join(anchors(src), pe["PatientPK"] == F.col("person_id"), "inner").drop("person_id")
    r = readings(src, measures)
    joined = r.join(anchored.select("PatientPK", "anchor"), r["person_id"] == F.col("PatientPK"), "inner")
    picked = joined.groupBy("PatientPK").agg(*_aggregates(kinds))
    return anchored.join(picked, "PatientPK", "left")


BASELINES_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("EMR", "string"),
    ("Project", "string"), ("bCD4", "int"), ("bCD4Date", "timestamp_ntz"), ("bWHO", "int"),
    ("bWHODate", "timestamp_ntz"), ("eCD4", "int"), ("eCD4Date", "timestamp_ntz"), ("eWHO", "int"),
    ("eWHODate", "timestamp_ntz"), ("lastWHO", "int"), ("lastWHODate", "timestamp_ntz"),
    ("lastCD4", "int"), ("lastCD4Date", "timestamp_ntz"), ("m12CD4", "int"), ("m12CD4Date", "timestamp_ntz"),
    ("m6CD4", "int"), ("m6CD4Date", "timestamp_ntz"), ("DateCreated", "timestamp_ntz"),
]


def baselines_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """CD4 and WHO stage before, at and after ART start, per patient."""
    kinds = {"bCD4": ("cd4", "before"), "bWHO": ("who", "before"), "eCD4": ("cd4", "at"),
             "eWHO": ("who", "at"), "lastWHO": ("who", "last"), "lastCD4": ("cd4", "last"),
             "m12CD4": ("cd4", "month12"), "m6CD4": ("cd4", "month6")}
    t = _baseline_table(src, cfg, {CD4_COUNT: "cd4"}, kinds)
    cols = []
    for prefix in kinds:
        cols += [round_int(f"{prefix}_v").alias(prefix), F.col(f"{prefix}_t").alias(f"{prefix}Date")]
    out = t.select("PatientPK", "SiteCode", "PatientID", F.lit(cfg.emr).alias("EMR"),
                   F.lit(cfg.project).alias("Project"), *cols, F.lit(cfg.run_ts).alias("DateCreated"))
    return conform(out, BASELINES_COLUMNS)


BASELINES_DETAIL_COLUMNS = [
    ("PatientPK", "bigint"), ("SiteCode", "int"), ("PatientID", "string"), ("FacilityName", "string"),
    ("CD4BeforeARTStartPercent", "double"), ("CD4BeforeARTStartPercent_Date", "timestamp_ntz"),
    ("FirstCD4AfterARTStart", "int"), ("FirstCD4AfterARTStart_Date", "timestamp_ntz"),
    ("FirtsCD4AfterARTStartPercent", "double"), ("FirtsCD4AfterARTStartPercent_date", "timestamp_ntz"),
    ("LastCD4AfterARTStartPercent", "double"), ("LastCD4AfterARTStartPercent_Date", "timestamp_ntz"),
    ("m6VL", "int"), ("m6VLDate", "timestamp_ntz"), ("m12VL", "int"), ("m12VLDate", "timestamp_ntz"),
]


def baselines_detail_extract(src: Sources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """CD4 percent around ART start, first CD4 after it and viral load at months 6 and 12."""
    kinds = {"pb": ("cd4p", "before"), "f": ("cd4", "first_after"), "pf": ("cd4p", "first_after"),
             "pl": ("cd4p", "last_after"), "v6": ("vl", "month6"), "v12": ("vl", "month12")}
    t = _baseline_table(src, cfg, {CD4_COUNT: "cd4", CD4_PERCENT: "cd4p", VIRAL_LOAD: "vl"}, kinds)
    out = t.select(
        "PatientPK", "SiteCode", "PatientID", "FacilityName",
        F.col("pb_v").alias("CD4BeforeARTStartPercent"), F.col("pb_t").alias("CD4BeforeARTStartPercent_Date"),
        round_int("f_v").alias("FirstCD4AfterARTStart"), F.col("f_t").alias("FirstCD4AfterARTStart_Date"),
        F.col("pf_v").alias("FirtsCD4AfterARTStartPercent"),
        F.col("pf_t").alias("FirtsCD4AfterARTStartPercent_date"),
        F.col("pl_v").alias("LastCD4AfterARTStartPercent"), F.col("pl_t").alias("LastCD4AfterARTStartPercent_Date"),
        round_int("v6_v").alias("m6VL"), F.col("v6_t").alias("m6VLDate"),
        round_int("v12_v").alias("m12VL"), F.col("v12_t").alias("m12VLDate"),
    )
    return conform(out, BASELINES_DETAIL_COLUMNS)
