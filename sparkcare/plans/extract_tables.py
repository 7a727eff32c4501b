"""Written tables of all extracts, and keeping them current.

``refresh_extracts`` finds the people whose source rows changed since each
table's last run, copies the rows that concern them once, builds every
extract from that small copy and replaces these people in the tables. A
table that was never built, or was built with other labels, is built in
full, and so is one that shows care statuses when a new month begins. Each
table is published by itself and logs up to which state of the sources it is
current, so a run that stops half way is finished by the next.

``rebuild_extract`` writes one extract for chosen people over its table.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.config import ReportConfig
from sparkcare.plans import baselines, clinical, covid, forms, patients
from sparkcare.plans.refresh import fingerprint_table
from sparkcare.session import checkpointed, work_dir
from sparkcare.sources.changes import changed_people, copy_rows_of, fingerprints
from sparkcare.sources.loader import Sources
from sparkcare.sources.people_table import BUCKETS, PeopleTable

# Each extract's builder and columns; the patient extract comes first, as all others read it.
EXTRACTS = {
    "patients": (patients.patients_extract, patients.PATIENTS_COLUMNS),
    "patient_status": (clinical.patient_status_extract, clinical.PATIENT_STATUS_COLUMNS),
    "patient_art": (clinical.patient_art_extract, clinical.PATIENT_ART_COLUMNS),
    "visits": (clinical.visits_extract, clinical.VISITS_COLUMNS),
    "pharmacy": (clinical.pharmacy_extract, clinical.PHARMACY_COLUMNS),
    "labs": (clinical.labs_extract, clinical.LABS_COLUMNS),
    "baselines": (baselines.baselines_extract, baselines.BASELINES_COLUMNS),
    "baselines_detail": (baselines.baselines_detail_extract, baselines.BASELINES_DETAIL_COLUMNS),
    "adverse_events": (clinical.adverse_events_extract, clinical.ADVERSE_EVENTS_COLUMNS),
    "defaulter_tracing": (forms.defaulter_tracing_extract, forms.DEFAULTER_TRACING_COLUMNS),
    "tb_screening": (forms.tb_screening_extract, forms.TB_SCREENING_COLUMNS),
    "adherence_counselling": (forms.adherence_counselling_extract, forms.ADHERENCE_COLUMNS),
    "depression_screening": (forms.depression_screening_extract, forms.DEPRESSION_COLUMNS),
    "gbv_screening": (forms.gbv_screening_extract, forms.GBV_COLUMNS),
    "alcohol_screening": (forms.alcohol_screening_extract, forms.ALCOHOL_COLUMNS),
    "allergies_chronic_illness": (forms.allergies_chronic_illness_extract, forms.ALLERGIES_COLUMNS),
    "contact_listing": (forms.contact_listing_extract, forms.CONTACT_COLUMNS),
    "ovc_visits": (forms.ovc_visits_extract, forms.OVC_COLUMNS),
    "covid": (covid.covid_vaccination_history, covid.HISTORY_COLUMNS),
}
#: Extracts with care statuses or month-end snapshots, which a new month changes for everyone.
MONTHLY = ("patients", "patient_status", "patient_art")
#: Extracts whose rows are written over by visit: a rebuilt visit replaces its row, the patient's other rows stay.
BY_VISIT = ("pharmacy", "depression_screening", "allergies_chronic_illness")
#: Tables refreshed at the same time: most are too small to keep a cluster busy by themselves.
AT_ONCE = 6


def extract_table(src: Sources, root: str, name: str, buckets: int = BUCKETS) -> PeopleTable:
    """The written table of an extract under ``root``."""
    return PeopleTable(src.spark, os.path.join(root, name), name, EXTRACTS[name][1], buckets=buckets)


def rebuild_extract(src: Sources, root: str, name: str, cfg: ReportConfig = ReportConfig(), people: DataFrame | None = None) -> DataFrame:
    """Build one extract for ``people`` (all by default) and write it over its table, which is returned.

    Their rows are replaced whole, so visits that are gone leave nothing
    behind; extracts of single visits are written over by VisitID instead.
    """
    started = dt.datetime.now()
    table = extract_table(src, root, name)
    build = EXTRACTS[name][0]
    log = {"as_of": cfg.as_of, "labels": _labels(cfg)}
    if people is None:
        table.publish(build(src, cfg), started, **log)
        return table.read()
    rows = build(copy_rows_of(src, people, work_dir(src.spark, "rebuild")), cfg).join(
        people.select(F.col(people.columns[0]).cast("bigint").alias("PatientPK")), "PatientPK", "left_semi")
    if name in BY_VISIT:
        table.upsert(rows, "VisitID", started, mode="upsert", **log)
    else:
        table.replace_people(people, rows, started, mode="cohort", **log)
    return table.read()


def refresh_extracts(src: Sources, root: str, cfg: ReportConfig = ReportConfig(), buckets: int = BUCKETS) -> DataFrame:
    """Make every extract's table under ``root`` equal to its extract of the current sources.

    Untouched patients keep their rows. Returns (extract, PatientPK, rows):
    how many rows each patient has in each table.
    """
    spark = src.spark
    tables = {name: extract_table(src, root, name, buckets) for name in EXTRACTS}
    with ThreadPoolExecutor(AT_ONCE) as pool:
        last = dict(zip(tables, pool.map(PeopleTable.current, tables.values())))
    seen = fingerprint_table(spark, root)
    mark = seen.publish(fingerprints(src), dt.datetime.now())
    now, key = seen.read(mark), f"patients_extract:{cfg}"
    changed: dict[int, tuple[DataFrame, Sources | None]] = {}

    def changes_since(version: int) -> tuple[DataFrame, Sources | None]:
        """People changed since a state of the sources, and a copy of their rows if there are any."""
        if version not in changed:
            people = checkpointed(changed_people(src, seen.read(version), now))
            small = copy_rows_of(src, people, work_dir(spark, "changed")) if people.limit(1).count() else None
            changed[version] = people, small
        return changed[version]

    def refresh(name: str) -> None:
        build = EXTRACTS[name][0]
        started, row, table = dt.datetime.now(), last[name], tables[name]
        log = {"as_of": cfg.as_of, "labels": _labels(cfg), "sources": mark}
        new_month = name in MONTHLY and row is not None and row.as_of.replace(day=1) != cfg.as_of.replace(day=1)
        if row is None or row.sources is None or row.labels != _labels(cfg) or new_month:
            table.publish(build(src, cfg), started, **log)
        else:
            people, small = changes_since(row.sources)
            if small is None:
                table.keep(started, **log)
            else:
                table.replace_people(people, build(small, cfg), started, mode="sync", **log)

    refresh("patients")
    written = tables["patients"].read()  # the other extracts join the table just written
    src.put(key, written)
    for earlier in {r.sources for r in last.values() if r is not None and r.sources is not None}:
        people, small = changes_since(earlier)
        if small is not None:
            small.put(key, written.join(people.withColumnRenamed("person_id", "PatientPK"), "PatientPK", "left_semi"))
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(refresh, [name for name in EXTRACTS if name != "patients"]))

    counts = None
    for name, table in tables.items():
        part = table.read().groupBy("PatientPK").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("extract"), "PatientPK", "rows")
        counts = part if counts is None else counts.union(part)
    return counts


def _labels(cfg: ReportConfig) -> str:
    """What every row of a table shows besides the sources."""
    return f"{cfg.emr} | {cfg.project}"
