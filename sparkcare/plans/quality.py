"""Checks of the sources before reporting.

Faulty encounters and observations are set aside whole, each with its
faults, and the others are written as clean tables to report from. Repeats
are found by keeping the first id of each group and taking every other row,
so that no task holds a group, however often an answer was saved.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.session import checkpointed
from sparkcare.sources.loader import Sources

FAULT_COLUMNS = ["source", "record_id", "fault", "person_id"]
VALUES = ["value_coded", "value_numeric", "value_datetime", "value_text", "value_drug", "value_modifier"]


def _repeats(rows: DataFrame, record: str, same: list[str]) -> DataFrame:
    """Ids of rows that agree in all columns ``same`` with a row of a smaller id."""
    first = rows.groupBy(*same).agg(F.min(record).alias(record)).select(record)
    return rows.select(record).join(first, record, "left_anti")


def source_faults(src: Sources) -> DataFrame:
    """(source, record_id, fault, person_id): one row per non-voided encounter or observation and fault."""
    people = src["person"].select("person_id").distinct()
    encounters = src["encounter"].filter(F.col("voided") == 0).withColumnRenamed("patient_id", "person_id")
    obs = src["obs"].filter(F.col("voided") == 0)

    def faults(source: str, record: str, rows: DataFrame, fault: str | Column) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(record).alias("record_id"),
                           (F.lit(fault) if isinstance(fault, str) else fault).alias("fault"), "person_id")

    visits = src["encounter"].select("encounter_id", "patient_id", F.to_date("encounter_datetime").alias("visit_day"), F.lit(True).alias("known"))
    number = F.col("value_numeric").isNull() & F.col("value_text").rlike(r"^[0-9]+,[0-9]+\z")
    found = obs.select("obs_id", "person_id", "encounter_id", "obs_datetime", number.alias("number")).join(visits, "encounter_id", "left")
    checks = F.array(
        F.when(F.col("encounter_id").isNotNull() & F.col("known").isNull(), F.lit("unknown encounter")),
        F.when(F.col("patient_id") != F.col("person_id"), F.lit("other person")),
        F.when(F.to_date("obs_datetime") < F.col("visit_day"), F.lit("early date")),
        F.when(F.col("number"), F.lit("number as text")))
    answered = obs.filter(F.coalesce(*[F.col(v).cast("string") for v in VALUES]).isNotNull())
    repeated = _repeats(answered, "obs_id", ["person_id", "encounter_id", "obs_group_id", "concept_id", *VALUES])
    doubled = _repeats(encounters, "encounter_id", ["person_id", "encounter_type", "encounter_datetime"])
    parts = [
        faults("encounter", "encounter_id", encounters.join(people, "person_id", "left_anti"), "unknown person"),
        faults("encounter", "encounter_id", encounters.join(doubled, "encounter_id", "left_semi"), "double entry"),
        faults("obs", "obs_id", obs.join(people, "person_id", "left_anti"), "unknown person"),
        faults("obs", "obs_id", obs.join(repeated, "obs_id", "left_semi"), "repeated answer"),
        faults("obs", "obs_id", found.withColumn("fault", F.explode(checks)).filter(F.col("fault").isNotNull()), F.col("fault")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def source_quarantine(src: Sources, out: str) -> DataFrame:
    """Write faulty records to ``out``/quarantine, each with its faults, and the others to ``out``/clean; return the faults."""
    found = checkpointed(source_faults(src))
    for name, record in (("encounter", "encounter_id"), ("obs", "obs_id")):
        listed = found.filter(F.col("source") == name).groupBy(F.col("record_id").alias(record)).agg(F.sort_array(F.collect_set("fault")).alias("faults"))
        checked = src[name].filter(F.col("voided") == 0)
        checked.join(listed, record).write.parquet(os.path.join(out, "quarantine", f"{name}.parquet"))
        checked.join(listed, record, "left_anti").write.parquet(os.path.join(out, "clean", f"{name}.parquet"))
    return found
