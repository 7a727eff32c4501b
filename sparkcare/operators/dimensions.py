"""Small dimension tables and the checked broadcast of them.

A dimension is broadcast only after a row count proves it small; a larger
one is left to the planner, which then uses a shuffled join (and adaptive
execution may still broadcast it once its real size is known).
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000

# Dimension frames already built from each input frame, for as long as that is in use.
_BUILT: WeakKeyDictionary[DataFrame, dict[str, DataFrame]] = WeakKeyDictionary()


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else return it as is.

    The count reads at most ``max_rows + 1`` rows of an already small table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _once(kind: str, source: DataFrame, build) -> DataFrame:
    """Build a dimension from ``source`` once; later calls reuse it (and its size check)."""
    built = _BUILT.setdefault(source, {})
    if kind not in built:
        built[kind] = build()
    return built[kind]


def site_map(locations: DataFrame) -> DataFrame:
    """location_id -> mfl_code (site code), facility_name, state_province (county)."""
    return _once("site_map", locations, lambda: bounded_broadcast(
        locations.select("location_id", "mfl_code", "facility_name", "state_province")
        .dropDuplicates(["location_id"])
    ))


def mapped_sites(locations: DataFrame) -> DataFrame:
    """Locations that have a site code, as (location_id, SiteCode, FacilityName)."""
    return _once("mapped_sites", locations, lambda: bounded_broadcast(
        locations.filter(F.col("mfl_code").isNotNull())
        .select("location_id", F.col("mfl_code").alias("SiteCode"),
                F.col("facility_name").alias("FacilityName"))
        .dropDuplicates(["location_id"])
    ))


def concept_names(concepts: DataFrame) -> DataFrame:
    """concept_id -> its preferred, non-voided name (the smallest if several)."""
    return _once("concept_names", concepts, lambda: bounded_broadcast(
        concepts.filter((F.col("locale_preferred") == 1) & (F.col("voided") == 0))
        .groupBy("concept_id")
        .agg(F.min("name").alias("concept_name"))
    ))
