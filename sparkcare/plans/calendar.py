"""Reporting calendars: days with Sunday-based year-weeks, relative weeks
and week bounds. The default range is the span of the non-voided
encounters, found with one aggregate; the days are generated from that
single row with ``sequence``, so no table is cross-joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.functions.expressions import yearweek
from sparkcare.sources.loader import Sources


def _range(src: Sources, start: dt.date | None, end: dt.date | None) -> DataFrame:
    enc = src["encounter"].filter(F.col("voided") == 0)
    span = enc.agg(F.to_date(F.min("encounter_datetime")).alias("_lo"),
                   F.to_date(F.max("encounter_datetime")).alias("_hi"))
    return span.select(
        (F.lit(start) if start else F.col("_lo")).cast("date").alias("start"),
        (F.lit(end) if end else F.col("_hi")).cast("date").alias("end"),
    ).filter(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") <= F.col("end")))


def _days(src: Sources, start, end) -> DataFrame:
    return _range(src, start, end).select(
        "start", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("day"))


def reporting_calendar(src: Sources, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One row per day of the range with its Sunday-based year-week."""
    return _days(src, start, end).select("day", yearweek("day").alias("yearweek"))


def relative_weeks(src: Sources, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One row per day labelled week_N, seven-day weeks counted from the range start."""
    return _days(src, start, end).select(
        "day", F.concat(F.lit("week_"), (F.floor(F.datediff("day", "start") / 7) + 1).cast("string")).alias("week"))


def week_bounds(src: Sources, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """First and last day in range of each Sunday-based week."""
    return reporting_calendar(src, start, end).groupBy("yearweek").agg(
        F.min("day").alias("week_start"), F.max("day").alias("week_end"))
