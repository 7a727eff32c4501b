"""Scalar rules on small rows built here, including odd ones."""

import datetime as dt

from sparkcare.functions.expressions import soundex, whole_number_text, yearweek
from sparkcare.operators.selection import care_status, repair_dates


def test_soundex_keeps_every_coded_consonant(spark):
    rows = [("Mary",), ("Quadratically",), ("",), (None,), ("  o'Brien ",), ("Zoë",), ("123",), ("Tymczak",),
            ("Pfister",), ("Ashcraft",), ("A",)]
    df = spark.createDataFrame(rows, "name string").select("name", soundex("name").alias("s"))
    got = {r["name"]: r["s"] for r in df.collect()}
    assert got["Mary"] == "M600"
    assert got["Quadratically"] == "Q36324"
    assert got[""] == ""
    assert got[None] is None
    assert got["  o'Brien "] == "O165"
    assert got["Zoë"] == "Z000"
    assert got["123"] == ""
    assert got["Tymczak"] == "T520"  # zeros go first, so C-Z-A-K collapses to one 2
    assert got["Pfister"] == "P236"
    assert got["Ashcraft"] == "A2613"
    assert got["A"] == "A000"


def test_yearweek_is_sunday_based(spark):
    days = [dt.date(2000, 1, 1), dt.date(2023, 1, 1), dt.date(2023, 1, 7), dt.date(2023, 1, 8),
            dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", yearweek("d").alias("w"))
    got = {r["d"]: r["w"] for r in df.collect()}
    assert got[dt.date(2000, 1, 1)] == 199952
    assert got[dt.date(2023, 1, 1)] == 202301
    assert got[dt.date(2023, 1, 7)] == 202301
    assert got[dt.date(2023, 1, 8)] == 202302
    assert got[dt.date(2024, 12, 31)] == 202452


def test_whole_number_text(spark):
    df = spark.createDataFrame([(350.0,), (22.5,), (0.0,), (None,), (-4.0,)], "v double")
    got = [r[0] for r in df.select(whole_number_text("v")).collect()]
    assert got == ["350", "22.5", "0", None, "-4"]


def test_care_status_boundaries(spark):
    as_of = dt.date(2024, 6, 30)
    ts = dt.datetime
    rows = [
        ("dead", ts(2024, 5, 31), None, ts(2024, 6, 29), ts(2024, 6, 1)),
        ("dead_this_month_is_not_dead", ts(2024, 6, 1), None, ts(2024, 6, 29), ts(2024, 6, 1)),
        ("transfer", None, ts(2024, 5, 2), ts(2024, 6, 29), ts(2024, 6, 1)),
        ("active_28", None, None, ts(2024, 6, 2), ts(2024, 5, 1)),
        ("defaulter_29", None, None, ts(2024, 6, 1), ts(2024, 5, 1)),
        ("defaulter_90", None, None, ts(2024, 4, 1), ts(2024, 3, 1)),
        ("ltfu_91", None, None, ts(2024, 3, 31), ts(2024, 3, 1)),
        ("no_rtc_uses_visit_plus_28", None, None, None, ts(2024, 6, 1)),
        ("no_rtc_old_visit", None, None, None, ts(2024, 5, 1)),
        ("partial_day_rounds_down", None, None, ts(2024, 6, 1, 0, 0, 1), ts(2024, 5, 1)),
    ]
    df = spark.createDataFrame(rows, "k string, death timestamp_ntz, transfer timestamp_ntz, "
                                     "rtc timestamp_ntz, visit timestamp_ntz")
    got = {r["k"]: r["s"] for r in df.select(
        "k", care_status("death", "transfer", "rtc", "visit", as_of).alias("s")).collect()}
    assert got == {
        "dead": "dead", "dead_this_month_is_not_dead": "active", "transfer": "transfer_out",
        "active_28": "active", "defaulter_29": "defaulter", "defaulter_90": "defaulter", "ltfu_91": "ltfu",
        "no_rtc_uses_visit_plus_28": "active", "no_rtc_old_visit": "defaulter",
        "partial_day_rounds_down": "active",
    }


def test_repair_dates(spark):
    d, ts = dt.datetime, dt.datetime
    rows = [
        ("null_enrol", None, d(1990, 1, 1)),
        ("null_dob", ts(2010, 1, 1), None),
        ("before_1900", ts(1899, 12, 31), d(1990, 1, 1)),
        ("sentinel_old", ts(1900, 1, 1), d(1997, 1, 1)),
        ("sentinel_young", ts(1900, 1, 1), d(2001, 3, 4)),
        ("born_after", ts(2005, 1, 1), d(2006, 2, 1)),
        ("normal", ts(2010, 5, 6, 7, 8, 9), d(1980, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k string, e timestamp_ntz, b timestamp_ntz")
    got = {r["k"]: r["r"] for r in df.select("k", repair_dates("e", "b").alias("r")).collect()}
    assert got["null_enrol"] is None and got["null_dob"] is None and got["before_1900"] is None
    assert got["sentinel_old"] == d(1997, 1, 1)
    assert got["sentinel_young"] == d(2001, 4, 3)
    assert got["born_after"] == d(2006, 3, 3)
    assert got["normal"] == d(2010, 5, 6, 7, 8, 9)
