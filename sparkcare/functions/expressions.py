"""Scalar column expressions shared by the jobs.

All are built from Spark's own functions, so they compile into
whole-stage code and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter-to-digit map of the extended Soundex code, A to Z in order.
SOUNDEX_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SOUNDEX_DIGITS = "01230120022455012623010202"

UNKNOWN_DATE = dt.date(1900, 1, 1)  # sentinel for an unknown date
EARLIEST_REPORTABLE = dt.date(1997, 1, 1)  # earliest date the dockets report


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_int(c: str | Column) -> Column:
    """Round half away from zero to an integer; NULL stays NULL, overflow gives NULL."""
    return F.round(col(c), 0).try_cast("int")


def soundex(c: str | Column) -> Column:
    """Soundex code that keeps every coded consonant (no four-character cut).

    Upper-case and keep letters A-Z; map each to its digit; drop zeros after
    the first position; collapse runs of equal digits; put the first letter
    back in place of its digit; pad with '0' to at least four characters.
    An input without letters gives ''.
    """
    letters = F.regexp_replace(F.upper(col(c)), "[^A-Z]", "")
    digits = F.translate(letters, SOUNDEX_LETTERS, SOUNDEX_DIGITS)
    rest = F.substring(digits, 2, 1 << 30)
    no_zeros = F.concat(F.substring(digits, 1, 1), F.regexp_replace(rest, "0", ""))
    collapsed = F.regexp_replace(no_zeros, r"(\d)\1+", "$1")
    coded = F.concat(F.substring(letters, 1, 1), F.substring(collapsed, 2, 1 << 30))
    return (
        F.when(letters == "", F.lit(""))
        .when(F.length(coded) < 4, F.rpad(coded, 4, "0"))
        .otherwise(coded)
    )


def yearweek(day: str | Column) -> Column:
    """Sunday-based year-week: year of the week's Sunday * 100 + week of that year."""
    d = col(day)
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    return (F.year(sunday) * 100 + F.floor((F.dayofyear(sunday) - 1) / 7) + 1).cast("int")


def whole_number_text(c: str | Column) -> Column:
    """A double as text: whole numbers without '.0', others as shortest decimal, never with an exponent."""
    v = col(c)
    text = v.cast("string")
    # Spark writes an exponent below 0.001 and from 10 million on.
    figures = F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]", "")
    zeros = -F.substring_index(text, "E", -1).try_cast("int") - 1
    small = F.concat(F.when(v < 0, "-").otherwise(""), F.lit("0."), F.repeat(F.lit("0"), zeros), figures)
    plain = F.when(F.abs(v) < 1, small).otherwise(text.try_cast("decimal(38,10)").cast("string"))
    return (F.when(v.isNull(), None)
            .when((v == F.floor(v)) & (F.abs(v) < 9e18), v.cast("long").cast("string"))
            .when(F.abs(v) >= 9e18, F.format_string("%.0f", v))
            .when(F.contains(text, F.lit("E")), F.regexp_replace(plain, r"0+$", ""))
            .otherwise(text))


def datetime_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")


def obs_value_text(prefix: str = "") -> Column:
    """An observation's answer as text: the first non-null value column."""
    p = prefix
    return F.coalesce(
        F.col(f"{p}value_coded").cast("string"),
        whole_number_text(F.col(f"{p}value_numeric")),
        datetime_text(F.col(f"{p}value_datetime")),
        F.col(f"{p}value_text"),
        F.col(f"{p}value_drug").cast("string"),
        F.col(f"{p}value_modifier"),
    )


def at_midnight(c: str | Column) -> Column:
    """The date of a timestamp (or a date) as a timestamp at midnight."""
    return F.to_date(col(c)).cast("timestamp_ntz")


def add_days(c: str | Column, days: int) -> Column:
    """Add whole days to a timestamp, keeping its time of day."""
    return col(c) + F.make_dt_interval(F.lit(days))


def full_days(start: str | Column, end: str | Column) -> Column:
    """Complete 24-hour periods from start to end (negative when end is earlier)."""
    return F.timestamp_diff("DAY", col(start), col(end))
