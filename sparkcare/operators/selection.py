"""Row filters and per-row rules: record selection, coded-answer decoding,
score bands, date repair, care status, id fallbacks and hashing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.functions.expressions import (
    EARLIEST_REPORTABLE,
    UNKNOWN_DATE,
    add_days,
    col,
    full_days,
)

# Visit types recorded at a site other than the patient's home site; the
# patient is reported at the last non-transit location instead.
TRANSIT_VISIT_TYPES = (23, 24, 43, 80, 118, 119, 120, 123, 124, 129)


def decode(value: str | Column, rules: Sequence[tuple[object, object]], default=None) -> Column:
    """Ordered first-match mapping. A rule's test is a value (equality) or a Column."""
    v = col(value)
    expr = None
    for test, label in rules:
        cond = test if isinstance(test, Column) else (v == F.lit(test))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def band(value: str | Column, ranges: Sequence[tuple[float, float, str]], default=None) -> Column:
    """Label a score by closed ranges [lo, hi]; values in a gap get ``default``."""
    v = col(value)
    return decode(v, [(v.between(lo, hi), label) for lo, hi, label in ranges], default)


def yes_no(value: str | Column, yes: str = "YES", no: str = "NO") -> Column:
    """1 (or '1') -> yes, 0 (or '0') -> no, anything else NULL."""
    v = col(value).cast("string")
    return F.when(v == "1", F.lit(yes)).when(v == "0", F.lit(no))


def repair_dates(date: str | Column, birth: str | Column) -> Column:
    """Repair an enrolment-like date against the date of birth.

    NULL if either is NULL or the date is before 1900-01-01; 1997-01-01 for
    the 1900-01-01 sentinel when born on or before 1997-01-01; birth + 30
    days for the sentinel otherwise, or when born after the date; else the
    date unchanged.
    """
    d, b = col(date), col(birth)
    sentinel = F.to_date(d) == F.lit(UNKNOWN_DATE)
    return (
        F.when(d.isNull() | b.isNull() | (d < F.lit(dt.datetime(1900, 1, 1))), F.lit(None).cast("timestamp_ntz"))
        .when(sentinel & (b <= F.lit(dt.datetime(1997, 1, 1))), F.lit(dt.datetime(1997, 1, 1)))
        .when(sentinel | (b > d), add_days(b, 30))
        .otherwise(d)
    )


def care_status(death_date: str | Column, transfer_out_date: str | Column, rtc_date: str | Column,
                visit_time: str | Column, as_of: dt.date) -> Column:
    """Care status at the end of ``as_of``'s month.

    First match: dead (death before that month began); transfer_out (in an
    earlier month); then by complete days from the return date (else visit
    + 28 days) to month end: up to 28 active, 29-90 defaulter, over 90 ltfu;
    else unknown.
    """
    end = F.last_day(F.lit(as_of)).cast("timestamp_ntz")
    month_start = F.trunc(F.lit(as_of), "month").cast("timestamp_ntz")
    due = F.coalesce(col(rtc_date), add_days(visit_time, 28))
    days = full_days(due, end)
    return (
        F.when(col(death_date) < month_start, F.lit("dead"))
        .when(F.trunc(col(transfer_out_date), "month") < F.trunc(F.lit(as_of), "month"), F.lit("transfer_out"))
        .when(days <= 28, F.lit("active"))
        .when(days.between(29, 90), F.lit("defaulter"))
        .when(days > 90, F.lit("ltfu"))
        .otherwise(F.lit("unknown"))
    )


def drop_empty(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows in which every listed column is NULL."""
    return df.dropna(how="all", subset=list(cols))


def pseudonym(value: str | Column) -> Column:
    """Lower-case hex MD5 of the value's text."""
    return F.md5(col(value).cast("string"))


def id_fallback(patient_id: str | Column, patient_pk: str | Column, blank_too: bool = False) -> Column:
    """PatientID, else the numeric key as text (also for '' when asked)."""
    pid = col(patient_id)
    missing = pid.isNull() | (pid == "") if blank_too else pid.isNull()
    return F.when(missing, col(patient_pk).cast("string")).otherwise(pid)


def from_reportable(ts: str | Column) -> Column:
    """True for dates on or after the earliest reportable day."""
    return F.to_date(col(ts)) >= F.lit(EARLIEST_REPORTABLE)
