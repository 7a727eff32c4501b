"""Run parameters shared by the extract builders.

Builders never read the clock: the reporting date, the audit timestamp and
the labels stamped on every row are explicit, so a rerun with the same
inputs gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one reporting run.

    as_of:    reporting date; care status is judged at the end of its month.
    run_ts:   audit timestamp written to every row's DateCreated.
    emr:      label of the source record system (column Emr / EMR).
    project:  label of the reporting project (column Project).
    """

    as_of: dt.date = dt.date(2024, 6, 30)
    run_ts: dt.datetime = dt.datetime(2024, 7, 1, 0, 0, 0)
    emr: str = "EMR"
    project: str = "HIV Care Reporting"

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


@dataclass(frozen=True)
class Period:
    """A reporting period [start, end] of whole days."""

    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2024, 6, 30)
