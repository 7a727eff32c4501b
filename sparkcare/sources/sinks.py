"""Conforming results to a declared column list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Order and cast columns to a declared list; missing columns and values that do not fit become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(n).try_cast(t) if n in present else F.lit(None).cast(t)).alias(n) for n, t in columns
    ])
