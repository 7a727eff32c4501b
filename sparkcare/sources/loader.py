"""Reading the source tables.

``Sources`` is a lazy mapping from table name to DataFrame. Each table is
read with its declared schema on first use; callers may also hand in any
DataFrame (a JDBC read, a filtered copy, a stream micro-batch) under the
same name. ``restricted`` narrows every person-keyed table to a key set
with a semi join, which is how incremental refresh rebuilds only some
patients without scanning their history twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcare.sources.schemas import CHANGE_TIMES, PERSON_KEY, SCHEMAS


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


class Sources(Mapping):
    """Lazily loaded source tables, keyed by name."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, object] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.location is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.location, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS if self.location else self._frames)

    def __len__(self) -> int:
        return len(SCHEMAS if self.location else self._frames)

    def memo(self, name: str, build):
        """Build a derived frame once per Sources (site map, header, ...)."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def put(self, name: str, frame) -> None:
        """Set a derived frame, e.g. one read back from a written table."""
        self._derived[name] = frame

    def has(self, name: str) -> bool:
        return name in self._derived

    def with_frames(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables replaced."""
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        return Sources(self.spark, self.location, merged)

    def restricted(self, keys: DataFrame, tables: Iterable[str] | None = None) -> "Sources":
        """A copy whose person-keyed tables keep only rows of ``keys``.

        ``keys`` is a one-column DataFrame of person_id. Dimension tables are
        untouched. The semi join lets Spark build a runtime filter from the
        key set and prune each large scan before its shuffle.
        """
        keys = keys.select(F.col(keys.columns[0]).cast("long").alias("_key")).distinct()
        frames = {}
        for name in tables or PERSON_KEY:
            col = PERSON_KEY[name]
            frames[name] = self[name].join(keys, F.col(col) == F.col("_key"), "left_semi")
        return self.with_frames(**frames)

    def as_of(self, moment) -> "Sources":
        """The feeds as they stood just before ``moment``.

        Rows created at or after it are left out, and later change times
        are cleared (the change had not happened yet). Rows without a
        creation time are kept. Used to replay an earlier run.
        """
        t = F.lit(moment)
        frames = {}
        for name, (_, times) in CHANGE_TIMES.items():
            created, *changed = times
            df = self[name].filter(F.col(created).isNull() | (F.col(created) < t))
            for c in changed:
                df = df.withColumn(c, F.when(F.col(c) < t, F.col(c)))
            frames[name] = df
        return self.with_frames(**frames)


def load_sources(spark: SparkSession, location: str, names: Iterable[str] | None = None) -> Sources:
    """Open the source tables stored as ``<location>/<name>.parquet``."""
    src = Sources(spark, location)
    for name in names or ():
        src[name]
    return src
