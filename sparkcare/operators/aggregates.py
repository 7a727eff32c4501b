"""Grouping operators: top-1 per key, per-column history collapse,
label lists, conditional site counts, key unions and unpivots.

All are hash or sort aggregates with a map-side partial step, so a key
holding a large share of the rows is pre-reduced in every task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs: str | Sequence[str]) -> list[str]:
    return [cs] if isinstance(cs, str) else list(cs)


def top_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
                latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or smallest) ``order``.

    Ties on ``order`` are broken by the remaining columns, so the choice is
    total and does not depend on row order. Planned as one aggregate with a
    partial step.
    """
    keys = _cols(key)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*[F.col(c) for c in rest]).alias("_row"))
    agg = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_top")).select(*keys, "_top._row.*")


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Deduplicate: per key, the smallest row by its columns in output order."""
    keys = _cols(key)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    out = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_r"))
    return out.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*df.columns)


def collapse_history(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                     columns: Mapping[str, str | Column], latest: bool = True) -> DataFrame:
    """Per key, each output column is the value of the latest (or earliest)
    row where that source column is non-null; NULL if never recorded.

    Every column is chosen independently, as a running fold over the
    person's rows would leave it. One aggregate with ``max_by``/``min_by``.
    """
    keys = _cols(key)
    o = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if latest else F.min_by
    aggs = []
    for out, src in columns.items():
        v = F.col(src) if isinstance(src, str) else src
        aggs.append(pick(v, F.when(v.isNotNull(), o)).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def sorted_label_list(label: Column, sep: str) -> Column:
    """Aggregate: distinct non-null labels, sorted, joined by ``sep``; NULL if none.

    ``collect_set`` de-duplicates in the partial aggregate of each task, so
    a group's buffer holds its distinct labels, not all of its rows.
    """
    arr = F.array_sort(F.collect_set(label))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def union_keys(*frames: DataFrame, name: str = "person_id") -> DataFrame:
    """Distinct union of one-column key sets."""
    out = None
    for f in frames:
        k = f.select(F.col(f.columns[0]).cast("long").alias(name))
        out = k if out is None else out.unionByName(k)
    return out.filter(F.col(name).isNotNull()).distinct()


def unpivot_metrics(df: DataFrame, ids: Sequence[str], metrics: Mapping[str, Column],
                    name: str = "INDICATOR", value: str = "INDICATOR_VALUE") -> DataFrame:
    """Wide to long: one row per id and metric, metric values rendered as text."""
    wide = df.select(*ids, *[c.cast("string").alias(m) for m, c in metrics.items()])
    return wide.unpivot(list(ids), list(metrics), name, value)
