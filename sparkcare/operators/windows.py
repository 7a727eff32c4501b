"""Running per-person folds that stay parallel when one person is huge.

A plain ``Window.partitionBy(person)`` puts all of a person's rows in one
task. These scans split each person's rows into time buckets (a month of
the first order column by default): the fold runs inside each
(person, bucket) partition, a one-row summary per bucket is folded over
the person's earlier buckets, and the two are combined. Only the small
bucket summary is partitioned by person alone.

Supported folds, all over rows up to and including the current one:
``last`` (last non-null), ``first`` (first non-null), ``max``, ``min``.
``next_value`` gives the next row's value (a lead across buckets).

Both read their input twice (the in-bucket window and the bucket
summary), so by default they first checkpoint it into the shared folder
named by ``spark.checkpoint.dir``: the upstream plan runs once, and a lost
executor re-reads the checkpoint instead of replaying it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sparkcare.session import checkpointed

_B = "_bucket"


def _bucket(order0: Column, unit: str) -> Column:
    return F.date_trunc(unit, order0)


def running(df: DataFrame, key: str, order: Sequence[str],
            folds: Mapping[str, tuple[str, Column]], bucket_unit: str = "month",
            materialize: bool = True) -> DataFrame:
    """Add one column per fold: ``folds = {out: (op, value)}``.

    ``order`` must be a total order within ``key`` whose first column is a
    timestamp; buckets are ``date_trunc(bucket_unit, order[0])``.
    """
    vals = {f"_v_{out}": v for out, (_, v) in folds.items()}
    if materialize:
        df = checkpointed(df)
    base = df.withColumn(_B, _bucket(F.col(order[0]), bucket_unit))
    for name, v in vals.items():
        base = base.withColumn(name, v)
    o = F.struct(*[F.col(c) for c in order])

    w_in = (Window.partitionBy(key, _B).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summary_aggs = []
    inner = base
    for out, (op, _) in folds.items():
        v = F.col(f"_v_{out}")
        if op == "last":
            inner = inner.withColumn(f"_i_{out}", F.last(v, ignorenulls=True).over(w_in))
            summary_aggs.append(F.max_by(v, F.when(v.isNotNull(), o)).alias(f"_s_{out}"))
        elif op == "first":
            inner = inner.withColumn(f"_i_{out}", F.first(v, ignorenulls=True).over(w_in))
            summary_aggs.append(F.min_by(v, F.when(v.isNotNull(), o)).alias(f"_s_{out}"))
        elif op == "max":
            inner = inner.withColumn(f"_i_{out}", F.max(v).over(w_in))
            summary_aggs.append(F.max(v).alias(f"_s_{out}"))
        elif op == "min":
            inner = inner.withColumn(f"_i_{out}", F.min(v).over(w_in))
            summary_aggs.append(F.min(v).alias(f"_s_{out}"))
        else:
            raise ValueError(f"unknown fold {op!r}")

    summary = base.groupBy(key, _B).agg(*summary_aggs)
    w_prev = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for out, (op, _) in folds.items():
        s = F.col(f"_s_{out}")
        if op == "last":
            c = F.last(s, ignorenulls=True).over(w_prev)
        elif op == "first":
            c = F.first(s, ignorenulls=True).over(w_prev)
        elif op == "max":
            c = F.max(s).over(w_prev)
        else:
            c = F.min(s).over(w_prev)
        carry_cols.append(c.alias(f"_c_{out}"))
    carry = summary.select(key, _B, *carry_cols)

    joined = inner.join(carry, [key, _B], "left")
    for out, (op, _) in folds.items():
        i, c = F.col(f"_i_{out}"), F.col(f"_c_{out}")
        if op == "last":
            r = F.coalesce(i, c)
        elif op == "first":
            r = F.coalesce(c, i)
        elif op == "max":
            r = F.greatest(i, c)
        else:
            r = F.least(i, c)
        joined = joined.withColumn(out, r)
    drop = [_B] + list(vals) + [f"_i_{o}" for o in folds] + [f"_c_{o}" for o in folds]
    return joined.drop(*drop)


def next_value(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
               bucket_unit: str = "month", materialize: bool = True) -> DataFrame:
    """Add ``out``: ``value`` of the key's next row in ``order`` (NULL on the last)."""
    if materialize:
        df = checkpointed(df)
    base = df.withColumn(_B, _bucket(F.col(order[0]), bucket_unit))
    w_in = Window.partitionBy(key, _B).orderBy(*order)
    inner = base.withColumn("_i_next", F.lead(value).over(w_in)) \
        .withColumn("_i_last", F.lead(F.lit(1)).over(w_in).isNull())
    o = F.struct(*[F.col(c) for c in order])
    summary = base.groupBy(key, _B).agg(F.min_by(F.col(value), o).alias("_s_first"))
    w_next = Window.partitionBy(key).orderBy(_B)
    carry = summary.select(key, _B, F.lead("_s_first").over(w_next).alias("_c_next"))
    joined = inner.join(carry, [key, _B], "left")
    return joined.withColumn(out, F.when(F.col("_i_last"), F.col("_c_next")).otherwise(F.col("_i_next"))) \
        .drop(_B, "_i_next", "_i_last", "_c_next")


def highest_so_far(df: DataFrame, history: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's rows of ``history`` up to the current row of ``df``.

    For flags and other values of which a key has few. One aggregate keeps
    the first time of each value, so no window, sort or checkpoint is needed.
    """
    now = F.struct(*order)
    first = history.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.min(now).alias("since"))
    points = first.groupBy(key).agg(F.collect_list(F.struct(F.col(value).alias("value"), "since")).alias("_points"))
    reached = F.filter("_points", lambda p: p["since"] <= now)
    return df.join(points, key, "left").withColumn(out, F.array_max(F.transform(reached, lambda p: p["value"]))).drop("_points")
