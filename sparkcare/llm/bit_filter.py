"""A filter of fixed size that removes most rows without a join partner before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2 ** 18 words of 64 bits: at most 4 MB to broadcast, whatever the tables hold.
WORD_BITS = 18


def _place(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(64 << WORD_BITS))


def mark_likely(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` with a column ``likely``: false only where ``column`` is not among the first column of ``values``.

    Rows with equal values get the same mark. The more values there are, the more others are marked too.
    """
    place = _place(values[values.columns[0]])
    words = (values.select(F.shiftright(place, 6).alias("_word"), F.expr("1L").alias("_one"), (place % 64).cast("int").alias("_bit"))
             .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits")))
    return (rows.withColumn("_place", _place(F.col(column))).withColumn("_word", F.shiftright("_place", 6))
            .join(F.broadcast(words), "_word", "left")
            .select(*rows.columns, F.expr("coalesce(shiftright(_bits, cast(_place % 64 as int)) & 1L, 0L) = 1").alias("likely")))


def likely_in(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not among the first column of ``values``.

    No row with a partner is lost; a join must follow.
    """
    return mark_likely(rows, column, values).where("likely").drop("likely")
