"""Observation (entity-attribute-value) operators.

Form extracts read coded answers straight from the ``obs`` table: filter
to the form's concepts (pushed into the Parquet scan), aggregate once per
encounter with conditional aggregates, then join the encounter. Packing
and unpacking of the flat ``!!concept=value!! ## ...`` text are provided
for interchange with systems that store answers that way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.functions.expressions import datetime_text, obs_value_text

ENTRY_SEP = " ## "
PACKED_SPLIT = "!! ## !!"


def form_answers(obs: DataFrame, concepts: Iterable[int], extra: Iterable[str] = ()) -> DataFrame:
    """Non-voided answers to the given concepts that belong to an encounter."""
    cols = ["obs_id", "encounter_id", "person_id", "concept_id", "value_coded", "value_numeric",
            "value_datetime", "value_text", "value_drug", "value_modifier", *extra]
    return obs.filter((F.col("voided") == 0) & F.col("concept_id").isin(list(concepts))
                      & F.col("encounter_id").isNotNull()).select(*dict.fromkeys(cols))


def answered_encounters(obs: DataFrame) -> DataFrame:
    """encounter_id of every encounter with at least one non-voided answer."""
    return obs.filter((F.col("voided") == 0) & F.col("encounter_id").isNotNull()) \
        .select("encounter_id").distinct()


def is_concept(concept: int | Iterable[int]) -> Column:
    if isinstance(concept, int):
        return F.col("concept_id") == concept
    return F.col("concept_id").isin(list(concept))


def first_answer(concept: int | Iterable[int], value: str | Column) -> Column:
    """Aggregate: the value of the smallest-obs_id answer to the concept(s)."""
    v = F.col(value) if isinstance(value, str) else value
    c = is_concept(concept)
    return F.min_by(F.when(c, v), F.when(c, F.col("obs_id")))


def has_answer(concept: int | Iterable[int], code: int | Iterable[int] | None = None) -> Column:
    """Aggregate: True if the concept was answered (with the given code), else NULL."""
    c = is_concept(concept)
    if code is not None:
        codes = [code] if isinstance(code, int) else list(code)
        c = c & F.col("value_coded").isin(codes)
    return F.max(F.when(c, F.lit(True)))


def joined_answers(concept: int | Iterable[int], sep: str = ENTRY_SEP, value: Column | None = None) -> Column:
    """Aggregate: all answers' text in obs_id order, joined by ``sep``; NULL if none."""
    v = obs_value_text() if value is None else value
    arr = F.array_sort(F.collect_list(F.when(is_concept(concept) & v.isNotNull(),
                                             F.struct(F.col("obs_id"), v.alias("v")))))
    return F.when(F.size(arr) > 0, F.array_join(F.transform(arr, lambda x: x["v"]), sep))


def yes_no_flag(concept: int, yes: int = 1065, no: int = 1066) -> Column:
    """Aggregate: 1 if answered yes, else 0 if answered no, else NULL."""
    return F.when(has_answer(concept, yes), F.lit(1)).when(has_answer(concept, no), F.lit(0))


def coded_label(concept: int, rules: list[tuple[int, str]]) -> Column:
    """Aggregate: label of the first rule whose code answers the concept."""
    expr = None
    for code, label in rules:
        cond = has_answer(concept, code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def pack_obs(obs: DataFrame, encounters: DataFrame) -> DataFrame:
    """Pack each encounter's non-voided answers into one text.

    Entries are ``!!concept=value!!`` joined by ' ## ', ordered by concept,
    then coded value (NULL first), then obs_id; ``obs_datetimes`` lists each
    entry's time in the same order. Keeps the encounter's person, time,
    type and location.
    """
    o = obs.filter((F.col("voided") == 0) & F.col("encounter_id").isNotNull())
    entry = F.struct(
        F.col("concept_id").alias("c"), F.col("value_coded").alias("vc"), F.col("obs_id").alias("id"),
        F.concat(F.lit("!!"), F.col("concept_id").cast("string"), F.lit("="),
                 F.coalesce(obs_value_text(), F.lit("")), F.lit("!!")).alias("e"),
        F.coalesce(datetime_text("obs_datetime"), F.lit("")).alias("t"),
    )
    packed = o.groupBy("encounter_id").agg(
        F.sort_array(F.collect_list(entry)).alias("_entries"),
        F.max("date_created").alias("max_date_created"),
    )
    enc = encounters.filter(F.col("voided") == 0).select(
        "encounter_id", F.col("patient_id").alias("person_id"), "encounter_datetime", "encounter_type",
        "location_id")
    return enc.join(packed, "encounter_id", "inner").select(
        "encounter_id", "person_id", "encounter_datetime", "encounter_type", "location_id",
        F.array_join(F.transform("_entries", lambda x: x["e"]), ENTRY_SEP).alias("obs"),
        F.array_join(F.transform("_entries", lambda x: x["t"]), ENTRY_SEP).alias("obs_datetimes"),
        "max_date_created",
    )


#: A plain decimal number; casts also take forms like 12d or NaN, which are no results.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def unpack_obs(df: DataFrame, col: str = "obs", keep: Iterable[str] = ()) -> DataFrame:
    """One row per ``concept=value`` entry of a packed text, repeats kept.

    Strips one leading and one trailing '!!', splits on the whole delimiter
    '!! ## !!' (a lone ' ## ' inside a value does not split) and the entry
    on its first '='. Entries without '=' or with a non-integer key are
    dropped. ``position`` is the 1-based place of the entry in the text.
    """
    body = F.regexp_replace(F.regexp_replace(F.col(col), r"^!!", ""), r"!!\z", "")
    parts = df.filter(F.col(col).isNotNull() & (F.col(col) != "")).select(
        *keep, F.posexplode(F.split(body, PACKED_SPLIT, -1)).alias("_pos", "_entry"))
    eq = F.instr(F.col("_entry"), "=")
    return parts.filter(eq > 0).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.substring(F.col("_entry"), 1, eq - 1).try_cast("int").alias("concept_id"),
        F.expr("substring(_entry, instr(_entry, '=') + 1)").alias("value"),
    ).filter(F.col("concept_id").isNotNull()).withColumn(
        "value_number", F.when(F.col("value").rlike(NUMBER), F.col("value").try_cast("double")))
