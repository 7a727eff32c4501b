"""People who were registered more than once, at one site or several.

Two registrations belong to one person if they share a clinic number, or if
sex, year of birth and the sound of both names agree. Everyone who shares such
a trait is linked to the smallest id that has it, so a common name gives as
many links as it has people, not as many as it has pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.functions.expressions import soundex
from sparkcare.operators.components import connected_components
from sparkcare.plans.patients import ID_CLINIC_NUMBER
from sparkcare.session import checkpointed
from sparkcare.sources.loader import Sources

#: Entered where the date of birth is not known.
UNKNOWN_BIRTHDATE = dt.date(1900, 1, 1)


def _traits(src: Sources) -> DataFrame:
    """(person_id, trait): clinic numbers, and name sounds with sex and year of birth, of non-voided people."""
    people = src["person"].where((F.col("voided") == 0) & F.col("person_id").isNotNull())
    numbers = (
        src["patient_identifier"].where((F.col("voided") == 0) & (F.col("identifier_type") == ID_CLINIC_NUMBER))
        .select(F.col("patient_id").alias("person_id"), F.regexp_replace("identifier", r"[-\s]", "").alias("number"))
        .where("number <> ''")
        .join(people, "person_id", "left_semi")
        .select("person_id", F.concat(F.lit("number:"), "number").alias("trait"))
    )
    names = (
        src["person_name"].where(F.col("voided") == 0)
        .select("person_id", soundex("given_name").alias("given"), soundex("family_name").alias("family"))
        .where("given <> '' and family <> ''")
    )
    alike = (
        people.where(F.col("birthdate") != F.lit(UNKNOWN_BIRTHDATE)).join(names, "person_id")
        .select("person_id", F.concat(F.lit("name:"), "given", F.lit(":"), "family", F.lit(":"), F.year("birthdate").cast("string"),
                                      F.lit(":"), F.lower(F.trim("gender"))).alias("trait"))
        .where("trait is not null")
    )
    return numbers.union(alike).distinct()


def linked_registrations(src: Sources) -> DataFrame:
    """One row per person linked to another: person_id, cluster_id (its smallest person_id) and members."""
    traits = checkpointed(_traits(src))
    first = traits.groupBy("trait").agg(F.min("person_id").alias("b"), F.max("person_id").alias("most")).where("b < most")
    links = traits.join(first, "trait").select(F.col("person_id").alias("a"), "b")
    found = connected_components(links).select(F.col("node").alias("person_id"), F.col("component").alias("cluster_id"))
    return found.join(found.groupBy("cluster_id").agg(F.count("*").alias("members")), "cluster_id").select(
        "person_id", "cluster_id", "members")
