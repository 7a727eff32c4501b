"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage is a function of (spark, docs, location of the tables) and works
on what its predecessor kept. All but the last return the columns of
``documents``. Rows with null text pass every filter they give no reason to
fail; the language stage rejects them, as they have no language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcare.llm import byte_bpe
from sparkcare.llm.decontamination import find_passages
from sparkcare.llm.jobs import TOXIC_FROM, is_contaminated, table, words_in_passages
from sparkcare.llm.language_id import UNKNOWN, learn_languages
from sparkcare.llm.ngram_join import link_documents
from sparkcare.llm.toxicity import learn_toxicity
from sparkcare.operators.aggregates import one_per_key
from sparkcare.session import send_texts_in_parts, work_dir

#: Texts less similar to every known language are no prose. Unrelated vectors have a similarity of 0.044 at
#: random (one standard deviation at 512 dimensions); this is more than three times as much.
LEAST_LANGUAGE_SCORE = 0.15


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that a classifier, learnt from the labels, does not find toxic."""
    send_texts_in_parts(spark)
    model = learn_toxicity(docs, table(spark, location, "labels"))
    return docs.where(model.score("text") < TOXIC_FROM)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in a language that labelled documents are written in."""
    send_texts_in_parts(spark)
    found = docs.select(F.struct("*").alias("doc"), learn_languages(docs).predict("text").alias("found"))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group linked by five-word shingles with a similarity of 0.8.

    The one with the smallest id stays. Of rows that repeat its id and text the
    smallest stays; other texts under the same id do too. Documents without an
    id cannot be told apart and stay.
    """
    send_texts_in_parts(spark)
    first = link_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return one_per_key(docs.join(first, "doc_id", "left_semi").select(*docs.columns), ["doc_id", "text"]).union(
        docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    send_texts_in_parts(spark)
    found = find_passages(docs.select("text", F.struct("*").alias("doc")), table(spark, location, "benchmark"))
    return found.where(~is_contaminated(F.col("passages.n_words"), words_in_passages())).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    send_texts_in_parts(spark)
    found = docs.select("doc_id", "lang", "source", "text", byte_bpe.encode_and_decode("text", byte_bpe.ranks_path()).alias("found"))
    intact = F.col("found.data") == F.coalesce("text", F.lit("")).cast("binary")
    return found.select("doc_id", "lang", "source", "found.ids", F.size("found.ids").cast("bigint").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared work folder and read again."""
    docs, path = table(spark, location, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
