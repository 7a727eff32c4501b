"""Each stage of the corpus pipeline by itself, over small tables made up for these tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkcare.session import work_dir

COLUMNS = "doc_id bigint, text string, lang string, source string, found string, passages string"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=3)) for _ in range(words))


def documents(spark, *texts):
    """Rows with their number as id, and columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, "aa", "web", f"f{i}", f"p{i}") for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def tables(spark):
    """Labels that call every fourth document toxic, and a benchmark of one passage."""
    path = work_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 20)), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, docs, tables):
    """Ids that a stage keeps; it must keep their rows as they are."""
    left = stage(spark, docs, tables)
    assert left.columns == docs.columns
    rows = left.collect()
    assert set(rows) <= set(docs.collect())
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, tables):
    docs = documents(spark, *[prose(i) + " grumblefoo" * (i % 4 == 0) for i in range(200)], None, "")  # an invented insult
    assert kept(corpus_pipeline.drop_toxic, spark, docs, tables) == [i for i in range(200) if i % 4] + [200, 201]


def test_documents_in_no_language_go(spark, tables):
    docs = documents(spark, *map(prose, range(20)), None, "", "12 + 5", "́")
    assert kept(corpus_pipeline.drop_unknown_languages, spark, docs, tables) == list(range(20))


def test_one_of_each_group_stays(spark, tables):
    first, other = prose(1), prose(2)
    docs = documents(spark, first, first, first + " end", other, None, "", None)
    again = docs.where("doc_id = 3").selectExpr("doc_id", "text", "lang", "'a' as source", "found", "passages")
    same_id = docs.where("doc_id = 3").selectExpr("doc_id", f"'{prose(3)}' as text", "lang", "source", "found", "passages")
    nobody = docs.where("doc_id = 0").selectExpr("cast(null as bigint) as doc_id", "text", "lang", "source", "found", "passages")
    docs = docs.union(again).union(same_id).union(nobody)
    assert kept(corpus_pipeline.drop_near_duplicates, spark, docs, tables) == [0, 3, 3, 4, 5, 6, None]
    assert {r.source for r in corpus_pipeline.drop_near_duplicates(spark, docs, tables).where(f"text = '{other}'").collect()} == {"a"}


def test_benchmark_passages_go(spark, tables):
    docs = documents(spark, prose(5) + " " + prose(999, 20).upper() + " " + prose(6), prose(7), None, "",
                     prose(999, 20) + " " + prose(8, 500))  # the last is less than a twentieth benchmark text
    assert kept(corpus_pipeline.drop_contaminated, spark, docs, tables) == [1, 2, 3, 4]


def test_tokens_decode_to_the_text(spark, tables, tokenizers_dir):
    rows = corpus_pipeline.encode(spark, documents(spark, prose(1), None, "", "ü\t🎉"), tables).orderBy("doc_id").collect()
    assert all(r.intact and r.n_tokens == len(r.ids) for r in rows) and [r.n_tokens > 0 for r in rows] == [True, False, False, True]


def test_stages_accept_an_empty_table(spark, tables):
    docs = documents(spark, "x").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_workers_get_long_texts_in_parts(spark):
    """Made-up texts of 10,000 characters: 30 MB in all, in one task."""
    docs = spark.range(0, 3000, 1, 1).selectExpr("id doc_id", "'en' lang", "'web' source", "repeat('some words', 1000) text")

    @F.arrow_udf("bigint")
    def sizes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    corpus_pipeline.encode(spark, docs, "")
    assert docs.select(sizes("text").alias("n")).agg(F.max("n")).first()[0] < 3_000_000
