"""Jobs over a folder of tables: documents, benchmark, labels, pages and embeddings.

Each function takes a session and the folder, applies one operator to the
whole table and returns one row per document, page or vector.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcare.llm import byte_bpe, token_counts, token_store
from sparkcare.llm.centroid_clustering import cluster_vectors
from sparkcare.llm.decontamination import find_passages
from sparkcare.llm.embedding_forest import link_embeddings
from sparkcare.llm.html_extraction import extract_text
from sparkcare.llm.language_id import learn_languages
from sparkcare.llm.ngram_join import link_documents
from sparkcare.llm.secret_scan import PATTERNS, find_secrets
from sparkcare.llm.toxicity import learn_toxicity
from sparkcare.llm.web_archive import mark_revisits, read_packages, write_packages
from sparkcare.llm.whitening import whiten
from sparkcare.session import work_dir

#: Documents with more tokens do not fit a training window.
TOKEN_LIMIT = 2048
#: The id of the end-of-document token in stored ids.
END_ID = 2
#: Scores from here on count as toxic.
TOXIC_FROM = 0.3


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by their id, from which no model learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def words_in_passages(passages: str = "passages") -> Column:
    return F.aggregate(f"{passages}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Words of each document inside benchmark passages, and the items found."""
    docs = find_passages(table(spark, location, "documents").select("doc_id", "text"), table(spark, location, "benchmark"))
    found = docs.select("doc_id", "passages.n_words", words_in_passages().alias("n_hit"), F.col("passages.items").alias("items"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training window."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, token_counts.tokenizer_path())
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def stored_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """Writes the token store and reads it back: place, length and checksum of each document's ids."""
    path = work_dir(spark, "token-store")
    token_store.write_token_store(table(spark, location, "documents"), path, token_store.tokenizer_path(), END_ID)
    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate links of each embedding; the first of each component is kept."""
    return link_embeddings(table(spark, location, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of each document, learnt from those not held out."""
    docs = table(spark, location, "documents")
    model = learn_languages(docs.where(~is_held_out()))
    found = docs.select("doc_id", is_held_out().alias("held_out"), model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_bpe(spark: SparkSession, location: str) -> DataFrame:
    """Encodes each document by token ranks and decodes it again: digests of ids and of bytes."""
    encoded = table(spark, location, "documents").select("doc_id", byte_bpe.encode_and_decode("text", byte_bpe.ranks_path()).alias("found"))
    decoded = encoded.select("doc_id", "found.*")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score for each document, learnt from labelled ones not held out."""
    docs = table(spark, location, "documents")
    model = learn_toxicity(docs.where(~is_held_out()), table(spark, location, "labels"))
    return docs.select("doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Writes all pages to web archives and reads the records back."""
    path = work_dir(spark, "web-archives")
    write_packages(mark_revisits(table(spark, location, "pages")), path)
    return read_packages(spark.read.parquet(path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_links(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate documents by sets of four-word shingles with a similarity of 0.85."""
    return link_documents(table(spark, location, "documents"), ngram=4, percent=85)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of each page."""
    pages = table(spark, location, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """The cluster of each embedding, with the summed distances of its cluster and of all, and a digest of its centroid."""
    placed, centroids, spread = cluster_vectors(table(spark, location, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = F.array(*map(F.lit, spread.tolist())).cast("array<bigint>")
    return placed.select("vec_id", "cluster", "distance", F.get(of_cluster, "cluster").alias("cluster_inertia"),
                         F.lit(int(spread.sum())).cast("bigint").alias("inertia"),
                         F.get(F.array(*map(F.lit, digests)).cast("array<string>"), "cluster").alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Each embedding along the leading principal components, scaled to variance 1: one row per component."""
    white, model = whiten(table(spark, location, "embeddings"))
    shares = (model.variances / model.trace).tolist() if model else []
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "place").alias("explained"),
        F.lit(model.error if model else 0.0).alias("identity_error"))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of each document: how many each pattern finds, a digest of those, and the places of all."""
    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    found = table(spark, location, "documents").select("doc_id", find_secrets("text").alias("found"))
    by_pattern = F.filter("found", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(places(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"))
