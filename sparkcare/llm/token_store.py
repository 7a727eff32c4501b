"""A store of token ids: one compressed blob per document, in order of id.

Layout under the store's folder, all written by Spark:

- ``dictionary``: the zstandard dictionary, its SHA-256, and the width of an id
- ``shards``: runs of documents of about ``SHARD_BYTES``. ``data`` is their
  blobs end to end; ``doc_ids``, ``ends`` (of blobs in ``data``) and
  ``tokens`` are the index by which a single short document is read without
  the rest.

The dictionary is trained on the serialized ids of a bounded sample, so that
short documents compress well alone. Ids are little-endian unsigned integers.
Null and empty texts hold the end token only; documents without an id come
first; repeated rows are stored as often as they occur.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkcare.llm.pieces import BYTE_BPE_PATTERN, PieceArrays, cut_at_blanks, split_words
from sparkcare.llm.token_counts import load_tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_BYTES = 8_000_000
LEVEL = 3  # of compression
#: The dictionary's size, the documents it is trained on, and the characters taken of each, from any place.
DICTIONARY_BYTES = 100_000
SAMPLE_DOCS = 1_000
SAMPLE_CHARS = 10_000


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if it shows, else the next from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def library_pieces(path: str) -> PieceArrays:
    """An encoder by the tokenizers library. It is made for each task, so that idle workers do not hold on to pieces."""
    tokenizer, letters = _tokenizer(path), _byte_letters()
    pieces = regex.compile(BYTE_BPE_PATTERN).findall
    # The library cuts special tokens, and characters newer than its tables, its own way.
    special = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    unusual = regex.compile("|".join([r"\p{Cn}", *special])).search

    def whole(text: str) -> bool:
        return not text.isalpha() and ("<" in text or not text.isascii()) and bool(unusual(text))

    def split(text: str) -> list[str]:
        return [text] if whole(text) else pieces(text)

    def encode(found: list[str]) -> Iterator[bytes]:
        tokenize = tokenizer.model.tokenize
        for piece in found:
            if whole(piece):
                ids = tokenizer.encode(piece, add_special_tokens=False).ids
            else:
                ids = [t.id for t in tokenize(piece.encode().decode("latin-1").translate(letters))]
            yield array("I", ids).tobytes()

    return PieceArrays(lambda texts: cut_at_blanks(texts, split), split_words(split), encode)


def encoded(pieces: PieceArrays, texts: pa.Array) -> Iterator[np.ndarray]:
    """Token ids of each text."""
    for lists in pieces.lists(texts):
        ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy().tolist()
        for low, high in zip(ends, ends[1:]):
            yield ids[low:high]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return load_tokenizer(path)


def train_dictionary(docs: DataFrame, tokenizer_path: str, width: str, id_col: str, text: str) -> bytes:
    """A dictionary for id arrays, from the documents whose ids have the lowest hashes.

    Only slices of about as many documents as are wanted leave the tasks.
    """
    key = F.xxhash64(id_col)
    bound = -2 ** 63 + min(2 ** 64 - 1, 2 ** 64 * 2 * SAMPLE_DOCS // max(docs.count(), 1))
    places = F.greatest(F.length(text) - SAMPLE_CHARS + 1, F.lit(1))
    start = (F.pmod(F.xxhash64(F.lit("start"), id_col), places) + 1).cast("int")
    sample = (docs.where((F.length(text) > 0) & (key <= bound)).select(key.alias("key"), F.substring(text, start, F.lit(SAMPLE_CHARS)).alias("text"))
              .orderBy("key", "text").limit(SAMPLE_DOCS))
    texts = pa.array([r.text for r in sample.collect()], pa.string())
    samples = [ids.astype(width).tobytes() for ids in encoded(library_pieces(tokenizer_path), texts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: the ids themselves serve as the dictionary
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add ``end_id``, and write the store to the new folder ``path``."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    vocabulary = max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1)
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    dictionary = train_dictionary(docs, tokenizer_path, width, "doc_id", "text")
    digest = hashlib.sha256(dictionary).hexdigest()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary)
        trained.precompute_compress(LEVEL)
        compressor = zstandard.ZstdCompressor(dict_data=trained)
        pieces = library_pieces(tokenizer_path)
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, ends, tokens, data = [], [], [], bytearray()

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([digest]),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([tokens], pa.list_(pa.int64())), pa.array([bytes(data)], pa.binary())],
                ["part", "first_token", "dictionary_sha256", "doc_ids", "ends", "tokens", "data"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(pieces, batch.column(1))):
                data += compressor.compress(np.append(ids, end_id).astype(width).tobytes())
                doc_ids.append(doc_id)
                ends.append(len(data))
                tokens.append(len(ids) + 1)
                if len(data) >= SHARD_BYTES:
                    yield shard()
                    first += sum(tokens)
                    doc_ids, ends, tokens, data = [], [], [], bytearray()
        if doc_ids:
            yield shard()

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInArrow(shards, "part int, first_token bigint, dictionary_sha256 string, doc_ids array<bigint>, "
                         "ends array<bigint>, tokens array<bigint>, data binary")
     .write.parquet(f"{path}/shards"))
    spark.createDataFrame([(digest, width, bytearray(dictionary))], "sha256 string, width string, data binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")


def _decompress(dictionary: bytes, width: str, data: bytes) -> np.ndarray:
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return np.frombuffer(reader.decompress(data), width)


def _dictionary(spark: SparkSession, path: str) -> tuple[str, str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    data = bytes(row.data)
    if hashlib.sha256(data).hexdigest() != row.sha256:
        raise ValueError(f"the dictionary in {path} is damaged")
    return row.sha256, row.width, data


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` is binary: unsigned 32-bit integers, little-endian.
    """
    digest, width, dictionary = _dictionary(spark, path)
    shards = spark.read.parquet(f"{path}/shards")
    # One row per part, so this window orders no more rows than there were write tasks.
    totals = shards.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    starts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = shards.join(F.broadcast(starts), "part").select(
        (F.col("before") + F.col("first_token")).alias("start"), "dictionary_sha256", "doc_ids", "ends", "tokens", "data")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError("a shard was written with another dictionary")
                data, ends, tokens = memoryview(row["data"]), [0, *row["ends"]], row["tokens"]
                starts = np.cumsum([row["start"], *tokens[:-1]])
                for low in range(0, len(tokens), 1000):
                    high = min(low + 1000, len(tokens))
                    ids = [np.frombuffer(reader.decompress(data[a:b]), width).astype("<u4").tobytes()
                           for a, b in zip(ends[low:high], ends[low + 1:high + 1])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][low:high], pa.int64()), pa.array(starts[low:high], pa.int64()),
                         pa.array(tokens[low:high], pa.int64()), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Ids of one document, by its slice of the one shard that holds it; None if there is none."""
    _, width, dictionary = _dictionary(spark, path)
    at = F.array_position("doc_ids", F.lit(doc_id).cast("bigint")).cast("int")
    start = F.when(at > 1, F.element_at("ends", F.greatest(at - 1, F.lit(1)))).otherwise(0)
    found = (spark.read.parquet(f"{path}/shards").where(F.array_contains("doc_ids", F.lit(doc_id).cast("bigint")))
             .select(F.substring("data", (start + 1).cast("int"), (F.element_at("ends", at) - start).cast("int")).alias("data"))
             .first())
    return None if found is None else _decompress(dictionary, width, bytes(found.data)).tolist()


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
