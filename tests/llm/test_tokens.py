"""Token counts, the token store and byte-level BPE against the public tokenizer libraries."""

import gc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import functions as F

from sparkcare.llm import byte_bpe, pieces, token_counts, token_store
from sparkcare.llm.pieces import BYTE_BPE_PATTERN, PieceCache
from sparkcare.session import work_dir


def test_counts_equal_the_library(spark, odd_docs, tokenizers_dir):
    path = token_counts.tokenizer_path(tokenizers_dir)
    library = token_counts.load_tokenizer(path)
    docs = odd_docs.withColumn("n_tokens", F.lit("replaced"))
    rows = token_counts.count_tokens(docs, path, table_size=5).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows)


def test_counts_of_no_documents(odd_docs, tokenizers_dir):
    assert token_counts.count_tokens(odd_docs.limit(0), token_counts.tokenizer_path(tokenizers_dir)).count() == 0


def test_bpe_equals_the_library_and_decodes(odd_docs, tokenizers_dir):
    path = byte_bpe.ranks_path(tokenizers_dir)
    library = tiktoken.Encoding("test", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = odd_docs.withColumn("ids", byte_bpe.encode_text("text", path)).withColumn("data", byte_bpe.decode_ids("ids", path)).collect()
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.data) == (r.text or "").encode()


def test_encoding_and_decoding_at_once_equals_both(odd_docs, tokenizers_dir):
    path = byte_bpe.ranks_path(tokenizers_dir)
    at_once = odd_docs.select("text", byte_bpe.encode_and_decode("text", path).alias("found")).select("text", "found.*")
    assert str(at_once._jdf.queryExecution().executedPlan()).count("ArrowEvalPython") == 1
    apart = odd_docs.select("text", byte_bpe.encode_text("text", path).alias("ids")).withColumn("data", byte_bpe.decode_ids("ids", path))
    assert at_once.collect() == apart.collect()


def test_decoding_skips_what_is_no_token(spark, tokenizers_dir):
    path = byte_bpe.ranks_path(tokenizers_dir)
    df = spark.createDataFrame([([64, None, 10**6],), (None,), ([],)], "ids array<int>")
    found = [r[0] for r in df.select(byte_bpe.decode_ids("ids", path)).collect()]
    assert found[1] is None and bytes(found[2]) == b"" and len(found[0]) == 1


def test_dictionary_knows_more_than_beginnings(spark, tokenizers_dir):
    tokenizer = token_store.tokenizer_path(tokenizers_dir)
    docs = spark.range(5).selectExpr("id as doc_id", "repeat('a ', 5000) || repeat(' word', 20000) as text")
    word = token_store.load_tokenizer(tokenizer).encode(" word", add_special_tokens=False).ids
    dictionary = token_store.train_dictionary(docs, tokenizer, "<u2", "doc_id", "text")
    assert np.array(word * 4, "<u2").tobytes() in dictionary


def test_store_round_trip(spark, odd_docs, tokenizers_dir):
    path, tokenizer = work_dir(spark, "store-test"), token_store.tokenizer_path(tokenizers_dir)
    library = token_store.load_tokenizer(tokenizer)
    token_store.write_token_store(odd_docs, path, tokenizer, end_id=2)
    rows = token_store.read_token_store(spark, path).orderBy("start").collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == len(texts) and [r.doc_id for r in rows] == [None, *range(1, len(texts))]
    before = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (before, len(ids))
        before += len(ids)
    assert token_store.read_document(spark, path, 4) == np.frombuffer(rows[4].ids, "<u4").tolist()
    assert token_store.read_document(spark, path, 999) is None


def test_the_cache_keeps_to_its_limit():
    cache = PieceCache(str.split, lambda chunk: [chunk], lambda pieces: map(len, pieces), sum, limit=10)
    text = " ".join("w" * n for n in range(1, 50))
    assert list(cache.values([text, text])) == [sum(range(50))] * 2
    assert len(cache.by_chunk) <= 10 and len(cache.by_piece) <= 20


def test_pieces_are_encoded_once_and_kept_to_the_limit(monkeypatch):
    monkeypatch.setattr(pieces, "ARRAY_BYTES", 100)
    asked = []

    def encode(words):
        asked.extend(words)
        return [np.array([len(w)], np.uint32).tobytes() for w in words]

    arrays = pieces.PieceArrays(pc.utf8_split_whitespace, str.split, encode, limit=10)
    found = [n for lists in arrays.lists(pa.array(["a bb a"] * 40 + [None, "", "w" * 300])) for n in lists.to_pylist()]
    assert found == [[1, 2, 1]] * 40 + [[], [], [300]]
    assert sorted(asked) == ["a", "bb", "w" * 300] and set(arrays.known) == {"a", "bb"}
    list(arrays.lists(pa.array([" ".join("w" * n for n in range(1, 50))])))
    assert len(arrays.known) <= 10


def test_a_worker_keeps_no_pieces_between_tasks(spark, tokenizers_dir):
    """Otherwise idle workers hold the pieces of earlier texts while other work needs the memory."""
    path = byte_bpe.ranks_path(tokenizers_dir)
    spark.range(0, 4, 1, 4).select(F.size(byte_bpe.encode_text(F.lit("a zyzzyva"), path)).alias("n")).agg(F.sum("n")).first()

    @F.udf("boolean")
    def kept(_):
        caches = [vars(o) for o in gc.get_objects() if type(o).__module__ == "sparkcare.llm.pieces" and hasattr(o, "__dict__")]
        return any(" zyzzyva" in level for c in caches for level in c.values() if isinstance(level, dict))

    assert not spark.range(0, 4, 1, 4).where(kept("id")).count()
