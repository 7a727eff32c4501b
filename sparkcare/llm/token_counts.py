"""Token counts of texts under a tokenizer whose pieces never hold white space.

Two tiers are looked up in the map task. The first is a compact broadcast
table with the token counts of the corpus's most frequent pre-tokens; the
second is the worker's own cache, which the tokenizers library fills for
pre-tokens it has not met. Pre-tokens are never shuffled: to choose the first
tier, each task hands over a short list of those it met most.

Null and empty texts have no tokens. Special tokens that stand in a text
count as the library counts them by default.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkcare.llm.pieces import PieceCache

TOKENIZER_FILE = "word_bpe_49k.json"
#: Pre-tokens in the broadcast table, a few MB, and those that each task proposes for it.
TABLE_SIZE = 50_000
TASK_LIST = 5_000
#: Distinct pre-tokens that a task counts at one time.
COUNTED = 500_000

#: Letter runs, single digits and runs of signs; the tokenizer cuts at each of these bounds too.
_PARTS = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+").findall
#: Characters that Unicode versions class differently, ' and < of contractions and special tokens, and the
#: one letter that becomes two characters in lower case.
_WHOLE = regex.compile(r"[\p{Cn}'<\u0130]").search
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def words(text: str) -> list[str]:
    """Chunks between white space; str.split also cuts at four control characters, which are signs here."""
    if any(c in text for c in _SEPARATORS):
        return regex.findall(r"[^ \n]+", text)
    return text.split()


def parts(word: str) -> list[str]:
    """Parts of a chunk with the same tokens alone as together."""
    if _WHOLE(word) or not (word.isascii() or is_normalized("NFC", word)):
        return [word]
    return _PARTS(word)


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer without truncation or padding that runs on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return load_tokenizer(path)


def _lengths(path: str, pieces: list[str]) -> Iterator[int]:
    return map(len, _tokenizer(path).encode_batch_fast(pieces, add_special_tokens=False))


def frequent_pretokens(docs: DataFrame, text: str = "text", size: int = TABLE_SIZE) -> DataFrame:
    """The ``size`` most frequent pre-tokens of all texts, by the tasks' lists, with counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(words(value.as_py() or ""))
                if len(counts) > COUNTED:
                    counts = Counter(dict(counts.most_common(COUNTED // 2)))
        top = counts.most_common(TASK_LIST)
        yield pa.RecordBatch.from_pydict({"pretoken": pa.array([w for w, _ in top], pa.string()),
                                          "n": pa.array([n for _, n in top], pa.int64())})

    lists = docs.select(F.col(text).cast("string")).mapInArrow(count, "pretoken string, n bigint")
    return lists.groupBy("pretoken").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pretoken").limit(size)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", name: str = "n_tokens",
                 table_size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in the column ``name``, replacing one of that name."""
    frequent = [r.pretoken for r in frequent_pretokens(docs, text, table_size).collect()]
    lengths = dict(zip(frequent, _lengths(tokenizer_path, frequent)))
    table = docs.sparkSession.sparkContext.broadcast(lengths)

    @F.pandas_udf("bigint")
    def lookup(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = _cache(tokenizer_path, table)
        for batch in batches:
            yield pd.Series(list(cache.values("" if t is None else t for t in batch)), dtype="int64")

    return docs.withColumn(name, lookup(F.col(text).cast("string")))


_caches: dict[str, PieceCache] = {}


def _cache(path: str, table: Broadcast) -> PieceCache:
    """This worker's cache, kept from task to task."""
    if path not in _caches:
        _caches[path] = PieceCache(words, parts, lambda pieces: _lengths(path, pieces), sum, table.value)
    return _caches[path]


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
