"""Benchmark passages in documents, found by a prefix-filtered containment join.

Benchmark items are cut into windows of ``WINDOW`` words. A document holds a
window only if it holds all of the window's shingles, so it is enough to look
for the rarest one: the shingles of the benchmark are counted over all
documents, and each window is filed under its rarest shingle with the place
of that shingle. Where a document has such a shingle, the place must leave
room for the whole window (the length and positional bounds), and the words
there are compared with it.

The benchmark's windows are broadcast in blocks of bounded size; a larger
benchmark takes more passes over the documents.

Words are runs of digits, letters a-z after lower-casing A-Z, and characters
beyond ASCII. An item with fewer words than a window is one window. Null
texts have no words. Windows of an item without an id mark words but name no
item. Repeated items count once, repeated documents as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress, count

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.session import checkpointed

WINDOW, SHINGLE = 13, 3
#: Words of the benchmark that are broadcast at a time, and words of an item that stay in one piece.
BLOCK_WORDS, SEGMENT_WORDS = 300_000, 2_000

#: Lower case for letters, a blank for every other ASCII character but digits.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

PASSAGES = "struct<n_words: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<bigint>>"

Shingle = tuple[bytes, ...]


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


def shingles(words: list[bytes], width: int) -> Iterable[Shingle]:
    return zip(*(words[i:] for i in range(width)))


class WindowIndex:
    """Windows of one block of items, each under its rarest shingle.

    items: pairs of item id and words
    seen:  how often each shingle occurs in the documents
    """

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]], seen: dict[Shingle, int],
                 window: int = WINDOW, shingle: int = SHINGLE):
        self.items: dict[bytes, set[int]] = {}
        self.places: dict[int, dict[Shingle, set[tuple[int, int]]]] = {}
        for item_id, words in items:
            length = min(window, len(words))
            width = min(shingle, length)
            order = [seen.get(s, 0) for s in shingles(words, width)]
            for start in range(len(words) - length + 1 if length else 0):
                named = self.items.setdefault(b" ".join(words[start:start + length]), set())
                if item_id is not None:
                    named.add(item_id)
                offset = min(range(length - width + 1), key=lambda i: (order[start + i], i))
                key = tuple(words[start + offset:start + offset + width])
                self.places.setdefault(width, {}).setdefault(key, set()).add((offset, length))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Stretches (start, stop) of words inside windows, and the items whose windows occur."""
        found, items = [], set()
        for width, places in self.places.items():
            for at in compress(count(), map(places.__contains__, shingles(words, width))):
                for offset, length in places[tuple(words[at:at + width])]:
                    start = at - offset
                    if start >= 0 and start + length <= len(words):
                        named = self.items.get(b" ".join(words[start:start + length]))
                        if named is not None:
                            found.append((start, start + length))
                            items |= named
        return merge_spans(found), items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted disjoint stretches that cover the same words."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _segments(benchmark: DataFrame, window: int) -> DataFrame:
    """Items as word lists of bounded length that overlap by less than a window, so that none is lost or added."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = words_of(text.as_py())
                starts = range(0, max(len(words) - window + 1, min(len(words), 1)), SEGMENT_WORDS)
                parts = [words[s:s + SEGMENT_WORDS + window - 1] for s in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id] * len(parts), pa.int64()), pa.array([b" ".join(p) for p in parts], pa.binary()),
                     pa.array([len(p) for p in parts], pa.int64())], ["item_id", "words", "n"])

    return benchmark.mapInArrow(cut, "item_id bigint, words binary, n bigint").distinct()


def _count_shingles(docs: DataFrame, text: str, wanted: Broadcast) -> dict[Shingle, int]:
    """How often the benchmark's shingles occur in all documents."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[Shingle] = Counter()
        widths = {len(s) for s in wanted.value}
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                words = words_of(value.as_py())
                for width in widths:
                    total.update(filter(wanted.value.__contains__, shingles(words, width)))
        yield pa.RecordBatch.from_arrays([pa.array([b" ".join(s) for s in total], pa.binary()),
                                          pa.array(total.values(), pa.int64())], ["shingle", "n"])

    rows = (docs.select(F.col(text).cast("string")).mapInArrow(counts, "shingle binary, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")).collect())
    return {tuple(bytes(r.shingle).split(b" ")): r.n for r in rows}


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, name: str = "passages") -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, spans and items.

    spans are disjoint stretches (start, stop) of word places inside benchmark
    windows; items are the ids of the items whose windows occur.
    """
    context = docs.sparkSession.sparkContext
    segments = checkpointed(_segments(
        benchmark.select(F.col(item_id).cast("bigint"), F.col(item_text).cast("string")), window))
    blocks = -(-(segments.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS) or 1
    docs = docs.withColumn(name, F.lit(None).cast(PASSAGES))
    for block in range(blocks):
        if block:
            docs = checkpointed(docs)
        rows = segments.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        items = [(r.item_id, bytes(r.words).split()) for r in rows]
        wanted = {s for _, words in items for s in shingles(words, min(SHINGLE, len(words))) if words}
        index = context.broadcast(WindowIndex(items, _count_shingles(docs, text, context.broadcast(wanted)), window))
        docs = docs.withColumn(name, _find(index)(F.col(text).cast("string"), F.col(name)))
    return docs


def _find(index: Broadcast):
    """A function of text and earlier findings that adds those of one block."""

    @F.pandas_udf(PASSAGES)
    def find(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            rows = []
            for value, spans, items in zip(texts, earlier["spans"], earlier["items"]):
                words = words_of(None if value is None else value.encode())
                new_spans, new_items = index.value.find(words)
                if spans is not None:
                    new_spans = merge_spans([*new_spans, *((s["start"], s["stop"]) for s in spans)])
                    new_items = new_items.union(items)
                rows.append((len(words), [{"start": a, "stop": b} for a, b in new_spans], sorted(new_items)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return find
