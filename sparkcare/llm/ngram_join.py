"""Exact Jaccard join of documents on sets of word n-grams.

All sets are put in one order, rare n-grams first. Two sets that are similar
enough must share one of the first few n-grams of either, so documents are
joined on those prefixes only. Candidates are then sifted by length, by the
place of the shared n-gram, and by how the rest of the sets spreads over a
few cells. Of the pairs left, bits that tell how far two sets differ at least
rule out most, before the full sets are compared, once per pair.

Groups of similar documents can be very large, so their pairs are not listed.
Equal sets are one node. Each document is first compared with a single one,
the hub of most of its prefix groups. Documents tied that way need no further
comparison among themselves. Those that remain apart are sifted against the
rest of their groups, in blocks of bounded size, and compared with the nearest
one; then, while any are left, with a thousand times as many. The last pass takes
all that are left, so no link between different components is missed.

Rows that share an id count as one document. A document without words, or
without an id, links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sparkcare.llm.bit_filter import likely_in, mark_likely
from sparkcare.operators.components import connected_components
from sparkcare.session import checkpointed

#: n-grams whose frequency decides their place in the order; all others count as rare.
COMMON_NGRAMS = 1 << 16
#: n-grams that a task counts at one time.
COUNTED = 3_000_000
#: Cells over which the n-grams of a set are counted for the suffix filter.
CELLS = 128
#: Members of a prefix group that are compared in one task.
BLOCK_DOCS = 1_000
#: Bits of the parities that are compared before full sets are.
PARITY_BITS = 1 << 14

_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def ngram_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    than ``size`` words is one n-gram; one without words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:i + count]) * _MIX[0]
        out ^= out >> np.uint64(32)
    return np.unique(out * _MIX[1])


def _common(docs: DataFrame, size: int, count: int) -> np.ndarray:
    """The most frequent n-grams of all documents, the rarest of them first."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            top = np.argsort(-counts, kind="stable")[:count]
            top = top[counts[top] > 1]
            return pa.RecordBatch.from_arrays([pa.array(values[top].view(np.int64)), pa.array(counts[top])], ["ngram", "n"])

        sets, held = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for text in batch.column(1).cast(pa.binary()):
                sets.append(ngram_set(text.as_py(), size))
                held += len(sets[-1])
                if held > COUNTED:
                    yield frequent(sets)
                    sets, held = [np.zeros(0, np.uint64)], 0
        yield frequent(sets)

    top = (docs.mapInArrow(count_ngrams, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "ngram").limit(count).toArrow())
    return top.column("ngram").to_numpy()[::-1].view(np.uint64)


def _signed(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per row the set's size, a 128-bit id, its prefix in the common order, and its cell counts."""
    by_value = np.argsort(common)
    values, ranks = common[by_value], by_value + 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                ngrams = ngram_set(text.as_py(), size)
                n = len(ngrams)
                rank = np.zeros(n, np.int64)
                if len(values) and n:
                    at = np.minimum(np.searchsorted(values, ngrams), len(values) - 1)
                    rank = np.where(values[at] == ngrams, ranks[at], 0)
                prefix = ngrams[np.argsort(rank, kind="stable")][:n - -(-percent * n // 100) + 1 if n else 0]
                cells = np.minimum(np.bincount((ngrams % np.uint64(CELLS)).astype(np.int64), minlength=CELLS), 255)
                rows.append((n, xxh3_128_digest(ngrams.tobytes()), prefix.view(np.int64), cells.astype(np.uint8).tobytes()))
            n, set_id, prefix, cells = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(set_id, pa.binary()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(cells, pa.binary())],
                ["doc_id", "n", "set_id", "prefix", "cells"])

    return docs.mapInArrow(sign, "doc_id bigint, n bigint, set_id binary, prefix array<bigint>, cells binary")


def _may_match(percent: int) -> Column:
    """Length and positional filters for columns n, pos and other_n, other_pos of a shared prefix n-gram."""
    longest = F.least("pos", "other_pos") + F.least(F.col("n") - F.col("pos"), F.col("other_n") - F.col("other_pos"))
    return ((100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
            & ((100 + percent) * longest >= percent * (F.col("n") + F.col("other_n"))))


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()


def _spread(x: np.ndarray, y: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix filter: by how large a share cell counts differ, and whether the sets may still be similar enough.

    Counts differ by no more n-grams than the sets do. A full cell proves nothing.
    """
    apart, total = np.abs(x - y).sum(axis=1), (x + y).sum(axis=1)
    return apart / total, ((x == 255) | (y == 255)).any(axis=1) | ((100 + percent) * apart <= (100 - percent) * total)


def _cells(column: list[bytes] | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, CELLS).astype(np.int16)


def _by_hub(entries: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """For each document the hub with which it shares most groups, as pairs (a, b) that pass all filters.

    The hub of a group is its member with the smallest hash, so that near
    copies, which are together in many groups, have the same hub in most.
    """
    @F.pandas_udf("boolean")
    def near(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(_spread(_cells(x), _cells(y), percent)[1])

    chance = F.xxhash64("doc")
    hubs = entries.groupBy("key").agg(F.min_by("doc", chance).alias("other"), F.min_by("n", chance).alias("other_n"),
                                      F.min_by("pos", chance).alias("other_pos"))
    shared = (entries.join(hubs, "key").where((F.col("doc") != F.col("other")) & _may_match(percent))
              .groupBy("doc", "other").agg(F.count("*").alias("groups")))
    pairs = _pairs(shared.groupBy("doc").agg(F.max(F.struct("groups", "other")).alias("best")).select("doc", "best.other"))
    return pairs.join(cells.toDF("a", "x"), "a").join(cells.toDF("b", "y"), "b").where(near("x", "y")).select("a", "b").distinct()


def _nearest_apart(placed: DataFrame, cells: DataFrame, percent: int, most: int, unmet: DataFrame | None) -> DataFrame:
    """Candidates (key, doc, other, more) of different parts that share a prefix n-gram and pass all filters.

    Members of a group that are not in its largest part meet all others, or
    only those members do that ``unmet`` (key, doc) names. A large group is
    dealt out in pairs of blocks. Each document names its ``most`` nearest
    candidates in a block; ``more`` tells that it has others. Two documents
    that also share the n-gram before this one (``before``) meet there instead.
    """
    groups = (placed.groupBy("key", "part").count().groupBy("key")
              .agg(F.max_by("part", "count").alias("main"), F.count("*").alias("parts"), F.sum("count").alias("members"))
              .where("parts > 1").select("key", "main", F.ceil(F.col("members") / BLOCK_DOCS).cast("int").alias("blocks")))
    if unmet is None:
        rows = placed.join(groups, "key").withColumn("meets", F.col("part") != F.col("main"))
    else:
        rows = (placed.join(groups.join(unmet, "key", "left_semi"), "key")
                .join(unmet.withColumn("named", F.lit(True)), ["key", "doc"], "left").withColumn("meets", F.expr("named is not null")))
    sides = F.when(F.col("meets"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    rows = (rows.join(cells, "doc").withColumn("own", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
            .withColumn("left", F.explode(sides)).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    dealt = (rows.select(F.when(F.col("left"), F.col("own")).otherwise(F.col("met")).alias("i"),
                         F.when(F.col("left"), F.col("met")).otherwise(F.col("own")).alias("j"),
                         "left", "key", "before", "doc", "n", "pos", "part", "meets", "cells")
             .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"))

    def compare(group: pa.Table) -> tuple[np.ndarray, ...]:
        key, before, doc, n, pos, part, meets = (
            group.column(c).to_numpy() for c in ("key", "before", "doc", "n", "pos", "part", "meets"))
        side = group.column("left").to_numpy()
        x, y = np.flatnonzero(side), np.flatnonzero(~side)
        cells = _cells(group.column("cells").to_pylist())
        found = [(key[:0], doc[:0], doc[:0], side[:0])]
        for low in range(0, len(x), 20):
            a, b = (z.ravel() for z in np.meshgrid(x[low:low + 20], y, indexing="ij"))
            keep = (part[a] != part[b]) & (~meets[b] | (doc[a] < doc[b])) & ((before[a] != before[b]) | (before[a] == key[a]))
            keep &= 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
            longest = np.minimum(pos[a], pos[b]) + np.minimum(n[a] - pos[a], n[b] - pos[b])
            keep &= (100 + percent) * longest >= percent * (n[a] + n[b])
            a, b = a[keep], b[keep]
            apart, near = _spread(cells[a], cells[b], percent)
            a, b, apart = a[near], b[near], apart[near]
            order = np.lexsort((doc[b], apart, a))
            a, b = a[order], b[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            more = np.searchsorted(a, a, "right") - np.searchsorted(a, a) > most
            a, b, more = a[place < most], b[place < most], more[place < most]
            found.append((key[a], doc[a], doc[b], more))
        return tuple(map(np.concatenate, zip(*found)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(groups: list[pa.Table]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(f)) for f in zip(*map(compare, groups))],
                                              ["key", "doc", "other", "more"])

        held: list[pa.RecordBatch] = []  # the last group may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            keys = np.stack([table.column(c).to_numpy() for c in ("key", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            if len(cuts) > 1:
                yield result([table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])])
            held = table.slice(cuts[-1]).to_batches()
        if held:
            yield result([pa.Table.from_batches(held)])

    return dealt.mapInArrow(candidates, "key bigint, doc bigint, other bigint, more boolean")


def _not_too_far(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets may be similar enough by their parities.

    A bit tells whether an odd number of a set's n-grams falls on it. Shared
    n-grams change both sides alike, so no more bits differ than n-grams do.
    """

    def parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text.as_py(), size) for text in batch.column(1)]
            bits = [np.packbits(np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1 == 1).tobytes()
                    for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(bits, pa.binary())],
                                             ["doc_id", "n", "bits"])

    @F.pandas_udf("bigint")
    def differing(x: pd.Series, y: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(c), np.uint64).reshape(-1, PARITY_BITS // 64) for c in (x, y))
        return pd.Series(np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64))

    found = checkpointed(_texts_of(pairs, docs).mapInArrow(parities, "doc_id bigint, n bigint, bits binary"))
    both = pairs.join(found.toDF("a", "n", "x"), "a").join(found.toDF("b", "m", "y"), "b")
    return checkpointed(both.where((100 + percent) * differing("x", "y") <= (100 - percent) * (F.col("n") + F.col("m")))
                        .select("a", "b").distinct())


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in pairs (a, b), and of few others."""
    wanted = checkpointed(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    return likely_in(docs, "doc_id", wanted).select("doc_id", F.col("text").cast("binary").alias("text"))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough. Texts travel, as they compress and hashes do not."""

    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        ngrams = lru_cache(16)(lambda text: ngram_set(text, size))  # many pairs in a row share a hub

        def check(a: bytes, b: bytes) -> bool:
            a, b = ngrams(a), ngrams(b)
            both = len(a) + len(b)
            joined = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int((joined[1:] == joined[:-1]).sum())
            return 100 * shared >= percent * (both - shared)

        return pd.Series([check(a, b) for a, b in zip(x, y)], dtype=bool)

    pairs = _not_too_far(pairs, docs, size, percent)
    texts = _texts_of(pairs, docs)
    return checkpointed(pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
                        .where(similar("x", "y")).select("a", "b").distinct())


def link_documents(docs: DataFrame, ngram: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                   common_ngrams: int = COMMON_NGRAMS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Two documents link if 100 * shared n-grams >= percent * n-grams of both
    together. component_id is the smallest id reachable by links. The result
    is components, not links: documents already tied are not compared with
    each other, so the number of links of a document is not known.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = checkpointed(_signed(docs, ngram, percent, _common(docs, ngram, common_ngrams)))
    filled = signed.where("n > 0 and doc_id is not null")
    copied = filled.groupBy("set_id").count().where("count > 1").select("set_id")
    marked = mark_likely(filled, "set_id", copied)  # only sets that may have copies are moved
    nodes = checkpointed(marked.where("not likely").select("set_id", F.col("doc_id").alias("doc"), "n", "prefix", "cells").union(
        marked.where("likely").groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.first("n").alias("n"),
                                                     F.first("prefix").alias("prefix"), F.first("cells").alias("cells"))))

    entries = nodes.select("doc", "n", "set_id", F.posexplode("prefix").alias("pos", "key"))
    # Near copies share most of their prefixes. Of n-grams with the same members, one leads to all their pairs.
    groups = entries.groupBy("key").agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("doc")).alias("members"))
    shared = checkpointed(groups.where("count > 1").groupBy("members", "count").agg(F.min("key").alias("key")).select("key"))
    before = F.lag("key").over(Window.partitionBy("set_id").orderBy("pos"))
    entries = checkpointed(likely_in(entries, "key", shared).join(shared, "key")
                           .select("key", F.coalesce(before, "key").alias("before"), "doc", "n", "pos"))

    # Sets of rows that share an id belong together.
    rows = signed.select("doc_id", "n", "set_id").join(nodes.select("set_id", "doc"), "set_id", "left")
    several = rows.groupBy("doc_id").agg(F.min("doc").alias("b"), F.max("doc").alias("most")).where("b < most").drop("most")
    same_id = rows.join(several, "doc_id").select(F.col("doc").alias("a"), "b").where("a is not null").distinct()

    cells = nodes.select("doc", "cells")
    seen = checkpointed(_by_hub(entries, cells, percent))
    links = _verified(seen, docs, ngram, percent).union(same_id)
    tied = connected_components(links).withColumnRenamed("node", "doc")
    most, unmet = 1, None
    while True:
        placed = entries.join(tied, "doc", "left").withColumn("part", F.coalesce("component", "doc"))
        found = checkpointed(_nearest_apart(placed.drop("component"), cells, percent, most, unmet))
        pairs = checkpointed(_pairs(found).join(seen, ["a", "b"], "left_anti"))
        new = _verified(pairs, docs, ngram, percent)
        if not new.isEmpty():
            links = links.union(new)
            tied = connected_components(links).withColumnRenamed("node", "doc")
        unmet = found.where("more").select("key", "doc").distinct()
        if unmet.isEmpty():
            break
        seen, most = seen.union(pairs), 1_000 * most

    return rows.join(tied, "doc", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc", "doc_id").alias("component_id"))
