"""Near-duplicate embeddings by a forest of random projection trees.

A tree splits the vectors again and again by their projection on a random
direction; vectors close to a cut go to both sides. Similar vectors meet in a
leaf of at least one of many trees. Within leaves all pairs are compared, and
every link found is counted once, in the first leaf that its vectors share.

The trees are fitted to a bounded sample and every vector is routed through
them. A leaf that holds too many vectors, as when a third of a table is alike,
is cut into blocks that are compared pair by pair in separate tasks: none of
its comparisons is dropped. Equal vectors are compared as one and counted as
many. What leaves a task are sums and one link per vector, never all pairs.

Vectors are compared only where labels are equal. A null label or id, or a
vector that is null, empty, zero or holds null or non-finite components, links
with nothing. A row that repeats another's id and vector is no further vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.operators.components import connected_components
from sparkcare.session import checkpointed

TREES = 6
#: Vectors that trees are fitted to, and their components in all.
SAMPLE_VECTORS, SAMPLE_VALUES = 10_000, 4_000_000
#: Vectors that a leaf should hold, those of the sample that it must hold, and those compared in one task.
LEAF_VECTORS, LEAF_SAMPLE, BLOCK_VECTORS = 600, 20, 2_000
#: Pairs of leaves that are compared at one time.
COMPARED_LEAVES = 10_000_000
#: Half the width in which both sides get a vector, in standard deviations of a similar pair's distance.
SPILL = 0.6


@dataclass
class Node:
    """A cut of a tree, or a leaf if ``direction`` is None."""

    leaf: int = -1
    direction: np.ndarray | None = None
    middle: float = 0.0
    low: Node | None = None
    high: Node | None = None


class Forest:
    """Random projection trees for vectors of length 1; leaves are numbered through all trees."""

    def __init__(self, sample: np.ndarray, threshold: float, leaf_size: int, trees: int = TREES, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.margin = SPILL * np.sqrt(2 * (1 - threshold) / max(sample.shape[1], 1))
        self.leaves = 0
        self.trees = [self._grow(sample, leaf_size) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, leaf_size: int) -> Node:
        if len(rows) > leaf_size:
            direction = self.random.normal(size=rows.shape[1])
            direction /= np.linalg.norm(direction)
            at = rows @ direction
            # Of several cuts near the median, the one with the fewest vectors on both sides: groups stay whole.
            cuts, ordered = np.quantile(at, np.linspace(0.3, 0.7, 9)), np.sort(at)
            doubled = np.searchsorted(ordered, cuts + self.margin) - np.searchsorted(ordered, cuts - self.margin)
            middle = float(cuts[doubled.argmin()])
            low, high = rows[at <= middle + self.margin], rows[at > middle - self.margin]
            if max(len(low), len(high)) < 0.9 * len(rows):
                return Node(-1, direction, middle, self._grow(low, leaf_size), self._grow(high, leaf_size))
        self.leaves += 1
        return Node(self.leaves - 1)

    def route(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves of each vector, in ascending order."""
        found: list[list[int]] = [[] for _ in vectors]

        def down(node: Node, places: np.ndarray) -> None:
            if not len(places):
                return
            if node.direction is None:
                for i in places.tolist():
                    found[i].append(node.leaf)
                return
            at = vectors[places] @ node.direction
            down(node.low, places[at <= node.middle + self.margin])
            down(node.high, places[at > node.middle - self.margin])

        for tree in self.trees:
            down(tree, np.arange(len(vectors)))
        return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _first_shared(leaves: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest leaf that vectors a and b share; rows of ``leaves`` are filled up with -1."""
    out = np.empty(len(a), np.int64)
    step = max(1, COMPARED_LEAVES // leaves.shape[1] ** 2)
    for low in range(0, len(a), step):
        x, y = leaves[a[low:low + step]], leaves[b[low:low + step]]
        shared = (x[:, :, None] == y[:, None, :]).any(axis=2) & (x >= 0)
        out[low:low + step] = np.where(shared, x, np.iinfo(np.int64).max).min(axis=1)
    return out


def _compare(threshold: float):
    """A function that compares the blocks of one leaf: links of each vector, and the least vector it is tied to."""

    def compare(group: pa.Table) -> pa.Table:
        leaf, first, second = (group.column(c)[0].as_py() for c in ("leaf", "first", "second"))
        ids, weight = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
        lists = group.column("leaves").to_pylist()
        leaves = np.full((len(lists), max(map(len, lists))), -1, np.int64)
        for i, found in enumerate(lists):
            leaves[i, :len(found)] = found
        vectors, block = _matrix(group.column("vector")), group.column("block").to_numpy()
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        pairs = []
        for low in range(0, len(left), 500):
            a, b = np.nonzero(vectors[left[low:low + 500]] @ vectors[right].T >= threshold)
            a, b = left[a + low], right[b]
            keep = (a < b if first == second else True) & (ids[a] != ids[b])
            a, b = a[keep], b[keep]
            own = _first_shared(leaves, a, b) == leaf
            pairs.append((a[own], b[own]))
        a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (root[:0], root[:0])
        np.add.at(links, a, weight[b])
        np.add.at(links, b, weight[a])
        order = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        least = order.copy()
        while True:  # spread the least id along the links
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, before[a])
            if (least == before).all():
                break
        hit = np.flatnonzero(links)
        return pa.table({"vec_id": pa.array(ids[hit], pa.int64()), "links": pa.array(links[hit], pa.int64()),
                         "tied": pa.array(np.sort(ids)[least[hit]], pa.int64())})

    return compare


def link_embeddings(vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label", trees: int = TREES) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id.

    n_links counts the other vectors with a cosine of at least ``threshold``
    that the forest finds; component_id is the least id reachable by links.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
                       & F.col("vec_id").isNotNull()).distinct()
    classes = checkpointed(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    members = valid.join(classes, ["label", "vector"]).select("vec_id", "first_id", "copies")

    sizes = classes.groupBy(F.size("vector").alias("size")).count().collect()
    ties = None
    for size, count in sizes:  # vectors of one length; a table has one as a rule
        same = classes.where(F.size("vector") == size).select(F.col("first_id").alias("vec_id"), "label", "copies", "vector")
        found = _compare_leaves(same, size, count, threshold, trees)
        ties = found if ties is None else ties.union(found)
    if ties is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    ties = checkpointed(ties)
    components = connected_components(ties.select(F.col("vec_id").alias("a"), F.col("tied").alias("b")))
    links = ties.groupBy("vec_id").agg(F.sum("links").alias("links"))
    result = (members.join(links.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
              .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
              .groupBy("vec_id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                     F.min(F.coalesce("component", "first_id")).alias("component_id")))
    return rows.select("vec_id").join(result, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def _compare_leaves(vectors: DataFrame, size: int, count: int, threshold: float, trees: int) -> DataFrame:
    """(vec_id, links, tied) from all leaves, for vectors of one length."""
    wanted = min(SAMPLE_VECTORS, max(LEAF_SAMPLE, SAMPLE_VALUES // size))
    share = min(1.0, wanted / count)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toArrow()
    points = _matrix(sample.column("vector")) if sample.num_rows else np.zeros((0, size))
    forest = Forest(points, threshold, max(LEAF_SAMPLE, int(LEAF_VECTORS * share)), trees)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.route(_matrix(batch.column(3)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "leaves"])

    kind = vectors.schema["label"].dataType.simpleString()
    routed = checkpointed(vectors.mapInArrow(
        route, f"vec_id bigint, label {kind}, copies bigint, vector array<double>, leaves array<int>"))
    placed = routed.select("*", F.explode("leaves").alias("leaf"))
    full = (routed.select("label", F.explode("leaves").alias("leaf")).groupBy("label", "leaf").count()
            .where(F.col("count") > BLOCK_VECTORS)
            .select("label", "leaf", F.ceil(F.col("count") / (BLOCK_VECTORS / 2)).cast("int").alias("blocks")))
    placed = (placed.join(full, ["label", "leaf"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    return (placed.select("label", "leaf", "first", "second", "block", "vec_id", "copies", "vector", "leaves")
            .groupBy("label", "leaf", "first", "second")
            .applyInArrow(_compare(threshold), "vec_id bigint, links bigint, tied bigint"))
