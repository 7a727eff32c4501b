"""Centroid clustering of vectors in whole numbers, with most centroids ruled out by a bound.

Each vector becomes whole numbers and is assigned to its nearest centroid in
rounds. To avoid measuring every distance, vectors are also kept in rotated
coordinates: the few leading principal axes, and the length of what those
leave over. For a vector and a centroid, the squared distance between their
leading coordinates plus the squared difference of the lengths left over is
never more than their squared distance. Centroids whose bound exceeds the
distance to the most promising one are out; the others are measured exactly,
in 64-bit whole numbers. The axes are fitted to a bounded sample, which
decides how many centroids are ruled out but never the result.

A round sends one sum per centroid and partition, never vectors.

Vectors that are null, of another length than asked for, or hold null or
non-finite components are left out, as are those with a component beyond
``LARGEST``, whose distances a 64-bit number might not hold. Rows that repeat
an id or a vector count each. With fewer vectors than clusters asked for,
every vector starts one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.llm.vector_sums import lists, matrix, total
from sparkcare.session import checkpointed

#: Leading coordinates kept for each vector, and vectors that the axes are fitted to.
AXES, SAMPLE_VECTORS = 12, 5_000
#: Largest component after scaling: differences squared and summed over 2**12 components fit 64 bits.
LARGEST = 2 ** 24
#: Share of the squared lengths by which computed bounds may be off.
SLACK = 1e-9


def scaled(vector: Column | str, scale: int) -> Column:
    """floor(scale * component) for each component, as whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


class Rotation:
    """Leading principal axes of a sample, and coordinates along them."""

    def __init__(self, sample: np.ndarray, axes: int = AXES):
        self.middle = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
        centred = sample - self.middle
        self.axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :axes]

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates along the axes, and in the last column the length left over."""
        centred = rows - self.middle
        along = centred @ self.axes
        rest = centred - along @ self.axes.T
        return np.column_stack([along, np.sqrt(np.einsum("ij,ij->i", rest, rest))])


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of rows; exact for whole numbers."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def nearest(rows: np.ndarray, rotated: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first one on ties, and its squared distance."""
    turned = rotation.apply(centroids)
    lengths, other = np.einsum("ij,ij->i", rotated, rotated), np.einsum("ij,ij->i", turned, turned)
    bounds = lengths[:, None] + other - 2 * rotated @ turned.T - SLACK * (lengths[:, None] + other)
    guess = bounds.argmin(axis=1)
    best = squared(rows, centroids[guess])
    cluster = guess.copy()
    possible = bounds <= best[:, None]
    for number, centroid in enumerate(centroids):
        at = np.flatnonzero(possible[:, number] & (guess != number))
        distance = squared(rows[at], centroid)
        closer = (distance < best[at]) | (distance == best[at]) & (number < cluster[at])
        best[at[closer]], cluster[at[closer]] = distance[closer], number
    return cluster, best


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Assigns vectors to centroids, moves these to the means and repeats, for a number of rounds.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``. Returns one row per vector (vec_id, cluster, distance, the
    last one squared), the final centroids, and the summed distances of each.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST / scale))
    rows = (vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
            .where((F.size("vector") == dimensions) & finite).select("vec_id", scaled("vector", scale).alias("x")))

    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "x").limit(clusters)
    centroids = np.array([r.x for r in first.select("x").collect()], np.int64).reshape(-1, dimensions)
    rotation = Rotation(_sample(rows, dimensions))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = rotation.apply(matrix(batch.column(1), dimensions))
                x = batch.column(1).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), x, lists(turned)], ["vec_id", "x", "near"])

    kept = checkpointed(rows.mapInArrow(turn, "vec_id bigint, x array<int>, near array<double>"))
    width = rotation.axes.shape[1] + 1

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(batch.column(1), dimensions).astype(np.int64)
        return x, *nearest(x, matrix(batch.column(2), width), centroids, rotation)

    def sums(centroids: np.ndarray) -> np.ndarray:
        """For each centroid the sum of its vectors, their number and their summed distances."""

        def of_batch(batch: pa.RecordBatch) -> np.ndarray:
            x, cluster, distance = assign(batch, centroids)
            found = np.zeros((len(centroids), dimensions + 2), np.int64)
            for number in np.unique(cluster):
                own = cluster == number
                found[number] = [*x[own].sum(axis=0), own.sum(), distance[own].sum()]
            return found

        return total(kept, of_batch, np.zeros((len(centroids), dimensions + 2), np.int64))

    for _ in range(rounds):
        found = sums(centroids)
        count = found[:, dimensions, None]
        centroids = np.where(count > 0, found[:, :dimensions] // np.maximum(count, 1), centroids)
    spread = sums(centroids)[:, dimensions + 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assign(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                                 ["vec_id", "cluster", "distance"])

    return kept.mapInArrow(place, "vec_id bigint, cluster int, distance bigint"), centroids, spread


def _sample(rows: DataFrame, dimensions: int) -> np.ndarray:
    """About ``SAMPLE_VECTORS`` vectors, chosen by their ids, and never twice as many."""
    share = min(1.0, SAMPLE_VECTORS / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("x")
    return np.array([r.x for r in chosen.limit(2 * SAMPLE_VECTORS).collect()], np.float64).reshape(-1, dimensions)
