"""Whitening of embeddings along their leading principal components.

The components are found by subspace iteration with a Chebyshev filter. A
block of directions goes through a polynomial of the covariance that damps
the unwanted, lower part of its spectrum and lets the upper part grow; then
the block is made orthonormal and turned to the best directions within it
(Rayleigh-Ritz). This repeats until the residuals of the wanted components
certify them to double precision. The covariance itself is never formed: each
product with the block is one pass over the table, which multiplies the
centred vectors of a partition with the block and back, and sums over the
partitions in a tree.

Components are turned into whole numbers first. Equal vectors count once in
the fit, however often they occur; they are removed before anything is summed.
For the passes, vectors are packed into blocks of the smallest integer type
that holds them.

Rows whose vector is null, empty or holds null or non-finite entries are left
out, as are those with entries beyond ``LARGEST`` and those of another length
than most rows have. Rows that repeat an id or a vector each get their own
result. Components along which the fitted vectors do not vary cannot be
whitened and are left out, so an empty table, or one vector only, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcare.llm.centroid_clustering import scaled
from sparkcare.llm.vector_sums import lists, matrix, total
from sparkcare.session import checkpointed

#: Directions iterated at once, and the degree of the polynomial between two orthonormalisations.
BLOCK, DEGREE = 32, 10
#: Residual of a component that certifies it, as a share of the largest variance, and repetitions allowed until then.
RESIDUAL, REPEATS = 1e-13, 300
#: Bytes of packed vectors that one task of a pass reads.
TASK_BYTES = 64_000_000
#: Variances below this share of the largest count as none.
NO_VARIANCE = 1e-12
#: Largest component after scaling.
LARGEST = 2 ** 50


@dataclass
class Whitening:
    """Principal components of ``count`` distinct vectors; ``error`` is the largest deviation of the whitened covariance from identity."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates with variance 1 along the components."""
        return (rows - self.sums / self.count) @ self.components / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sum of (count * x - sum)^2 over the dimensions, exact; None if no 64-bit number holds it."""
        largest = self.count * int(np.abs(rows).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        exact = np.int64 if largest ** 2 * max(rows.shape[1], 1) < 2 ** 63 else object
        apart = rows.astype(exact) * self.count - self.sums.astype(exact)
        return [n if n < 2 ** 63 else None for n in (apart * apart).sum(axis=1).tolist()]


def _packed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = matrix(batch.column(0), width)
            kind = next(k for k in ("<i2", "<i4", "<i8") if np.abs(rows).max() < 2 ** (8 * int(k[2]) - 1))
            yield pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([rows.astype(kind).tobytes()], pa.binary())], ["kind", "rows"])


def fit_whitening(vectors: DataFrame, width: int, components: int, seed: int = 5) -> Whitening | None:
    """Fits to the distinct vectors of a column ``x`` of ``width`` whole numbers; None if there are none."""
    blocks = checkpointed(vectors.select("x").distinct().mapInArrow(lambda batches: _packed(batches, width), "kind string, rows binary"))
    size = blocks.agg(F.sum(F.octet_length("rows"))).first()[0] or 0
    blocks = blocks.coalesce(max(vectors.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES))

    def over(part, like: np.ndarray) -> np.ndarray:
        """The sum of ``part(rows)`` over all blocks."""

        def of_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(part(np.frombuffer(rows.as_buffer(), kind.as_py()).reshape(-1, width)) for kind, rows in zip(*batch.columns))

        return total(blocks, of_batch, like)

    found = over(lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), np.zeros(width + 1, np.int64))
    sums, count = found[:-1], int(found[-1])
    if not count:
        return None
    mean = sums / count

    def times(q: np.ndarray) -> np.ndarray:
        """The covariance times q, by one pass."""

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return over(part, np.zeros(q.shape)) / count

    trace = float(over(lambda x: np.square(x - mean).sum(keepdims=True)[0], np.zeros(1))[0]) / count
    values, wanted = _leading(times, width, min(components, width), seed)
    varied = values > NO_VARIANCE * max(values[0], np.finfo(float).tiny)
    model = Whitening(count, sums, wanted[:, varied], values[varied], trace, 0.0)
    size = int(varied.sum())
    if size:
        identity = over(lambda x: model.apply(x).T @ model.apply(x), np.zeros((size, size))) / count
        model.error = float(np.abs(identity - np.eye(size)).max())
    return model


def _leading(times, width: int, wanted: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their eigenvectors of the matrix that ``times`` multiplies with."""
    size = min(width, max(BLOCK, 2 * wanted))
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, size)))[0]
    for _ in range(REPEATS):
        product = times(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        off = np.linalg.norm(product - q * values, axis=0)[:wanted].max()
        if size == width or off <= RESIDUAL * values[0]:
            break
        q = np.linalg.qr(_filtered(times, q, product, float(values[-1]), float(values[0])))[0]
    else:
        raise ArithmeticError(f"components are not certain after {REPEATS} repetitions: residual {off:.3g}")
    q, values = q[:, :wanted], values[:wanted]
    return values, q * np.sign(q[np.abs(q).argmax(axis=0), range(wanted)])


def _filtered(times, q: np.ndarray, product: np.ndarray, cut: float, top: float) -> np.ndarray:
    """q after a Chebyshev polynomial that is small on [0, cut] and 1 at ``top``; ``product`` is the matrix times q."""
    half = cut / 2
    if half <= NO_VARIANCE * top:  # nothing is left to damp
        return product
    first = step = half / (top - half)
    before, now = q, (product - half * q) * (step / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - step)
        before, now = now, (times(now) - half * now) * (2 * following / half) - step * following * before
        step = following
    return now


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, vec_id: str = "vec_id",
           embedding: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """One row per vector (vec_id, deviation, whitened), the last an array by component, and the fitted model."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST / scale))
    rows = (vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
            .where((F.size("vector") > 0) & finite).select("vec_id", scaled("vector", scale).alias("x")))
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual.width if usual else 0
    rows = rows.where(F.size("x") == width)
    model = fit_whitening(rows, width, components) if usual else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and model is not None:
                x = matrix(batch.column(1), width)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.deviations(x), pa.int64()), lists(model.apply(x))],
                                                 ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(apply, "vec_id bigint, deviation bigint, whitened array<double>"), model
