"""Clustering and whitening against direct computations over small tables."""

import hashlib

import numpy as np
import pytest

from sparkcare.llm.centroid_clustering import cluster_vectors
from sparkcare.llm.vector_sums import total
from sparkcare.llm.whitening import whiten

COLUMNS = "vec_id bigint, embedding array<float>, cluster string, x int"


def table(spark, vectors):
    """Vectors with ids from 0 on, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors)], COLUMNS)


def some_vectors(count=300, width=8, seed=2):
    """Random vectors around three points; a third of them equal, some halfway between two others."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(3, width))[rng.integers(0, 3, count)] + rng.normal(size=(count, width)) * np.linspace(0.1, 1, width)
    rows[: count // 3] = rows[0]
    rows[-20:] = (rows[-40:-20] + rows[-60:-40]) / 2
    return rows.astype(np.float32).tolist()


ODD = [None, [], [1.0, 2.0], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [3e38] * 8]


def lloyd(vectors, clusters, rounds):
    """Plain rounds over all distances; the smaller number wins ties."""
    rows = {i: np.floor(64 * np.array(v, np.float64)).astype(np.int64) for i, v in vectors.items()}
    order = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    x, centres = np.stack(list(rows.values())), np.stack([rows[i] for i in order[:clusters]])
    for turn in range(rounds + 1):
        apart = ((x[:, None] - centres) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if turn < rounds:
            centres = np.stack([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(len(centres))])
    return dict(zip(rows, zip(own.tolist(), apart.min(axis=1).tolist()))), centres


@pytest.mark.parametrize("clusters, rounds", [(1, 1), (7, 3), (400, 2)])
def test_clusters_equal_plain_rounds(spark, clusters, rounds):
    vectors = some_vectors()
    expected, centres = lloyd(dict(enumerate(vectors)), clusters, rounds)
    placed, found, spread = cluster_vectors(table(spark, vectors + ODD), clusters, rounds, dimensions=8)
    assert {r.vec_id: (r.cluster, r.distance) for r in placed.collect()} == expected
    assert (found == centres).all()
    assert spread.tolist() == [sum(d for c, d in expected.values() if c == n) for n in range(len(centres))]


def test_nothing_to_cluster(spark):
    placed, centroids, spread = cluster_vectors(table(spark, ODD), dimensions=8)
    assert placed.count() == 0 and centroids.shape == (0, 8) and not len(spread)


def test_whitened_equals_dense_decomposition(spark):
    vectors = some_vectors() + [[0.25] * 8] * 2
    x = np.floor(256 * np.array(vectors, np.float64))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white, model = whiten(table(spark, vectors + ODD), components=3)
    rows = {r.vec_id: r for r in white.collect()}
    assert sorted(rows) == list(range(len(vectors)))
    assert model.count == len(fit) and model.error < 1e-10 and model.trace == pytest.approx(values.sum())
    assert [r.deviation for _, r in sorted(rows.items())] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    found = np.array([rows[i].whitened for i in range(len(vectors))])
    expected = (x - fit.mean(axis=0)) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-9


def test_filter_certifies_close_components(spark):
    """More dimensions than directions iterated, and variances that differ by about a hundredth."""
    rows = np.random.default_rng(4).normal(size=(3000, 48)) * np.sqrt(np.linspace(1, 1.5, 48))
    _, model = whiten(table(spark, rows.tolist()))
    fit = np.unique(np.floor(256 * rows.astype(np.float32).astype(np.float64)), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert np.allclose(model.variances, values[:-5:-1], rtol=1e-12)
    assert np.abs(np.abs(model.components.T @ axes[:, :-5:-1]) - np.eye(4)).max() < 1e-10


@pytest.mark.parametrize("vectors, rows, components", [(ODD[:2], 0, 0), ([[1.0, 2.0]] * 3, 3, 0), ([[1.0, 2.0], [1.0, 3.0]], 2, 1)])
def test_only_varying_components_are_whitened(spark, vectors, rows, components):
    white, _ = whiten(table(spark, vectors))
    assert [len(r.whitened) for r in white.collect()] == [components] * rows


def test_deviations_beyond_64_bits_are_null(spark):
    white, _ = whiten(table(spark, [[2.0 ** 40], [0.0], [-2.0 ** 40]]))
    assert [r.deviation for r in white.orderBy("vec_id").collect()] == [None, 0, None]


def test_small_sums_need_no_shuffle(spark):
    """Each pass over the vectors is one stage, however many shuffle partitions the session has."""
    context = spark.sparkContext
    context.setJobGroup("sums", "sums over partitions")
    found = total(spark.range(0, 100, 1, 12), lambda batch: np.array([sum(batch.column(0).to_pylist()), batch.num_rows]), np.zeros(2, np.int64))
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(i) for i in context.statusTracker().getJobIdsForGroup("sums")]
    assert found.tolist() == [4950, 100]
    assert [len(job.stageIds) for job in jobs] == [1]
