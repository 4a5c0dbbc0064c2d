"""Clustering and its bounds against plain k-means, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from workforce_lake.llm import queries
from workforce_lake.llm.centroids import ClusterSettings, bound_losses, cluster_vectors, squared_distances


def plain_clusters(rows, settings):
    """Every vector compared with every centroid, in Python integers."""
    kept = [(i, [math.floor(settings.scale * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == settings.size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{settings.seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:settings.clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(settings.rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(x) // len(vs) for x in zip(*vs)]
    return sorted((i, nearest(v)[1], nearest(v)[0], tuple(centroids[nearest(v)[1]])) for i, v in kept)


@pytest.mark.parametrize("spread", [0.3, 40.0, 30_000.0])
def test_equals_plain_k_means(spark, spread):
    random = np.random.default_rng(3)
    settings = ClusterSettings(clusters=7, rounds=4, size=5)
    middles = random.normal(size=(9, 5)) * spread
    rows = [(k, (middles[k % 9] + random.normal(size=5) * spread / 4).tolist()) for k in range(400)]
    rows += [(k, rows[0][1]) for k in range(400, 450)]
    rows += [(900, None), (901, [1.0]), (902, [0.0, None, 0.0, 0.0, 0.0]), (903, [0.0, float("nan")] + [0.0] * 3), (904, [float("inf")] * 5), (905, [])]
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, total int").repartition(3)
    found = cluster_vectors(vectors, settings).collect()
    expected = plain_clusters(rows, settings)
    assert sorted((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found) == expected
    assert {r.inertia for r in found} == {sum(e[2] for e in expected)}
    for r in found:
        assert r.cluster_inertia == sum(e[2] for e in expected if e[1] == r.cluster)


def test_few_and_no_vectors(spark):
    settings = ClusterSettings(clusters=5, rounds=2, size=2)
    two = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert sorted((r.distance, r.cluster_inertia) for r in cluster_vectors(two, settings).collect()) == [(0, 0), (0, 0)]
    assert cluster_vectors(two.limit(0), settings).count() == 0


def test_losses_hold_for_all_points_of_a_sphere_and_are_below_the_drift():
    random = np.random.default_rng(8)
    old = random.normal(size=(12, 6)) * 100
    new = old + random.normal(size=old.shape) * 20
    radii = random.uniform(1, 120, len(old))
    losses = bound_losses(old, new, radii)
    for i, centre in enumerate(old):
        way = random.normal(size=(20_000, 6))
        points = centre + way / np.linalg.norm(way, axis=1)[:, None] * radii[i] * random.uniform(size=(20_000, 1)) ** 0.2
        for j in set(range(len(old))) - {i}:
            nearer = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
            assert nearer.max() <= losses[i]
    assert losses.mean() < 0.95 * np.linalg.norm(new - old, axis=1).max()


def test_large_components_stay_exact():
    points = np.array([[1 << 27, -(1 << 27)], [3, 4]])
    assert squared_distances(points, np.array([[-(1 << 27), 1 << 27], [0, 0]])).tolist() == [[1 << 57, 1 << 55], [(3 + (1 << 27)) ** 2 + (4 - (1 << 27)) ** 2, 25]]


def test_query_equals_plain_k_means_on_the_tables(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    expected = plain_clusters(rows, ClusterSettings())
    found = queries.embedding_clusters(spark, odd_dir).collect()
    digest = {tuple(e[3]): hashlib.sha256(",".join(map(str, e[3])).encode()).hexdigest() for e in expected}
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == [(*e[:3], digest[e[3]]) for e in expected]
