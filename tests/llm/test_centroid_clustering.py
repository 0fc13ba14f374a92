"""Clustering against a plain loop that compares every vector with every centroid (made-up vectors)."""

from hashlib import sha256
from math import floor

import numpy as np
import pytest

from brand_affinity.llm import centroid_clustering
from brand_affinity.llm.centroid_clustering import Heaps, clusters, squared_distances

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def plain(rows, k, rounds, width, scale=64):
    kept = [(i, [floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    named = [r for r in kept if r[0] is not None]
    centroids = [v for _, v in sorted(named, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        found = [near(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            own = [v for (_, v), f in zip(kept, found) if f == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = lambda c: sum(d for _, x, d in found if x == c)
    return sorted(((i, c, d, inertia(c), sum(f[2] for f in found), sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found), key=str)


@pytest.mark.parametrize("k, rounds, size", [(5, 3, 400), (1, 2, 30), (7, 6, 400), (16, 3, 9), (3, 0, 50)])
def test_equals_a_full_comparison(spark, k, rounds, size):
    r = np.random.default_rng(k)
    rows = [(i, (r.normal(size=4) + 3 * (i % 4)).tolist()) for i in range(size)]
    rows += [(7, rows[3][1]), (7, rows[3][1]), (None, [0.0] * 4), (1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (1003, [1.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    found = clusters(vectors, k=k, rounds=rounds, width=4)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, k, rounds, 4)


def test_ties_go_to_the_smaller_centroid_and_empty_clusters_stay(spark):
    rows = [(i, [0.25, 0.25]) for i in range(6)]
    found = clusters(spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA), k=3, width=2)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, 3, 3, 2)
    assert {r.cluster for r in found.collect()} == {0}


def test_no_vectors(spark):
    assert clusters(spark.createDataFrame([], SCHEMA), width=2).count() == 0
    assert clusters(spark.createDataFrame([(1, [1.0], None)], SCHEMA), width=2).count() == 0


def test_only_expired_vectors_are_scanned_again(monkeypatch):
    seen = []
    plainly = squared_distances
    monkeypatch.setattr(centroid_clustering, "squared_distances", lambda v, c: seen.append(len(v)) or plainly(v, c))
    vectors = np.array([[0], [1], [49], [100], [101]], np.int32)
    moved = np.zeros((2, 2), np.int64)
    heaps = centroid_clustering.assign(vectors, None, np.array([[0], [100]]), np.zeros(2), moved)
    assert moved.tolist() == [[3, 50], [2, 201]]
    heaps = centroid_clustering.assign(vectors, heaps, np.array([[0], [96]]), np.full(2, 4.0), moved)
    assert seen == [5, 1] and heaps.clusters().tolist() == [0, 0, 1, 1, 1]
    assert moved.tolist() == [[2, 1], [3, 250]]


def test_large_components_have_exact_distances():
    v, c = np.array([[1 << 27, -(1 << 27)]]), np.array([[-(1 << 27), (1 << 27) - 1]])
    assert squared_distances(v, c)[0, 0] == (1 << 28) ** 2 + ((1 << 28) - 1) ** 2


def test_heaps_pop_the_earliest_expiry_first():
    heaps = Heaps(np.array([4, 2, 0], np.int32), np.array([1.0, 3.0, 2.0]), np.array([2, 1], np.int32))
    rows, clusters_ = heaps.pop(np.array([1.0, 1.0]))
    assert rows.tolist() == [4] and clusters_.tolist() == [0]
    heaps.push(rows, np.array([2.5]), np.array([1]))
    assert [r.tolist() for r in heaps.rows] == [[2], [0, 4]] and heaps.expiry[1].tolist() == [2.0, 2.5]
