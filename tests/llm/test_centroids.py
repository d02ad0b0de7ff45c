import hashlib
import math

import numpy as np
import pytest

from ownerlens.llm.centroids import cluster_vectors, nearest


def plain_clusters(rows, clusters, rounds, dimensions, seed):
    """The same clustering with Python's own integers, comparing every vector with every centroid."""
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"{seed}:{k}".encode()).hexdigest(), v) for k, v in kept)
    centroids = [v for _, v in named[:clusters]]

    def choose(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(choose(v)[1], []).append(v)
        for i, vs in members.items():
            centroids[i] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(k, *choose(v)) for k, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted((k, c, d, sum(e for _, e, o in found if o == c), total,
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for k, d, c in found)


def test_nearest_equals_a_full_comparison():
    rng = np.random.default_rng(5)
    for spread in (1, 3, 1000, 1 << 26):
        points = rng.integers(-spread, spread + 1, (3000, 6))
        centroids = rng.integers(-spread, spread + 1, (50, 6))
        full = ((points[:, None] - centroids[None]) ** 2).sum(2)
        number, distance = nearest(points, centroids)
        assert (number == full.argmin(1)).all() and (distance == full.min(1)).all()


def test_clusters_of_odd_vectors(spark):
    rng = np.random.default_rng(7)
    rows = [(i, (rng.normal(size=4) + 3 * (i % 3)).tolist()) for i in range(120)]
    rows += [(200 + i, [1.5, -0.25, 0.0, 2.0]) for i in range(60)] + rows[:5]
    rows += [(300, None), (301, []), (302, [1.0] * 3), (303, [1.0, None, 1.0, 1.0]),
             (304, [1.0, float("nan"), 1.0, 1.0]), (305, [1.0, float("-inf"), 1.0, 1.0])]
    table = spark.createDataFrame([(k, v, "kept", "replaced") for k, v in rows],
                                  "vec_id long, embedding array<double>, note string, cluster string")
    found = cluster_vectors(table, clusters=7, rounds=3, dimensions=4)
    assert found.columns == ["vec_id", "embedding", "note", "cluster", "distance", "cluster_inertia",
                             "inertia", "centroid_sha256"]
    got = sorted((r.vec_id, *r[3:]) for r in found.collect())
    assert got == plain_clusters(rows, 7, 3, 4, 2)


@pytest.mark.parametrize("n", [0, 3])
def test_fewer_vectors_than_clusters(spark, n):
    table = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(n)], "vec_id long, embedding array<float>")
    found = cluster_vectors(table, dimensions=2).collect()
    assert sorted(r.vec_id for r in found) == list(range(n)) and all(r.distance == 0 for r in found)
