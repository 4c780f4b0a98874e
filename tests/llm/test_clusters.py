"""Clustering with pivots against comparing every vector with every centroid."""

import math
from hashlib import sha256

import numpy as np
import pytest

from cellarflow.llm import clusters


def _expected(rows, k=16, rounds=3):
    kept = [(i, np.array([math.floor(64 * float(np.float32(x))) for x in v], object)) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), list(r[1])))
    centroids = [v for _, v in kept[:k]]

    def assigned():
        return [min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        groups = {}
        for (_, v), (_, n) in zip(kept, assigned()):
            groups.setdefault(n, []).append(v)
        for n, members in groups.items():
            centroids[n] = np.array([int(s) // len(members) for s in sum(members)], object)
    last = assigned()
    inertia = {}
    for d, n in last:
        inertia[n] = inertia.get(n, 0) + d
    name = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, inertia[n], sum(inertia.values()), name[n]) for (i, _), (d, n) in zip(kept, last)), key=str)


def _vectors(seed, n):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(9, 64))
    return [(i, (centers[i % 9] + rng.normal(scale=0.3, size=64)).astype(np.float32).tolist()) for i in range(n)]


ODD = [(900, None), (901, [1.0] * 63), (902, [None] * 64), (903, [math.nan] + [0.0] * 63), (904, [math.inf] * 64), (905, [])]


@pytest.mark.parametrize(
    "rows",
    [
        _vectors(1, 600) + ODD,
        _vectors(2, 5) + ODD,
        [(i, [0.5] * 64) for i in range(40)],  # only ties
        [(i % 7, [float(i % 3)] + [0.0] * 63) for i in range(50)] + [(None, [9000.0] * 64)],
        ODD,
        [],
    ],
)
def test_clusters_equal_comparing_everything(spark, rows):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    assert sorted((tuple(r) for r in clusters.cluster_vectors(table).collect()), key=str) == _expected(rows)


def test_bounds_never_exceed_distances_and_save_work():
    points = np.array([np.floor(64 * np.array(v)) for _, v in _vectors(3, 2000)], np.int64)
    centroids = points[:16]
    pivots, pairs = clusters.choose_pivots(centroids)
    bounds = clusters.lower_bounds(clusters.pivot_distances(points.astype(float), pivots), centroids, pivots, pairs)
    away = ((points[:, None] - centroids) ** 2).sum(2)
    assert (bounds <= np.sqrt(away)).all()
    number, best, compared = clusters.nearest(points, centroids, bounds)
    assert (number == away.argmin(1)).all() and (best == away.min(1)).all()
    assert compared < away.size / 2
