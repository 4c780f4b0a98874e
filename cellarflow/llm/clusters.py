"""Centroid clustering of integer vectors that skips distances by Ptolemy's inequality.

For a vector v, a centroid c and two pivots p and q, the distance of v and c is at least
|d(v,p) d(c,q) - d(v,q) d(c,p)| / d(p,q). The distances of all vectors to the fixed pivots are
computed once and kept beside the vectors, so every round bounds each distance from below by a
few products. Bounds are rounded down; only centroids that they leave in question are compared
exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.storage import saved

PIVOTS, PAIRS = 6, 8
# Components are kept within this, so that squared distances of 64 components fit 64 bits.
LARGEST = 2**27
_ROUNDING = 1e-12


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has exactly so many components, none of them NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def choose_pivots(points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Pivots far from each other among ``points``, and the pairs of them that lie farthest apart."""
    points = points.astype(float)
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(points)):
        away = np.min([((points - points[i]) ** 2).sum(1) for i in chosen], axis=0)
        if away.max() == 0:
            break
        chosen.append(int(away.argmax()))
    pivots = points[chosen]
    apart = {(i, j): ((pivots[i] - pivots[j]) ** 2).sum() for i, j in combinations(range(len(pivots)), 2)}
    return pivots, sorted(apart, key=apart.get, reverse=True)[:PAIRS]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((points - p) ** 2).sum(1) for p in pivots], axis=1))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray, pairs: list[tuple[int, int]]) -> np.ndarray:
    """For each vector (by its pivot distances) and centroid, a distance that theirs is not below."""
    bounds = np.zeros((len(to_pivots), len(centroids)))
    of_centroids = pivot_distances(centroids.astype(float), pivots)
    for p, q in pairs:
        a, b = np.outer(to_pivots[:, p], of_centroids[:, q]), np.outer(to_pivots[:, q], of_centroids[:, p])
        between = np.sqrt(((pivots[p] - pivots[q]) ** 2).sum())
        np.maximum(bounds, (np.abs(a - b) - _ROUNDING * (a + b)) / between * (1 - _ROUNDING), out=bounds)
    return bounds


def nearest(points: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each point, the lower number among equals, its exact squared distance,
    and how many distances that took."""
    exact = lambda rows, c: ((points[rows] - centroids[c]) ** 2).sum(1)
    # The centroid with the lowest bound is a good first guess.
    number = bounds.argmin(1)
    best = exact(slice(None), number)
    compared = len(points)
    first = number.copy()
    for c in range(len(centroids)):
        open_ = np.flatnonzero((bounds[:, c] <= np.sqrt(best.astype(float)) * (1 + _ROUNDING)) & (first != c))
        away = exact(open_, c)
        closer = (away < best[open_]) | ((away == best[open_]) & (c < number[open_]))
        number[open_[closer]], best[open_[closer]] = c, away[closer]
        compared += len(open_)
    return number, best, compared


def _points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(-1, dimensions)


def cluster_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64
) -> DataFrame:
    """k-means over whole numbers: (id, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Components become floor(``scale`` * x). Vectors of another length, or with a component that is
    NULL or not finite, are left out. The first centroids are the vectors whose ids have the
    smallest SHA-256 (of ``1:<id>``; a NULL id counts as no text, and of repeated ids the smaller
    vector comes first); fewer vectors than ``clusters`` give fewer clusters. Every round assigns
    each vector to its nearest centroid and moves each centroid to the floor of its vectors' mean;
    one without vectors stays. The distances are squared and exact. Components beyond 2**27 after
    scaling are taken as 2**27, and a sum of distances over 64 bits is NULL.
    """
    kept = rows.where(usable(F.col(vector_column), dimensions))
    whole = F.transform(vector_column, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("long"))
    points = kept.select(F.col(id_column).alias("id"), whole.alias("point"))
    start = F.sha2(F.encode(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), "utf-8"), 256)
    first = np.array([r.point for r in points.orderBy(start, "point").limit(clusters).collect()], np.int64).reshape(-1, dimensions)
    id_type = points.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance long"
    if not len(first):
        assigned = rows.sparkSession.createDataFrame([], result)
        centroids = first
    else:
        pivots, pairs = choose_pivots(first)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = pivot_distances(_points(batch, dimensions).astype(float), pivots)
                lists = pa.ListArray.from_arrays(np.arange(len(away) + 1, dtype=np.int32) * len(pivots), away.ravel())
                yield pa.record_batch({"id": batch["id"], "point": batch["point"], "to_pivots": lists})

        cached = saved(points.mapInArrow(measure, f"id {id_type}, point array<long>, to_pivots array<double>"), "pivot-distances")

        def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            found = _points(batch, dimensions)
            to_pivots = batch["to_pivots"].flatten().to_numpy().reshape(-1, len(pivots))
            return found, *nearest(found, centroids, lower_bounds(to_pivots, centroids, pivots, pairs))[:2]

        def sums(centroids: np.ndarray):
            def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
                for batch in batches:
                    found, number, _ = assign(batch, centroids)
                    np.add.at(total, number, found)
                    count += np.bincount(number, minlength=len(centroids))
                each = np.repeat(np.arange(len(centroids)), dimensions)
                place = np.tile(np.arange(dimensions), len(centroids))
                yield pa.record_batch({"cluster": each, "place": place, "total": total.ravel(), "n": np.repeat(count, dimensions)})

            return add_up

        centroids = first
        for _ in range(rounds):
            added = cached.mapInArrow(sums(centroids), "cluster long, place long, total long, n long")
            moved = centroids.copy()
            # As many rows as the centroids have components, however many vectors there are.
            for r in added.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
                moved[r.cluster, r.place] = r.total // r.n
            centroids = moved

        def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, number, away = assign(batch, centroids)
                yield pa.record_batch({"id": batch["id"], "cluster": number.astype(np.int32), "distance": away})

        assigned = saved(cached.mapInArrow(label, result), "clusters")

    names = [(c, hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest()) for c, row in enumerate(centroids)]
    by_cluster = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.try_sum("distance").alias("inertia"))
    # One row for each cluster.
    facts = by_cluster.join(rows.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster").crossJoin(total)
    labelled = assigned.join(F.broadcast(facts), "cluster")
    return labelled.select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
