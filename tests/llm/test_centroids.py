"""Centroid clustering against plain Lloyd rounds over all distances."""

import hashlib
import math

import numpy as np

from quarry.llm import centroids


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = [(i, np.floor(np.array(v, float) * 256).astype(np.int64)) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))[:clusters]
    middle = np.array([v for _, v in first])
    vectors = np.array([v for _, v in kept])
    for done in range(rounds + 1):
        distance = ((vectors[:, None] - middle) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if done < rounds:
            middle = np.array([vectors[cluster == k].sum(axis=0) // max((cluster == k).sum(), 1)
                               if (cluster == k).any() else middle[k] for k in range(len(middle))])
    return sorted((i, int(k), int(d)) for (i, _), k, d in zip(kept, cluster, distance.min(axis=1), strict=True)), middle


def test_clusters_match_all_distances(spark):
    rng = np.random.default_rng(5)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(0, 0.2, (600, 5)))]
    rows += [(k, [0.1, 0.1, 0.1, 0.1, 0.1]) for k in range(600, 700)]  # one very common vector
    rows += [(700, [9e30, -9e-30, 0.0, 1.0, 2.0]) if k else (701, [50.0, -50.0, 0.0, 0.0, 0.0]) for k in range(1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    placed, middle = centroids.cluster_vectors(table, clusters=9, rounds=4, dimensions=5)
    expected, expected_middle = plain_clusters(rows, 9, 4, 5)
    assert sorted(map(tuple, placed.collect())) == expected
    assert np.array_equal(middle, expected_middle)


def test_odd_vectors_are_left_out(spark):
    sound = [0.5, -0.25]
    rows = [(1, sound), (1, sound), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (None, [0.0, 0.0]), (8, [1e300, -1e300])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as cluster", "1 as distance")
    placed, middle = centroids.cluster_vectors(table, clusters=40, dimensions=2)
    assert len(middle) == 4  # two are equal and keep a centroid each
    assert sorted((r.vec_id or 0, r.distance) for r in placed.collect()) == [(0, 0), (1, 0), (1, 0), (8, 0)]
    empty = centroids.with_inertia(*centroids.cluster_vectors(table.limit(0), dimensions=2))
    assert empty.count() == 0


def test_inertia_adds_up(spark, data_root):
    rows = centroids.run_centroids(spark, f"{data_root}/sf0.001").collect()
    by_cluster = {r.cluster: r.cluster_inertia for r in rows}
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)} == {sum(by_cluster.values())}
