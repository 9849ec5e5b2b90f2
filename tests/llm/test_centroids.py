"""Clustering against a plain loop over every centroid, on made-up vectors with odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from latelabel.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def _vectors(n=400, dims=8):
    rnd = np.random.default_rng(3)
    middle = rnd.normal(size=(6, dims))
    made = (middle[rnd.integers(0, 6, n)] + rnd.normal(scale=0.3, size=(n, dims))).astype(np.float32).tolist()
    made += [made[0], made[0], [0.0] * dims, [1 / 256] * dims, None, [], [1.0], [1.0] * (dims + 1)]
    made += [[math.nan] + [0.0] * (dims - 1), [math.inf] * dims, [None] + [0.5] * (dims - 1), [3e38] * dims]
    return [(i * 7, v, "x", "y") for i, v in enumerate(made)]


def _plain(rows, k, rounds, dims):
    fits = lambda v: v is not None and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)
    kept = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows if fits(v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middle = [kept[i] for i in order[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((square(v, c), j) for j, c in enumerate(middle))
    for _ in range(rounds):
        own = {}
        for v in kept.values():
            own.setdefault(nearest(v)[1], []).append(v)
        middle = [[sum(x) // len(own[j]) for x in zip(*own[j])] if j in own else c for j, c in enumerate(middle)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, middle


def test_clusters_equal_a_plain_loop(spark):
    rows = _vectors()
    for k in (12, 500):
        found = centroids.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), k=k, rounds=3, dims=8)
        members, middle = _plain(rows, k, 3, 8)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == members
        assert {r.cluster: r.centroid for r in found.centroids.collect()} == dict(enumerate(middle))
        summed = centroids.with_inertia(found, F.element_at("centroid", 1).alias("first")).collect()
        assert len(summed) == len(members)
        for row in summed:
            assert row.inertia == sum(d for _, d in members.values()) and row.first == middle[row.cluster][0]
            assert row.cluster_inertia == sum(d for c, d in members.values() if c == row.cluster)


def test_bounds_never_exceed_distances_and_spare_work():
    rnd = np.random.default_rng(5)
    own = (rnd.normal(size=(20, 64))[rnd.integers(0, 20, 2_000)] * 200 + rnd.normal(size=(2_000, 64)) * 20).astype(np.int64)
    search, pivots = centroids.Search(own[:30], own[:16]), own[:16]
    exact = ((own[:, None] - own[None, :30]) ** 2).sum(axis=2)
    low = search.bounds(np.sqrt(((own[:, None] - pivots) ** 2).sum(axis=2)).astype(np.float32))
    assert (low <= exact).all()
    assert (low > exact.min(axis=1)[:, None]).mean() > 0.3


def test_no_vectors_give_empty_results(spark):
    found = centroids.cluster(spark.createDataFrame([(1, None, "x", "y"), (2, [1.0], "x", "y")], SCHEMA))
    assert found.members.count() == found.centroids.count() == 0
    assert centroids.with_inertia(found, F.lit("x").alias("d")).count() == 0
