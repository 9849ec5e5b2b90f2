"""Centroid clustering of vectors in exact integers, with Ptolemaic pivots.

Every vector's distances to a few fixed pivots are worked out once and kept with
it.  Ptolemy's inequality over pairs of pivots then bounds a vector's distance to
any centroid from below without touching the vector:
``|d(v,p) d(c,s) - d(v,s) d(c,p)| / d(p,s) <= d(v,c)``.  Bounds are rounded down,
so only centroids that cannot win are passed over; the rest are measured exactly.
Sums per cluster are all that leaves a task, and means are exact, so the result
does not depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelabel.llm.store import written

PIVOTS = 16
#: Pivot pairs tried for each centroid.
PAIRS = 4
#: Components up to this size keep squared distances within 64 bits.
MOST = 1 << 27
#: Relative error, rounded up, of a product of two distances of single precision.
SLACK = 2.0**-21
#: Cells of the table of bounds held at a time.
CELLS = 1 << 21


@dataclass(frozen=True)
class Clusters:
    """``members`` has vec_id, cluster and distance; ``centroids`` has cluster and centroid."""

    members: DataFrame
    centroids: DataFrame


def _points(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and the whole-number ``point`` of every vector that can be measured."""
    x = F.transform("embedding", lambda v: v.cast("double") * scale)
    fits = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) <= MOST), F.lit(False)))
    return vectors.where((F.size("embedding") == dims) & fits).select("vec_id", F.transform(x, lambda v: F.floor(v)).alias("point"))


def _first(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` points in the order of a hash of their ids; ties by the points themselves."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = points.select(key.alias("key"), "point").orderBy(F.asc_nulls_last("key"), "point").limit(k).collect()
    return np.array([row.point for row in rows], np.int64)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of matching rows."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def _with_pivots(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``far``, the distance to every pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("point"), np.int64, pivots.shape[1])
            far = np.sqrt(np.stack([_squares(own, p) for p in pivots], axis=1)).astype(np.float32)
            cuts = pa.array(np.arange(len(own) + 1) * len(pivots), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(cuts, pa.array(far.ravel()))], names=["vec_id", "point", "far"]
            )

    kind = points.schema["vec_id"].dataType.simpleString()
    points = points.select("vec_id", F.col("point").cast("array<int>").alias("point"))
    return points.mapInArrow(run, f"vec_id {kind}, point array<int>, far array<float>")


class Search:
    """Finds the nearest of some centroids; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self.gaps = np.sqrt(np.stack([_squares(centroids, p) for p in pivots], axis=1))
        apart = np.sqrt(np.stack([_squares(pivots, p) for p in pivots], axis=1))
        self.pairs = []
        for own in self.gaps:
            # A pivot close to the centroid bounds best, with partners far from that pivot.
            near = np.argsort(own, kind="stable")[:2]
            far = [np.argsort(-apart[p], kind="stable")[: PAIRS // 2] for p in near]
            self.pairs.append([(p, s, apart[p, s]) for p, all_s in zip(near, far) for s in all_s if apart[p, s] > 0])

    def bounds(self, far: np.ndarray) -> np.ndarray:
        """A lower bound of every squared distance, from pivot distances alone."""
        far, low = far.astype(np.float64), np.zeros((len(far), len(self.centroids)))
        for c, pairs in enumerate(self.pairs):
            for p, s, apart in pairs:
                one, two = far[:, p] * self.gaps[c, s], far[:, s] * self.gaps[c, p]
                np.maximum(low[:, c], (np.abs(one - two) - SLACK * (one + two)) / apart, out=low[:, c])
        return low * low * (1 - SLACK)

    def nearest(self, own: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cluster and exact squared distance of every point."""
        step = max(1, CELLS // len(self.centroids))
        found = [self._nearest(own[i : i + step], far[i : i + step]) for i in range(0, len(own), step)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _nearest(self, own: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = self.bounds(far)
        guess = _squares(own, self.centroids[np.argmin(low, axis=1)])
        row, centroid = np.nonzero(low <= guess[:, None])
        exact = np.full(low.shape, np.iinfo(np.int64).max)
        for i in range(0, len(row), CELLS // 32):
            part = slice(i, i + CELLS // 32)
            exact[row[part], centroid[part]] = _squares(own[row[part]], self.centroids[centroid[part]])
        cluster = np.argmin(exact, axis=1)
        return cluster, exact[np.arange(len(own)), cluster]


def _moved(points: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid's exact mean, rounded down; one without points stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, (k, dims) = Search(centroids, pivots), centroids.shape
        sums = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            own = _matrix(batch.column("point"), np.int64, dims)
            cluster, _ = search.nearest(own, _matrix(batch.column("far"), np.float32, len(pivots)))
            order = np.argsort(cluster, kind="stable")
            present, start = np.unique(cluster[order], return_index=True)
            sums[present, :dims] += np.add.reduceat(own[order], start, axis=0)
            sums[present, dims] += np.diff([*start, len(order)])
        cuts = pa.array(np.arange(k + 1) * (dims + 1), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.ListArray.from_arrays(cuts, pa.array(sums.ravel()))],
                                         names=["cluster", "sums"])

    parts = points.select("point", "far").mapInArrow(run, "cluster int, sums array<long>")
    totals = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    sums = np.zeros((centroids.shape[0], centroids.shape[1] + 1), np.int64)
    for row in totals.collect():  # one number for each component of each centroid
        sums[row.cluster, row.pos] = row.total
    n = sums[:, -1:]
    return np.where(n > 0, sums[:, :-1] // np.maximum(n, 1), centroids)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> Clusters:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``k`` centroids.

    Components become ``floor(scale * x)``.  The first centroids are the ``k``
    vectors with the least hashes of ``seed`` and id; each of ``rounds`` rounds
    assigns all vectors to the nearest and moves centroids to the exact mean.
    Vectors with other than ``dims`` components, a null, NaN or infinite one, or
    one beyond 2**27 after scaling are left out.  Fewer vectors than ``k`` give
    as many clusters; none give empty results.  Equal ids are vectors of their own.
    """
    points = _points(vectors, dims, scale)
    centroids = _first(points, k, seed)
    spark, kind = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        return Clusters(spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"),
                        spark.createDataFrame([], "cluster int, centroid array<long>"))
    pivots = centroids[:PIVOTS]
    points = written(_with_pivots(points, pivots), "pivoted-vectors")
    for _ in range(rounds):
        centroids = _moved(points, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centroids, pivots)
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column("point"), np.int64, centroids.shape[1])
                nearest, square = search.nearest(own, _matrix(batch.column("far"), np.float32, len(pivots)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(square)], names=["vec_id", "cluster", "distance"]
                )

    members = written(points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clustered-vectors")
    return Clusters(members, spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>"))


def with_inertia(found: Clusters, digest: Column) -> DataFrame:
    """Members with the summed distance of their cluster and of all, and ``digest`` of the centroid.

    Sums beyond 64 bits are null.
    """
    own = found.members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    every = found.members.agg(F.try_sum("distance").alias("inertia"))
    per_cluster = found.centroids.select("cluster", digest).join(own, "cluster").join(F.broadcast(every))
    return found.members.join(F.broadcast(per_cluster), "cluster")
