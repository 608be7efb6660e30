"""Clustering vectors around centroids in exact integer arithmetic.

Each vector looks for its nearest centroid by an equal-average equal-variance
search.  Centroids are sorted by the mean of their components.  A vector starts at
its own mean and scans outward on both sides.  With ``d`` components, a squared
distance is at least ``d`` times the squared difference of the means, plus the
squared difference of the lengths of what is left without the mean.  The first
part alone ends a side of the scan, both together skip a centroid.  Distances that
still matter are worked out in integers, so results don't depend on the order in
which rows are read or added up.

A round reads the stored integers once and returns sums for each centroid and
task.  Only the centroids themselves pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir


class Clusters(NamedTuple):
    """``vectors``: vec_id, cluster, distance.  ``centroids``: cluster, centroid, n_vectors, inertia."""

    vectors: DataFrame
    centroids: DataFrame


def _points(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _mean_and_rest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each row, and the length of what is left without it."""
    means = rows.mean(1)
    return means, np.sqrt(((rows - means[:, None]) ** 2).sum(1))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point and its squared distance; of equally near ones the first."""
    by_mean, size = np.argsort(centroids.mean(1), kind="stable"), points.shape[1]
    (mean, rest), (means, rests) = _mean_and_rest(points), _mean_and_rest(centroids[by_mean])
    slack = 1e-9 * (size * mean * mean + rest * rest + 1)  # more than rounding can move a bound
    best, cluster = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(centroids))
    start = np.searchsorted(means, mean)
    up, down = (np.arange(len(points)), start), (np.arange(len(points)), start - 1)

    def visit(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Try the centroid at one place for each row; returns the rows whose scan goes on."""
        inside = (at >= 0) & (at < len(means))
        rows, at = rows[inside], at[inside]
        bound = size * (mean[rows] - means[at]) ** 2 - slack[rows]
        near = bound <= best[rows]
        rows, at, bound = rows[near], at[near], bound[near]
        left = bound + (rest[rows] - rests[at]) ** 2 <= best[rows]
        tried, number = rows[left], by_mean[at[left]]
        away = points[tried] - centroids[number]
        distance = np.einsum("ij,ij->i", away, away)
        nearer = (distance < best[tried]) | ((distance == best[tried]) & (number < cluster[tried]))
        best[tried[nearer]], cluster[tried[nearer]] = distance[nearer], number[nearer]
        return rows, at

    while len(up[0]) or len(down[0]):
        rows, at = visit(*up)
        up = rows, at + 1
        rows, at = visit(*down)
        down = rows, at - 1
    return cluster, best


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the integers floor(``scale`` * x) of each vector that has ``dimensions`` finite components.

    Vectors with a component so large that squared distances could pass 64 bits are left out too.
    """
    largest = int((2**62 / dimensions) ** 0.5) // 2

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), dimensions))
            numbers = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
            with np.errstate(over="ignore", invalid="ignore"):
                numbers = np.floor(numbers * scale)
                sound = (np.abs(numbers) <= largest).all(1)  # false for nulls, which read as NaN
            kept = numbers[sound].astype(np.int32).ravel()
            points = pa.ListArray.from_arrays(pa.array(np.arange(0, len(kept) + 1, dimensions, np.int32)), pa.array(kept))
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(sound)), points], ["vec_id", "point"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(convert, "vec_id long, point array<int>")


def _sums(points: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """For each centroid: how many points are nearest to it, their summed distance, and their sum in each component."""
    count, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size + 3), np.int64)  # a summed distance may need more than 64 bits, so it is kept in two parts
        for batch in batches:
            rows = _points(batch["point"], size)
            cluster, distance = nearest(rows, centroids)
            for one in np.unique(cluster):
                own = cluster == one
                sums[one] += np.array([own.sum(), (distance[own] >> 32).sum(), (distance[own] & 0xFFFFFFFF).sum(), *rows[own].sum(0)])
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel()})

    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    rows = points.select("point").mapInArrow(add, "place long, total long").groupBy("place").agg(total).collect()  # some numbers for each centroid
    found = np.zeros(count * (size + 3), object)
    for r in rows:
        found[r["place"]] = int(r["total"])
    return [[n, (high << 32) + low, *sums] for n, high, low, *sums in found.reshape(count, -1).tolist()]


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024) -> Clusters:
    """Cluster the ``embedding`` of each row of ``vectors``, as integers (see ``whole_vectors``).

    The first centroids are the vectors whose sha256 of ``"<seed>:<vec_id>"`` is
    smallest.  In each round all vectors go to their nearest centroid (of equally
    near ones the lower number), and each centroid moves to the rounded-down mean of
    its vectors, or stays where it is without any.  ``distance`` is squared;
    ``inertia`` adds it up over a cluster.

    Vectors that ``whole_vectors`` leaves out have no row in the result.  With fewer
    vectors than ``clusters`` there are fewer centroids, and an empty table gives
    empty results.  Rows without ``vec_id`` are clustered, but no centroid starts
    from them.  Repeated rows count as often as they occur.  Other columns are not
    read.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "whole_vectors")
    whole_vectors(vectors, dimensions, scale).write.parquet(path)
    points = spark.read.parquet(path)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(by_hash, "point").limit(clusters).select("point").collect()
    centroids = np.array([r["point"] for r in first] or np.zeros((1, dimensions)), np.int64)
    for _ in range(rounds):
        centroids = np.array([[total // n for total in sums] if n else old
                              for (n, _, *sums), old in zip(_sums(points, centroids), centroids.tolist())], np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_points(batch["point"], dimensions), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    described = [(i, centroid, n, Decimal(inertia)) for i, (centroid, (n, inertia, *_)) in enumerate(zip(centroids.tolist(), _sums(points, centroids)))]
    return Clusters(points.mapInArrow(assign, "vec_id long, cluster int, distance long"),
                    spark.createDataFrame(described[:len(first)], "cluster int, centroid array<bigint>, n_vectors long, inertia decimal(38,0)"))
