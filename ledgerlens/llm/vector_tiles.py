"""Linking near-duplicate embeddings by cosine.

Vectors are turned so that their first dimensions hold most of their length
(principal components).  They are compared in tiles of a few thousand by a few
thousand.  A tile adds up products over the leading dimensions first.  What the
other dimensions can still add is at most the product of the two vectors'
remaining lengths; a pair that can't reach the threshold any more is given up.

Vectors that are alike lie close in every dimension.  Where vectors spread
further than that in the first dimensions, a grid over these leaves only
neighbouring cells to compare; where they don't, all tiles are compared, and the
work grows with the square of the number of different vectors.

Equal vectors are compared once.  A tile returns counts and a few links, never
its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.links import components, in_tiles, local_components
from ledgerlens.session import materialize

#: A share of the squared length; so much is added up before pairs are given up.
LEADING = 0.5


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, also where their squares would overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of vectors with equally many dimensions."""
    for batch in batches:
        sizes = np.array([len(x) for x in batch["embedding"]])
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            yield part, unit(_matrix(part["embedding"]))


def principal_axes(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each number of dimensions the orthogonal axes of all unit vectors, and the share of squared length along each."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_size(batches):
            n = rows.shape[1]
            yield pa.RecordBatch.from_pydict({"n": np.full(n * n, n), "place": np.arange(n * n), "total": (rows.T @ rows).ravel()})

    sums = vectors.select("embedding").mapInArrow(products, "n long, place long, total double").groupBy("n", "place").agg(F.sum("total").alias("total"))
    found: dict[int, np.ndarray] = {}
    for r in sums.collect():  # n * n numbers for each n, whatever the number of vectors
        found.setdefault(r["n"], np.zeros((r["n"], r["n"])))[divmod(r["place"], r["n"])] = r["total"]
    turned = {n: np.linalg.eigh(m) for n, m in found.items()}
    return {n: (axes[:, ::-1].copy(), lengths[::-1] / lengths.sum()) for n, (lengths, axes) in turned.items()}


def grid_cells(lead: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(rows, cells, home): each row's own cell, then the lower cells around it that lie within ``reach``."""
    own = np.floor(lead / reach).astype(np.int64)
    number = lambda cells: (cells + 4096) @ (8192 ** np.arange(lead.shape[1]))
    home = number(own)
    yield np.arange(len(lead)), home, True
    low, high = lead - own * reach, (own + 1) * reach - lead  # to the own cell's walls
    for step in product((-1, 0, 1), repeat=lead.shape[1]):
        cells = number(own + np.array(step))
        away = sum((low[:, k] if s < 0 else high[:, k]) ** 2 for k, s in enumerate(step) if s)
        rows = np.flatnonzero((cells < home) & (away <= reach * reach))
        if len(rows):
            yield rows, cells[rows], False


def alike_pairs(a: np.ndarray, b: np.ndarray, leading: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the pairs from turned unit vectors ``a`` and ``b`` with a product of ``least``, and the products."""
    rest_a, rest_b = (np.sqrt((x[:, leading:] ** 2).sum(1)) for x in (a, b))
    total = a[:, :leading] @ b[:, :leading].T
    i, j = np.nonzero(total >= (least - rest_a * rest_b.max(initial=0))[:, None])
    open_ = total[i, j] + rest_a[i] * rest_b[j] >= least
    i, j = i[open_], j[open_]
    found = total[i, j] + np.einsum("ij,ij->i", a[i, leading:], b[j, leading:])
    keep = found >= least
    return i[keep], j[keep], found[keep]


def link_vectors(vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 8192) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked when the cosine of their ``embedding`` is at least
    ``threshold`` in double precision.  ``component_id`` is the smallest
    ``vec_id`` that links lead to, and ``kept`` marks the row that has it.  An
    embedding that is null, empty or zero, or holds a null or a number that
    isn't finite, has no links; vectors with different numbers of dimensions are
    never linked.  Rows with one ``vec_id``, or none, are each compared and
    returned.  Other columns are not read.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    kind = rows.schema["embedding"].dataType.simpleString()
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    equal = materialize(rows.where(sound & F.col("vec_id").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("same"), F.count("*").alias("copies"))
                        .withColumn("one", F.monotonically_increasing_id()))
    axes = principal_axes(equal)
    reach = math.sqrt(2 - 2 * threshold) + 1e-9  # unit vectors that are alike are no further apart
    wide = {n: min(3, int((shares > reach * reach).sum())) for n, (_, shares) in axes.items()}
    leading = {n: 1 + int(np.searchsorted(np.cumsum(shares), LEADING)) for n, (_, shares) in axes.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, units in _by_size(batches):
            for own, cells, home in grid_cells(units @ axes[units.shape[1]][0][:, :wide[units.shape[1]]], reach):
                part = batch.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), units.shape[1])), pa.array(cells), pa.array(np.full(len(own), home)),
                     part["one"], part["copies"], part["embedding"]], ["size", "cell", "home", "one", "copies", "embedding"])

    def compare(tile: pa.Table) -> pa.Table:
        part, low, high = tile["part"].to_numpy(), tile["low"][0].as_py(), tile["high"][0].as_py()
        ones, copies, home = tile["one"].to_numpy(), tile["copies"].to_numpy(), tile["home"].to_numpy()
        raw = unit(_matrix(tile["embedding"].combine_chunks()))
        turned, lead = raw @ axes[raw.shape[1]][0], leading[raw.shape[1]]
        a, b = np.flatnonzero(part == low), np.flatnonzero(part == high)
        turned_b, links, ends = turned[b], np.zeros(len(ones), np.int64), []
        for at in range(0, len(a), 256):
            rows = a[at: at + 256]
            i, j, cosine = alike_pairs(turned[rows], turned_b, lead, threshold - 1e-9)
            i, j = rows[i], b[j]
            close = cosine < threshold + 1e-9  # turning may have moved it across the threshold
            cosine[close] = np.einsum("ij,ij->i", raw[i[close]], raw[j[close]])
            keep = (cosine >= threshold) & (home[i] | home[j]) & ((i < j) if low == high else True)
            i, j = i[keep], j[keep]
            links += np.bincount(i, copies[j], len(ones)).astype(np.int64) + np.bincount(j, copies[i], len(ones)).astype(np.int64)
            ends.append((i, j))
        label = local_components(len(ones), *map(np.concatenate, zip(*ends))) if ends else np.arange(len(ones))
        found = np.flatnonzero(links)
        return pa.table({"a": ones[found], "b": ones[label[found]], "links": links[found]})

    dealt = equal.select("one", "copies", "embedding").mapInArrow(
        deal, f"size long, cell long, home boolean, one long, copies long, embedding {kind}")
    tile = ["size", "cell", "low", "high"]
    # A tile has few bytes and many comparisons. With a given number of tasks, Spark doesn't merge tiles by their bytes.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = in_tiles(dealt, ["size", "cell"], "one", tile_rows).repartition(tasks, *tile)
    linked = materialize(tiles.groupBy(*tile).applyInArrow(compare, "a long, b long, links long"))
    counts = linked.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "one")
    groups = components(linked.select("a", "b")).toDF("one", "component")
    named = equal.select("one", "same", "copies", "embedding").join(counts, "one", "left").join(groups, "one", "left")
    smallest = named.groupBy(F.coalesce("component", "one").alias("group")).agg(F.min("same").alias("component_id"))
    per_vector = named.withColumn("group", F.coalesce("component", "one")).join(smallest, "group").select(
        F.col("embedding").alias("key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.join(per_vector, (F.col("embedding") == F.col("key")) & F.col("vec_id").isNotNull(), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
