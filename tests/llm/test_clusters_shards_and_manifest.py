"""Clusters, shards and hash trees, against plain versions that take all rows at once."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm.centroid_search import cluster_vectors, nearest
from ledgerlens.llm.merkle_manifest import FAN, LEVELS, folded, leaf_digest, merkle_manifest
from ledgerlens.llm.mixture_shards import mixture_shards, write_shards
from ledgerlens.llm.ranks import ranked
from pyspark.sql import functions as F


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int) -> tuple[dict, list]:
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]
    near = lambda p: min((away(p, c), k) for k, c in enumerate(centroids))[::-1]
    for _ in range(rounds):
        own = {i: near(p)[0] for i, p in points.items()}
        groups = [[points[i] for i in own if own[i] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: near(p) for i, p in points.items()}, centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    made = {i: [float(x) for x in centres[i % 6] + rng.normal(size=5) * rng.choice([.01, .3])] for i in range(300)}
    made |= {400 + i: made[7] for i in range(40)} | {500: [0.0] * 5, 501: [-0.0001] * 5}
    odd = [(900, None), (901, [1.0] * 4), (902, []), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [float("nan")] * 5), (905, [float("inf")] * 5), (906, [1e300] * 5)]
    rows = spark.createDataFrame([*made.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as point")
    found = cluster_vectors(rows.repartition(5), clusters=8, rounds=4, dimensions=5)
    expected, centroids = plain_clusters(made, 8, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.vectors.collect()} == expected
    summary = {r.cluster: (r.centroid, r.n_vectors, int(r.inertia)) for r in found.centroids.collect()}
    assert summary == {k: (c, sum(x[0] == k for x in expected.values()), sum(x[1] for x in expected.values() if x[0] == k))
                       for k, c in enumerate(centroids)}


def test_nearest_centroid_with_ties_and_large_numbers():
    rng = np.random.default_rng(5)
    for spread in (2, 1000, 2 ** 27):
        points, centroids = rng.integers(-spread, spread + 1, (400, 3)), rng.integers(-spread, spread + 1, (40, 3))
        centroids[20:25] = centroids[3]
        every = ((points[:, None] - centroids[None]) ** 2).sum(2)
        cluster, distance = nearest(points, centroids)
        assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5]), (1, [0.5]), (None, [0.75])], "vec_id long, embedding array<float>")
    found = cluster_vectors(rows, clusters=8, rounds=2, dimensions=1)
    assert sorted(map(tuple, found.vectors.collect()), key=str) == [(1, 1, 0), (1, 1, 0), (None, 0, 0)]  # two centroids, alike at first
    none = cluster_vectors(rows.limit(0), dimensions=1)
    assert none.vectors.count() == none.centroids.count() == 0


def test_ranks_within_groups(spark):
    rng = random.Random(2)
    made = [(rng.choice(["a", "a", "a", "b", None]), rng.randrange(50)) for _ in range(2000)] + [("c", 7)] * 500
    rows = spark.createDataFrame(made, "of string, rank int").withColumn("key", F.col("rank")).repartition(7)
    found = ranked(rows, ["key"], within="of").collect()
    groups = Counter(g for g, _ in made)
    for group, n in groups.items():
        own = sorted((r for r in found if r.of == group), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(n)) and {r.ranked_rows for r in own} == {n}
        assert [r.key for r in own] == sorted(r.key for r in own)
    assert ranked(rows.limit(0), ["key"]).count() == 0


@pytest.mark.parametrize("shards", [1, 8])
def test_shards_hold_the_mixture(spark, shards):
    rng = random.Random(8)
    made = [(i, rng.choice(["hot"] * 20 + ["b", "c", None, "e"])) for i in range(3001)]
    made += [(None, "hot"), (None, "hot"), (5, "b"), (5, "b")]
    rows = spark.createDataFrame(made, "doc_id long, source string").selectExpr("*", "'x' as shard", "1 as held", "2 as rank", "3 as share")
    found = mixture_shards(rows.repartition(6), shards=shards).collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter(made)
    counts = Counter(r.shard for r in found)
    assert sorted(counts) == list(range(shards)) and max(counts.values()) - min(counts.values()) <= 1
    sources = Counter(s for _, s in made)
    for shard, n in counts.items():
        own = sorted((r for r in found if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(n))
        for part in (own, own[: n // 3]):  # any stretch has the mixture
            here = Counter(r.source for r in part)
            assert all(abs(here[s] - m * len(part) / len(made)) <= len(sources) + 1 for s, m in sources.items())
    again = mixture_shards(rows.repartition(3), shards=shards).collect()
    unique = lambda rows: {(r.doc_id, r.shard, r.slot) for r in rows if r.doc_id not in (None, 5)}
    assert len(unique(again) ^ unique(found)) <= 8  # only rows that share an id may change places
    assert mixture_shards(rows.limit(0)).count() == 0


def test_written_shards(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 9 else None, f"s{i % 3}") for i in range(100)], "doc_id long, text string, source string")
    write_shards(docs.withColumn("row", F.lit(1)), f"{scratch}/shards", shards=4)
    found = spark.read.parquet(f"{scratch}/shards")
    assert {(r.doc_id, r.text, r.source) for r in found.collect()} == {tuple(r) for r in docs.collect()}
    assert sorted((r.shard, r.slot) for r in found.collect()) == [(s, i) for s in range(4) for i in range(25)]


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for each digest its runs' siblings level by level."""
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, at in enumerate(places):
            run = digests[at // FAN * FAN: at // FAN * FAN + FAN]
            proofs[i].append((run[: at % FAN], run[at % FAN + 1:]))
        places = [at // FAN for at in places]
        digests = [H(*digests[i: i + FAN]) for i in range(0, len(digests), FAN)]
    return digests[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 9, "": 1, "de": 8, "en": FAN ** LEVELS * 2 + 3, "fr": 65, "￿": 3, "\U0001f600": 2, **{f"x{i}": 1 for i in range(5)}}
    made = [(i * 7 % 10007, lang) for lang, n in sizes.items() for i in range(n)]
    rows = spark.createDataFrame(made, "doc_id long, lang string").selectExpr("*", "'old' as root", "1 as tree", "2 as place")
    leaves = rows.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"))).repartition(5)
    found = merkle_manifest(leaves).withColumn("back", folded(F.col("leaf"), F.col("proof"))).collect()
    encoded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {lang: plain_tree([H(encoded(i), encoded(lang)) for i in sorted(i for i, x in made if x == lang)]) for lang in sizes}
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    root, upper = plain_tree([trees[lang][0] for lang in langs])
    places = {(i, lang): at for lang in sizes for at, i in enumerate(sorted(i for i, x in made if x == lang))}
    assert len(found) == len(made)
    for r in found:
        assert r.leaf == H(encoded(r.doc_id), encoded(r.lang)) and r.subroot == trees[r.lang][0] and r.root == r.back == root
        proof = trees[r.lang][1][places[r.doc_id, r.lang]] + upper[langs.index(r.lang)]
        assert [tuple(x) for x in r.proof] == [("".join(a), "".join(b)) for a, b in proof]
    assert merkle_manifest(leaves.limit(0)).count() == 0


def test_manifest_of_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", None), (1, "a", "b")], "doc_id long, lang string, text string")
    found = merkle_manifest(rows.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text"))))
    assert found.where(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4
    assert found.where(folded(F.sha2(F.lit("other"), 256), F.col("proof")) == F.col("root")).count() == 0
