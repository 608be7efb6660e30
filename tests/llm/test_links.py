"""Links between documents and between vectors, against all pairs compared one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm.links import components
from ledgerlens.llm.shingle_tiles import BANDS, bands_of, candidates, least_shared, most_apart, part_keys, shingle_groups
from ledgerlens.llm.vector_tiles import link_vectors


def reach(ids, linked) -> dict:
    """The smallest id that links lead to."""
    found = {i: i for i in ids}
    for a, b in linked:
        x, y = sorted((found[a], found[b]))
        if x != y:
            found = {i: x if c == y else c for i, c in found.items()}
    return found


def test_components_of_paths_hubs_and_pairs(spark):
    rng = random.Random(1)
    path = list(range(100, 180))
    links = [*zip(path, path[1:]), *((5, i) for i in range(1000, 1300)), (7, 7), (2, 9000), (9000, 8000), (3, 1)]
    order = list(range(200, 260))
    rng.shuffle(order)
    links += zip(order, order[1:])
    rng.shuffle(links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert got == reach(ids, [x for x in links if x[0] != x[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text: str | None, length: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize("alike, length, tile_rows", [((90, 100), 3, 1024), ((8, 10), 5, 8)])
def test_groups_equal_comparing_all_pairs(spark, alike, length, tile_rows):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["É", "é"]
    made = {}
    for base in range(25):
        text = rng.choices(words, k=rng.choice([1, 2, 5, 30, 60, 120, 300]))
        for _ in range(rng.choice([1, 2, 4, 14])):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(copy) // 45))):  # around the likeness asked for
                copy[rng.randrange(len(copy))] = rng.choice(words)
            copy += rng.choices(words, k=rng.choice([0, 0, 2]))
            made[len(made) * 3 + 1] = " ".join(w.upper() if rng.random() < .1 and w.isascii() else w for w in copy)
    made |= {9001: None, 9002: "", 9003: " \n", 9004: "a b", 9005: "A  B", 9006: "a b c", 9007: "x y " * 20_000}
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string").selectExpr("*", "1 as component", "2 as band").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(docs, length, alike, tile_rows).collect()}
    sets = {d: shingles(t, length) for d, t in made.items()}
    linked = [(a, b) for a in made for b in made if a < b and sets[a] and sets[b]
              and alike[1] * len(sets[a] & sets[b]) >= alike[0] * len(sets[a] | sets[b])]
    groups = reach(made, linked)
    assert len(linked) > 50 and got == {d: (len(sets[d]), groups[d]) for d in made}


def test_two_sets_that_are_alike_always_share_a_part():
    for alike in ((90, 100), (8, 10)):
        for small in range(1, 400):
            for large in range(small, small * alike[1] // alike[0] + 1):
                band = bands_of(small, alike)[-1]
                assert BANDS[band] <= small < BANDS[band + 1] and band in bands_of(large, alike)
                common = -(-alike[0] * (small + large) // (alike[0] + alike[1]))  # the least that is alike enough
                assert small + large - 2 * common <= most_apart(band, alike)


def test_sets_at_the_limit_have_a_key_in_common():
    rng = np.random.default_rng(6)
    for alike in ((90, 100), (8, 10)):
        for size in [*range(1, 60), 130, 500] * 4:
            one = rng.integers(0, 2**64, size, np.uint64)
            other = one[size * (alike[1] - alike[0]) // alike[1]:]  # as few as may be
            bands = set(bands_of(len(one), alike)) & set(bands_of(len(other), alike))
            assert any(np.isin(part_keys(one, b, alike), part_keys(other, b, alike)).any() for b in bands)


def test_sets_at_the_limit_share_as_many_filled_parts_as_claimed():
    rng = np.random.default_rng(8)
    for alike in ((90, 100), (8, 10)):
        for size in [*range(1, 60), 130, 500] * 4:
            one = rng.integers(0, 2**64, size, np.uint64)
            other = one[size * (alike[1] - alike[0]) // alike[1]:]
            for band in set(bands_of(len(one), alike)) & set(bands_of(len(other), alike)):
                keys = [part_keys(x, band, alike) for x in (one, other)]
                assert len(np.intersect1d(*keys)) >= max(least_shared(len(x), k, alike) for x, k in zip((one, other), keys))


def test_texts_that_quote_one_passage_are_no_candidates(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    passage = rng.choices(words, k=80)
    made = [rng.choices(words, k=120) + passage + rng.choices(words, k=120) for _ in range(300)]
    made.append(made[0][:-4])
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(made)], "doc_id long, text string")
    assert [set(x) for x in candidates(docs.repartition(4), 5, (8, 10)).distinct().collect()] == [{0, 300}]


def test_equal_missing_and_repeated_ids(spark):
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (1, "A b c d e f"), (None, "a b c d e f"), (4, None)]
    got = sorted(map(tuple, shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (4, 0, 4)]
    assert shingle_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("tile_rows, spread", [(7, 0), (8192, 0), (50, 4)])
def test_vectors_equal_comparing_all_pairs(spark, tile_rows, spread):
    rng = np.random.default_rng(3)
    bases = rng.normal(size=(12, 40))
    bases[:, :2] += spread * np.sqrt(40) / 4 * rng.choice([-1, 0, 1], (12, 2))  # wide enough for a grid
    made = [list(map(float, bases[i % 12] + rng.normal(size=40) * rng.choice([.1, .3, .5, 2]))) for i in range(260)]
    made += [made[3]] * 9 + [[2 * x for x in made[5]], [-x for x in made[5]], None, [], [0.0] * 40, [1.0, None] * 20, [float("nan")] * 40, [float("inf")] * 40]
    made += [[3e200, 4e200], [3.0, 4.0], [4.0, 3.0], [1.0] * 19 + [0.0] * 21, [1.0] * 10 + [0.0] * 30]
    docs = spark.createDataFrame([(i * 2, v) for i, v in enumerate(made)], "vec_id long, embedding array<double>").selectExpr("*", "1 as one", "2 as cell", "'a' as label")
    got = {r.vec_id: tuple(r)[1:] for r in link_vectors(docs.repartition(5), tile_rows=tile_rows).collect()}
    sound = {i * 2: np.array(v) / max(map(abs, v)) for i, v in enumerate(made) if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a, x in sound.items() for b, y in sound.items()
              if a < b and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= .9]
    group = reach([i * 2 for i in range(len(made))], linked)
    links = Counter(i for pair in linked for i in pair)
    assert len(linked) > 100 and got == {i: (links[i], c, i == c) for i, c in group.items()}
    assert link_vectors(docs.limit(0)).count() == 0
