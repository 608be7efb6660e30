"""Repeated passages and frequent lines against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import repeated_passages
from ledgerlens.llm.chunks import pack_near, pack_sorted, unpack_near, unpack_sorted
from ledgerlens.llm.frequent_lines import drop_frequent_lines
from ledgerlens.llm.perfect_hash import PerfectHash
from ledgerlens.llm.repeated_passages import drop_repeated_passages
from ledgerlens.llm.words import word_hashes


def passages(texts: dict, length: int) -> dict:
    """Words kept of each document, by comparing all runs of words."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for i in range(len(words[d]) - length + 1):
            first.setdefault(tuple(words[d][i:i + length]), d)
    kept = {}
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - length + 1):
            if first[tuple(own[i:i + length])] < d:
                gone |= set(range(i, i + length))
        kept[d] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return kept


def texts(n: int) -> dict[int, str | None]:
    rng = random.Random(3)
    words = ["a", "of", "ü", "the", "\x85", "x y", *(f"w{i}" for i in range(40))]
    shared = [rng.choices(words, k=rng.randint(3, 25)) for _ in range(12)]
    made = {}
    for i in range(n):
        parts = [rng.choice(shared) if rng.random() < .5 else rng.choices(words, k=rng.randint(0, 9)) for _ in range(rng.randint(0, 6))]
        made[i * 7 - 40] = "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for p in parts for w in p)
    return made | {5001: None, 5002: "", 5003: "a b " * 20_000, 5004: "a b " * 9, 9000: "the " * 50}


@pytest.mark.parametrize("chunk_docs", [10, 4096])
def test_repeated_passages_equal_brute_force(spark, chunk_docs):
    made = texts(300)
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string").selectExpr("*", "'c' as chunk", "'d' as doc", "0L as n_words")
    got = drop_repeated_passages(docs.repartition(7), 6, chunk_docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == passages(made, 6)
    assert len(got) == len(made) and got[0].chunk == "c" and got[0].doc == "d"


def test_repeats_among_equal_and_missing_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text), (2, "six " + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed, r.text) for r in drop_repeated_passages(docs, 4).collect())
    assert got == [(1, 0, text), (1, 0, text), (2, 6, "six"), (99, 6, ""), (99, 6, "")]
    assert drop_repeated_passages(docs.limit(0), 4).count() == 0


def test_uneven_ids_make_even_chunks(spark, monkeypatch):
    ids = [*range(500), *range(10**12, 10**12 + 500), -2**63, 2**63 - 1]
    docs = spark.createDataFrame([(i, "a b") for i in ids], "doc_id long, text string")
    monkeypatch.setattr(repeated_passages, "ask_corpus", lambda docs, chunk, *_: docs.groupBy(chunk.alias("chunk")).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")))
    chunks = drop_repeated_passages(docs, 4, 50).orderBy("chunk").collect()
    assert max(c.n for c in chunks) <= 50 and sum(c.n for c in chunks) == len(ids)
    assert all(a.high < b.low for a, b in zip(chunks, chunks[1:]))


def line_counts(made: dict, min_docs: int) -> dict:
    key = lambda x: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", re.sub("[A-Z]", lambda m: m[0].lower(), x))
    lines = {d: (t or "").split("\n") for d, t in made.items()}
    found = Counter(k for own in lines.values() for k in {key(x) for x in own})
    kept = {d: [x for x in own if not key(x) or found[key(x)] < min_docs] for d, own in lines.items()}
    return {d: (len(lines[d]), len(lines[d]) - len(kept[d]), "\n".join(kept[d])) for d in made}


@pytest.mark.parametrize("chunk_docs", [9, 4096])
def test_frequent_lines_equal_brute_force(spark, chunk_docs):
    rng = random.Random(4)
    lines = [f"{a}{b}{c}" for a in ("", " ", "\t") for b in ("Menu", "menu", "É", "é", "x", "x ", "long " * 40, "") for c in ("", "\r", " ")]
    lines += [f"line {i}" for i in range(60)]
    made = {i: "\n".join(rng.choices(lines, k=rng.randint(0, 8))) for i in range(250)} | {900: None, 901: "", 902: "menu\n" * 30_000}
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string").selectExpr("*", "'c' as chunk", "'d' as n_lines")
    got = drop_frequent_lines(docs.repartition(5), 10, chunk_docs=chunk_docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == line_counts(made, 10)
    assert len(got) == len(made)


@pytest.mark.parametrize("chunk_docs", [9, 4096])
def test_copies_count_once_if_asked(spark, chunk_docs):
    rng = random.Random(5)
    made = list({"\n".join(rng.choices([f"line {i}" for i in range(40)], k=rng.randint(1, 5))) for _ in range(90)})
    expected = line_counts(dict(enumerate(made)), 10)
    docs = spark.createDataFrame([(i + 1000 * k, t) for i, t in enumerate(made) for k in range(1 + i % 12)], "doc_id long, text string")
    docs = docs.selectExpr("*", "xxhash64(text) as whole")
    got = drop_frequent_lines(docs.repartition(5), 10, chunk_docs=chunk_docs, holder="whole").collect()
    assert len(got) == docs.count() and all((r.n_lines, r.n_dropped, r.text) == expected[r.doc_id % 1000] for r in got)


def test_rows_with_one_id_are_counted_apart(spark):
    docs = spark.createDataFrame([(1, "same\nown")] * 9 + [(None, "same")], "doc_id long, text string")
    assert {r.text for r in drop_frequent_lines(docs, 10).collect()} == {"own", ""}
    assert drop_frequent_lines(docs.limit(0)).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**64, 50_000, np.uint64))
    assert sorted(PerfectHash(keys).places(keys)) == list(range(len(keys)))


@pytest.mark.parametrize("values", [[], [0], [5, 6, 2**64 - 1], list(range(0, 10**6, 997))])
def test_sorted_integers_round_trip(values):
    assert unpack_sorted(pack_sorted(np.array(values, np.uint64))).tolist() == values


def test_word_hashes_split_at_ascii_white_space_and_text_ends():
    words, first = word_hashes(pa.array(["x ab", "c\x0bab", None, "", " ", "ab\x85", "AB"]))
    assert first.tolist() == [0, 2, 4, 4, 4, 4, 5, 6]
    assert words[1] == words[3] and len(set(words.tolist())) == 5
    assert word_hashes(pa.array(["ab AB É é"]), fold_case=True)[0][0] == word_hashes(pa.array(["AB"]), fold_case=True)[0][0]


def test_word_hashes_do_not_depend_on_the_block_size():
    made = pa.chunked_array([[t for t in texts(80).values()], ["a b", None], []], pa.string())
    (words, first), (same, begins) = word_hashes(made), word_hashes(made, block_bytes=5)
    assert (words == same).all() and (first == begins).all() and len(first) == len(made) + 1


@pytest.mark.parametrize("values", [[], [-3], [7, 5, 5, 300], [-2**63, 2**63 - 1, 0]])
def test_close_numbers_round_trip(values):
    assert unpack_near(pack_near(np.array(values, np.int64))).tolist() == values
