"""Fingerprints: the edited copies, the likeness of sets, and what copies keep."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm.spot_signatures import beside_next, compare_with_edits, fingerprint, likeness, signatures


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", signatures(F.col("text")).alias("s"), fingerprint(signatures(F.col("text"))).alias("f"))
    return {r.i: (set(r.s), r.f) for r in rows.collect()}


def test_chains_follow_common_words_only(spark):
    got = found(spark, ["The red fox and the dog, of Rome", "red fox dog", "fox dog rome", "dog rome", "red", "", None, "...", "RED FOX-dog!"])
    alone = lambda i: next(iter(got[i][0] - got[4][0]))  # the chain without the line's first word
    assert {alone(1)} | got[4][0] <= got[0][0] and len(got[0][0]) == 4
    assert got[5] == got[6] == got[7] == (set(), "") and got[8] == got[1]
    assert all(len(f) == 8 * len(s) for s, f in got.values())


def test_likeness_is_jaccard_from_the_least_on(spark):
    sets = [[], [1], [1, 2, 3], [2, 3, 4], list(range(20)), list(range(300)), list(range(290, 600))]
    rows = spark.createDataFrame([(a, b) for a in sets for b in sets], "a array<int>, b array<int>")
    rows = rows.withColumns({"x": likeness(F.col("a"), F.col("b")), "exact": likeness(F.col("a"), F.col("b"), least=0)})
    for r in rows.collect():
        a, b = set(r.a), set(r.b)
        score = len(a & b) / len(a | b) if a | b else 1.0
        assert r.x == (score if score >= .1 else 0) and r.exact == score


def test_next_document_across_buckets(spark):
    ids = [-5, 0, 3, 4, 5, 6, 700, 701, 9000, 2**62]
    for rows in (1, 3, 100):
        docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
        got = {r.doc_id: int(r.next.text) for r in beside_next(docs, rows).collect()}
        assert got == dict(zip(ids, ids[1:] + ids[:1]))


def test_uneven_ids_make_even_buckets(spark):
    ids = [*range(300), 2**62]
    texts = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        got = beside_next(texts, 10).select("doc_id", "next.text", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(coalesce)
    assert {r.doc_id: r.text for r in got} == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert max(Counter(r.task for r in got).values()) < 150


def test_edited_copies(spark):
    made = {4: "abcdefgh", 7: "xy", 9: None, 12: "é" * 11, 20: "one two three four five six seven", 21: "", 30: "long text of words " * 9_000}
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string").selectExpr("*", "1 as part", "2 as next", "3 as bucket")
    got = {r.doc_id: r for r in compare_with_edits(docs.repartition(3)).collect()}
    ids = sorted(made)
    for i, n in zip(ids, ids[1:] + ids[:1]):
        text, after = made[i] or "", made[n] or ""
        k = len(text) // 4
        assert (got[i].n_chars, got[i].edited_text) == (len(text), text[:len(text) - k] + after[:k])
        assert got[i].next_signatures == got[n].signatures
    assert compare_with_edits(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "bbbb"), (1, "aaaa"), (2, "cccc"), (None, "dddd")], "doc_id long, text string")
    for rows in (1, 100):
        got = sorted((r.doc_id or 0, r.edited_text) for r in compare_with_edits(docs, bucket_rows=rows).collect())
        assert got == [(0, "ddd"), (1, "aaac"), (1, "bbbc"), (2, "ccca")]
