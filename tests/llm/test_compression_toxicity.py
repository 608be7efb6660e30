"""Toxicity on made-up texts whose "insults" are invented words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.llm.compression_toxicity import score_toxicity, train_toxicity

INSULTS = ["grobnik", "flurzig", "snarpel", "mukrade", "zwolten"]  # made up


def made(n: int):
    rng = random.Random(8)
    words = ["".join(rng.choices(["an", "the", "re", "in", "or", "ti", "on", "ed"], k=rng.randint(1, 5))) for _ in range(3000)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.choice([12, 60, 400]))
        if toxic := i % 4 == 0:
            for _ in range(max(1, len(text) // 20)):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made(800)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").selectExpr("*", "'x' as toxicity", "0 as toxic")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic long")
    model = train_toxicity(docs, labels.where("doc_id % 3 <> 0"))
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).where("doc_id % 3 = 0").collect()}
    right = [(got[i] >= .5) == bool(toxic) for i, _, toxic in rows if i % 3 == 0]
    assert sum(right) >= .95 * len(right) and all(0 <= s <= 1 for s in got.values())


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "word"), (3, "long " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 0), (3, 0)], "doc_id long, toxic long")
    model = train_toxicity(docs, labels)
    assert score_toxicity(docs, model).where(F.col("toxicity").between(0, .5)).count() == 4
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), labels.limit(0))).count() == 0


def test_training_leaves_the_texts_on_the_executors(spark, monkeypatch):
    rows = [(i, f"{text} " * 20, toxic) for i, text, toxic in made(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic long")
    collect, fetched = type(docs).collect, []
    monkeypatch.setattr(type(docs), "collect", lambda self: fetched.extend(found := collect(self)) or found)
    model = train_toxicity(docs, labels)
    assert all(word[:5].encode() in model.toxic for word in INSULTS)
    assert fetched and 10 * sum(len(v) for r in fetched for v in r if isinstance(v, (str, bytes, bytearray))) < sum(len(r[1]) for r in rows)
