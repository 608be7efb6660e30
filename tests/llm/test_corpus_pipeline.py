"""The stages of the corpus pipeline on made-up documents; the credentials are invented."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

from ledgerlens.llm.secret_ownership import mask_secrets

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(d, t, "en", s, None if t is None else len(t)) for d, t, s in rows], COLUMNS)


def test_secrets_are_masked_but_examples_stay(spark):
    example, own = "AKIA" + "EXAMPLE0EXAMPLE0", "AKIA" + "Q1W2E3R4T5Y6U7I8"
    rows = [(i, f"see {example} here", f"s{i}") for i in range(12)] + [(50, f'é token = "{"0ab1" * 6}" and {own}.', "s1"), (51, None, None), (51, "", "s")]
    got = {(r.doc_id, r.text) for r in mask_secrets(documents(spark, rows)).collect()}
    assert got == {(i, f"see {example} here") for i in range(12)} | {(50, 'é [SECRET]" and [SECRET].'), (51, None), (51, "")}


def test_near_copies_and_common_lines(spark):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(80)) for _ in range(12)]
    rows = [(i, f"{t}\nShared line", "a") for i, t in enumerate(texts)] + [(20, texts[3] + " more", "b"), (20, texts[3] + " more", "b"), (None, texts[4], "b"), (21, None, None)]
    docs = documents(spark, rows)
    lines = pipeline.drop_common_lines(spark, docs, "")
    assert lines.columns == docs.columns and {r.text for r in lines.collect() if r.doc_id in range(12)} == set(texts)
    assert all(r.n_chars == len(r.text) for r in lines.collect())
    kept = pipeline.drop_near_duplicates(spark, lines, "")
    assert kept.columns == docs.columns and sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, *range(12), 21]


def test_one_of_many_exact_copies_survives(spark):
    text = "first line of its own\nsecond line of its own\nand a third one"
    rows = [(i, f"{text}\nmenu", "a") for i in range(30)] + [(100 + i, f"text number {i} of several\nmenu", "a") for i in range(9)]
    docs = documents(spark, rows).repartition(7)
    lines = pipeline.drop_common_lines(spark, docs, "")
    assert {r.text for r in lines.where("doc_id < 100").collect()} == {text}
    kept = {r.doc_id: r.text for r in pipeline.drop_near_duplicates(spark, lines, "").collect()}
    assert kept == {0: text} | {100 + i: f"text number {i} of several" for i in range(9)}


def test_one_of_many_near_copies_survives_whole(spark):
    rng = random.Random(3)
    sentence = lambda: " ".join(f"w{rng.randrange(99_999)}" for _ in range(12))
    base, rows = [sentence() for _ in range(40)], []
    for i in range(30):  # each with one line of its own
        copy = list(base)
        copy[rng.randrange(40)] = sentence()
        rows.append((i, "\n".join([*copy, "menu"]), "a"))
    rows += [(100 + i, "\n".join([sentence() for _ in range(5)] + ["menu"]), "b") for i in range(12)]
    docs = documents(spark, rows).repartition(5)
    kept = {r.doc_id: r.text for r in pipeline.drop_near_duplicates(spark, pipeline.drop_common_lines(spark, docs, ""), "").collect()}
    assert kept == {i: t.removesuffix("\nmenu") for i, t, _ in rows if i == 0 or i >= 100}


def test_columns_named_like_those_of_the_operators(spark, sf001):
    names = ["toxicity", "n_lines", "n_dropped", "row_id", "shared_id", "first_text", "component_id", "hidden", "holder", "row", "doc", "chunk", "owner"]
    docs = documents(spark, [(i, f"text number {i} of several\nmenu", "a") for i in range(12)]).select("*", *(F.lit(f"own {n}").alias(n) for n in names))
    for empty in (False, True):
        rows = docs.limit(0) if empty else docs
        for _, stage in pipeline.STAGES[:4]:
            rows = stage(spark, rows, sf001)
            assert rows.columns == docs.columns
            found = rows.select(names).distinct().collect()
            assert [tuple(r) for r in found] == ([] if empty else [tuple(f"own {n}" for n in names)])
        assert rows.count() == (0 if empty else 12)
        assert pipeline.pack_sequences(spark, rows, sf001).count() == (0 if empty else 12)


def test_secrets_of_rows_without_an_id_are_masked(spark):
    key = "AKIA" + "Q1W2E3R4T5Y6U7I8"
    got = mask_secrets(documents(spark, [(None, f"my {key}", "a"), (None, "nothing", "a"), (1, None, "a")])).collect()
    assert sorted(r.text or "" for r in got) == ["", "my [SECRET]", "nothing"]


def test_different_texts_under_one_id_all_survive(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a, "s"), (7, a, "s"), (7, b, "s"), (7, b, "s"), (7, c, "s"), (9, c, "s"), (8, None, "s"), (8, "", "s")]
    kept = pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted(r.text or "" for r in kept) == ["", "", a, b, c] and (1, a) in {(r.doc_id, r.text) for r in kept}


def test_whole_run_over_small_and_odd_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        packed = pipeline.run(spark, folder)
        assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
        assert 500 < packed.select("doc_id").distinct().count() < 1000
