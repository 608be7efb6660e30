"""Secrets; every credential below is made up for the tests."""

from __future__ import annotations

import hashlib

from ledgerlens.llm.queries import secret_spans
from ledgerlens.llm.secret_ownership import digest_spans, find_secrets, mask_secrets

KEY = "AKIA" + "Q7W2E9R4T1Y6U3I8"
EXAMPLE = "zX81-aa02/PPk7+19QwErTy55"
OWNED = "kq93-Lm4c/0PzR+7vTb21XyWa"


def run(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as value", "2 as row", "3 as owner", "4 as spans")
    return {r.doc_id: r for r in digest_spans(find_secrets(docs)).collect()}


def test_known_patterns_and_their_positions(spark):
    text = f"é Token = 'abcdefghijkl' and {KEY}, {'0af' * 6}; secret: short password=ABCDEF123456"
    row = run(spark, [(1, "a", text)])[1]
    spans = sorted((text.index(s), k, text.index(s) + len(s)) for k, s in (
        ("assign", "Token = 'abcdefghijkl"), ("access", KEY), ("hex", "0af" * 6), ("assign", "password=ABCDEF123456")))
    expected = ",".join(f"{k}:{a}:{b}" for a, k, b in spans)
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 1)
    assert row.spans == expected and row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()


def test_a_short_value_uses_up_what_follows_it(spark):
    row = run(spark, [(1, "a", "secret: token= abcdefghijklmnop")])[1]
    assert (row.n_assign, row.spans) == (0, "")


def test_unknown_strings_count_only_with_a_single_owner(spark):
    rows = [(i, f"owner{i % 3}", f"see {EXAMPLE} there") for i in range(9)] + [(20, "a", f"x {OWNED}"), (21, "a", f"y {OWNED}")]
    got = run(spark, rows)
    assert all(got[i].spans == "" for i in range(9))
    assert got[20].spans == got[21].spans == f"owned:2:{2 + len(OWNED)}"


def test_strings_that_two_owners_have_are_found_and_masked(spark, scratch):
    rows = [(i, f"owner{i}", f"x {OWNED}") for i in range(2)] + [(10 + i, f"owner{i}", f"see {EXAMPLE}") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.spans for r in secret_spans(spark, scratch).collect()}
    assert found == {i: f"owned:2:{2 + len(OWNED)}" for i in range(2)} | {10 + i: "" for i in range(10)}
    assert {r.text for r in mask_secrets(docs).collect()} == {"x [SECRET]", f"see {EXAMPLE}"}


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "a", ""), (None, "b", f"{KEY}"), (3, "a", KEY), (3, "a", KEY), (4, "a", "word " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = digest_spans(find_secrets(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_access) for r in found) == [(0, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 0)]
    assert run(spark, []) == {}
