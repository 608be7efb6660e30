"""Secrets in documents, and who owns them.

Passwords, tokens and keys follow known patterns.  Other random-looking
strings are secrets only sometimes: an example that was copied from a manual
stands in the repositories of many owners, a live credential in those of one.
So the values of all candidates are hashed and counted over the whole corpus
by distinct owner and repository.  Strings of no known pattern are reported
unless they are widely copied; for those of known patterns the counts tell
examples from credentials that look live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OTHER = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: A value that so many distinct owners have is widely copied: an example, not a secret.
EXAMPLE_OWNERS = 10
KINDS = ("assign", "access", "hex", "owned")

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])


def _looks_random(value: str) -> bool:
    """Digits and letters mixed, with many different characters, as keys have and words have not."""
    digits = sum(c.isdigit() for c in value)
    return 4 <= digits < len(value) and len(set(value)) >= 12


def candidate_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, hash of the value) of each candidate in ``text``, by start and kind.

    Positions are code points, the end exclusive.  Strings of no known pattern
    that overlap one that has a pattern are left out.
    """
    found = []
    if "=" in text or ":" in text:
        found += [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in _HEX.finditer(text)]
    known = [(a, b) for _, a, b, _ in found]
    for m in _OTHER.finditer(text):
        if _looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in known):
            found.append((3, *m.span(), m[0]))
    found.sort(key=lambda x: (x[1], x[0]))
    return [(k, a, b, int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "little", signed=True))
            for k, a, b, v in found]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [candidate_spans(t.as_py() or "") for t in batch["text"]]
        rest = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array([[dict(zip(("kind", "start", "end", "value"), s)) for s in x] for x in spans],
                                     pa.list_(_SPAN))], [*rest.schema.names, "spans"])


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 2) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id`` and ``spans``.

    A span has ``kind`` (an index into ``KINDS``), ``start``, ``end`` (code
    points, end exclusive), a hash of the secret as ``value``, and the numbers of distinct ``owners`` and
    ``repositories`` that hold it anywhere in the corpus.  Rows without
    an owner count as one further owner.  Null and empty texts have no spans;
    repeated rows each keep their own.  Other columns of ``docs`` are not read.

    Strings of no known pattern that ``example_owners`` distinct owners or more
    have are left out.  The default asks for a single owner; with
    ``EXAMPLE_OWNERS``, credentials in documents that a few sources copied are
    found too.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), "text")
    kind = "array<struct<kind: int, start: int, end: int, value: long>>"
    scanned = materialize(named.withColumn("row", F.monotonically_increasing_id())
                          .select("row", "doc_id", "owner", "repository", "text")
                          .mapInArrow(_scan, f"row long, doc_id long, owner string, repository string, spans {kind}"))
    each = scanned.select("row", "owner", "repository", F.explode("spans").alias("span")).select("row", "owner", "repository", "span.*")
    # Copies of one value are merged before they meet, so an example that is everywhere is no hot key.
    # The result is stored, so that Spark can split the join where it has very many.
    held = materialize(each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
                       .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
                       .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    known = each.join(held, "value").where((F.col("kind") < 3) | (F.col("owners") < example_owners))
    spans = known.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", "owners", "repositories", "value"))).alias("spans"))
    return (scanned.select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast("array<struct<start: int, kind: int, end: int, owners: long, repositories: long, value: long>>")).alias("spans")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def digest_spans(found: DataFrame) -> DataFrame:
    """Counts per known pattern, a digest of their spans, and all spans as text."""
    known = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    live = F.size(F.filter("spans", lambda s: s["owners"] == 1)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
                        live.alias("n_single_owner"))


def mask_secrets(docs: DataFrame, owner: str = "source", example_owners: int = EXAMPLE_OWNERS, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mask`` in place of each secret in ``text``.

    Secrets that ``example_owners`` distinct owners or more have are examples
    and stay.  Null texts, other columns and rows stay as they are.
    """
    # Ids can be missing or shared.  Rows whose hashes agree by chance share their secrets, which is harmless.
    row_id = F.xxhash64("doc_id", "text")
    named = docs.select(row_id.alias("doc_id"), F.col(owner).alias("owner"), "text")
    found = find_secrets(named, "owner", example_owners=example_owners).select("doc_id", F.explode("spans").alias("span")).where(F.col("span.owners") < example_owners)
    values = found.groupBy("doc_id").agg(F.collect_set("span.value").alias("hidden"))
    row = F.struct(*docs.columns).alias("doc")

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.RecordBatch.from_struct_array(batch["doc"])
            texts = [_masked(t, set(h), mask) if t and h else t for t, h in zip(own["text"].to_pylist(), batch["hidden"].to_pylist())]
            yield own.set_column(own.schema.get_field_index("text"), "text", pa.array(texts, own.schema.field("text").type))

    joined = docs.select(row_id.alias("doc_id"), row).join(values, "doc_id", "left")
    return joined.select("doc", "hidden").mapInArrow(hide, docs.schema)


def _masked(text: str, hidden: set[int], mask: str) -> str:
    """``text`` with ``mask`` for each run of overlapping spans whose values are ``hidden``."""
    out, at = [], 0
    for _, start, end, value in candidate_spans(text):
        if value in hidden:
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
    return "".join([*out, text[at:]])
