"""Fingerprints of documents from chains of content words.

Common words (the, of, and ...) stand all over running text but hardly in menus
or notices.  After each run of them, the next few content words form a chain.
The set of its chains is a document's fingerprint: copies keep most chains
whatever is put around them.  The start of each line counts as a common word and
also gives its first content word alone, so short texts have signatures too.

Everything is built from column expressions and runs inside Spark's generated
code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.id_ranges import range_of, range_starts

#: The most common function words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to in is was for on with as by at from that this be are or an it not have has he she they which
der die das und ist ein eine nicht mit den dem des auf als sich auch zu im für von war
le la les de du et un une en est que qui dans pour pas sur au avec ce il elle
el los las y es por con para una del se lo su al más como pero
""".split()

#: Rows of two ids each, 16 MB in all, that every executor may hold.
SMALL_ROWS = 1_000_000

_MARK = "\x01"  # stands for a run of common words in front of a content word


def signatures(text: Column, chain: int = 3) -> Column:
    """The distinct chains of up to ``chain`` content words in ``text``, as ascending 32-bit hashes.

    Only letters and digits count, in lower case; a text without any has no chains.
    """
    words = "|".join(COMMON_WORDS)
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    marked = F.regexp_replace(plain, rf"(?<!\S)(?:{words})(?!\S) *", _MARK)
    marked = F.concat(F.lit(_MARK), F.regexp_replace(marked, r"\n", f"\n{_MARK}"))
    content = rf"[^\s{_MARK}]\S*"
    chains = F.regexp_extract_all(marked, F.lit(rf"{_MARK}+ *(?=({content}(?:\s+\S+){{0,{chain - 1}}}))"), F.lit(1))
    first = F.regexp_extract_all(marked, F.lit(rf"(?:^|\n)[\s{_MARK}]*({content})"), F.lit(1))
    found = F.array_sort(F.array_distinct(F.transform(F.concat(chains, first), lambda c: F.hash(F.translate(c, _MARK, "")))))
    return F.coalesce(found, F.array().cast("array<int>"))


def fingerprint(found: Column) -> Column:
    """Signatures as a string of 8 hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.1) -> Column:
    """Jaccard likeness of two signature sets, 0 where it is under ``least``; two empty sets are alike.

    Sets fall into partitions by their length, each ``1 / least`` times as long
    as the one before.  The overlap is at most the shorter set, so sets that lie
    further apart than neighbouring partitions are never intersected.  With a
    ``least`` of 0 every likeness is exact.
    """
    common = F.size(F.array_intersect(a, b))
    score = common / (F.size(a) + F.size(b) - common)
    apart = (F.get(a, F.size(a) - 1) < F.get(b, F.lit(0))) | (F.get(b, F.size(b) - 1) < F.get(a, F.lit(0)))  # ascending sets that don't reach each other
    if least:
        partition = lambda s: F.floor(F.log(F.greatest(F.size(s), F.lit(1))) / math.log(1 / least))
        apart |= F.abs(partition(a) - partition(b)) > 1
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when((F.size(a) == 0) | (F.size(b) == 0) | apart, 0.0)
            .otherwise(F.when(score >= least, score).otherwise(0.0)))


def beside_next(texts: DataFrame, bucket_rows: int = 1024) -> DataFrame:
    """``texts`` (``doc_id``, ``text``) with their signatures ``found``, and both of the next document as ``next``.

    The next document has the next greater ``doc_id``; the last is followed by the first.

    Buckets hold neighbouring ids, so nearly every document has the next one in
    its own bucket.  The first document of a bucket also goes to the bucket
    before, as a guest.  So texts are shuffled once.
    """
    known, ids = texts.where("doc_id is not null"), texts.select("doc_id").where("doc_id is not null")
    starts = range_starts(ids, bucket_rows)
    bucket = range_of(F.col("doc_id"), starts)
    guests = (ids.groupBy(bucket.alias("own")).agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id", F.lag("own", 1, max(0, len(starts) - 1)).over(Window.orderBy("own")).alias("bucket")))
    if len(starts) < SMALL_ROWS:  # there is one for each bucket, so texts need not move to meet them
        guests = F.broadcast(guests)
    placed = known.select("doc_id", "text", bucket.alias("bucket"), F.lit(0).alias("guest")).unionAll(
        known.join(guests, "doc_id").select("doc_id", "text", "bucket", F.lit(1)))
    # From the greatest id down, the row before is the next document's, or one with the same id.
    down = Window.partitionBy("bucket").orderBy(F.desc("guest"), F.desc("doc_id"), F.desc("text"))
    before = F.lag(F.struct("guest", "doc_id", "text", "found")).over(down)
    other = (F.col("before.guest") != F.col("guest")) | (F.col("before.doc_id") != F.col("doc_id"))
    paired = (placed.withColumn("found", signatures(F.col("text"))).withColumn("before", before)
              .withColumn("next", F.last(F.when(other, F.col("before")), ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)))
              .where("guest = 0").select("doc_id", "text", "found", F.struct("next.text", "next.found").alias("next")))
    alone = texts.where("doc_id is null").withColumn("found", signatures(F.col("text")))
    return paired.unionByName(alone.withColumn("next", F.lit(None).cast(paired.schema["next"].dataType)))


def compare_with_edits(docs: DataFrame, replaced: int = 4, bucket_rows: int = 1024) -> DataFrame:
    """Fingerprint each text and an edited copy, whose last part comes from the next document.

    The last ``1 / replaced`` of a text's code points give way to as many from
    the start of the next document by ``doc_id`` (all of it if it is shorter).
    Returns for each row ``doc_id``, ``n_chars``, ``edited_text``, both
    signature sets, and the next document's as ``next_signatures``.

    A null text is empty.  Of rows with one ``doc_id`` each is edited, and the
    least text is the next one to the document before.  A row without ``doc_id``
    has no next document: its copy is only cut.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    part = F.floor(size / replaced).cast("int")
    return (beside_next(texts, bucket_rows)
            .select("doc_id", size.cast("long").alias("n_chars"), F.col("found").alias("signatures"),
                    F.concat(F.substring("text", F.lit(1), size - part),
                             F.coalesce(F.substring("next.text", F.lit(1), part), F.lit(""))).alias("edited_text"),
                    F.coalesce("next.found", F.array().cast("array<int>")).alias("next_signatures"))
            .withColumn("edited_signatures", signatures(F.col("edited_text"))))
