"""Dealing rows into shards that all have the mixture of the whole table.

The rows of each source are shuffled by a seeded hash and ranked.  A rank divided
by the number of the source's rows says how far into its source a row lies.
Sorted by that share, the sources are interleaved in proportion: any stretch of
the order holds each source about as often as the whole table does.  Cut into
equal stretches, the order gives shards that differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import ranked
from ledgerlens.session import materialize


def mixture_shards(rows: DataFrame, row_id: str = "doc_id", source: str = "source", shards: int = 8, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    The rows that a shard has of one source differ from their exact share by no
    more than the number of sources, however many rows it has.  Rows without a source count as one source of their own,
    rows without an id are shuffled together, and repeated rows are dealt like any
    others.  With fewer rows than shards some shards stay empty.  Every column moves
    twice with its row, so leave long texts out and join them, or use
    ``write_shards``.  Columns called ``shard`` and ``slot`` are replaced.
    """
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    held = materialize(rows.select(F.struct(*kept).alias("held"), F.col(source).alias("source"),
                                   F.xxhash64(F.lit(seed), F.col(row_id)).alias("shuffled")))
    by_source = ranked(held, ["shuffled"], within="source").withColumn("share", (F.col("rank") + 0.5) / F.col("ranked_rows"))
    # Sources of one size have equal shares; a hash of source and share keeps them from always coming in one order.
    order = ranked(by_source, ["share", F.xxhash64(F.lit(seed), "share", "source"), "source"])
    shard = F.expr(f"rank * {shards} div ranked_rows")
    start = F.expr(f"(shard * ranked_rows + {shards - 1}) div {shards}")
    return order.withColumn("shard", shard.cast("int")).select("held.*", "shard", (F.col("rank") - start).alias("slot"))


def write_shards(docs: DataFrame, path: str, row_id: str = "doc_id", source: str = "source", shards: int = 8, seed: int = 0) -> None:
    """Write ``docs`` to ``path`` as Parquet, one folder for each shard, with each file in the order of ``slot``.

    ``row_id`` must tell rows apart.  Rows are dealt by id and source alone; texts
    are joined to their shards afterwards and move only then.
    """
    dealt = mixture_shards(docs.select(F.col(row_id).alias("row"), F.col(source).alias("source")), "row", "source", shards, seed)
    held = docs.select(F.struct(*(name for name in docs.columns if name not in ("shard", "slot"))).alias("held"), F.col(row_id).alias("key"))
    placed = held.join(dealt, F.col("key").eqNullSafe(F.col("row"))).select("held.*", "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
