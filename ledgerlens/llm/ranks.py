"""Places of rows in a sorted order, found without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def ranked(rows: DataFrame, order: list[str | Column], within: str | None = None) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in ``order``, and ``ranked_rows``, the number of rows ranked together.

    Rows are ranked together when they are equal in the column ``within``, nulls
    too; without it all are.  The table is sorted over all tasks, so one value
    may hold most of its rows; only counts for each value in each partition are
    added up.  Rows that are equal in ``order`` come in any order.  Columns
    called ``rank`` and ``ranked_rows`` are replaced.
    """
    group = F.col(within) if within else F.lit(0)
    keys = [group, *order, F.monotonically_increasing_id()]  # the last one splits rows that are equal
    held = rows.select(F.struct("*").alias("row"), group.alias("of"), *(key.alias(f"key{i}") for i, key in enumerate(map(_column, keys))))
    names = [f"key{i}" for i in range(len(keys))]
    at = F.monotonically_increasing_id()
    sorted_rows = materialize(held.repartitionByRange(*names).sortWithinPartitions(*names)
                              .select("row", "of", F.shiftright(at, 33).alias("part"), at.bitwiseAND(F.lit(2**33 - 1)).alias("place")))
    parts = sorted_rows.groupBy("of", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(F.col("of").alias("group"), F.col("part").alias("in_part"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("n").over(whole).alias("ranked_rows"))
    found = sorted_rows.join(starts, (F.col("part") == F.col("in_part")) & F.col("of").eqNullSafe(F.col("group")))
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("rank", "ranked_rows")]
    return found.select(*kept, (F.col("place") + F.col("shift")).alias("rank"), "ranked_rows")


def _column(key: str | Column) -> Column:
    return F.col(key) if isinstance(key, str) else key
