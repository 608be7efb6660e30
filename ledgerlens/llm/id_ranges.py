"""Ranges of neighbouring document ids that hold about as many documents each, however the ids are spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids that one task sorts.
_SORTED_ROWS = 1_000_000


def range_starts(ids: DataFrame, rows: int) -> list[int]:
    """The first id of each range, ascending, for ranges of at most ``rows`` rows of ``ids`` (one column of longs).

    Only rows with one and the same id can make a range larger; null ids are in none.
    """
    ids = ids.toDF("id").where("id is not null")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))  # within the partition
    ordered = ids.repartitionByRange(ids.count() // _SORTED_ROWS + 1, "id").sortWithinPartitions("id")
    return sorted({r["id"] for r in ordered.withColumn("place", place).where(F.col("place") % rows == 0).select("id").collect()})


def range_of(doc_id: Column, starts: list[int]) -> Column:
    """The number of the range, from 0, that ``doc_id`` is in; null for a null id.

    A binary search in ``starts``, which is one constant of the plan.
    """
    every = F.split(F.lit(",".join(map(str, starts or [0]))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(max(1, len(starts).bit_length())))))
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step < len(starts)) & (F.get(every, at + step) <= doc_id), at + step).otherwise(at))
    return F.when(doc_id.isNotNull(), found)
