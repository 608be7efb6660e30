"""Shared pieces of the streaming jobs.

Exactly-once output: every micro-batch writes its result to a folder named
after its batch id with ``overwrite``.  Structured Streaming replays a
batch with the same id and the same input after a failure, so a replay
replaces its own partial output instead of adding to it; the checkpoint
records which input files each batch id covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotently write one micro-batch's rows below ``root``."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs below ``root`` (with their ``batch_id``); empty
    before the first batch has been written."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], full)


def write_dated(df: DataFrame, root: str, batch_id: int, day: str) -> None:
    """Like :func:`write_batch`, with a folder for each month of the column ``day``.

    Later batches then open only the months they need; see :func:`days_after`.
    """
    month = F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))
    df.withColumn("month", month).write.mode("overwrite").partitionBy("month").parquet(f"{root}/batch_id={batch_id}")


def days_after(day: str, low: dt.date | None, high: dt.date | None) -> Column:
    """Rows of :func:`write_dated` with ``low < day <= high``; None leaves a side open."""
    found = F.lit(True)
    if low is not None:
        found &= (F.col(day) > F.lit(low)) & (F.col("month") >= low.year * 100 + low.month)
    if high is not None:
        found &= (F.col(day) <= F.lit(high)) & (F.col("month") <= high.year * 100 + high.month)
    return found


def run_until_caught_up(writer, query_name: str | None = None) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each key, the row with the greatest ``order`` columns."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
