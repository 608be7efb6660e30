"""Streaming daily paid-sales totals per currency with a lateness allowance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.expressions import normalize_code, to_decimal38
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming.common import days_after, latest_by, read_batches, run_until_caught_up, write_batch, write_dated
from ledgerlens.streaming.settlement_feed import StreamPaths
from ledgerlens.operators.revenue import distinct_items

COUNTED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("exec_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("month", T.IntegerType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("exec_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("items", T.LongType()),
    T.StructField("sales", T.DecimalType(38, 2)),
])


def order_item_totals(order_items: DataFrame) -> DataFrame:
    """Per order: distinct items and their amount total (NULL amounts ignored)."""
    return (distinct_items(order_items).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 to_decimal38(F.sum("amount_total")).alias("sales")))


def daily_paid_orders(spark: SparkSession, orders_dir: str, order_items: DataFrame,
                      paths: StreamPaths, lateness_days: int = 30,
                      files_per_trigger: int = 1) -> DataFrame:
    """Stream shop orders into daily paid-sales totals per currency.

    An order counts only if it was created before midnight
    ``lateness_days + 1`` days after its order day.  A day closes once an order
    created at or after that moment has arrived, and its totals are then worked
    out and appended once.  Orders of a closed day that were created in time but
    delivered out of order make that day's totals be appended again; the last
    ones count.  A micro-batch opens only the months whose days it closes.

    Returns the totals of all days, those still open as they stand now.
    """
    out = paths.output
    orders = (spark.readStream.schema(SCHEMAS["sales_orders"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(orders_dir))
    cutoff = F.to_timestamp_ntz(F.date_add("exec_date", lateness_days + 1))
    seen = orders.select("order_id", "exec_date", normalize_code(F.col("currency")).alias("currency"), "created_at",
                         ((F.col("created_at") < cutoff) & (F.col("is_paid") == 1)).alias("counts"))

    def close_days(batch: DataFrame, batch_id: int) -> None:
        write_dated(batch.where("counts").select(*COUNTED_SCHEMA.names[:3]), f"{out}/orders", batch_id, "exec_date")
        clock = batch.agg(F.max("created_at")).first()[0]
        before = closed_through(spark, out, batch_id)
        closed = clock and max(clock.date() - dt.timedelta(days=lateness_days + 1), before or dt.date.min)
        stored = read_batches(spark, f"{out}/orders", COUNTED_SCHEMA)
        due = stored.where(days_after("exec_date", before, closed)) if closed else stored.limit(0)
        if before:
            late = stored.where((F.col("batch_id") == batch_id) & days_after("exec_date", None, before))
            months = [r["month"] for r in late.select("month").distinct().collect()]
            again = stored.where(F.col("month").isin(months)).join(late.select("exec_date").distinct(), "exec_date", "left_semi")
            due = due.unionByName(again) if months else due
        first, last = due.agg(F.min("order_id"), F.max("order_id")).first()
        items = order_items.where(F.col("order_id").between(first, last))  # skips most of the table, as ids grow with time
        write_batch(daily_totals(due, items), f"{out}/totals", batch_id)
        write_batch(spark.createDataFrame([(closed,)], "closed_through date"), f"{out}/progress", batch_id)

    run_until_caught_up(seen.writeStream.foreachBatch(close_days)
                        .option("checkpointLocation", paths.checkpoint))
    still_open = read_batches(spark, f"{out}/orders", COUNTED_SCHEMA).where(days_after("exec_date", closed_through(spark, out), None))
    return closed_totals(spark, out).unionByName(daily_totals(still_open, order_items))


def closed_through(spark: SparkSession, output: str, before_batch: int | None = None) -> dt.date | None:
    """The last closed day, as known before micro-batch ``before_batch`` or now."""
    progress = read_batches(spark, f"{output}/progress", T.StructType([T.StructField("closed_through", T.DateType())]))
    if before_batch is not None:
        progress = progress.where(F.col("batch_id") < before_batch)
    return progress.agg(F.max("closed_through")).first()[0]


def closed_totals(spark: SparkSession, output: str) -> DataFrame:
    """The appended totals of closed days."""
    return latest_by(read_batches(spark, f"{output}/totals", TOTALS_SCHEMA), ["exec_date", "currency"], ["batch_id"]).drop("batch_id")


def daily_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders, items and sales per order day and currency; repeated orders and items count once."""
    zero = F.lit(0).cast("decimal(38,2)")
    return (orders.select("order_id", "exec_date", "currency").distinct()
            .join(order_item_totals(order_items), "order_id", "left")
            .groupBy("exec_date", "currency")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
                 F.coalesce(to_decimal38(F.sum("sales")), zero).alias("sales")))
