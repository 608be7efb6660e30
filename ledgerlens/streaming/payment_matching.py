"""Matching ledger payments to gateway settled events within a date window.

The window count is exact and never enumerates (payment, event) pairs: a
reference holding a large share of all rows would otherwise pair every
payment with every event of its week.  Instead each event is spread over
the payment dates whose window holds it and counted per (order, date);
the table of counts has at most one row per order and calendar day, and
each payment finds its count with an equi-join on (order, date).  The
de-duplication shuffles on (order, event, date), so one order's events
spread over many tasks, and the count is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming.common import days_after, read_batches, run_until_caught_up, write_batch, write_dated
from ledgerlens.streaming.settlement_feed import StreamPaths

MATCH_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("tran_date", T.DateType()),
    T.StructField("matched_events", T.LongType()),
    T.StructField("matched", T.BooleanType()),
])

_PAYMENT = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("tran_date", T.DateType()),
    T.StructField("month", T.IntegerType()),
])
_EVENT = T.StructType([
    T.StructField("psp_reference", T.StringType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("month", T.IntegerType()),
])
_PROGRESS = T.StructType([
    T.StructField("last_payment", T.DateType()),
    T.StructField("last_event", T.DateType()),
    T.StructField("closed_through", T.DateType()),
])


def ledger_payments(transactions: DataFrame) -> DataFrame:
    return (transactions.where((F.col("transaction_type") == "Payment")
                               & F.col("order_ref").isNotNull())
            .select("transaction_id", "order_ref", "tran_date"))


def settled_events(settlements: DataFrame) -> DataFrame:
    return (settlements.where((F.col("record_type") == "Settled") & F.col("order_ref").isNotNull())
            .select("psp_reference", "order_ref", F.to_date("booking_time").alias("day")))


def window_match_counts(payments: DataFrame, events: DataFrame, days: int = 3) -> DataFrame:
    """Per payment, the distinct events of its order within ``days`` days.

    Each event day is spread over the 2 * days + 1 payment dates whose
    window holds it.  De-duplicating (order, event, date) counts an event
    seen on several days once, and counting per (order, date) gives, for
    every possible payment date, the number of distinct events in its
    window.  Payments look their count up with an equi-join.
    """
    covered = (events.select("order_ref", "psp_reference",
                             F.explode(F.sequence(F.date_sub("day", days),
                                                  F.date_add("day", days))).alias("tran_date"))
               .distinct()
               .groupBy("order_ref", "tran_date").agg(F.count(F.lit(1)).alias("_n")))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (payments.join(covered, ["order_ref", "tran_date"], "left")
            .select("transaction_id", "order_ref", "tran_date", n.alias("matched_events"),
                    (n > 0).alias("matched")))


def payment_matching_feed(spark: SparkSession, transactions_dir: str, settlements_dir: str,
                          paths: StreamPaths, days: int = 3, files_per_trigger: int = 1) -> DataFrame:
    """Match ledger payments to settled events as both feeds stream in.

    Both feeds are read as one stream (a union of the two file sources) and
    bring their rows in time order.  The feed clock is the earlier of the two
    feeds' latest dates; a payment whose window ends before the clock is
    complete, and is matched and appended once.  A micro-batch reads the
    payments that it completes and the events around their dates, not what
    was matched before.  Payments still inside their window at the end are
    evaluated when the result is read, so the returned rows are the final
    result over everything received.
    """
    tx = (spark.readStream.schema(SCHEMAS["ledger_transactions"])
          .option("maxFilesPerTrigger", files_per_trigger).parquet(transactions_dir))
    gw = (spark.readStream.schema(SCHEMAS["gateway_settlements"])
          .option("maxFilesPerTrigger", files_per_trigger).parquet(settlements_dir))
    pay = ledger_payments(tx).select(
        F.lit("P").alias("kind"), F.col("transaction_id"), F.lit(None).cast("string").alias("psp"),
        "order_ref", F.col("tran_date").alias("day"))
    ev = settled_events(gw).select(
        F.lit("E").alias("kind"), F.lit(None).cast("bigint").alias("transaction_id"),
        F.col("psp_reference").alias("psp"), "order_ref", "day")
    out = paths.output

    def match(batch: DataFrame, batch_id: int) -> None:
        write_dated(batch.where(F.col("kind") == "P").select("transaction_id", "order_ref", F.col("day").alias("tran_date")),
                    f"{out}/payments", batch_id, "tran_date")
        write_dated(batch.where(F.col("kind") == "E").select(F.col("psp").alias("psp_reference"), "order_ref", "day"),
                    f"{out}/events", batch_id, "day")
        last = {r["kind"]: r["day"] for r in batch.groupBy("kind").agg(F.max("day").alias("day")).collect()}  # two rows
        payment, event, before = _progress(spark, out, batch_id)
        payment, event = _later(payment, last.get("P")), _later(event, last.get("E"))
        closed = _later(before, min(payment, event) - dt.timedelta(days=days + 1)) if payment and event else before
        payments = read_batches(spark, f"{out}/payments", _PAYMENT)
        ready = payments.where(days_after("tran_date", before, closed) if closed else F.lit(False))
        if before:  # delivered after their window was closed
            late = payments.where((F.col("batch_id") == batch_id) & days_after("tran_date", None, before))
            ready = ready.unionByName(late)
        write_batch(_matches(spark, out, ready, days), f"{out}/matched", batch_id)
        write_batch(spark.createDataFrame([(payment, event, closed)], _PROGRESS), f"{out}/progress", batch_id)

    run_until_caught_up(pay.unionByName(ev).writeStream.foreachBatch(match)
                        .option("checkpointLocation", paths.checkpoint))
    return final_matches(spark, out, days)


def _later(*dates: dt.date | None) -> dt.date | None:
    return max((d for d in dates if d), default=None)


def _progress(spark: SparkSession, output: str, before_batch: int | None = None) -> tuple[dt.date | None, ...]:
    """Latest payment, latest event and last closed day, before a micro-batch or now."""
    rows = read_batches(spark, f"{output}/progress", _PROGRESS)
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    return tuple(rows.agg(*[F.max(c) for c in _PROGRESS.names]).first())


def _matches(spark: SparkSession, output: str, payments: DataFrame, days: int) -> DataFrame:
    """``payments`` with their match counts, from the events around their dates only."""
    first, last = payments.agg(F.min("tran_date"), F.max("tran_date")).first()
    around = days_after("day", first - dt.timedelta(days=days + 1), last + dt.timedelta(days=days)) if first else F.lit(False)
    events = read_batches(spark, f"{output}/events", _EVENT).where(around)
    return window_match_counts(payments.dropDuplicates(["transaction_id"]), events, days)


def final_matches(spark: SparkSession, output: str, days: int = 3) -> DataFrame:
    """Appended matches plus payments still inside their window, evaluated now."""
    closed = _progress(spark, output)[2]
    still_open = read_batches(spark, f"{output}/payments", _PAYMENT).where(days_after("tran_date", closed, None))
    return read_batches(spark, f"{output}/matched", MATCH_SCHEMA).drop("batch_id").unionByName(
        _matches(spark, output, still_open, days))
