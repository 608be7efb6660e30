"""Operators over the payment gateway's settlement rows.

The same gateway event (``psp_reference``) can be loaded more than once:
exact repeats, or re-sent in the next weekly batch's file.  Most reports work
on one row per event, the copy from the greatest batch, then source file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_start, normalize_ref, to_decimal38

EVENT_COLUMNS = ("psp_reference", "order_ref", "record_type", "currency", "gross", "fee",
                 "net", "booking_time", "batch_number", "source_file")


def latest_per_reference(settlements: DataFrame) -> DataFrame:
    """One row per ``psp_reference``: its row with the greatest batch_number, then source_file.

    A ``row_number`` window: one shuffle on the reference and one sort
    within each partition.  A reference has only a few copies, so no window
    partition is large.
    """
    w = Window.partitionBy("psp_reference").orderBy(F.col("batch_number").desc(),
                                                    F.col("source_file").desc())
    return (settlements.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def duplicate_events(settlements: DataFrame) -> DataFrame:
    """Events loaded more than once, with the number of copies and files and
    whether the copies disagree on any amount (NULL counts as a value)."""
    amounts = F.struct("gross", "fee", "net")
    return (settlements
            .groupBy("psp_reference")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("files"),
                 F.count_distinct(amounts).alias("_amount_sets"))
            .where(F.col("copies") > 1)
            .select("psp_reference", "copies", "files",
                    (F.col("_amount_sets") > 1).alias("amounts_differ")))


def fee_rate_monthly(settlements: DataFrame) -> DataFrame:
    """Effective fee rate of settled payments per currency and booking month."""
    rows = (latest_per_reference(settlements)
            .where((F.col("record_type") == "Settled") & F.col("currency").isNotNull()
                   & (F.col("gross") > 0)))
    agg = (rows.groupBy("currency", month_start(F.col("booking_time")).alias("month"))
           .agg(F.count(F.lit(1)).alias("settled"),
                to_decimal38(F.sum("gross")).alias("gross_total"),
                to_decimal38(F.sum("fee")).alias("fee_total")))
    return agg.withColumn(
        "fee_rate", F.col("fee_total").cast("double") / F.col("gross_total").cast("double"))


def amount_issues(settlements: DataFrame) -> DataFrame:
    """Rows with a missing amount or with net different from gross - fee.

    Rows equal in psp_reference and source_file are copies, so de-duplicating
    on those two keys is the same as dropping exact repeats but shuffles less.
    """
    rows = settlements.dropDuplicates(["psp_reference", "source_file"])
    issue = (F.when(F.col("gross").isNull() | F.col("fee").isNull() | F.col("net").isNull(),
                    F.lit("missing_amount"))
             .when(F.col("net") != F.col("gross") - F.col("fee"), F.lit("net_mismatch")))
    return (rows.select("psp_reference", "source_file", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def refund_chargeback_monthly(settlements: DataFrame) -> DataFrame:
    """Settled, refunded and charged-back amounts per currency and month."""
    rows = latest_per_reference(settlements).where(F.col("currency").isNotNull())
    t = F.col("record_type")
    g = F.col("gross")
    agg = (rows.groupBy("currency", month_start(F.col("booking_time")).alias("month"))
           .agg(F.sum(F.when(t == "Settled", g)).alias("_settled"),
                F.sum(F.when(t == "Refunded", g)).alias("_refunded"),
                F.count(F.when(t == "Chargeback", F.lit(1))).alias("chargebacks"),
                F.sum(F.when(t == "Chargeback", g)).alias("_charged")))
    zero = F.lit(0).cast("decimal(38,2)")
    settled = F.coalesce(to_decimal38(F.col("_settled")), zero)
    refunded = F.coalesce(to_decimal38(F.abs(F.col("_refunded"))), zero)
    return agg.select(
        "currency", "month",
        settled.alias("settled_gross"),
        refunded.alias("refunded"),
        F.col("chargebacks"),
        F.coalesce(to_decimal38(F.abs(F.col("_charged"))), zero).alias("charged_back"),
        F.when(settled != 0, refunded.cast("double") / settled.cast("double")).alias("refund_ratio"))


def batch_totals(settlements: DataFrame) -> DataFrame:
    """Per export file, batch and currency: row count and amount totals."""
    rows = settlements.dropDuplicates(["psp_reference", "source_file"])
    return (rows.groupBy("source_file", "batch_number", "currency")
            .agg(F.count(F.lit(1)).alias("rows"),
                 to_decimal38(F.sum("gross")).alias("gross_total"),
                 to_decimal38(F.sum("fee")).alias("fee_total"),
                 to_decimal38(F.sum("net")).alias("net_total")))


def gross_quantiles(settlements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of gross per currency and record type.

    ``percentile_approx`` merges fixed-size sketches, so one huge group (most
    rows are settled USD) aggregates partially on every executor first.  With
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    rows = settlements.where(F.col("currency").isNotNull() & F.col("gross").isNotNull())
    q = F.percentile_approx("gross", [0.5, 0.9, 0.99], accuracy)
    agg = (rows.groupBy("currency", "record_type")
           .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")))
    return agg.select("currency", "record_type", "rows",
                      F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
                      F.col("_q")[2].cast("decimal(18,2)").alias("p99"))


def hot_references(settlements: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Order references holding at least ``min_share`` of the settlement rows.

    The per-reference counts are exact: a partial count per partition is
    shuffled, never the rows themselves, so a reference holding a third of
    all rows costs one counter per partition.  The total is a scalar
    subquery, not a join.
    """
    rows = settlements.where(F.col("order_ref").isNotNull())
    total = rows.agg(F.count(F.lit(1)))
    counts = rows.groupBy("order_ref").agg(F.count(F.lit(1)).alias("rows"))
    n = total.scalar()
    return (counts.withColumn("share", F.col("rows").cast("double") / n.cast("double"))
            .where(F.col("share") >= F.lit(min_share)))


def fee_tariffs(events: DataFrame) -> DataFrame:
    """Each currency's tariff, a ``percentage`` of gross and a ``fixed_fee``: the pair that explains most fees.

    Percentages go from 0 to 10 in tenths.  Each leaves one fixed fee that would
    explain an event's fee, so pairs are counted, not searched for.  Events with the
    same amounts are merged first.
    """
    amounts = events.groupBy("currency", "gross", "fee").agg(F.count("*").alias("n"))
    tenths = F.explode(F.sequence(F.lit(0), F.lit(100)))
    tried = amounts.select("*", tenths.alias("tenths")).withColumn("percentage", (F.col("tenths") / 10).cast("decimal(3,1)"))
    pairs = (tried.withColumn("fixed_fee", to_decimal38(F.col("fee") - _proportional_fee()))
             .groupBy("currency", "percentage", "fixed_fee").agg(F.sum("n").alias("n")))
    best = pairs.groupBy("currency").agg(F.min(F.struct((-F.col("n")).alias("n"), "percentage", "fixed_fee")).alias("best"))
    return best.select("currency", "best.percentage", "best.fixed_fee")


def _proportional_fee() -> Column:
    """``percentage`` of ``gross`` in whole cents, halves away from zero."""
    return F.round(F.col("gross") * F.col("percentage") / 100, 2)


def off_tariff_events(events: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Events whose fee is more than a cent away from their currency's tariff."""
    expected = to_decimal38(_proportional_fee() + F.col("fixed_fee"))
    rows = events.join(tariffs, "currency").withColumn("expected_fee", expected)
    rows = rows.withColumn("overcharge", to_decimal38(F.col("fee") - F.col("expected_fee"))).where(F.abs("overcharge") > F.lit("0.01").cast("decimal(3,2)"))
    return rows.select("psp_reference", "order_ref", "currency", "gross", "fee", "percentage", "fixed_fee", "expected_fee", "overcharge")


def chargeback_booking(settlements: DataFrame, adjustments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each order's chargebacks at the gateway beside the losses that the ledger has booked for them."""
    zero = F.lit(0).cast("decimal(38,2)")
    events = (latest_per_reference(settlements).where(F.col("record_type") == "Chargeback")
              .groupBy(normalize_ref(F.col("order_ref")).alias("order_ref"))
              .agg(F.count("*").alias("chargebacks"), to_decimal38(F.sum(F.abs("gross"))).alias("charged_back")))
    losses = accounts.where(F.col("full_name") == "Chargeback Losses").select("account_id")
    booked = (adjustments.select("adjustment_id", "line_id", "order_ref", "account_id", "amount_foreign").join(losses, "account_id")
              .dropDuplicates(["adjustment_id", "line_id"]).groupBy(normalize_ref(F.col("order_ref")).alias("booked_ref"))
              .agg(to_decimal38(F.sum("amount_foreign")).alias("booked_loss")))
    both = events.join(booked, F.col("order_ref").eqNullSafe(F.col("booked_ref")), "full").select(
        F.coalesce("order_ref", "booked_ref").alias("order_ref"), F.coalesce("chargebacks", F.lit(0)).alias("chargebacks"),
        F.coalesce("charged_back", zero).alias("charged_back"), F.coalesce("booked_loss", zero).alias("booked_loss"))
    both = both.withColumn("open_amount", to_decimal38(F.col("charged_back") - F.col("booked_loss")))
    status = (F.when(F.col("order_ref").isNull(), "no_reference").when(F.col("chargebacks") == 0, "no_chargeback")
              .when(F.col("booked_loss") == 0, "not_booked").when(F.col("open_amount") == 0, "booked").otherwise("differs"))
    return both.withColumn("status", status)
