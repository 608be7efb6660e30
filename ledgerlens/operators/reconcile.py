"""Reconciliation of the ERP ledger against the payment gateway.

The ledger and the gateway share no row key; they meet on the shop's order
reference.  Every comparison here aggregates each side to one row per order
(or per order and value) *before* joining.  Within one order a join of raw
rows would pair every ledger line with every gateway row (m x n rows for a
reseller reference holding a large share of the data); aggregating first
costs m + n rows and leaves each side's set of distinct values unchanged, so
``SUM(DISTINCT ...)`` gives the same totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    currency_label,
    month_start,
    normalize_ref,
    to_decimal38,
)
from ledgerlens.operators.gateway import latest_per_reference
from ledgerlens.operators.ledger import distinct_lines
from ledgerlens.operators.revenue import distinct_items

TOTAL_COLUMNS = ("order_ref", "ledger_amount", "gateway_amount", "difference")


def _ledger_side(ledger: DataFrame) -> DataFrame:
    return (ledger.where(F.col("order_ref").isNotNull())
            .groupBy("order_ref")
            .agg(F.sum_distinct(F.abs("amount_foreign")).alias("ledger_amount")))


def _gateway_side(settlements: DataFrame) -> DataFrame:
    return (settlements.where(F.col("order_ref").isNotNull())
            .groupBy("order_ref")
            .agg(F.sum_distinct(F.abs("gross")).alias("gateway_amount")))


def _totals_columns(df: DataFrame) -> DataFrame:
    led = to_decimal38(F.col("ledger_amount"))
    gw = to_decimal38(F.col("gateway_amount"))
    return df.select("order_ref", led.alias("ledger_amount"), gw.alias("gateway_amount"),
                     to_decimal38(led - gw).alias("difference"))


def order_totals(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per order present in both systems: distinct absolute ledger amounts vs
    distinct absolute gateway gross, and ledger - gateway.

    Both sides are aggregated on order_ref and so come out hash-partitioned on
    it; the join reuses that partitioning without another shuffle.
    """
    return _totals_columns(_ledger_side(ledger).join(_gateway_side(settlements), "order_ref"))


def discrepancies(totals: DataFrame) -> DataFrame:
    """Orders whose totals differ (a NULL difference is left out)."""
    return totals.where(F.col("difference") != 0)


def tolerance_breaks(totals: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Orders whose absolute difference exceeds ``tolerance``."""
    return totals.where(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(38,2)"))


def normalized_order_totals(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """As :func:`order_totals`, with references trimmed and upper-cased first."""
    led = ledger.withColumn("order_ref", normalize_ref(F.col("order_ref")))
    gw = settlements.withColumn("order_ref", normalize_ref(F.col("order_ref")))
    return order_totals(led, gw)


def presence_status(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Every order reference with the side(s) it appears on and its totals."""
    both = _ledger_side(ledger).withColumn("_l", F.lit(True)).join(
        _gateway_side(settlements).withColumn("_g", F.lit(True)), "order_ref", "full")
    status = (F.when(F.col("_l") & F.col("_g"), F.lit("both"))
              .when(F.col("_l"), F.lit("ledger_only"))
              .otherwise(F.lit("gateway_only")))
    led = to_decimal38(F.col("ledger_amount"))
    gw = to_decimal38(F.col("gateway_amount"))
    return both.select("order_ref", status.alias("status"), led.alias("ledger_amount"),
                       gw.alias("gateway_amount"), to_decimal38(led - gw).alias("difference"))


def signed_order_balance(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Signed ledger and gateway sums per order, every row counted."""
    led = (ledger.where(F.col("order_ref").isNotNull()).groupBy("order_ref")
           .agg(to_decimal38(F.sum("amount_foreign")).alias("ledger_net")))
    gw = (settlements.where(F.col("order_ref").isNotNull()).groupBy("order_ref")
          .agg(to_decimal38(F.sum("gross")).alias("gateway_net")))
    return (led.join(gw, "order_ref")
            .withColumn("difference", to_decimal38(F.col("ledger_net") - F.col("gateway_net"))))


def ledger_drilldown(ledger: DataFrame, order_ref: str) -> DataFrame:
    """One order's ledger line amounts, unsigned, for a spot check."""
    return (ledger.where(F.col("order_ref") == order_ref)
            .select("order_ref", F.abs("amount_foreign").alias("ledger_amount")))


def gateway_drilldown(settlements: DataFrame, order_ref: str) -> DataFrame:
    """One order's gateway amounts, unsigned, for a spot check."""
    return (settlements.where(F.col("order_ref") == order_ref)
            .select("order_ref", F.abs("net").alias("net"), F.abs("fee").alias("fee"),
                    F.abs("gross").alias("gross")))


def review_transactions(ledger: DataFrame, currencies: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per transaction of a flagged order: its currency symbol and the sum of
    its distinct signed line amounts."""
    refs = flagged.select("order_ref")
    cur = currencies.select("currency_id", F.col("symbol").alias("ledger_currency"))
    return (ledger.join(refs, "order_ref", "left_semi")
            .join(cur, "currency_id")
            .groupBy("order_ref", "transaction_id", "transaction_type", "ledger_currency")
            .agg(to_decimal38(F.sum_distinct("amount_foreign")).alias("ledger_amount")))


def final_comparison(review: DataFrame, settlements: DataFrame, flagged: DataFrame) -> DataFrame:
    """Each flagged transaction beside its order's gateway total per gateway
    currency, with the difference (gateway - ledger) and a currency label.

    Differences compare one transaction with a whole order and must not be
    added up.
    """
    gw = (settlements.join(flagged.select("order_ref"), "order_ref", "left_semi")
          .groupBy("order_ref", F.col("currency").alias("gateway_currency"))
          .agg(to_decimal38(F.sum_distinct("gross")).alias("gateway_amount")))
    return (review.join(gw, "order_ref")
            .select("order_ref", "transaction_id", "transaction_type", "ledger_currency",
                    "ledger_amount", "gateway_currency", "gateway_amount",
                    to_decimal38(F.col("gateway_amount") - F.col("ledger_amount")).alias("difference"),
                    currency_label(F.col("ledger_currency"), F.col("gateway_currency"))
                    .alias("currency_comparison")))


def audit_sample(flagged: DataFrame, n: int = 25, seed: str = "audit") -> DataFrame:
    """A repeatable sample: the ``n`` orders with the smallest MD5 of ``seed:order_ref``.

    ``orderBy().limit()`` runs as a per-partition top-n and a merge of n rows
    per partition; the sample never depends on partitioning.
    """
    h = F.md5(F.concat(F.lit(seed + ":"), F.col("order_ref")))
    return (flagged.withColumn("_h", h).orderBy("_h", "order_ref").limit(n)
            .select(*TOTAL_COLUMNS))


def missing_component(flagged: DataFrame, settlements: DataFrame) -> DataFrame:
    """Whether a flagged order's ledger total equals the gateway's fees only,
    its nets only, or neither."""
    gw = (settlements.join(flagged.select("order_ref"), "order_ref", "left_semi")
          .groupBy("order_ref")
          .agg(F.sum_distinct(F.abs("fee")).alias("fees"),
               F.sum_distinct(F.abs("net")).alias("nets")))
    led = F.col("ledger_amount")
    diagnosis = (F.when(led == F.col("fees"), F.lit("fee_only"))
                 .when(led == F.col("nets"), F.lit("net_only"))
                 .otherwise(F.lit("other")))
    return (flagged.join(gw, "order_ref", "left")
            .select("order_ref", "difference", diagnosis.alias("diagnosis")))


AGE_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180))


def discrepancy_aging(flagged: DataFrame, transactions: DataFrame,
                      as_of: dt.date = dt.date(2020, 1, 31)) -> DataFrame:
    """Flagged orders bucketed by days since their latest ledger transaction."""
    last = (transactions.join(flagged.select("order_ref"), "order_ref", "left_semi")
            .groupBy("order_ref").agg(F.max("tran_date").alias("last_activity")))
    age = F.datediff(F.lit(as_of), F.col("last_activity"))
    bucket = F.lit("over 180")
    for label, upper in reversed(AGE_BUCKETS):
        bucket = F.when(age <= upper, F.lit(label)).otherwise(bucket)
    return (flagged.join(last, "order_ref", "left")
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 to_decimal38(F.sum(F.abs("difference"))).alias("abs_difference")))


def break_trend(diagnosed: DataFrame, settlements: DataFrame) -> DataFrame:
    """Diagnosed discrepancies per month of the order's first gateway booking."""
    first = (settlements.join(diagnosed.select("order_ref"), "order_ref", "left_semi")
             .groupBy("order_ref").agg(F.min("booking_time").alias("_first")))
    return (diagnosed.join(first, "order_ref", "left")
            .groupBy(month_start(F.col("_first")).alias("month"), "diagnosis")
            .agg(F.count(F.lit(1)).alias("breaks"),
                 to_decimal38(F.sum(F.abs("difference"))).alias("abs_difference")))


def currency_mismatch(ledger: DataFrame, currencies: DataFrame, settlements: DataFrame) -> DataFrame:
    """Orders on both sides whose sets of currency codes differ.

    Each side is first reduced to distinct (order, code) pairs, so the lists
    collected per order are bounded by the number of currencies.
    """
    led_present = ledger.where(F.col("order_ref").isNotNull()).select("order_ref").distinct()
    gw_present = settlements.where(F.col("order_ref").isNotNull()).select("order_ref").distinct()
    led_codes = (ledger.where(F.col("order_ref").isNotNull())
                 .join(currencies, "currency_id")
                 .where(F.col("symbol").isNotNull())
                 .select("order_ref", F.col("symbol").alias("code")).distinct()
                 .groupBy("order_ref")
                 .agg(F.array_sort(F.collect_list("code")).alias("ledger_currencies")))
    gw_codes = (settlements.where(F.col("order_ref").isNotNull() & F.col("currency").isNotNull())
                .select("order_ref", F.col("currency").alias("code")).distinct()
                .groupBy("order_ref")
                .agg(F.array_sort(F.collect_list("code")).alias("gateway_currencies")))
    empty = F.array().cast("array<string>")
    both = (led_present.join(gw_present, "order_ref")
            .join(led_codes, "order_ref", "left")
            .join(gw_codes, "order_ref", "left")
            .select("order_ref",
                    F.coalesce("ledger_currencies", empty).alias("ledger_currencies"),
                    F.coalesce("gateway_currencies", empty).alias("gateway_currencies")))
    return both.where(F.col("ledger_currencies") != F.col("gateway_currencies"))


def partial_settlement_match(flagged: DataFrame, settlements: DataFrame) -> DataFrame:
    """Whether one gateway event, or two different ones, account exactly for
    a flagged order's ledger amount.

    Pairs are never enumerated.  Candidate values are counted per (order,
    value); each value is then listed twice, as a value the order *has*
    (keyed by itself) and as the partner it *needs* (keyed by
    ledger_amount - value).  One aggregate per (order, key) tells whether a
    needed partner is present: a different value, or the same value held by
    two events.  Each row is read once and the work is linear in the
    candidates, however many an order has.
    """
    amounts = flagged.select("order_ref", "ledger_amount")
    cands = (latest_per_reference(settlements)
             .where(F.col("order_ref").isNotNull() & F.col("gross").isNotNull())
             .join(amounts, "order_ref")
             .groupBy("order_ref", "ledger_amount", to_decimal38(F.abs("gross")).alias("value"))
             .agg(F.count(F.lit(1)).alias("n")))
    both = cands.select(
        "order_ref", "ledger_amount",
        F.explode(F.array(
            F.struct(F.col("value").alias("key"), F.col("n").alias("have"),
                     F.lit(False).alias("need")),
            F.struct(to_decimal38(F.col("ledger_amount") - F.col("value")).alias("key"),
                     F.lit(0).cast("bigint").alias("have"), F.lit(True).alias("need")))
        ).alias("_e"))
    keyed = (both.groupBy("order_ref", "ledger_amount", F.col("_e.key").alias("key"))
             .agg(F.sum("_e.have").alias("have"), F.max("_e.need").alias("need")))
    have, key, amount = F.col("have"), F.col("key"), F.col("ledger_amount")
    pair = F.col("need") & (have >= 1) & ((key * 2 != amount) | (have >= 2))
    per_order = keyed.groupBy("order_ref").agg(
        F.sum("have").cast("bigint").alias("candidates"),
        F.max((key == amount) & (have >= 1)).alias("_one"),
        F.max(pair).alias("_two"))
    rows_needed = (F.when(F.col("_one"), F.lit(1)).when(F.col("_two"), F.lit(2))
                   .cast("int"))
    return (amounts.join(per_order, "order_ref", "left")
            .select("order_ref", "ledger_amount",
                    F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    rows_needed.alias("rows_needed")))


def amount_matching(transactions: DataFrame, lines: DataFrame, accounts: DataFrame,
                    settlements: DataFrame) -> DataFrame:
    """One-to-one pairing of ledger bank receipts with gateway settled nets.

    Each side is counted per (order, value); equal values pair up to the
    smaller count.  The join is on (order, value), so a reference with many
    rows is spread over many join keys.
    """
    bank = accounts.where(F.col("account_type") == "Bank").select("account_id")
    pays = (transactions.where((F.col("transaction_type") == "Payment")
                               & F.col("order_ref").isNotNull())
            .select("transaction_id", "order_ref"))
    led = (distinct_lines(lines).where(F.col("amount_foreign").isNotNull())
           .join(bank, "account_id").join(pays, "transaction_id")
           .select("order_ref", F.abs("amount_foreign").alias("value"))
           .groupBy("order_ref", "value").agg(F.count(F.lit(1)).alias("l")))
    gw = (latest_per_reference(settlements)
          .where((F.col("record_type") == "Settled") & F.col("order_ref").isNotNull()
                 & F.col("net").isNotNull())
          .select("order_ref", F.abs("net").alias("value"))
          .groupBy("order_ref", "value").agg(F.count(F.lit(1)).alias("g")))
    both = led.join(gw, ["order_ref", "value"], "full").fillna(0, ["l", "g"])
    paired = F.least("l", "g")
    zero = F.lit(0).cast("decimal(38,2)")
    return (both.groupBy("order_ref")
            .agg(F.sum("l").cast("bigint").alias("ledger_count"),
                 F.sum("g").cast("bigint").alias("gateway_count"),
                 F.sum(paired).cast("bigint").alias("matched"),
                 F.coalesce(to_decimal38(F.sum((F.col("l") - paired) * F.col("value"))), zero)
                 .alias("unmatched_ledger"),
                 F.coalesce(to_decimal38(F.sum((F.col("g") - paired) * F.col("value"))), zero)
                 .alias("unmatched_gateway")))


def three_way(sales_orders: DataFrame, order_items: DataFrame, transactions: DataFrame,
              lines: DataFrame, accounts: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each paid shop order's item total vs its ledger receivable (invoices)
    vs its gateway settled gross."""
    shop = (distinct_items(order_items).groupBy("order_id")
            .agg(to_decimal38(F.sum("amount_total")).alias("shop_amount")))
    receivable = accounts.where(F.col("account_type") == "AcctRec").select("account_id")
    invoices = (transactions.where((F.col("transaction_type") == "Invoice")
                                   & F.col("order_ref").isNotNull())
                .select("transaction_id", "order_ref"))
    ledger = (distinct_lines(lines).join(receivable, "account_id").join(invoices, "transaction_id")
              .groupBy("order_ref").agg(to_decimal38(F.sum("amount_foreign")).alias("ledger_amount")))
    gateway = (latest_per_reference(settlements)
               .where((F.col("record_type") == "Settled") & F.col("order_ref").isNotNull())
               .groupBy("order_ref").agg(to_decimal38(F.sum("gross")).alias("gateway_amount")))
    paid = sales_orders.where(F.col("is_paid") == 1).select("order_id", "order_ref")
    j = (paid.join(shop, "order_id", "left")
         .join(ledger, "order_ref", "left")
         .join(gateway, "order_ref", "left"))
    s, l, g = F.col("shop_amount"), F.col("ledger_amount"), F.col("gateway_amount")
    status = (F.when(l.isNull(), F.lit("missing_ledger"))
              .when(g.isNull(), F.lit("missing_gateway"))
              .when(s.isNull() | (s != l) | (s != g) | (l != g), F.lit("amount_differs"))
              .otherwise(F.lit("matched")))
    return j.select("order_id", "order_ref", "shop_amount", "ledger_amount", "gateway_amount",
                    status.alias("status"))


def paid_without_settlement(sales_orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Paid shop orders with no gateway row at all, comparing normalised references."""
    gw = (settlements.where(F.col("order_ref").isNotNull())
          .select(F.upper(F.regexp_replace("order_ref", r"^\s+|\s+$", "")).alias("_ref"))
          .distinct())
    paid = (sales_orders.where(F.col("is_paid") == 1)
            .withColumn("_ref", F.upper(F.regexp_replace("order_ref", r"^\s+|\s+$", ""))))
    return (paid.join(gw, "_ref", "left_anti")
            .select("order_id", "order_ref", "exec_date", "currency", "customer_id"))
