"""Reconciliation jobs: ERP ledger against the payment gateway.

Each function takes a Spark session and the folder holding the source
tables and returns a DataFrame.  Jobs that the finance review depends on
(the discrepancy list, the review report) store their result below the
session's checkpoint folder and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import CURRENCY_REVIEW
from ledgerlens.operators import reconcile as rc
from ledgerlens.operators.corrections import correction_entries
from ledgerlens.operators.fx import exchange_gains, filled_rates
from ledgerlens.operators.ledger import reconcilable_lines
from ledgerlens.operators.open_payments import unreferenced_matches
from ledgerlens.session import materialize, new_run_dir
from ledgerlens.sources.settlement_table import SettlementTable
from ledgerlens.sources.sinks import store_table, write_report
from ledgerlens.sources.tables import Tables

# The consolidated reseller reference, used as the default spot-check order.
DEFAULT_SPOT_CHECK_REF = "R999999999"


def _ledger(t: Tables) -> DataFrame:
    return reconcilable_lines(t.ledger_transactions, t.ledger_lines, t.ledger_accounts)


def _totals(t: Tables, settlements: DataFrame | None = None) -> DataFrame:
    gw = t.gateway_settlements if settlements is None else settlements
    return rc.order_totals(_ledger(t), gw)


def _flagged(t: Tables, settlements: DataFrame | None = None) -> DataFrame:
    return rc.discrepancies(_totals(t, settlements))


def _flagged_once(t: Tables) -> DataFrame:
    """The flagged orders, computed once and checkpointed, for jobs that read
    them in several branches."""
    return materialize(_flagged(t))


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines on non-offsetting accounts with order reference, type and currency."""
    return _ledger(Tables(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger vs gateway total per order present in both systems."""
    return _totals(Tables(spark, tables_dir))


def discrepancies(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the orders whose totals differ (refusing an existing target) and return them."""
    t = Tables(spark, tables_dir)
    path = target or f"{new_run_dir(spark, 'discrepancies')}/discrepancies"
    return store_table(_flagged(t), path)


def ledger_drilldown(spark: SparkSession, tables_dir: str,
                     order_ref: str = DEFAULT_SPOT_CHECK_REF) -> DataFrame:
    """One order's unsigned ledger line amounts."""
    return rc.ledger_drilldown(_ledger(Tables(spark, tables_dir)), order_ref)


def gateway_drilldown(spark: SparkSession, tables_dir: str,
                      order_ref: str = DEFAULT_SPOT_CHECK_REF) -> DataFrame:
    """One order's unsigned gateway amounts."""
    return rc.gateway_drilldown(Tables(spark, tables_dir).gateway_settlements, order_ref)


def review_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged orders' ledger transactions with currency and signed amount."""
    t = Tables(spark, tables_dir)
    return (rc.review_transactions(_ledger(t), t.ledger_currencies, _flagged_once(t))
            .orderBy("order_ref"))


def _final(t: Tables, flagged: DataFrame, settlements: DataFrame) -> DataFrame:
    review = rc.review_transactions(_ledger(t), t.ledger_currencies, flagged)
    return rc.final_comparison(review, settlements, flagged)


def final_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged transactions beside their order's gateway total per currency."""
    t = Tables(spark, tables_dir)
    return _final(t, _flagged_once(t), t.gateway_settlements).orderBy("order_ref")


def finance_review_run(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       settlement_table: str | None = None, delivery_no: int = 1) -> DataFrame:
    """The whole reconciliation job.

    Ingest and validate the new gateway exports (bad lines quarantined) and merge
    them into the lasting settlement table, store the discrepancy list computed
    against it, and write the per-transaction review report sorted by order
    reference.  ``settlement_table`` is the folder of the table that earlier runs
    have left, and ``delivery_no`` numbers the new exports; without a folder the
    run starts a table of its own from the stored settlements.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_dir(spark, "finance_review")
    table = SettlementTable(spark, settlement_table) if settlement_table else SettlementTable.create(t.gateway_settlements, f"{work}/settlements")
    table.merge(t.gateway_report_lines.withColumn("delivery_no", F.lit(delivery_no).cast("long")))
    merged = table.read()
    flagged = store_table(_flagged(t, merged), f"{work}/discrepancies")
    report = _final(t, flagged, merged)
    return write_report(report, f"{work}/review_report", ["order_ref"])


def correction_run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole correction job: the entries finance must post so that flagged orders match the gateway.

    Entries and the orders that need a manual review are one stored table,
    ``<work_dir>/corrections``, so both appear at once; ``manual_review`` reads the
    second part.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_dir(spark, "ledger_corrections")
    flagged = store_table(_flagged(t), f"{work}/discrepancies")
    found = correction_entries(flagged, t.gateway_settlements, t.ledger_transactions, t.ledger_lines, t.ledger_accounts, t.ledger_currencies)
    return store_table(found, f"{work}/corrections").where("reason is null").drop("reason")


def manual_review(spark: SparkSession, work_dir: str) -> DataFrame:
    """The flagged orders that a correction run left for manual review, and why."""
    return spark.read.parquet(f"{work_dir}/corrections").where("reason is not null").select("order_ref", "reason")


def unreferenced_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway payments without a known order reference and the ledger entry behind them."""
    t = Tables(spark, tables_dir)
    return unreferenced_matches(t.gateway_settlements, t.ledger_transactions, t.ledger_lines, t.ledger_accounts, t.ledger_currencies)


def fx_gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with differing currencies: the exchange gain to expect and the one booked."""
    t = Tables(spark, tables_dir)
    review = _final(t, _flagged_once(t), t.gateway_settlements).where(F.col("currency_comparison") == CURRENCY_REVIEW)
    mismatch = rc.currency_mismatch(_ledger(t), t.ledger_currencies, t.gateway_settlements)
    orders = materialize(review.select("order_ref", F.lit(True).alias("in_review")).union(mismatch.select("order_ref", F.lit(False)))
                         .groupBy("order_ref").agg(F.max("in_review").alias("in_review")))
    return exchange_gains(orders, t.gateway_settlements, t.ledger_transactions, t.ledger_lines, t.ledger_accounts,
                          t.ledger_currencies, t.ledger_adjustments, filled_rates(t.fx_rates))


def audit_sample(spark: SparkSession, tables_dir: str, n: int = 25, seed: str = "audit") -> DataFrame:
    """A repeatable sample of flagged orders for manual checks."""
    return rc.audit_sample(_flagged(Tables(spark, tables_dir)), n, seed)


def missing_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each flagged order's ledger holds only the fee, only the net, or neither."""
    t = Tables(spark, tables_dir)
    return rc.missing_component(_flagged_once(t), t.gateway_settlements)


def tolerance_breaks(spark: SparkSession, tables_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Order differences larger than a rounding tolerance."""
    return rc.tolerance_breaks(_totals(Tables(spark, tables_dir)), tolerance)


def break_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosed discrepancies per booking month and diagnosis."""
    t = Tables(spark, tables_dir)
    diagnosed = materialize(rc.missing_component(_flagged_once(t), t.gateway_settlements))
    return rc.break_trend(diagnosed, t.gateway_settlements)


def ref_normalized_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals after trimming and upper-casing references on both sides."""
    t = Tables(spark, tables_dir)
    return rc.normalized_order_totals(_ledger(t), t.gateway_settlements)


def presence_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order reference: ledger only, gateway only or both, with totals."""
    t = Tables(spark, tables_dir)
    return rc.presence_status(_ledger(t), t.gateway_settlements)


def signed_order_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed ledger and gateway sums per order, every row counted."""
    t = Tables(spark, tables_dir)
    return rc.signed_order_balance(_ledger(t), t.gateway_settlements)


def currency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose ledger and gateway currency sets differ."""
    t = Tables(spark, tables_dir)
    return rc.currency_mismatch(_ledger(t), t.ledger_currencies, t.gateway_settlements)


def partial_settlement_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one or two gateway events explain each flagged order's ledger amount."""
    t = Tables(spark, tables_dir)
    return rc.partial_settlement_match(_flagged_once(t), t.gateway_settlements)


def amount_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-to-one pairing of bank receipts with settled nets per order."""
    t = Tables(spark, tables_dir)
    return rc.amount_matching(t.ledger_transactions, t.ledger_lines, t.ledger_accounts,
                              t.gateway_settlements)


def three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop item total vs ledger receivable vs gateway settled gross per paid order."""
    t = Tables(spark, tables_dir)
    return rc.three_way(t.sales_orders, t.order_items, t.ledger_transactions, t.ledger_lines,
                        t.ledger_accounts, t.gateway_settlements)


def paid_without_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid shop orders the gateway has no row for."""
    t = Tables(spark, tables_dir)
    return rc.paid_without_settlement(t.sales_orders, t.gateway_settlements)


def discrepancy_aging(spark: SparkSession, tables_dir: str,
                      as_of: dt.date = dt.date(2020, 1, 31)) -> DataFrame:
    """Open discrepancies bucketed by days since the order's last ledger activity."""
    t = Tables(spark, tables_dir)
    return rc.discrepancy_aging(_flagged_once(t), t.ledger_transactions, as_of)
