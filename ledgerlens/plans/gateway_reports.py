"""Gateway monitoring reports over the stored settlement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import gateway as gw
from ledgerlens.operators.settlements import merge_upsert
from ledgerlens.session import materialize, new_run_dir
from ledgerlens.sources.gateway_csv import parse_report_lines
from ledgerlens.sources.sinks import store_table
from ledgerlens.sources.tables import Tables


def _settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).gateway_settlements


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment events loaded more than once and whether the copies agree."""
    return gw.duplicate_events(_settlements(spark, tables_dir))


def fee_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective fee rate per currency and month."""
    return gw.fee_rate_monthly(_settlements(spark, tables_dir))


def amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a missing amount or net different from gross - fee."""
    return gw.amount_issues(_settlements(spark, tables_dir))


def refund_chargeback_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly refunds and chargebacks per currency."""
    return gw.refund_chargeback_monthly(_settlements(spark, tables_dir))


def batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, batch and currency totals."""
    return gw.batch_totals(_settlements(spark, tables_dir))


def gross_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate gross quantiles per currency and record type."""
    return gw.gross_quantiles(_settlements(spark, tables_dir))


def hot_references(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Order references holding a large share of settlement rows."""
    return gw.hot_references(_settlements(spark, tables_dir), min_share)


def chargeback_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's chargebacks beside the ledger's booked losses."""
    t = Tables(spark, tables_dir)
    return gw.chargeback_booking(t.gateway_settlements, t.ledger_adjustments, t.ledger_accounts)


def fee_tariff_audit(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Settled payments whose fee departs from their currency's tariff; the tariffs are stored at ``target``."""
    t = Tables(spark, tables_dir)
    merged = merge_upsert(t.gateway_settlements, parse_report_lines(t.gateway_report_lines).rows)
    events = materialize(merged.where((F.col("record_type") == "Settled") & F.col("currency").isNotNull() & F.col("gross").isNotNull()))
    tariffs = store_table(gw.fee_tariffs(events), target or f"{new_run_dir(spark, 'fee_tariffs')}/tariffs")
    return gw.off_tariff_events(events, tariffs)
