"""Ledger validation jobs run before reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import ledger as lg
from ledgerlens.session import new_run_dir
from ledgerlens.sources.sinks import store_table
from ledgerlens.sources.tables import Tables


def transaction_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose lines do not net to zero or lack lines or amounts."""
    t = Tables(spark, tables_dir)
    return lg.transaction_balance(t.ledger_transactions, t.ledger_lines)


def quality_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store and return the count of ledger rows breaking each data rule."""
    t = Tables(spark, tables_dir)
    report = lg.quality_report(t.ledger_transactions, t.ledger_lines, t.ledger_accounts,
                               t.ledger_currencies)
    path = target or f"{new_run_dir(spark, 'ledger_quality')}/report"
    return store_table(report.coalesce(1), path)


def late_corrections(spark: SparkSession, tables_dir: str, close_days: int = 5) -> DataFrame:
    """Transactions changed after their month was closed."""
    return lg.late_corrections(Tables(spark, tables_dir).ledger_transactions, close_days)


def open_receivables(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Orders that are not fully paid, or overpaid, at a closing date, with their age."""
    t = Tables(spark, tables_dir)
    return lg.open_receivables(t.ledger_transactions, t.ledger_lines, t.ledger_accounts, t.ledger_currencies, as_of)
