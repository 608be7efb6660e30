"""Operators over the ERP general ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import days_between_floor, to_decimal38
from ledgerlens.session import dealt_by

# Offsetting accounts left out of the reconciliation: invoices post to both,
# so they cancel each other and carry no information about the payment.
OFFSETTING_ACCOUNTS = ("Accounts Receivable", "Deferred Revenue")


def reconcilable_lines(transactions: DataFrame, lines: DataFrame, accounts: DataFrame,
                       excluded: tuple[str, ...] = OFFSETTING_ACCOUNTS) -> DataFrame:
    """Ledger lines on non-offsetting accounts with their transaction's attributes.

    Account names are compared exactly; a NULL name drops the line.  The
    account table is tiny and fixed, so Spark broadcasts it after checking
    its size; lines meet transactions in one shuffle on transaction_id.
    """
    kept_accounts = (accounts
                     .where(F.col("full_name").isNotNull() & ~F.col("full_name").isin(*excluded))
                     .select("account_id"))
    heads = transactions.select("transaction_id", "order_ref", "transaction_type", "currency_id")
    return (lines.select("transaction_id", "account_id", "amount_foreign")
            .join(kept_accounts, "account_id")
            .join(heads, "transaction_id")
            .select("order_ref", "transaction_id", "transaction_type", "currency_id",
                    "amount_foreign"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (transaction_id, line_id); equal keys are exact copies.

    Lines are hash-partitioned on transaction_id first: that partitioning
    also satisfies the de-duplication on (transaction_id, line_id) and the
    later per-transaction aggregate or join, so all three share one shuffle.
    """
    return dealt_by(lines, "transaction_id").dropDuplicates(["transaction_id", "line_id"])


def transaction_balance(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Double-entry check: transactions whose lines do not net to zero, that
    have NULL amounts, or that have no lines at all."""
    per_tx = (distinct_lines(lines)
              .groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("line_count"),
                   F.count(F.when(F.col("amount_foreign").isNull(), F.lit(1))).alias("null_amounts"),
                   F.sum("amount_foreign").alias("_balance")))
    joined = (transactions.select("transaction_id", "order_ref", "transaction_type")
              .join(per_tx, "transaction_id", "left"))
    out = joined.select(
        "transaction_id", "order_ref", "transaction_type",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("null_amounts"), F.lit(0)).cast("bigint").alias("null_amounts"),
        F.coalesce(to_decimal38(F.col("_balance")), F.lit(0).cast("decimal(38,2)")).alias("balance"))
    return out.where((F.col("balance") != 0) | (F.col("null_amounts") > 0)
                     | (F.col("line_count") == 0))


def late_corrections(transactions: DataFrame, close_days: int = 5) -> DataFrame:
    """Transactions modified at or after their month's close.

    The close moment is midnight of the first day of the following month plus
    ``close_days`` days.
    """
    close = F.to_timestamp_ntz(F.date_add(F.add_months(F.trunc("tran_date", "month"), 1),
                                          close_days))
    rows = transactions.withColumn("_close", close)
    return (rows.where(F.col("last_modified") >= F.col("_close"))
            .select("transaction_id", "order_ref", "transaction_type", "tran_date",
                    "last_modified",
                    days_between_floor(F.col("_close"), F.col("last_modified")).alias("days_late")))


LEDGER_RULES = ("repeated_line", "orphan_line", "null_account", "unknown_account", "null_amount",
                "null_currency", "unknown_currency", "missing_order_ref", "unbalanced")


def rule_rows(agg: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Turn a one-row frame of per-rule counts into one row per rule."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, rows)")


def quality_report(transactions: DataFrame, lines: DataFrame, accounts: DataFrame,
                   currencies: DataFrame) -> DataFrame:
    """Counts of ledger rows breaking each data rule, every rule listed."""
    tx_ids = transactions.select("transaction_id", F.lit(True).alias("_tx"))
    acc_ids = accounts.select("account_id", F.lit(True).alias("_acc"))
    ln = (lines.select("transaction_id", "line_id", "account_id", "amount_foreign")
          .join(tx_ids, "transaction_id", "left")
          .join(acc_ids, "account_id", "left"))
    line_counts = ln.agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id", "line_id")).alias("repeated_line"),
        F.count(F.when(F.col("_tx").isNull(), 1)).alias("orphan_line"),
        F.count(F.when(F.col("account_id").isNull(), 1)).alias("null_account"),
        F.count(F.when(F.col("account_id").isNotNull() & F.col("_acc").isNull(), 1))
        .alias("unknown_account"),
        F.count(F.when(F.col("amount_foreign").isNull(), 1)).alias("null_amount"))
    good_cur = currencies.where(F.col("symbol").isNotNull()).select(
        "currency_id", F.lit(True).alias("_cur"))
    tx = transactions.join(good_cur, "currency_id", "left")
    tx_counts = tx.agg(
        F.count(F.when(F.col("currency_id").isNull(), 1)).alias("null_currency"),
        F.count(F.when(F.col("currency_id").isNotNull() & F.col("_cur").isNull(), 1))
        .alias("unknown_currency"),
        F.count(F.when((F.col("transaction_type") != "Journal") & F.col("order_ref").isNull(), 1))
        .alias("missing_order_ref"))
    unbalanced = transaction_balance(transactions, lines).agg(
        F.count(F.lit(1)).alias("unbalanced"))
    return (rule_rows(line_counts, LEDGER_RULES[:5])
            .unionByName(rule_rows(tx_counts, LEDGER_RULES[5:8]))
            .unionByName(rule_rows(unbalanced, LEDGER_RULES[8:]))
            .select("rule", F.col("rows").cast("bigint").alias("rows")))


def open_receivables(transactions: DataFrame, lines: DataFrame, accounts: DataFrame, currencies: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders whose receivable postings up to ``as_of`` don't cancel out: owed if positive, overpaid if negative."""
    heads = transactions.where(F.col("order_ref").isNotNull() & (F.col("tran_date") <= F.lit(as_of)))
    receivable = accounts.where(F.col("account_type") == "AcctRec").select("account_id")
    amounts = (distinct_lines(lines.select("transaction_id", "line_id", "account_id", "amount_foreign")).join(receivable, "account_id")
               .groupBy("transaction_id").agg(F.sum("amount_foreign").alias("amount")))
    orders = (heads.join(amounts, "transaction_id", "left").join(currencies.select("currency_id", "symbol"), "currency_id", "left")
              .groupBy("order_ref").agg(F.min("symbol").alias("low"), F.max("symbol").alias("high"), to_decimal38(F.sum("amount")).alias("balance"),
                                        F.min("tran_date").alias("open_since")))
    return orders.where("balance <> 0").select(
        "order_ref", F.when(F.col("low") == F.col("high"), F.col("low")).alias("currency"), "balance", "open_since",
        F.datediff(F.lit(as_of), "open_since").alias("age_days"))
