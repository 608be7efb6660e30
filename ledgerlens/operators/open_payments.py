"""Finding the ledger entry behind gateway payments that carry no usable order reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import normalize_ref, to_decimal38
from ledgerlens.operators.gateway import latest_per_reference
from ledgerlens.operators.ledger import distinct_lines
from ledgerlens.session import materialize

ENTRY_TYPES = ("Payment", "Journal")


def receivable_amounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """What each transaction takes off the receivables: ``transaction_id`` and ``amount``."""
    receivables = accounts.where(F.col("account_type") == "AcctRec").select("account_id")
    return (distinct_lines(lines.select("transaction_id", "line_id", "account_id", "amount_foreign"))
            .join(receivables, "account_id").groupBy("transaction_id")
            .agg((-to_decimal38(F.sum("amount_foreign"))).cast("decimal(38,2)").alias("amount")))


def unreferenced_matches(settlements: DataFrame, transactions: DataFrame, lines: DataFrame, accounts: DataFrame,
                         currencies: DataFrame, days: int = 3) -> DataFrame:
    """Settled payments whose reference no ledger payment shares, with the entry behind them.

    An entry is a candidate when amount and currency agree and its date is at most
    ``days`` away.  It is named only if event and entry are each other's only
    candidate, so no entry is given to two payments; otherwise ``candidates`` tells
    how many there are to look at.

    Events and entries are counted per amount, currency and day, and each day's
    counts are added to the days around it.  No pairs are formed, however many
    payments have a common amount.
    """
    events = (latest_per_reference(settlements).where(F.col("record_type") == "Settled")
              .select("psp_reference", "order_ref", "currency", "gross", normalize_ref(F.col("order_ref")).alias("ref"),
                      to_decimal38(F.col("gross")).alias("amount"), F.to_date("booking_time").alias("day")))
    entries = (transactions.where(F.col("transaction_type").isin(*ENTRY_TYPES))
               .select("transaction_id", "transaction_type", "currency_id", F.col("tran_date").alias("day"), normalize_ref(F.col("order_ref")).alias("ref")))
    paid_refs = entries.where((F.col("transaction_type") == "Payment") & F.col("ref").isNotNull()).select("ref").distinct()
    settled_refs = events.where("ref is not null").select("ref").distinct()
    open_events = materialize(events.join(paid_refs, "ref", "left_anti"))
    open_entries = (entries.join(settled_refs, "ref", "left_anti").join(receivable_amounts(lines, accounts), "transaction_id")
                    .join(currencies.select("currency_id", F.col("symbol").alias("currency")), "currency_id"))
    key, around = ["amount", "currency", "day"], F.sequence(F.date_sub("day", days), F.date_add("day", days))

    near_events = (open_events.dropna(subset=key).groupBy(*key).agg(F.count("*").alias("n"))
                   .withColumn("day", F.explode(around)).groupBy(*key).agg(F.sum("n").alias("rivals")))
    by_day = open_entries.dropna(subset=key).groupBy(*key).agg(F.count("*").alias("n"), F.min("transaction_id").alias("entry"))
    near_entries = (by_day.join(near_events, key).withColumn("day", F.explode(around)).groupBy(*key)
                    .agg(F.sum("n").alias("candidates"), F.min("entry").alias("entry"), F.min("rivals").alias("rivals")))
    # Stored, so that Spark can split the join where one amount has very many payments.
    found = open_events.join(materialize(near_entries), key, "left")
    sole = (F.col("candidates") == 1) & (F.col("rivals") == 1)
    return found.select("psp_reference", "order_ref", "currency", "gross", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                        F.when(sole, F.col("entry")).alias("transaction_id"))
