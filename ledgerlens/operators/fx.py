"""Exchange-rate operators: filled daily rates and the conversion audit.

Rates are local currency units per USD.  The rate table is a fixed-size
dimension (one row per day and currency), so every join against it is a
broadcast hash join chosen by Spark's size check; it never grows with the
sales tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import BASE, CUR, Period, any_period, to_decimal38
from ledgerlens.operators.gateway import latest_per_reference
from ledgerlens.operators.ledger import distinct_lines


def valid_rates(rates: DataFrame) -> DataFrame:
    """Rate rows usable for conversion: non-NULL and positive."""
    return rates.where(F.col("rate").isNotNull() & (F.col("rate") > 0))


def filled_rates(rates: DataFrame) -> DataFrame:
    """One usable rate per calendar day and currency.

    A currency's own rate on a day exists when its valid rows that day hold a
    single distinct rate; conflicting rates count as missing.  From the first
    own-rate day to the last date of the table, each missing day carries the
    previous day's rate forward (``filled`` marks those days).
    """
    own = (valid_rates(rates)
           .groupBy("currency", "rate_date")
           .agg(F.min("rate").alias("_lo"), F.max("rate").alias("_hi"))
           .where(F.col("_lo") == F.col("_hi"))
           .select("currency", "rate_date", F.col("_lo").alias("own_rate")))
    last_day = rates.agg(F.max("rate_date")).scalar()
    days = (own.groupBy("currency").agg(F.min("rate_date").alias("_first"))
            .select("currency",
                    F.explode(F.sequence(F.col("_first"), last_day)).alias("rate_date")))
    w = (Window.partitionBy("currency").orderBy("rate_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.join(own, ["currency", "rate_date"], "left")
            .select("rate_date", "currency",
                    F.last("own_rate", ignorenulls=True).over(w).alias("rate"),
                    F.col("own_rate").isNull().alias("filled")))


def conversion_check(sales_orders: DataFrame, rates: DataFrame,
                     periods: tuple[Period, ...] = (BASE, CUR)) -> DataFrame:
    """Paid orders of the periods counted by the state of their same-day rate:
    missing, duplicated, invalid (NULL, not positive, or a USD rate other
    than 1) or ok."""
    per_day = (rates.groupBy(F.col("rate_date").alias("exec_date"), "currency")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("rate").alias("_rate")))
    orders = (sales_orders.where((F.col("is_paid") == 1) & any_period("exec_date", *periods))
              .select("order_id", "exec_date", "currency"))
    j = orders.join(per_day, ["exec_date", "currency"], "left")
    r = F.col("_rate")
    status = (F.when(F.col("_n").isNull(), F.lit("missing_rate"))
              .when(F.col("_n") > 1, F.lit("duplicate_rate"))
              .when(r.isNull() | (r <= 0) | ((F.col("currency") == "USD") & (r != 1)),
                    F.lit("invalid_rate"))
              .otherwise(F.lit("ok")))
    return j.groupBy("currency", status.alias("status")).agg(F.count(F.lit(1)).alias("orders"))


def in_usd(rows: DataFrame, filled: DataFrame, amount: str) -> DataFrame:
    """``rows`` (currency, day) with ``usd``: ``amount`` at the currency's latest rate up to ``day``.

    Null where amount, currency or rate lacks.  Days after the last of the table
    take its last rate.
    """
    last_day = filled.agg(F.max("rate_date")).scalar()
    rates = filled.select("currency", F.col("rate_date").alias("rated_day"), "rate")
    return (rows.withColumn("rated_day", F.least("day", last_day)).join(rates, ["currency", "rated_day"], "left")
            .withColumn("usd", F.col(amount) / F.col("rate")).drop("rate", "rated_day"))


def _whole_sum(usd: Column) -> Column:
    """The sum in double, or null if a part of it is unknown."""
    return F.when(F.count(usd) == F.count(F.lit(1)), F.sum(usd).cast("double"))


def exchange_gains(orders: DataFrame, settlements: DataFrame, transactions: DataFrame, lines: DataFrame, accounts: DataFrame,
                   currencies: DataFrame, adjustments: DataFrame, filled: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """``orders`` with the exchange gain that the two sides' currencies imply, and the one booked.

    The gateway's settled gross is valued at the day it was booked, and what the
    ledger's payments took off the receivables at the day they were posted.  The gain
    is what the first is worth more.  It is compared with the realised gains booked
    for the order: ``not_booked``, ``unknown`` (one side can't be valued), ``agrees``
    or ``differs`` by more than ``tolerance``.
    """
    refs = orders.select("order_ref")
    events = latest_per_reference(settlements.join(refs, "order_ref", "left_semi")).where(F.col("record_type") == "Settled")
    settled = (in_usd(events.withColumn("day", F.to_date("booking_time")), filled, "gross")
               .groupBy("order_ref").agg(_whole_sum(F.col("usd")).alias("settled_usd")))
    heads = (transactions.where(F.col("transaction_type") == "Payment").join(refs, "order_ref", "left_semi")
             .join(currencies.select("currency_id", F.col("symbol").alias("currency")), "currency_id", "left")
             .select("transaction_id", "order_ref", "currency", F.col("tran_date").alias("day")))
    receivable = accounts.where(F.col("account_type") == "AcctRec").select("account_id")
    posted = distinct_lines(lines.select("transaction_id", "line_id", "account_id", "amount_foreign")).join(receivable, "account_id")
    ledger = (in_usd(posted.join(heads, "transaction_id"), filled, "amount_foreign")
              .groupBy("order_ref").agg((-_whole_sum(F.col("usd"))).alias("ledger_usd")))
    gains = accounts.where(F.col("full_name") == "Realized FX Gain/Loss").select("account_id")
    booked = (adjustments.select("adjustment_id", "line_id", "order_ref", "account_id", "amount_usd").join(gains, "account_id")
              .join(refs, "order_ref", "left_semi").dropDuplicates(["adjustment_id", "line_id"])
              .groupBy("order_ref").agg(to_decimal38(-F.sum("amount_usd")).alias("booked_gain")))
    found = orders.join(settled, "order_ref", "left").join(ledger, "order_ref", "left").join(booked, "order_ref", "left")
    gain = F.col("settled_usd") - F.col("ledger_usd")
    status = (F.when(F.col("booked_gain").isNull(), F.lit("not_booked")).when(F.col("expected_gain").isNull(), F.lit("unknown"))
              .when(F.abs(F.col("expected_gain") - F.col("booked_gain").cast("double")) <= tolerance, F.lit("agrees")).otherwise(F.lit("differs")))
    return (found.withColumn("expected_gain", F.when(F.abs(gain) < 0.01, F.lit(0.0)).otherwise(gain))
            .select(*orders.columns, "settled_usd", "ledger_usd", "expected_gain", "booked_gain", status.alias("status")))
