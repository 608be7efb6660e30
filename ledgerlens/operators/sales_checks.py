"""Validation of the shop's sales tables before the revenue study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import normalize_code
from ledgerlens.operators.fx import valid_rates
from ledgerlens.operators.ledger import rule_rows
from ledgerlens.session import dealt_by

# Licence types the shop sells.
LICENSE_TYPES = ("New", "Renewal", "Upgrade")

ITEM_RULES = ("repeated_item", "orphan_item", "unknown_product", "bad_license", "bad_quantity",
              "null_amount", "discounted")
ORDER_RULES = ("unknown_customer", "unnormalized_currency", "null_paid_flag", "late_order",
               "missing_rate")


def quality_report(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                   products: DataFrame, rates: DataFrame) -> DataFrame:
    """Counts of sales rows breaking each data rule, every rule listed.

    Existence checks are left joins against key-only projections; the two
    tables are each scanned once for all of their rules.
    """
    order_ids = sales_orders.select("order_id", F.lit(True).alias("_o"))
    product_ids = products.select("product_id", F.lit(True).alias("_p"))
    items = (dealt_by(order_items, "order_id").join(order_ids, "order_id", "left")
             .join(product_ids, "product_id", "left"))
    q = F.col("quantity")
    amt = F.col("amount_total")
    lic = F.col("license_type")
    item_counts = items.agg(
        (F.count(F.lit(1)) - F.count_distinct("item_id")).alias("repeated_item"),
        F.count(F.when(F.col("_o").isNull(), 1)).alias("orphan_item"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("unknown_product"),
        F.count(F.when(lic.isNull() | ~lic.isin(*LICENSE_TYPES), 1)).alias("bad_license"),
        F.count(F.when(q.isNull() | (q <= 0), 1)).alias("bad_quantity"),
        F.count(F.when(amt.isNull(), 1)).alias("null_amount"),
        F.count(F.when(amt < F.col("price_item") * q, 1)).alias("discounted"))
    cust_ids = customers.select("customer_id", F.lit(True).alias("_c"))
    good_rates = (valid_rates(rates)
                  .select(F.col("rate_date").alias("exec_date"), F.col("currency").alias("_norm"))
                  .distinct().withColumn("_r", F.lit(True)))
    orders = (sales_orders.withColumn("_norm", normalize_code(F.col("currency")))
              .join(cust_ids, "customer_id", "left")
              .join(good_rates, ["exec_date", "_norm"], "left"))
    late = F.col("created_at") >= (F.to_timestamp_ntz(F.col("exec_date"))
                                   + F.expr("INTERVAL 48 HOURS"))
    order_counts = orders.agg(
        F.count(F.when(F.col("_c").isNull(), 1)).alias("unknown_customer"),
        F.count(F.when(F.col("currency") != F.col("_norm"), 1)).alias("unnormalized_currency"),
        F.count(F.when(F.col("is_paid").isNull(), 1)).alias("null_paid_flag"),
        F.count(F.when(late, 1)).alias("late_order"),
        F.count(F.when((F.col("is_paid") == 1) & F.col("_r").isNull(), 1)).alias("missing_rate"))
    return (rule_rows(item_counts, ITEM_RULES)
            .unionByName(rule_rows(order_counts, ORDER_RULES))
            .select("rule", F.col("rows").cast("bigint").alias("rows")))
