"""Multi-currency revenue analysis of the web shop.

The study compares two periods (the first halves of 2018 and 2019 by
default).  Sales are in the order's currency; USD figures divide by the
same-day rate (local units per USD).  All country, product and rate tables
are small fixed dimensions, so each of their joins is a broadcast chosen by
Spark's size check; the only shuffle joins are items to orders (on order_id)
and orders to customers (on customer_id).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    BASE,
    CUR,
    Period,
    any_period,
    days_between_floor,
    month_start,
    normalize_code,
    percent_change,
    to_decimal38,
)
from ledgerlens.operators.fx import valid_rates
from ledgerlens.session import dealt_by

PAID_LINE_COLUMNS = ("item_id", "order_id", "exec_date", "region", "country", "product_id",
                     "product", "license_type", "currency", "rate", "price_item", "quantity",
                     "amount_total")

SNAPSHOT_KEYS = ("region", "product_id", "product", "license_type", "country", "rate",
                 "currency", "price_item")


def _usd(amount: str = "amount_total", rate: str = "rate"):
    """Amount converted to USD, exact in decimal until the final sum."""
    return F.col(amount) / F.col(rate)


def _placed_orders(sales_orders: DataFrame, customers: DataFrame, countries: DataFrame,
                   paid_only: bool = True, periods: Sequence[Period] | None = None) -> DataFrame:
    """Orders with their customer's region and country name."""
    orders = sales_orders
    cond = None
    if paid_only:
        cond = F.col("is_paid") == 1
    if periods:
        p = any_period("exec_date", *periods)
        cond = p if cond is None else cond & p
    if cond is not None:
        orders = orders.where(cond)
    cust = customers.select("customer_id", "country_id")
    ctry = countries.select("country_id", "region", F.col("name").alias("country"))
    return orders.join(cust, "customer_id").join(ctry, "country_id")


def paid_lines(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
               countries: DataFrame, products: DataFrame, rates: DataFrame,
               periods: Sequence[Period] = (BASE, CUR)) -> DataFrame:
    """Each item of a paid order in the periods with its region, country,
    product and same-day rate.

    Every join is inner: a missing rate drops the item, and k rate rows for
    one day repeat it k times.  Orders are filtered (paid flag and a date
    range that reaches the Parquet scan) and joined to their rate before the
    large item table is touched.
    """
    orders = _placed_orders(sales_orders, customers, countries, True, periods).select(
        "order_id", "exec_date", "currency", "region", "country")
    day_rates = valid_rates(rates).select(F.col("rate_date").alias("exec_date"), "currency", "rate")
    orders = orders.join(day_rates, ["exec_date", "currency"])
    prod = products.select("product_id", F.col("name").alias("product"))
    items = order_items.select("item_id", "order_id", "product_id", "license_type", "quantity",
                               "price_item", "amount_total")
    return (items.join(orders, "order_id").join(prod, "product_id")
            .select(*PAID_LINE_COLUMNS))


def usd_summary(lines: DataFrame, base: Period = BASE, cur: Period = CUR) -> DataFrame:
    """Per region, product, licence type and country: distinct items,
    quantity and USD sales of each period.

    Distinct items are counted in two aggregates instead of two
    ``COUNT(DISTINCT)``s (which would copy every row once per distinct
    expression): first per item, marking the periods it was sold in, then
    per group, adding the marks.
    """
    keys = ("region", "product_id", "product", "license_type", "country")
    b = base.contains("exec_date")
    c = cur.contains("exec_date")
    per_item = (lines.groupBy(*keys, "item_id")
                .agg(F.max(b.cast("int")).alias("_ib"), F.max(c.cast("int")).alias("_ic"),
                     F.sum(F.when(b, F.col("quantity"))).alias("_qb"),
                     F.sum(F.when(c, F.col("quantity"))).alias("_qc"),
                     F.sum(F.when(b, _usd())).alias("_ub"),
                     F.sum(F.when(c, _usd())).alias("_uc")))
    agg = (per_item.groupBy(*keys)
           .agg(F.sum(F.when(F.col("item_id").isNotNull(), F.col("_ib"))).alias("orders_base"),
                F.sum("_qb").alias("quantity_base"),
                F.sum(F.when(F.col("item_id").isNotNull(), F.col("_ic"))).alias("orders_cur"),
                F.sum("_qc").alias("quantity_cur"),
                F.sum("_ub").alias("_usd_base"), F.sum("_uc").alias("_usd_cur")))
    zero = F.lit(0.0)
    # USD sales are 0 when a period has no amount at all (quantity stays NULL).
    return (agg.select(*keys,
                       F.coalesce(F.col("orders_base"), F.lit(0)).cast("bigint").alias("orders_base"),
                       F.col("quantity_base").cast("bigint"),
                       F.coalesce(F.col("orders_cur"), F.lit(0)).cast("bigint").alias("orders_cur"),
                       F.col("quantity_cur").cast("bigint"),
                       F.coalesce(F.col("_usd_base").cast("double"), zero).alias("sales_usd_base"),
                       F.coalesce(F.col("_usd_cur").cast("double"), zero).alias("sales_usd_cur"))
            .orderBy("region"))


def fx_rate_change(lines: DataFrame, base: Period = BASE, cur: Period = CUR,
                   home_region: str = "US", home_currency: str = "USD") -> DataFrame:
    """Average of the distinct same-day rates per period, per region and
    currency outside the home region and currency, and the percent change.

    A row of the other period contributes a filler 0 to the distinct set, as
    in the original analysis, so n distinct rates average to sum / (n + 1)
    when the group has rows in both periods.  Each distinct rate is found
    once (with the periods it occurs in), then the sets are summed per group.
    """
    rows = lines.where(F.col("region").isNotNull() & (F.col("region") != home_region)
                       & (F.col("currency") != home_currency))
    b = base.contains("exec_date")
    c = cur.contains("exec_date")
    per_rate = (rows.groupBy("region", "currency", "rate")
                .agg(F.max(b.cast("int")).alias("_ib"), F.max(c.cast("int")).alias("_ic"),
                     F.max((~b).cast("int")).alias("_nb"), F.max((~c).cast("int")).alias("_nc")))
    r = F.col("rate")
    agg = per_rate.groupBy("region", "currency").agg(
        F.sum(F.when(F.col("_ib") == 1, r)).alias("_sb"),
        F.sum(F.col("_ib")).alias("_kb"),
        F.max(F.col("_nb")).alias("_fb"),
        F.max((F.col("_ib") == 1) & (r == 0)).alias("_zb"),
        F.sum(F.when(F.col("_ic") == 1, r)).alias("_sc"),
        F.sum(F.col("_ic")).alias("_kc"),
        F.max(F.col("_nc")).alias("_fc"),
        F.max((F.col("_ic") == 1) & (r == 0)).alias("_zc"))

    def mean(total: str, count: str, filler: str, zero_seen: str):
        # Distinct values: the period's own rates, plus 0 from other-period rows
        # unless 0 is already one of them.
        n = F.col(count) + F.when((F.col(filler) == 1) & ~F.col(zero_seen), 1).otherwise(0)
        return F.coalesce(F.col(total), F.lit(0)).cast("double") / n.cast("double")

    return (agg.select("region", "currency", mean("_sb", "_kb", "_fb", "_zb").alias("rate_base"),
                       mean("_sc", "_kc", "_fc", "_zc").alias("rate_cur"))
            .withColumn("rate_change_pct", percent_change(F.col("rate_cur"), F.col("rate_base")))
            .orderBy("region"))


def period_snapshot(lines: DataFrame, period: Period) -> DataFrame:
    """One period's paid sales in local currency.

    Grouped by the snapshot keys and the order date, which is not output:
    equal rows are valid results and are never merged.
    """
    return period_snapshots(lines, [period])


def period_snapshots(lines: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Snapshots of several periods (of different years) in one aggregate,
    tagged with ``period_year``; the order date decides the period."""
    tag = None
    for p in periods:
        tag = (F.when(p.contains("exec_date"), F.lit(p.year)) if tag is None
               else tag.when(p.contains("exec_date"), F.lit(p.year)))
    rows = lines.withColumn("period_year", tag).where(F.col("period_year").isNotNull())
    agg = (rows.groupBy("period_year", *SNAPSHOT_KEYS, "exec_date")
           .agg(F.count_distinct("order_id").alias("orders"),
                F.sum("quantity").alias("quantity"),
                to_decimal38(F.sum("amount_total")).alias("sales")))
    return agg.select(F.col("period_year").cast("int"), *SNAPSHOT_KEYS,
                      F.col("orders").cast("bigint"), F.col("quantity").cast("bigint"), "sales")


def product_revenue(snapshots: DataFrame) -> DataFrame:
    """Local-currency revenue per period, country, product name and currency."""
    return (snapshots.groupBy("period_year", "country", "product", "currency")
            .agg(to_decimal38(F.sum("sales")).alias("revenue")))


def country_change(snapshots: DataFrame, base_year: int = BASE.year,
                   cur_year: int = CUR.year) -> DataFrame:
    """Country revenue of the later period against the earlier one.

    Totals are per country and currency, but the two periods are paired on
    country alone, so a country billing in two currencies yields four rows
    and a country present in one period only disappears.
    """
    tot = (snapshots.where(F.col("period_year").isin(base_year, cur_year))
           .groupBy("period_year", "country", "currency")
           .agg(to_decimal38(F.sum("sales")).alias("revenue")))
    cur = tot.where(F.col("period_year") == cur_year).select(
        "country", "currency", F.col("revenue").alias("revenue_cur"))
    base = tot.where(F.col("period_year") == base_year).select(
        "country", F.col("revenue").alias("revenue_base"))
    diff = to_decimal38(F.col("revenue_cur") - F.col("revenue_base"))
    return (cur.join(base, "country")
            .select("country", "currency", "revenue_cur", "revenue_base", diff.alias("difference"),
                    F.when(F.col("revenue_base") != 0,
                           diff.cast("double") * F.lit(100.0)
                           / F.col("revenue_base").cast("double")).alias("difference_pct")))


def declining_countries(change: DataFrame) -> DataFrame:
    """Country comparison rows whose revenue fell."""
    return change.where(F.col("difference") < 0)


def _period_rows(snapshots: DataFrame, base_year: int, cur_year: int,
                 countries: Sequence[str] | None) -> DataFrame:
    rows = snapshots.where(F.col("period_year").isin(base_year, cur_year))
    if countries is not None:
        rows = rows.where(F.col("country").isin(*countries))
    return rows


def _period_sum(col: str, year: int):
    return F.coalesce(F.sum(F.when(F.col("period_year") == year, F.col(col))), F.lit(0))


def product_revenue_change(snapshots: DataFrame, base_year: int = BASE.year,
                           cur_year: int = CUR.year,
                           countries: Sequence[str] | None = None) -> DataFrame:
    """Per country, product name and currency: revenue of both periods side
    by side (0 where a period has none) and the change."""
    rows = _period_rows(snapshots, base_year, cur_year, countries)
    agg = (rows.groupBy("country", "product", "currency")
           .agg(to_decimal38(_period_sum("sales", cur_year)).alias("revenue_cur"),
                to_decimal38(_period_sum("sales", base_year)).alias("revenue_base")))
    return agg.withColumn("revenue_difference",
                          to_decimal38(F.col("revenue_cur") - F.col("revenue_base")))


def product_metric_deltas(snapshots: DataFrame, base_year: int = BASE.year,
                          cur_year: int = CUR.year,
                          countries: Sequence[str] | None = None) -> DataFrame:
    """Per country, product name and currency: later minus earlier revenue,
    order count (summed snapshot counts) and quantity."""
    rows = _period_rows(snapshots, base_year, cur_year, countries)
    agg = (rows.groupBy("country", "product", "currency")
           .agg(to_decimal38(_period_sum("sales", cur_year) - _period_sum("sales", base_year))
                .alias("revenue_difference"),
                (_period_sum("orders", cur_year) - _period_sum("orders", base_year))
                .cast("bigint").alias("orders_difference"),
                (_period_sum("quantity", cur_year) - _period_sum("quantity", base_year))
                .cast("bigint").alias("quantity_difference")))
    return agg


def decline_severity(change: DataFrame, share: float = 0.5) -> DataFrame:
    """Mark each product's revenue drop relative to the worst drop in its
    country and currency: ``high`` when at least ``share`` of it, else
    ``low``; ``none`` when revenue did not fall.

    The window's partitions hold one country and currency's products, a
    number bounded by the product catalogue.
    """
    w = Window.partitionBy("country", "currency")
    worst = F.min("revenue_difference").over(w)
    d = F.col("revenue_difference")
    severity = (F.when(d >= 0, F.lit("none"))
                .when(d <= worst * F.lit(share), F.lit("high"))
                .otherwise(F.lit("low")))
    return change.withColumn("severity", severity)


def _country_usd(summary: DataFrame) -> DataFrame:
    return summary.groupBy("country").agg(
        F.sum("sales_usd_base").alias("sales_usd_base"),
        F.sum("sales_usd_cur").alias("sales_usd_cur"))


def decline_ranking(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries whose USD sales fell most, ranked 1..k."""
    per = _country_usd(summary).withColumn(
        "difference", F.col("sales_usd_cur") - F.col("sales_usd_base"))
    top = per.where(F.col("difference") < 0).orderBy("difference", "country").limit(k)
    w = Window.orderBy("difference", "country")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country",
                      "sales_usd_base", "sales_usd_cur", "difference")


def volume_revenue_divergence(summary: DataFrame) -> DataFrame:
    """Countries whose item count and quantity rose while USD revenue fell."""
    per = summary.groupBy("country").agg(
        (F.sum("orders_cur") - F.sum("orders_base")).cast("bigint").alias("orders_difference"),
        (F.sum(F.coalesce("quantity_cur", F.lit(0)))
         - F.sum(F.coalesce("quantity_base", F.lit(0)))).cast("bigint").alias("quantity_difference"),
        (F.sum("sales_usd_cur") - F.sum("sales_usd_base")).alias("sales_usd_difference"))
    return per.where((F.col("orders_difference") > 0) & (F.col("quantity_difference") > 0)
                     & (F.col("sales_usd_difference") < 0))


def price_change(lines: DataFrame, base: Period = BASE, cur: Period = CUR) -> DataFrame:
    """Lowest and highest unit price per period for items sold in both."""
    b = base.contains("exec_date")
    c = cur.contains("exec_date")
    p = F.col("price_item")
    agg = (lines.groupBy("product_id", "license_type", "currency")
           .agg(F.min(F.when(b, p)).alias("min_base"), F.max(F.when(b, p)).alias("max_base"),
                F.min(F.when(c, p)).alias("min_cur"), F.max(F.when(c, p)).alias("max_cur"),
                F.max(b.cast("int")).alias("_hb"), F.max(c.cast("int")).alias("_hc")))
    return (agg.where((F.col("_hb") == 1) & (F.col("_hc") == 1))
            .select("product_id", "license_type", "currency", "min_base", "max_base",
                    "min_cur", "max_cur",
                    ((F.col("min_base") != F.col("min_cur"))
                     | (F.col("max_base") != F.col("max_cur"))).alias("changed")))


def fx_attribution(lines: DataFrame, base: Period = BASE, cur: Period = CUR) -> DataFrame:
    """Split each country and currency's USD change into a rate effect and a
    business effect: ``const = local_cur * usd_base / local_base`` is the
    later period's sales at the earlier period's effective rate."""
    b = base.contains("exec_date")
    c = cur.contains("exec_date")
    agg = (lines.groupBy("country", "currency")
           .agg(F.sum(F.when(b, F.col("amount_total"))).alias("_lb"),
                F.sum(F.when(c, F.col("amount_total"))).alias("_lc"),
                F.sum(F.when(b, _usd())).alias("_ub"),
                F.sum(F.when(c, _usd())).alias("_uc")))
    zero = F.lit(0.0)
    lb = F.coalesce(F.col("_lb").cast("double"), zero)
    lc = F.coalesce(F.col("_lc").cast("double"), zero)
    ub = F.coalesce(F.col("_ub").cast("double"), zero)
    uc = F.coalesce(F.col("_uc").cast("double"), zero)
    const = lc * ub / lb
    return agg.select("country", "currency", (uc - ub).alias("usd_change"),
                      F.when(lb != 0, uc - const).alias("fx_effect"),
                      F.when(lb != 0, const - ub).alias("business_effect"))


def usd_rollup(summary: DataFrame) -> DataFrame:
    """USD period totals at country, region and grand-total level."""
    agg = (summary.rollup("region", "country")
           .agg(F.grouping_id().alias("_g"),
                F.sum("sales_usd_base").alias("sales_usd_base"),
                F.sum("sales_usd_cur").alias("sales_usd_cur")))
    level = (F.when(F.col("_g") == 0, F.lit("country"))
             .when(F.col("_g") == 1, F.lit("region"))
             .otherwise(F.lit("total")))
    return agg.select(level.alias("level"), "region", "country", "sales_usd_base",
                      "sales_usd_cur",
                      (F.col("sales_usd_cur") - F.col("sales_usd_base")).alias("difference"))


def distinct_items(order_items: DataFrame) -> DataFrame:
    """One row per item; equal items are exact copies.

    Items are partitioned by order, which serves both this and a later join or
    total per order, so the largest table moves once.
    """
    return dealt_by(order_items, "order_id").dropDuplicates(["order_id", "item_id"])


def _converted_items(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                     countries: DataFrame, filled: DataFrame, normalize_currency: bool,
                     periods: Sequence[Period] | None = None,
                     products: DataFrame | None = None) -> DataFrame:
    """Distinct paid items with country and the carried-forward rate."""
    orders = _placed_orders(sales_orders, customers, countries, True, periods).select(
        "order_id", "exec_date", "currency", "country")
    if normalize_currency:
        orders = orders.withColumn("currency", normalize_code(F.col("currency")))
    day_rates = filled.select(F.col("rate_date").alias("exec_date"), "currency", "rate")
    orders = orders.join(day_rates, ["exec_date", "currency"])
    items = distinct_items(order_items).select(
        "item_id", "order_id", "product_id", "license_type", "quantity", "amount_total")
    if products is not None:
        items = items.join(products.select("product_id"), "product_id")
    return items.join(orders, "order_id")


def monthly_usd_trend(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                      countries: DataFrame, filled: DataFrame) -> DataFrame:
    """Monthly paid USD sales per country over the whole span."""
    items = _converted_items(sales_orders, order_items, customers, countries, filled, False)
    return (items.groupBy(month_start(F.col("exec_date")).alias("month"), "country")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum(_usd()).cast("double"), F.lit(0.0)).alias("sales_usd")))


def currency_mix(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                 countries: DataFrame, filled: DataFrame) -> DataFrame:
    """Per year and country, USD sales per billing currency and its share."""
    items = _converted_items(sales_orders, order_items, customers, countries, filled, True)
    agg = (items.groupBy(F.year("exec_date").alias("year"), "country", "currency")
           .agg(F.coalesce(F.sum(_usd()).cast("double"), F.lit(0.0)).alias("sales_usd")))
    total = F.sum("sales_usd").over(Window.partitionBy("year", "country"))
    return agg.withColumn("share", F.when(total != 0, F.col("sales_usd") / total))


def usd_asof(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
             countries: DataFrame, products: DataFrame, filled: DataFrame,
             periods: Sequence[Period] = (BASE, CUR)) -> DataFrame:
    """Paid period sales converted with the latest valid rate on or before
    the order day, per period year, country and currency."""
    items = _converted_items(sales_orders, order_items, customers, countries, filled, False,
                             periods, products)
    return (items.groupBy(F.year("exec_date").alias("period_year"), "country", "currency")
            .agg(F.count("item_id").alias("items"),
                 F.coalesce(to_decimal38(F.sum("amount_total")),
                            F.lit(0).cast("decimal(38,2)")).alias("sales_local"),
                 F.coalesce(F.sum(_usd()).cast("double"), F.lit(0.0)).alias("sales_usd")))


def revenue_bridge(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame, countries: DataFrame,
                   products: DataFrame, filled: DataFrame, base: Period = BASE, cur: Period = CUR) -> DataFrame:
    """Each country's change in USD revenue as five effects that add up to it.

    Sales are compared in cells of one currency, product and licence type.  Step by
    step the earlier revenue is carried over to the later period's total quantity
    (volume), to its quantity in each cell (mix), to its prices and to its exchange
    rates.  Cells without a quantity and revenue in both periods can't be compared
    so; their change is the range effect.  Amounts under a cent are 0.
    """
    items = _converted_items(sales_orders, order_items, customers, countries, filled, False, (base, cur), products)
    sums = {"q": F.col("quantity"), "l": F.col("amount_total"), "u": _usd()}
    cells = items.groupBy("country", "currency", "product_id", "license_type").agg(
        *(F.coalesce(F.sum(F.when(period.contains("exec_date"), value)).cast("double"), F.lit(0.0)).alias(f"{name}_{when}")
          for when, period in (("base", base), ("cur", cur)) for name, value in sums.items()))
    comparable = F.least("q_base", "q_cur", "l_base", "l_cur") > 0

    def total(value: Column, where: Column = comparable) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0.0))

    u_base, u_cur = F.col("u_base"), F.col("u_cur")
    steps = cells.groupBy("country").agg(
        F.sum(u_base).alias("usd_base"), F.sum(u_cur).alias("usd_cur"), total(u_base).alias("old"), total(u_cur).alias("new"),
        (total(u_base) * total(F.col("q_cur")) / F.nullif(total(F.col("q_base")), F.lit(0.0))).alias("at_volume"),
        total(u_base * F.col("q_cur") / F.col("q_base")).alias("at_mix"), total(u_base * F.col("l_cur") / F.col("l_base")).alias("at_price"),
        total(u_cur - u_base, ~comparable).alias("range_effect")).fillna(0.0, ["at_volume"])
    effects = {"usd_base": F.col("usd_base"), "usd_cur": F.col("usd_cur"), "usd_change": F.col("usd_cur") - F.col("usd_base"),
               "volume_effect": F.col("at_volume") - F.col("old"), "mix_effect": F.col("at_mix") - F.col("at_volume"),
               "price_effect": F.col("at_price") - F.col("at_mix"), "fx_effect": F.col("new") - F.col("at_price"),
               "range_effect": F.col("range_effect")}
    return steps.select("country", *(F.when(F.abs(x) < 0.01, F.lit(0.0)).otherwise(x).alias(name) for name, x in effects.items()))


def license_mix_change(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                       countries: DataFrame, filled: DataFrame, base: Period = BASE,
                       cur: Period = CUR) -> DataFrame:
    """Per country and licence type: paid items and USD sales of each
    period, the licence type's share of the country's USD sales in each,
    and the change of that share.

    A shift from new licences to cheaper renewals lowers revenue with no
    change of price or rate; the share change shows it.  Items are distinct
    and converted at the carried-forward rate.  A NULL licence type is its
    own group.  The share window holds one country's few licence types.
    """
    items = _converted_items(sales_orders, order_items, customers, countries, filled, False,
                             (base, cur))
    b = base.contains("exec_date")
    c = cur.contains("exec_date")
    agg = (items.groupBy("country", "license_type")
           .agg(F.count(F.when(b, F.lit(1))).alias("items_base"),
                F.count(F.when(c, F.lit(1))).alias("items_cur"),
                F.coalesce(F.sum(F.when(b, _usd())).cast("double"), F.lit(0.0))
                .alias("sales_usd_base"),
                F.coalesce(F.sum(F.when(c, _usd())).cast("double"), F.lit(0.0))
                .alias("sales_usd_cur")))
    w = Window.partitionBy("country")

    def share(col: str) -> Column:
        total = F.sum(col).over(w)
        return F.when(total != 0, F.col(col) / total)

    return (agg.select("country", "license_type", "items_base", "items_cur", "sales_usd_base",
                       "sales_usd_cur", share("sales_usd_base").alias("share_base"),
                       share("sales_usd_cur").alias("share_cur"))
            .withColumn("share_change", F.col("share_cur") - F.col("share_base")))


def customer_retention(sales_orders: DataFrame, customers: DataFrame, countries: DataFrame,
                       base: Period = BASE, cur: Period = CUR) -> DataFrame:
    """Per country: paying customers of the earlier period, how many paid
    again in the later one, and how many were new."""
    orders = _placed_orders(sales_orders, customers, countries, True, (base, cur))
    per_customer = (orders.groupBy("country", "customer_id")
                    .agg(F.max(base.contains("exec_date").cast("int")).alias("_b"),
                         F.max(cur.contains("exec_date").cast("int")).alias("_c")))
    agg = per_customer.groupBy("country").agg(
        F.sum("_b").cast("bigint").alias("base_customers"),
        F.sum(F.col("_b") * F.col("_c")).cast("bigint").alias("retained"),
        F.sum((1 - F.col("_b")) * F.col("_c")).cast("bigint").alias("new_customers"))
    return agg.withColumn("retention", F.when(
        F.col("base_customers") != 0,
        F.col("retained").cast("double") / F.col("base_customers").cast("double")))


def distinct_customers_approx(sales_orders: DataFrame, customers: DataFrame,
                              countries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying customers per country and month.

    Sketches are merged after a partial aggregate on each executor, so no
    set of customer ids is ever shuffled or held whole.
    """
    orders = _placed_orders(sales_orders, customers, countries, True)
    return (orders.groupBy("country", month_start(F.col("exec_date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def order_value_quantiles(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                          countries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of paid order values per country and currency."""
    values = (distinct_items(order_items).groupBy("order_id")
              .agg(to_decimal38(F.sum("amount_total")).alias("value"))
              .where(F.col("value").isNotNull()))
    orders = (_placed_orders(sales_orders, customers, countries, True)
              .select("order_id", "country", normalize_code(F.col("currency")).alias("currency")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = (orders.join(values, "order_id").groupBy("country", "currency")
           .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")))
    return agg.select("country", "currency", "orders",
                      F.col("_q")[0].cast("decimal(38,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(38,2)").alias("p90"),
                      F.col("_q")[2].cast("decimal(38,2)").alias("p99"))


def late_arrivals(sales_orders: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per month of exec_date: orders, orders arriving ``late_hours`` or more
    after the order day, their share and the longest delay in whole days."""
    day0 = F.to_timestamp_ntz(F.col("exec_date"))
    late = F.col("created_at") >= day0 + F.expr(f"INTERVAL {late_hours} HOURS")
    agg = (sales_orders.groupBy(month_start(F.col("exec_date")).alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count(F.when(late, F.lit(1))).alias("late_orders"),
                F.max(days_between_floor(day0, F.col("created_at"))).alias("max_delay_days")))
    return agg.select("month", "orders", "late_orders",
                      (F.col("late_orders").cast("double") / F.col("orders").cast("double"))
                      .alias("late_share"),
                      F.col("max_delay_days").cast("int"))


def restatement(as_of_snapshot: DataFrame, current_snapshot: DataFrame) -> DataFrame:
    """How a stored snapshot's revenue per country and currency changes once
    late-arriving orders are included."""
    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("country", "currency").agg(to_decimal38(F.sum("sales")).alias(name))

    zero = F.lit(0).cast("decimal(38,2)")
    j = totals(as_of_snapshot, "_a").join(totals(current_snapshot, "_c"),
                                          ["country", "currency"], "full")
    a = F.coalesce(F.col("_a"), zero)
    c = F.coalesce(F.col("_c"), zero)
    return j.select("country", "currency", a.alias("as_of_sales"), c.alias("current_sales"),
                    to_decimal38(c - a).alias("restated"))


def revenue_forecast(trend: DataFrame, history_months: int | None = None) -> DataFrame:
    """Next-half USD revenue per country from a least-squares linear trend.

    The history ends with the latest month of the trend and has
    ``history_months`` calendar months, by default all from the first (months without sales count as 0).  The
    forecast covers the calendar half-year after the one holding that month.
    Fitting uses five sums per country, so it is a single aggregate.
    """
    last_month = trend.agg(F.max("month")).scalar()
    first_hist = (F.add_months(last_month, 1 - history_months) if history_months
                  else trend.agg(F.min("month")).scalar())
    months = F.explode(F.sequence(first_hist, last_month, F.expr("INTERVAL 1 MONTH")))
    countries = trend.select("country").distinct()
    grid = countries.select("country", months.alias("month"))
    hist = (grid.join(trend.select("month", "country", "sales_usd"), ["month", "country"], "left")
            .select("country", "month",
                    F.coalesce("sales_usd", F.lit(0.0)).alias("y"),
                    F.months_between("month", first_hist).cast("double").alias("x")))
    fit = hist.groupBy("country").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("x").alias("sx"),
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.when(F.col("month") > F.add_months(last_month, -6), F.col("y"))).alias("last_half_usd"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
                   ).otherwise(F.lit(0.0))
    next_start = (F.when(F.month(last_month) <= 6,
                         F.make_date(F.year(last_month), F.lit(7), F.lit(1)))
                  .otherwise(F.make_date(F.year(last_month) + 1, F.lit(1), F.lit(1))))
    fitted = fit.select("country", "last_half_usd", slope.alias("slope_per_month"),
                        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"))
    x0 = F.months_between(next_start, first_hist).cast("double")
    # Sum of the fitted line over the six months x0 .. x0 + 5.
    forecast = F.lit(6.0) * F.col("intercept") + F.col("slope_per_month") * (F.lit(6.0) * x0 + 15.0)
    return fitted.select(
        "country", next_start.alias("forecast_half_start"), "last_half_usd",
        "slope_per_month", F.greatest(forecast, F.lit(0.0)).alias("forecast_usd"),
        percent_change(F.greatest(forecast, F.lit(0.0)), F.col("last_half_usd"))
        .alias("forecast_change_pct"))
