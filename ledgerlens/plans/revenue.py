"""Revenue study jobs: why did USD revenue outside the home region fall?

The study compares the first halves of 2018 (base) and 2019 (cur).  Period
snapshots are stored partitioned by year; comparisons read them back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import BASE, CUR, Period, first_half
from ledgerlens.operators import fx
from ledgerlens.operators import revenue as rv
from ledgerlens.operators.sales_checks import quality_report as sales_quality
from ledgerlens.session import new_run_dir
from ledgerlens.sources.sinks import PeriodStore, store_table
from ledgerlens.sources.tables import Tables


def _lines(t: Tables, periods: Sequence[Period] = (BASE, CUR),
           sales_orders: DataFrame | None = None) -> DataFrame:
    orders = t.sales_orders if sales_orders is None else sales_orders
    return rv.paid_lines(orders, t.order_items, t.shop_customers, t.shop_countries,
                         t.shop_products, t.fx_rates, periods)


def _summary(t: Tables) -> DataFrame:
    return rv.usd_summary(_lines(t))


def _snapshots(t: Tables, years: Sequence[int] = (BASE.year, CUR.year),
               sales_orders: DataFrame | None = None) -> DataFrame:
    """Snapshots of the given years, computed lazily and stacked."""
    periods = [first_half(y) for y in years]
    return rv.period_snapshots(_lines(t, periods, sales_orders), periods)


def snapshot_of(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """The first-half snapshot of one year, computed (not stored)."""
    return _snapshots(Tables(spark, tables_dir), [year])


def _filled(t: Tables) -> DataFrame:
    return fx.filled_rates(t.fx_rates)


def paid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of paid first-half orders with region, country, product and rate."""
    return _lines(Tables(spark, tables_dir))


def usd_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, quantity and USD sales of both periods per region, product, licence and country."""
    return _summary(Tables(spark, tables_dir))


def fx_rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average same-day rates of both periods per region and currency."""
    return rv.fx_rate_change(_lines(Tables(spark, tables_dir)))


def store_snapshots(spark: SparkSession, t: Tables, path: str,
                    years: Sequence[int] = (BASE.year, CUR.year)) -> DataFrame:
    """Compute the snapshots of ``years`` in one pass and store them, each year
    replacing only its own rows in the store."""
    store = PeriodStore(spark, path)
    store.write(_snapshots(t, years), *years)
    return store.read(_SNAPSHOT_COLUMNS)


_SNAPSHOT_COLUMNS = ("period_year", "region", "product_id", "product", "license_type", "country",
                     "rate", "currency", "price_item", "orders", "quantity", "sales")


def period_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the 2018 and 2019 first-half snapshots and return both."""
    t = Tables(spark, tables_dir)
    path = target or f"{new_run_dir(spark, 'period_snapshot')}/snapshots"
    return store_snapshots(spark, t, path)


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's revenue per country, product and currency."""
    return rv.product_revenue(_snapshots(Tables(spark, tables_dir)))


def country_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country revenue of both periods joined on country only."""
    return rv.country_change(_snapshots(Tables(spark, tables_dir)))


def declining_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country comparison rows whose revenue fell."""
    return rv.declining_countries(rv.country_change(_snapshots(Tables(spark, tables_dir))))


def product_revenue_change(spark: SparkSession, tables_dir: str,
                           countries: Sequence[str] | None = None) -> DataFrame:
    """Per product, revenue of both periods and the change."""
    return rv.product_revenue_change(_snapshots(Tables(spark, tables_dir)), countries=countries)


def product_metric_deltas(spark: SparkSession, tables_dir: str,
                          countries: Sequence[str] | None = None) -> DataFrame:
    """Per product, change in revenue, order count and quantity."""
    return rv.product_metric_deltas(_snapshots(Tables(spark, tables_dir)), countries=countries)


def decline_severity(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Each product's revenue drop marked against the worst in its country and currency."""
    change = rv.product_revenue_change(_snapshots(Tables(spark, tables_dir)))
    return rv.decline_severity(change, share)


def revenue_decline_study(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          share: float = 0.5) -> DataFrame:
    """The whole revenue job.

    Store both period snapshots and the country comparison, pick the
    countries with any falling comparison row, and return the marked
    product drill-down for those countries.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_dir(spark, "revenue_decline_study")
    snaps = store_snapshots(spark, t, f"{work}/snapshots")
    change = store_table(rv.country_change(snaps), f"{work}/country_change")
    declining = rv.declining_countries(change).select("country").distinct()
    marked = rv.decline_severity(rv.product_revenue_change(snaps), share)
    return marked.join(declining, "country", "left_semi")


def decline_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k countries whose USD sales fell most."""
    return rv.decline_ranking(_summary(Tables(spark, tables_dir)), k)


def volume_revenue_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with more items and quantity but less USD revenue."""
    return rv.volume_revenue_divergence(_summary(Tables(spark, tables_dir)))


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether unit prices moved between the periods."""
    return rv.price_change(_lines(Tables(spark, tables_dir)))


def fx_conversion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid period orders counted by the state of their same-day rate."""
    t = Tables(spark, tables_dir)
    return fx.conversion_check(t.sales_orders, t.fx_rates)


def fx_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD change split into exchange-rate and business effects."""
    return rv.fx_attribution(_lines(Tables(spark, tables_dir)))


def usd_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD period comparison at country, region and total level."""
    return rv.usd_rollup(_summary(Tables(spark, tables_dir)))


def fx_rates_filled(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store and return one usable rate per day and currency (carried forward)."""
    t = Tables(spark, tables_dir)
    path = target or f"{new_run_dir(spark, 'fx_rates_filled')}/rates"
    return store_table(_filled(t), path)


def monthly_usd_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly paid USD sales per country with carried-forward rates."""
    t = Tables(spark, tables_dir)
    return rv.monthly_usd_trend(t.sales_orders, t.order_items, t.shop_customers,
                                t.shop_countries, _filled(t))


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly USD sales per country split by billing currency."""
    t = Tables(spark, tables_dir)
    return rv.currency_mix(t.sales_orders, t.order_items, t.shop_customers, t.shop_countries,
                           _filled(t))


def usd_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid period sales in USD at the latest valid rate on or before the order day."""
    t = Tables(spark, tables_dir)
    return rv.usd_asof(t.sales_orders, t.order_items, t.shop_customers, t.shop_countries,
                       t.shop_products, _filled(t))


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's change in USD revenue as volume, mix, price, exchange-rate and range effects."""
    t = Tables(spark, tables_dir)
    return rv.revenue_bridge(t.sales_orders, t.order_items, t.shop_customers, t.shop_countries,
                             t.shop_products, _filled(t))


def license_mix_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the licence types' shares of USD sales in both periods."""
    t = Tables(spark, tables_dir)
    return rv.license_mix_change(t.sales_orders, t.order_items, t.shop_customers,
                                 t.shop_countries, _filled(t))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, base-period paying customers retained and new customers."""
    t = Tables(spark, tables_dir)
    return rv.customer_retention(t.sales_orders, t.shop_customers, t.shop_countries)


def distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying customers per country and month."""
    t = Tables(spark, tables_dir)
    return rv.distinct_customers_approx(t.sales_orders, t.shop_customers, t.shop_countries)


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate paid order value quantiles per country and currency."""
    t = Tables(spark, tables_dir)
    return rv.order_value_quantiles(t.sales_orders, t.order_items, t.shop_customers,
                                    t.shop_countries)


def revenue_forecast(spark: SparkSession, tables_dir: str, history_months: int | None = None) -> DataFrame:
    """Next-half USD revenue forecast per country from the monthly trend."""
    trend = monthly_usd_trend(spark, tables_dir)
    return rv.revenue_forecast(trend, history_months)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders arriving late per month of order date."""
    return rv.late_arrivals(Tables(spark, tables_dir).sales_orders)


def snapshot_restatement(spark: SparkSession, tables_dir: str, year: int = 2018,
                         cutoff: dt.datetime = dt.datetime(2018, 7, 5)) -> DataFrame:
    """How the first-half snapshot of ``year`` changes once orders arriving
    after ``cutoff`` are included."""
    t = Tables(spark, tables_dir)
    known = t.sales_orders.where(F.col("created_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    return rv.restatement(_snapshots(t, [year], known), _snapshots(t, [year]))


def quality_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store and return the count of sales rows breaking each data rule."""
    t = Tables(spark, tables_dir)
    report = sales_quality(t.sales_orders, t.order_items, t.shop_customers, t.shop_products,
                           t.fx_rates)
    path = target or f"{new_run_dir(spark, 'sales_quality')}/report"
    return store_table(report.coalesce(1), path)
