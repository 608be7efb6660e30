"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from ledgerlens.jobs import JOBS


def quantile_ok(values, q, v) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gross_quantiles(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{path}/gateway_settlements.parquet").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        if r.currency is not None and r.gross is not None:
            groups[(r.currency, r.record_type)].append(r.gross)
    got = JOBS["gateway_gross_quantiles"](spark, path).collect()
    assert {(r.currency, r.record_type) for r in got} == set(groups)
    for r in got:
        values = groups[(r.currency, r.record_type)]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert quantile_ok(values, q, v), (r, q)


def test_order_value_quantiles(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet").collect()
         for n in ("sales_orders", "order_items", "shop_customers", "shop_countries")}
    items = {}
    for r in t["order_items"]:
        items[r.item_id] = r
    value = collections.defaultdict(list)
    for r in items.values():
        if r.amount_total is not None:
            value[r.order_id].append(r.amount_total)
    cust = {r.customer_id: r.country_id for r in t["shop_customers"]}
    ctry = {r.country_id: r.name for r in t["shop_countries"]}
    groups = collections.defaultdict(list)
    for o in t["sales_orders"]:
        if o.is_paid == 1 and o.order_id in value and cust.get(o.customer_id) in ctry:
            groups[(ctry[cust[o.customer_id]], o.currency.strip().upper())].append(
                sum(value[o.order_id]))
    got = JOBS["sales_order_value_quantiles"](spark, sf001).collect()
    assert {(r.country, r.currency) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.country, r.currency)]
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert quantile_ok(vals, q, v), (r, q)


def test_distinct_customers_estimate(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/sales_orders.parquet").collect()
    cust = {r.customer_id: r.country_id
            for r in spark.read.parquet(f"{sf001}/shop_customers.parquet").collect()}
    ctry = {r.country_id: r.name
            for r in spark.read.parquet(f"{sf001}/shop_countries.parquet").collect()}
    exact = collections.defaultdict(set)
    for o in orders:
        if o.is_paid == 1 and cust.get(o.customer_id) in ctry:
            exact[(ctry[cust[o.customer_id]], dt.date(o.exec_date.year, o.exec_date.month, 1))].add(
                o.customer_id)
    got = {(r.country, r.month): r.customers
           for r in JOBS["sales_distinct_customers_approx"](spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        n = len(ids)
        assert abs(got[key] - n) <= (2 if n < 40 else 0.05 * n), key


def test_hot_references(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{path}/gateway_settlements.parquet").collect()
    counts = collections.Counter(r.order_ref for r in rows if r.order_ref is not None)
    n = sum(counts.values())
    got = {r.order_ref: (r.rows, r.share) for r in JOBS["settlement_hot_references"](spark, path).collect()}
    must = {k for k, c in counts.items() if c >= 0.01 * n}
    may = {k for k, c in counts.items() if c >= 0.005 * n}
    assert must <= set(got) <= may
    for k, (rows_, share) in got.items():
        assert abs(rows_ - counts[k]) <= 0.001 * n
        assert share == pytest.approx(rows_ / n)


def test_forecast_has_a_row_per_country(spark, sf001):
    trend = JOBS["sales_monthly_usd_trend"](spark, sf001)
    forecast = JOBS["sales_revenue_forecast"](spark, sf001).collect()
    assert {r.country for r in forecast} == {r.country for r in trend.select("country").distinct().collect()}
    assert all(r.forecast_half_start == dt.date(2020, 1, 1) for r in forecast)
    assert all(r.forecast_usd >= 0 for r in forecast)


def test_forecast_recovers_a_linear_trend(spark):
    from ledgerlens.operators.revenue import revenue_forecast
    # A made-up trend growing by 10 a month from 100.
    months = [dt.date(2019, m, 1) for m in range(1, 13)]
    trend = spark.createDataFrame([(m, "X", 1, 100.0 + 10 * i) for i, m in enumerate(months)],
                                  "month date, country string, orders long, sales_usd double")
    [r] = revenue_forecast(trend).collect()
    assert r.slope_per_month == pytest.approx(10.0)
    # Next half: months 13..18 of the line, 220 .. 270.
    assert r.forecast_usd == pytest.approx(sum(100.0 + 10 * i for i in range(12, 18)))
