"""Hand-computed revenue cases: two countries, one product priced 100."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.functions.expressions import first_half
from ledgerlens.operators import fx
from ledgerlens.operators import revenue as rv
from ledgerlens.sources.tables import SCHEMAS

d = dt.date
# order id -> (country id, date, currency, paid, item quantities)
ORDERS = {
    1: (1, d(2018, 1, 10), "EUR", 1, [1, 1]),
    2: (1, d(2019, 1, 10), "EUR", 1, [1, 1]),
    3: (1, d(2019, 6, 30), "EUR", 1, [1]),   # last day of the first half
    4: (1, d(2019, 7, 1), "EUR", 1, [1]),    # outside the period
    5: (1, d(2019, 1, 10), "EUR", 0, [1]),   # unpaid
    6: (1, d(2019, 2, 2), "EUR", 1, [1]),    # no rate that day
    7: (2, d(2018, 1, 10), "EUR", 1, [2]),
    8: (2, d(2019, 1, 10), "EUR", 1, [1]),
    9: (2, d(2019, 1, 10), "USD", 1, [1]),
}
RATES = [(d(2018, 1, 10), "EUR", D("0.80")), (d(2019, 1, 10), "EUR", D("1.25")),
         (d(2019, 6, 30), "EUR", D("1.25")), (d(2019, 7, 1), "EUR", D("1.25")),
         (d(2019, 1, 10), "USD", D("1"))]


@pytest.fixture()
def t(spark):
    mk = spark.createDataFrame
    orders, items = [], []
    item_id = 0
    for oid, (cust, day, cur, paid, qtys) in ORDERS.items():
        orders.append((oid, f"W{oid:09d}", cust, day, cur, paid, dt.datetime.combine(day, dt.time())))
        for q in qtys:
            item_id += 1
            items.append((item_id, oid, 7, "New", q, D(100), D(100 * q)))
    return {
        "orders": mk(orders, SCHEMAS["sales_orders"]),
        "items": mk(items, SCHEMAS["order_items"]),
        "customers": mk([(1, 1, "company", d(2017, 1, 1)), (2, 2, "company", d(2017, 1, 1))],
                        SCHEMAS["shop_customers"]),
        "countries": mk([(1, "Germany", "ROW"), (2, "Austria", "ROW")], SCHEMAS["shop_countries"]),
        "products": mk([(7, "Lumen Pro", "Tools")], SCHEMAS["shop_products"]),
        "rates": mk(RATES, SCHEMAS["fx_rates"]),
    }


def lines(t):
    return rv.paid_lines(t["orders"], t["items"], t["customers"], t["countries"], t["products"],
                         t["rates"])


def snapshots(t):
    ln = lines(t)
    return rv.period_snapshot(ln, first_half(2018)).unionByName(
        rv.period_snapshot(ln, first_half(2019)))


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_usd_summary(t):
    rows = by(rv.usd_summary(lines(t)).collect(), "country")
    g, a = rows[("Germany",)], rows[("Austria",)]
    assert (g.orders_base, g.quantity_base, g.orders_cur, g.quantity_cur) == (2, 2, 3, 3)
    assert (g.sales_usd_base, g.sales_usd_cur) == pytest.approx((250.0, 240.0))
    assert (a.orders_base, a.quantity_base, a.orders_cur, a.quantity_cur) == (1, 2, 2, 2)
    assert (a.sales_usd_base, a.sales_usd_cur) == pytest.approx((250.0, 180.0))


def test_fx_rate_change_averages_the_filler_zero(t):
    [row] = rv.fx_rate_change(lines(t)).collect()
    assert (row.region, row.currency) == ("ROW", "EUR")
    assert (row.rate_base, row.rate_cur, row.rate_change_pct) == pytest.approx((0.40, 0.625, 56.25))


def test_snapshot_counts_orders_not_items(t):
    base = by(rv.period_snapshot(lines(t), first_half(2018)).collect(), "country")
    assert (base[("Germany",)].orders, base[("Germany",)].quantity, base[("Germany",)].sales) == \
        (1, 2, D(200))
    assert (base[("Austria",)].orders, base[("Austria",)].quantity, base[("Austria",)].sales) == \
        (1, 2, D(200))


def test_product_revenue_cur(t):
    rows = by(rv.product_revenue(snapshots(t)).where("period_year = 2019").collect(),
              "country", "currency")
    assert {k: r.revenue for k, r in rows.items()} == {
        ("Germany", "EUR"): D(300), ("Austria", "EUR"): D(100), ("Austria", "USD"): D(100)}


def test_country_change_joins_on_country_only(t):
    rows = by(rv.country_change(snapshots(t)).collect(), "country", "currency")
    got = {k: (r.revenue_cur, r.revenue_base, r.difference, r.difference_pct) for k, r in rows.items()}
    assert got == {("Germany", "EUR"): (D(300), D(200), D(100), 50.0),
                   ("Austria", "EUR"): (D(100), D(200), D(-100), -50.0),
                   ("Austria", "USD"): (D(100), D(200), D(-100), -50.0)}


def test_product_changes_for_austria(t):
    change = by(rv.product_revenue_change(snapshots(t), countries=["Austria"]).collect(), "currency")
    assert (change[("EUR",)].revenue_cur, change[("EUR",)].revenue_base,
            change[("EUR",)].revenue_difference) == (D(100), D(200), D(-100))
    assert (change[("USD",)].revenue_cur, change[("USD",)].revenue_base,
            change[("USD",)].revenue_difference) == (D(100), D(0), D(100))
    deltas = by(rv.product_metric_deltas(snapshots(t), countries=["Austria"]).collect(), "currency")
    assert (deltas[("EUR",)].revenue_difference, deltas[("EUR",)].orders_difference,
            deltas[("EUR",)].quantity_difference) == (D(-100), 0, -1)
    assert (deltas[("USD",)].revenue_difference, deltas[("USD",)].orders_difference,
            deltas[("USD",)].quantity_difference) == (D(100), 1, 1)


def test_volume_revenue_divergence(t):
    rows = rv.volume_revenue_divergence(rv.usd_summary(lines(t))).collect()
    assert [(r.country, r.orders_difference, r.quantity_difference) for r in rows] == \
        [("Germany", 1, 1)]
    assert rows[0].sales_usd_difference == pytest.approx(-10.0)


def test_conversion_check(t):
    got = {(r.currency, r.status): r.orders
           for r in fx.conversion_check(t["orders"], t["rates"]).collect()}
    assert got == {("EUR", "ok"): 5, ("EUR", "missing_rate"): 1, ("USD", "ok"): 1}


def test_fx_attribution(t):
    rows = by(rv.fx_attribution(lines(t)).collect(), "country", "currency")
    g = rows[("Germany", "EUR")]
    assert (g.usd_change, g.fx_effect, g.business_effect) == pytest.approx((-10, -135, 125))
    a = rows[("Austria", "EUR")]
    assert (a.usd_change, a.fx_effect, a.business_effect) == pytest.approx((-170, -45, -125))
    u = rows[("Austria", "USD")]
    assert u.usd_change == pytest.approx(100) and u.fx_effect is None and u.business_effect is None


def test_decline_severity_marks(spark):
    change = spark.createDataFrame(
        [("X", "p1", "EUR", D(0), D(100), D(-100)), ("X", "p2", "EUR", D(0), D(40), D(-40)),
         ("X", "p3", "EUR", D(10), D(0), D(10)), ("X", "p4", "EUR", D(50), D(100), D(-50))],
        "country string, product string, currency string, revenue_cur decimal(38,2), "
        "revenue_base decimal(38,2), revenue_difference decimal(38,2)")
    got = {r["product"]: r.severity for r in rv.decline_severity(change).collect()}
    assert got == {"p1": "high", "p2": "low", "p3": "none", "p4": "high"}


def test_filled_rates_carry_forward(spark):
    rates = spark.createDataFrame(
        [(d(2019, 1, 1), "EUR", D("1.1")), (d(2019, 1, 3), "EUR", D("1.2")),
         (d(2019, 1, 3), "EUR", D("1.3")),  # conflicting: counts as missing
         (d(2019, 1, 4), "EUR", D("0")),    # invalid
         (d(2019, 1, 5), "EUR", None), (d(2019, 1, 2), "GBP", D("0.9")),
         (d(2019, 1, 6), "USD", None)], SCHEMAS["fx_rates"])
    got = {(r.currency, r.rate_date): (r.rate, r.filled) for r in fx.filled_rates(rates).collect()}
    assert got[("EUR", d(2019, 1, 1))] == (D("1.1"), False)
    for day in (2, 3, 4, 5, 6):
        assert got[("EUR", d(2019, 1, day))] == (D("1.1"), True)
    assert got[("GBP", d(2019, 1, 2))] == (D("0.9"), False)
    assert got[("GBP", d(2019, 1, 6))] == (D("0.9"), True)
    assert ("GBP", d(2019, 1, 1)) not in got
    assert not any(c == "USD" for c, _ in got)
