"""Finance jobs on small made-up tables whose results are worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from ledgerlens.operators.fx import exchange_gains
from ledgerlens.operators.gateway import fee_tariffs, off_tariff_events
from ledgerlens.operators.open_payments import unreferenced_matches
from ledgerlens.operators.revenue import revenue_bridge
from ledgerlens.plans import reconciliation
from ledgerlens.sources.tables import SCHEMAS

ACCOUNTS = [(1, "1100", "Accounts Receivable", "AcctRec"), (2, "2400", "Deferred Revenue", "DeferRevenue"), (3, "1010", "Main Bank", "Bank"),
            (4, "6150", "Payment Processor Fees", "Expense"), (5, "7000", "Realized FX Gain/Loss", "OthIncome"), (6, "9999", None, None)]
CURRENCIES = [(1, "EUR"), (2, "USD"), (3, None)]
HEADER = "Psp Reference,Merchant Reference,Type,Booking Date,Currency,Gross,Fee,Net"


def day(n: int) -> dt.date:
    return dt.date(2019, 1, 1) + dt.timedelta(days=n)


def noon(n: int) -> dt.datetime:
    return dt.datetime(2019, 1, 1, 12) + dt.timedelta(days=n)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def event(psp, ref, gross, fee=0, currency="EUR", at=0, kind="Settled", batch=1):
    return psp, ref, kind, currency, D(gross), D(fee), D(gross) - D(fee), noon(at), batch, f"file {batch}"


def payment(tid, ref, gross, fee=0, currency=1, at=0, kind="Payment"):
    """A transaction and its lines: the receivable is taken off, the bank and the fees are added."""
    lines = [(tid, 1, 1, -D(gross), None), (tid, 2, 3, D(gross) - D(fee), None), (tid, 3, 4, D(fee), None)]
    return (tid, ref, kind, currency, day(at), noon(at)), lines


def ledger(spark, *payments):
    heads, lines = zip(*payments)
    lines = [x for own in lines for x in own]
    return table(spark, "ledger_transactions", heads), table(spark, "ledger_lines", lines + lines[:3])  # some lines are there twice


def test_review_of_a_resent_a_new_and_a_bad_line(spark, scratch):
    heads, lines = ledger(spark, payment(1, "A", 100, 3), payment(2, "B", 50, 2), payment(3, "C", 20, 1))
    settled = [event("a", "A", 100, 3), event("b", "B", 50, 2)]
    export = [HEADER, "b,B,Settled,2019-01-02 10:00:00,USD,60.00,2.00,58.00", "c,C,Settled,2019-01-02 10:00:00,EUR,25.00,1.00,24.00",
              "a,A,Settled,2019-01-02 10:00:00,EUR,1,00,0.00,1.00"]
    made = {"ledger_transactions": heads, "ledger_lines": lines, "ledger_accounts": table(spark, "ledger_accounts", ACCOUNTS),
            "ledger_currencies": table(spark, "ledger_currencies", CURRENCIES), "gateway_settlements": table(spark, "gateway_settlements", settled),
            "gateway_report_lines": table(spark, "gateway_report_lines", [("new.csv", n, x) for n, x in enumerate(export, 1)])}
    for name, rows in made.items():
        rows.write.parquet(f"{scratch}/in/{name}.parquet")
    found = reconciliation.finance_review_run(spark, f"{scratch}/in", f"{scratch}/out")
    # A agrees; B was sent again with another amount and currency; C is new.
    assert [tuple(r) for r in found.collect()] == [
        ("B", 2, "Payment", "EUR", D(50), "USD", D(60), D(10), "Please review currency info"),
        ("C", 3, "Payment", "EUR", D(20), "EUR", D(25), D(5), "Currency Match")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/discrepancies").orderBy("order_ref").collect()] == [
        ("B", D(50), D(60), D(-10)), ("C", D(20), D(25), D(-5))]
    # The next run goes on with the same table: B is corrected, C's line is withdrawn.
    corrected = table(spark, "gateway_report_lines", [("new.csv", 1, HEADER), ("new.csv", 2, "b,B,Settled,2019-01-02 10:00:00,EUR,50.00,2.00,48.00")])
    for name, rows in (made | {"gateway_report_lines": corrected}).items():
        rows.write.parquet(f"{scratch}/next/{name}.parquet")
    again = reconciliation.finance_review_run(spark, f"{scratch}/next", f"{scratch}/out2", settlement_table=f"{scratch}/out/settlements", delivery_no=2)
    assert again.count() == 0


def test_unreferenced_matches_equal_brute_force(spark):
    rng = random.Random(4)
    amounts = [10] * 20 + [*range(20, 60)]
    refs = [None, "", " ", *(f"r{i}" for i in range(60))]
    events = [event(f"p{i}", rng.choice(refs), rng.choice(amounts), at=rng.randrange(40), currency=rng.choice(["EUR", "EUR", "EUR", "USD", None]),
                    kind=rng.choice(["Settled", "Settled", "Refunded"])) for i in range(300)]
    payments = [payment(i, rng.choice([None, None, *(f" R{i} " for i in range(30, 90))]), rng.choice(amounts), currency=rng.choice([1, 1, 1, 2, 3, None]),
                        at=rng.randrange(40), kind=rng.choice(["Payment", "Journal", "Invoice"])) for i in range(300)]
    heads, lines = ledger(spark, *payments)
    found = unreferenced_matches(table(spark, "gateway_settlements", events), heads, lines, table(spark, "ledger_accounts", ACCOUNTS),
                                 table(spark, "ledger_currencies", CURRENCIES)).collect()
    plain = lambda ref: (ref or "").strip().upper() or None
    settled = [e for e in events if e[2] == "Settled"]
    entries = [(h, -own[0][3]) for h, own in payments if h[2] != "Invoice"]
    paid, known = {plain(h[1]) for h, _ in entries if h[2] == "Payment"} - {None}, {plain(e[1]) for e in settled} - {None}
    events, entries = [e for e in settled if plain(e[1]) not in paid], [x for x in entries if plain(x[0][1]) not in known]
    symbol = dict(CURRENCIES)
    fits = lambda e, h, amount: amount == e[4] and e[3] and symbol.get(h[3]) == e[3] and abs((e[7].date() - h[4]).days) <= 3
    candidates = {e[0]: [h[0] for h, amount in entries if fits(e, h, amount)] for e in events}
    rivals = {h[0]: sum(bool(fits(e, h, amount)) for e in events) for h, amount in entries}
    assert {r.psp_reference: (r.candidates, r.transaction_id) for r in found} == {
        p: (len(c), c[0] if len(c) == 1 and rivals[c[0]] == 1 else None) for p, c in candidates.items()}
    named = [r.transaction_id for r in found if r.transaction_id is not None]
    assert len(found) == len(events) and len(named) == len(set(named)) > 3


def test_posted_and_correction_balance_and_both_parts_are_stored(spark, data_root, scratch):
    found = reconciliation.correction_run(spark, f"{data_root}/sf0.01", scratch)
    review = reconciliation.manual_review(spark, scratch)
    flagged = spark.read.parquet(f"{scratch}/discrepancies")
    assert found.count() and review.count() and not review.join(found, "order_ref").count()
    assert review.join(flagged, "order_ref").count() == review.count()
    complete = found.groupBy("order_ref").agg({"*": "count", "expected": "sum"}).where("`count(1)` = 3")
    assert complete.count() and complete.where("`sum(expected)` <> 0").count() == 0


@pytest.mark.parametrize("booked, other_day, expected", [
    ([-20], 1, (120.0, 100.0, 20.0, D(20), "agrees")), ([-15, -4], 1, (120.0, 100.0, 20.0, D(19), "differs")),
    ([], 1, (120.0, 100.0, 20.0, None, "not_booked")), ([5], -9, (None, 100.0, None, D(-5), "unknown"))])
def test_each_status_of_an_exchange_gain(spark, booked, other_day, expected):
    """60 EUR are worth 120 USD when the gateway settles them; 100 USD were posted."""
    heads, lines = ledger(spark, payment(1, "A", 100, currency=2))
    adjustments = [(i, 1, "A", 5, 2, D(0), D(x), day(3), None) for i, x in enumerate(booked)] * 2 + [(99, 1, "A", 4, 2, D(0), D(7), day(3), None)]
    filled = spark.createDataFrame([(day(0), "USD", D(1)), (day(1), "USD", D(1)), (day(1), "EUR", D("0.5"))], "rate_date date, currency string, rate decimal(12,6)")
    orders = spark.createDataFrame([("A", True)], "order_ref string, in_review boolean")
    found = exchange_gains(orders, table(spark, "gateway_settlements", [event("a", "A", 60, at=other_day)]), heads, lines, table(spark, "ledger_accounts", ACCOUNTS),
                           table(spark, "ledger_currencies", CURRENCIES), table(spark, "ledger_adjustments", adjustments), filled)
    assert [tuple(r) for r in found.collect()] == [("A", True, *expected)]


def test_bridge_of_one_country(spark):
    """Two products that both can be compared, at 2 EUR for a USD before and 1 EUR after, and one that is new."""
    base, cur = dt.date(2018, 2, 1), dt.date(2019, 2, 1)
    orders = [(1, "a", 1, base, "EUR", 1, None), (2, "b", 1, cur, "EUR", 1, None), (3, "c", 1, cur, "EUR", 0, None)]
    items = [(1, 1, 10, "New", 10, D(0), D(200)), (2, 1, 11, "New", 10, D(0), D(20)),  # 100 and 10 USD
             (3, 2, 10, "New", 5, D(0), D(120)), (4, 2, 11, "New", 25, D(0), D(50)), (5, 2, 12, None, 1, D(0), D(7)), (6, 3, 10, "New", 99, D(0), D(99))]
    filled = spark.createDataFrame([(base, "EUR", D(2)), (cur, "EUR", D(1))], "rate_date date, currency string, rate decimal(12,6)")
    found = revenue_bridge(
        table(spark, "sales_orders", orders), table(spark, "order_items", items + items[:1]), table(spark, "shop_customers", [(1, 1, "x", base)]),
        table(spark, "shop_countries", [(1, "Home", "US")]), table(spark, "shop_products", [(i, "p", "f") for i in (10, 11, 12)]), filled).collect()
    # 110 USD; 30 pieces instead of 20: 165; of which fewer dear ones: 100*5/10 + 10*25/10 = 75; at new prices: 100*120/200 + 10*50/20 = 85; at new rates: 170.
    assert [tuple(r) for r in found] == [("Home", 110.0, 177.0, 67.0, 55.0, -90.0, 10.0, 85.0, 7.0)]


def test_tariff_that_explains_most_fees(spark):
    """2 % and 10 cents, but for one overcharged payment and one that is a cent off."""
    grosses = [D("10.25"), D("-10.25"), D("99.99"), D("37.10"), D("5.00"), D("60.00"), D("12.00")]
    events = [(f"p{i}", "A", "Settled", "EUR", g, (g * 2 / 100).quantize(D("0.01"), "ROUND_HALF_UP") + D("0.10"), D(0), noon(0), 1, "f") for i, g in enumerate(grosses)]
    events += [("over", "A", "Settled", "EUR", D(100), D("3.10"), D(0), noon(0), 1, "f"), ("cent", "A", "Settled", "EUR", D(100), D("2.11"), D(0), noon(0), 1, "f")]
    rows = table(spark, "gateway_settlements", events)
    tariffs = fee_tariffs(rows)
    assert [tuple(r) for r in tariffs.collect()] == [("EUR", D("2.0"), D("0.10"))]
    assert [(r.psp_reference, r.expected_fee, r.overcharge) for r in off_tariff_events(rows, tariffs).collect()] == [("over", D("2.10"), D("1.00"))]
