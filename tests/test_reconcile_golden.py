"""Hand-computed reconciliation cases and properties of the order totals."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import reconcile as rc
from ledgerlens.operators.ledger import reconcilable_lines
from ledgerlens.sources.tables import SCHEMAS

# One EUR transaction per order; lines on the offsetting accounts are added
# to every order and must not matter.
ACCOUNTS = [(1, "1100", "Accounts Receivable", "AcctRec"), (2, "2400", "Deferred Revenue", "DeferRevenue"),
            (3, "1010", "Bank", "Bank"), (4, "6150", "Fees", "Expense"), (5, "9999", None, "Expense")]
CURRENCIES = [(1, "EUR"), (2, "USD")]
# order letter -> (ledger line amounts on non-offsetting accounts, gateway (gross, currency) rows)
CASES = {
    "A": ([97, 3], [(100, "EUR")]),
    "B": ([3], [(100, "EUR")]),
    "C": ([50, 50], [(100, "EUR")]),
    "D": ([97, 3], [(100, "EUR"), (-100, "EUR")]),
    "E": ([97, 3], []),
    "F": ([], [(100, "EUR")]),
    "G": ([97, 3], [(100, "USD")]),
    "H": ([-3], [(100, "USD")]),
    "I": ([97, 3], [(None, "EUR")]),
}


def ref(letter: str) -> str:
    return f"{letter}000000001"


@pytest.fixture()
def inputs(spark):
    tx, lines, gw = [], [], []
    for i, (letter, (amounts, gateway)) in enumerate(sorted(CASES.items())):
        tid = 100 + i
        tx.append((tid, ref(letter), "Payment", 1, None, None))
        lines.append((tid, 1, 1, D("100.00"), None))
        lines.append((tid, 2, 2, D("-100.00"), None))
        lines.append((tid, 3, 5, D("999.00"), None))
        for j, amount in enumerate(amounts):
            lines.append((tid, 10 + j, 3 if j == 0 else 4, D(amount), None))
        for j, (gross, cur) in enumerate(gateway):
            g = None if gross is None else D(gross)
            gw.append((f"psp-{letter}-{j}", ref(letter), "Settled", cur, g, D(0), g, None, 1, "f1"))
    mk = spark.createDataFrame
    return {
        "accounts": mk(ACCOUNTS, SCHEMAS["ledger_accounts"]),
        "currencies": mk(CURRENCIES, SCHEMAS["ledger_currencies"]),
        "transactions": mk(tx, SCHEMAS["ledger_transactions"]),
        "lines": mk(lines, SCHEMAS["ledger_lines"]),
        "settlements": mk(gw, SCHEMAS["gateway_settlements"]),
    }


def _ledger(inputs):
    return reconcilable_lines(inputs["transactions"], inputs["lines"], inputs["accounts"])


def test_order_totals_golden(inputs):
    got = {r.order_ref: (r.ledger_amount, r.gateway_amount, r.difference)
           for r in rc.order_totals(_ledger(inputs), inputs["settlements"]).collect()}
    assert got == {
        ref("A"): (D(100), D(100), D(0)),
        ref("B"): (D(3), D(100), D(-97)),
        ref("C"): (D(50), D(100), D(-50)),
        ref("D"): (D(100), D(100), D(0)),
        ref("G"): (D(100), D(100), D(0)),
        ref("H"): (D(3), D(100), D(-97)),
        ref("I"): (D(100), None, None),
    }


def test_final_comparison_golden(inputs):
    ledger = _ledger(inputs)
    flagged = rc.discrepancies(rc.order_totals(ledger, inputs["settlements"]))
    review = rc.review_transactions(ledger, inputs["currencies"], flagged)
    rows = rc.final_comparison(review, inputs["settlements"], flagged).collect()
    got = {r.order_ref: (r.ledger_amount, r.gateway_amount, r.difference, r.currency_comparison)
           for r in rows}
    assert got == {
        ref("B"): (D(3), D(100), D(97), "Currency Match"),
        ref("C"): (D(50), D(100), D(50), "Currency Match"),
        ref("H"): (D(-3), D(100), D(103), "Please review currency info"),
    }


def test_missing_component_diagnosis(spark):
    # Ledger holds only the fee; the gateway has net and fee.
    mk = spark.createDataFrame
    flagged = mk([("X1", D(3), D(100), D(-97)), ("X2", D(97), D(100), D(-3)),
                  ("X3", D(5), D(100), D(-95))],
                 "order_ref string, ledger_amount decimal(38,2), gateway_amount decimal(38,2), "
                 "difference decimal(38,2)")
    gw = mk([(f"p{i}", r, "Settled", "EUR", D(100), D(3), D(97), None, 1, "f")
             for i, r in enumerate(["X1", "X2", "X3"])], SCHEMAS["gateway_settlements"])
    got = {r.order_ref: r.diagnosis for r in rc.missing_component(flagged, gw).collect()}
    assert got == {"X1": "fee_only", "X2": "net_only", "X3": "other"}


def test_totals_ignore_repeats_and_signs(inputs):
    ledger = _ledger(inputs)
    base = sorted(rc.order_totals(ledger, inputs["settlements"]).collect())
    doubled = inputs["settlements"].unionByName(inputs["settlements"])
    flipped = inputs["settlements"].withColumn("gross", -F.col("gross"))
    assert sorted(rc.order_totals(ledger, doubled).collect()) == base
    assert sorted(rc.order_totals(ledger, flipped).collect()) == base


def test_partial_match_matches_brute_force(spark):
    mk = spark.createDataFrame
    flagged = mk([("O1", D(30)), ("O2", D(50)), ("O3", D(40)), ("O4", D(7))],
                 "order_ref string, ledger_amount decimal(38,2)")
    rows = [("a", "O1", 10), ("b", "O1", 20), ("c", "O1", 5),   # 10 + 20
            ("d", "O2", 50), ("e", "O2", 25), ("f", "O2", 25),  # single 50
            ("g", "O3", 20), ("h", "O3", 30),                   # no 20 + 20 pair
            ("i", "O4", 3)]
    gw = mk([(p, o, "Settled", "EUR", D(v), D(0), D(v), None, 1, "f") for p, o, v in rows],
            SCHEMAS["gateway_settlements"])
    got = {r.order_ref: (r.candidates, r.rows_needed)
           for r in rc.partial_settlement_match(flagged, gw).collect()}
    assert got == {"O1": (3, 2), "O2": (3, 1), "O3": (2, None), "O4": (1, None)}


def test_amount_matching_pairs_copies(spark):
    mk = spark.createDataFrame
    accounts = mk([(3, "1010", "Bank", "Bank")], SCHEMAS["ledger_accounts"])
    tx = mk([(1, "O1", "Payment", 1, None, None), (2, "O1", "Payment", 1, None, None)],
            SCHEMAS["ledger_transactions"])
    # Split payment of two 50s in the ledger; the gateway has one 50 twice
    # (one re-sent copy of the same event) and a separate 70.
    lines = mk([(1, 1, 3, D(50), None), (2, 1, 3, D(50), None), (2, 1, 3, D(50), None)],
               SCHEMAS["ledger_lines"])
    gw = mk([("p1", "O1", "Settled", "EUR", D(50), D(0), D(50), None, 1, "f1"),
             ("p1", "O1", "Settled", "EUR", D(50), D(0), D(50), None, 2, "f2"),
             ("p2", "O1", "Settled", "EUR", D(70), D(0), D(70), None, 2, "f2")],
            SCHEMAS["gateway_settlements"])
    [row] = rc.amount_matching(tx, lines, accounts, gw).collect()
    assert (row.ledger_count, row.gateway_count, row.matched) == (2, 2, 1)
    assert (row.unmatched_ledger, row.unmatched_gateway) == (D(50), D(70))


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_have_no_cartesian_product_or_python(spark, sf001):
    from ledgerlens.jobs import JOBS
    for name in ("recon_final_comparison", "recon_partial_settlement_match", "sales_usd_summary",
                 "recon_amount_matching", "sales_decline_severity"):
        plan = plan_text(JOBS[name](spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_period_filter_reaches_scan(spark, sf001):
    from ledgerlens.jobs import JOBS
    plan = plan_text(JOBS["sales_paid_lines"](spark, sf001))
    pushed = [ln for ln in plan.splitlines() if ln.startswith("PushedFilters")]
    assert any("EqualTo(is_paid,1)" in ln and "GreaterThanOrEqual(exec_date,2018-01-01)" in ln
               and "LessThan(exec_date,2019-07-01)" in ln for ln in pushed)
    # Only the needed columns are read from the item table.
    assert "ReadSchema: struct<item_id:bigint,order_id:bigint,product_id:bigint," in plan


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from ledgerlens.jobs import JOBS
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(JOBS["recon_order_totals"](spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(JOBS["recon_order_totals"](spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
