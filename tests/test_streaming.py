"""Streaming jobs: final results equal the batch answers, across restarts.

Inputs are made up for the tests and land as files in a folder between runs;
every second run resumes from the first run's checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlens.operators.gateway import latest_per_reference
from ledgerlens.sources.gateway_csv import parse_report_lines
from ledgerlens.sources.tables import SCHEMAS, Tables
from ledgerlens.streaming.daily_orders import closed_totals, daily_paid_orders
from ledgerlens.streaming.incremental import IncrementalReconciler
from ledgerlens.streaming.payment_matching import payment_matching_feed, window_match_counts
from ledgerlens.streaming.settlement_feed import (
    StreamPaths,
    _changed_sums,
    batch_fee_rates,
    dedup_settlement_feed,
    fee_alerts,
    fee_rate_alert_feed,
    ingest_export_files,
    quarantined_lines,
)


def land_parquet(df, landing: str) -> None:
    """Append one file to the landing folder (each call lands later than the last)."""
    df.coalesce(1).write.mode("append").parquet(landing)


def paths(scratch: str) -> StreamPaths:
    return StreamPaths(f"{scratch}/checkpoint", f"{scratch}/out")


def test_export_ingest_exactly_once(spark, scratch, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/gateway_report_lines.parquet").collect()
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    text = "\n".join(r.line for r in sorted(lines, key=lambda r: r.line_no))
    header = next(r.line for r in lines if r.line_no == 1)
    data = [r.line for r in sorted(lines, key=lambda r: r.line_no) if r.line_no > 1]
    half = len(data) // 2
    files = {"exp_1.csv": text,
             "exp_2.csv": "\n".join([header] + data[:half]),
             "exp_3.csv": "\n".join([header] + data[half:] + ["9,bad,line"])}
    p = paths(scratch)
    for i, (name, body) in enumerate(sorted(files.items())):
        with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
        os.utime(f"{landing}/{name}", (1_000_000_000 + i, 1_000_000_000 + i))
        if i == 1:
            ingest_export_files(spark, landing, p)
    staged = ingest_export_files(spark, landing, p)
    staged = ingest_export_files(spark, landing, p)  # nothing new: no change
    expected_lines = [(n, i + 1, ln) for n, body in files.items()
                      for i, ln in enumerate(body.split("\n"))]
    expected = parse_report_lines(spark.createDataFrame(expected_lines,
                                                        SCHEMAS["gateway_report_lines"]))
    assert sorted(map(tuple, staged.collect()), key=str) == \
        sorted(map(tuple, expected.rows.collect()), key=str)
    assert sorted(map(tuple, quarantined_lines(spark, p.output).collect()), key=str) == \
        sorted(map(tuple, expected.quarantine.collect()), key=str)


def settlement_rows(spark, batches):
    rows = []
    for b, events in batches.items():
        for psp, ref, fee, gross in events:
            rows.append((psp, ref, "Settled", "EUR", D(gross), D(fee), D(gross) - D(fee),
                         dt.datetime(2019, 1, b), b, f"report_{b:04d}.csv"))
    return spark.createDataFrame(rows, SCHEMAS["gateway_settlements"])


def test_dedup_feed_latest_batch_wins(spark, scratch):
    landing = f"{scratch}/landing"
    batches = {1: [("p1", "A", "3.00", "100"), ("p2", "B", "3.00", "100")],
               2: [("p2", "B", "2.50", "100"), ("p3", "C", "1.00", "10")],
               3: [("p3", "C", "1.50", "10"), ("p4", "D", "1.00", "10")]}
    p = paths(scratch)
    for b in (1, 2):
        land_parquet(settlement_rows(spark, {b: batches[b]}), landing)
    dedup_settlement_feed(spark, landing, p)
    land_parquet(settlement_rows(spark, {3: batches[3]}), landing)
    got = dedup_settlement_feed(spark, landing, p)
    expected = latest_per_reference(settlement_rows(spark, batches)).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert {r.psp_reference: r.fee for r in got.collect()}["p2"] == D("2.50")


def test_fee_alert_feed(spark, scratch):
    landing = f"{scratch}/landing"
    batches = {b: [(f"p{b}", "A", "3.00", "100")] for b in range(1, 7)}
    batches[6] = [("p6", "A", "6.00", "100")]   # fee rate jumps from 3% to 6%
    p = paths(scratch)
    for b in range(1, 7):
        land_parquet(settlement_rows(spark, {b: batches[b]}), landing)
        if b == 3:
            fee_rate_alert_feed(spark, landing, p)
    got = fee_rate_alert_feed(spark, landing, p).collect()
    expected = fee_alerts(batch_fee_rates(latest_per_reference(settlement_rows(spark, batches))))
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected.collect()))
    assert [(r.batch_number, round(r.fee_rate, 4), round(r.baseline_rate, 4)) for r in got] == \
        [(6, 0.06, 0.03)]


def test_fee_changes_are_found_without_a_call_for_each_event(spark, scratch, capsys):
    land_parquet(settlement_rows(spark, {1: [("p1", "A", "3.00", "100")]}), scratch)
    feed = spark.readStream.schema(SCHEMAS["gateway_settlements"]).parquet(scratch)
    _changed_sums(feed.selectExpr("psp_reference", "batch_number", "source_file", "currency", "1L AS fee_cents", "1L AS gross_cents")).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_fee_alerts_after_a_stop_before_the_last_commit(spark, scratch):
    landing, p = f"{scratch}/landing", paths(scratch)
    for b in range(1, 8):  # made-up batches: the rate doubles in the sixth
        land_parquet(settlement_rows(spark, {b: [(f"p{b}", "A", "6.00" if b == 6 else "3.00", "100")]}), landing)
    first = sorted(map(tuple, fee_rate_alert_feed(spark, landing, p).collect()))
    commits = f"{p.checkpoint}/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert first and sorted(map(tuple, fee_rate_alert_feed(spark, landing, p).collect())) == first


def test_daily_orders_lateness(spark, scratch):
    landing = f"{scratch}/landing"
    d = dt.date

    def order(oid, day, created, paid=1, cur="EUR"):
        return (oid, f"W{oid}", 1, day, cur, paid, created)

    orders = [order(1, d(2019, 1, 1), dt.datetime(2019, 1, 1, 9)),
              order(2, d(2019, 1, 1), dt.datetime(2019, 1, 20), cur="eur "),
              order(3, d(2019, 1, 1), dt.datetime(2019, 2, 1)),          # 31 days late: dropped
              order(4, d(2019, 1, 2), dt.datetime(2019, 1, 2), paid=0),  # unpaid
              order(5, d(2019, 1, 2), dt.datetime(2019, 1, 2))]
    items = spark.createDataFrame(
        [(1, 1, 7, "New", 1, D(10), D(10)), (1, 1, 7, "New", 1, D(10), D(10)),
         (2, 2, 7, "New", 1, D(5), None), (3, 2, 7, "New", 1, D(5), D(5)),
         (4, 3, 7, "New", 1, D(5), D(5))], SCHEMAS["order_items"])
    p = paths(scratch)
    schema = SCHEMAS["sales_orders"]
    land_parquet(spark.createDataFrame(orders[:2], schema), landing)
    daily_paid_orders(spark, landing, items, p)
    # Orders of June are delivered before the rest of January's.
    land_parquet(spark.createDataFrame([order(6, d(2019, 6, 1), dt.datetime(2019, 6, 1))], schema), landing)
    daily_paid_orders(spark, landing, items, p)
    appended = closed_totals(spark, p.output)
    assert sorted(map(tuple, appended.collect())) == [(d(2019, 1, 1), "EUR", 2, 3, D("15.00"))]
    land_parquet(spark.createDataFrame(orders[2:], schema), landing)
    got = daily_paid_orders(spark, landing, items, p)
    assert sorted(map(tuple, got.collect())) == [
        (d(2019, 1, 1), "EUR", 2, 3, D("15.00")),
        (d(2019, 1, 2), "EUR", 1, 0, D("0.00")),
        (d(2019, 6, 1), "EUR", 1, 0, D("0.00"))]


def test_payment_matching_feed(spark, scratch):
    d = dt.date
    tx = spark.createDataFrame(
        [(1, "A", "Payment", 1, d(2019, 1, 10), dt.datetime(2019, 1, 10)),
         (2, "A", "Payment", 1, d(2019, 1, 20), dt.datetime(2019, 1, 20)),
         (3, "B", "Payment", 1, d(2019, 1, 10), dt.datetime(2019, 1, 10)),
         (4, "A", "Invoice", 1, d(2019, 1, 10), dt.datetime(2019, 1, 10)),
         (5, "C", "Payment", 1, d(2019, 3, 1), dt.datetime(2019, 3, 1))],
        SCHEMAS["ledger_transactions"])

    def ev(psp, ref, day, batch=1, kind="Settled"):
        return (psp, ref, kind, "EUR", D(1), D(0), D(1), dt.datetime.combine(day, dt.time(12)),
                batch, f"f{batch}")

    gw = spark.createDataFrame(
        [ev("e1", "A", d(2019, 1, 7)), ev("e2", "A", d(2019, 1, 13)), ev("e3", "A", d(2019, 1, 14)),
         ev("e1", "A", d(2019, 1, 7), 2),                 # re-sent copy: counted once
         ev("e4", "A", d(2019, 1, 11), 1, "Refunded"),    # not a settlement
         ev("e5", "B", d(2019, 1, 9)), ev("e5", "B", d(2019, 1, 25), 2),  # copy on another day
         ev("e6", "C", d(2019, 3, 1))], SCHEMAS["gateway_settlements"])
    tx_landing, gw_landing = f"{scratch}/tx", f"{scratch}/gw"
    p = paths(scratch)
    land_parquet(tx.where(F.col("tran_date") < d(2019, 2, 1)), tx_landing)
    land_parquet(gw.where(F.col("booking_time") < dt.datetime(2019, 2, 1)), gw_landing)
    payment_matching_feed(spark, tx_landing, gw_landing, p)
    land_parquet(tx.where(F.col("tran_date") >= d(2019, 2, 1)), tx_landing)
    land_parquet(gw.where(F.col("booking_time") >= dt.datetime(2019, 2, 1)), gw_landing)
    got = {r.transaction_id: (r.matched_events, r.matched)
           for r in payment_matching_feed(spark, tx_landing, gw_landing, p).collect()}
    assert got == {1: (2, True), 2: (0, False), 3: (1, True), 5: (1, True)}


def test_window_counts_match_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    from ledgerlens.streaming.payment_matching import ledger_payments, settled_events
    pays = ledger_payments(t.ledger_transactions)
    evs = settled_events(t.gateway_settlements)
    got = {r.transaction_id: r.matched_events for r in window_match_counts(pays, evs).collect()}
    by_ref = {}
    for e in evs.distinct().collect():
        by_ref.setdefault(e.order_ref, []).append(e)
    for p in pays.collect():
        want = {e.psp_reference for e in by_ref.get(p.order_ref, [])
                if abs((e.day - p.tran_date).days) <= 3}
        assert got[p.transaction_id] == len(want)


def test_incremental_refresh_equals_full_run(spark, scratch, sf001):
    from ledgerlens.jobs import JOBS
    t = Tables(spark, sf001)
    rec = IncrementalReconciler(spark, t, f"{scratch}/state")
    rec.refresh(dt.datetime(2018, 6, 30), 20)
    rec.refresh(dt.datetime(2019, 3, 31), 60)
    first = sorted(map(tuple, rec.refresh().collect()))
    again = sorted(map(tuple, rec.refresh().collect()))  # nothing new
    full = sorted(map(tuple, JOBS["recon_order_totals"](spark, sf001).collect()))
    assert first == full and again == full


def test_window_counts_hot_order_brute_force(spark):
    """One order holds most rows; events re-sent on nearby days count once."""
    import random
    rng = random.Random(7)
    d0 = dt.date(2019, 1, 1)
    pays = [(i, "HOT" if i % 4 else f"O{i % 3}", d0 + dt.timedelta(days=rng.randrange(40)))
            for i in range(400)]
    evs = []
    for j in range(300):
        ref = "HOT" if j % 5 else f"O{j % 3}"
        day = d0 + dt.timedelta(days=rng.randrange(40))
        evs.append((f"e{j}", ref, day))
        if j % 3 == 0:   # re-sent with another booking day, sometimes in the same window
            evs.append((f"e{j}", ref, day + dt.timedelta(days=rng.choice([1, 2, 5, 9]))))
        if j % 7 == 0:   # exact repeat
            evs.append((f"e{j}", ref, day))
    p_df = spark.createDataFrame(pays, "transaction_id bigint, order_ref string, tran_date date")
    e_df = spark.createDataFrame(evs, "psp_reference string, order_ref string, day date")
    got = {r.transaction_id: (r.matched_events, r.matched)
           for r in window_match_counts(p_df, e_df).collect()}
    for tid, ref, day in pays:
        want = {psp for psp, r, d in evs if r == ref and abs((d - day).days) <= 3}
        assert got[tid] == (len(want), len(want) > 0)
    assert len(got) == len(pays)


def test_a_closed_day_is_appended_again_only_for_orders_delivered_late(spark, scratch):
    landing, p, d = f"{scratch}/landing", paths(scratch), dt.date

    def deliver(*orders):  # made-up orders: id, day, moment of creation
        rows = [(oid, f"W{oid}", 1, day, "EUR", 1, created) for oid, day, created in orders]
        land_parquet(spark.createDataFrame(rows, SCHEMAS["sales_orders"]), landing)
        return {r.exec_date: r.orders for r in daily_paid_orders(spark, landing, items, p).collect()}

    items = spark.createDataFrame([], SCHEMAS["order_items"])
    deliver((1, d(2019, 1, 1), dt.datetime(2019, 1, 1)), (2, d(2019, 1, 2), dt.datetime(2019, 1, 2)))
    deliver((3, d(2019, 3, 1), dt.datetime(2019, 3, 1)))
    got = deliver((4, d(2019, 1, 1), dt.datetime(2019, 1, 5)), (1, d(2019, 1, 1), dt.datetime(2019, 1, 1)))
    assert got == {d(2019, 1, 1): 2, d(2019, 1, 2): 1, d(2019, 3, 1): 1}
    written = spark.read.parquet(f"{p.output}/totals").groupBy("exec_date").count().collect()
    assert {r.exec_date: r["count"] for r in written} == {d(2019, 1, 1): 2, d(2019, 1, 2): 1}


def test_an_event_sent_again_much_later_corrects_its_old_batch(spark, scratch):
    landing, p = f"{scratch}/landing", paths(scratch)
    batches = {b: [(f"p{b}", "A", "3.00", "100"), (f"q{b}", "B", "3.00", "100")] for b in range(1, 8)}
    batches[5][0] = ("p5", "A", "5.00", "100")   # made-up fee that the last batch corrects
    batches[9] = [("p5", "A", "3.00", "100"), ("p1", "A", "3.00", "100")]
    for b, events in batches.items():
        land_parquet(settlement_rows(spark, {b: events}), landing)
        got = fee_rate_alert_feed(spark, landing, p, files_per_trigger=2) if b in (7, 9) else None
        if b == 7:
            assert [r.batch_number for r in got.collect()] == [5]
    expected = fee_alerts(batch_fee_rates(latest_per_reference(settlement_rows(spark, batches))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    emitted = [r.batch_number for r in spark.read.parquet(f"{p.output}/alerts").collect()]
    assert emitted == [5]  # the alert as it was sent, once


def test_payments_are_appended_once_from_events_around_them(spark, scratch):
    p, d = paths(scratch), dt.date
    for month in range(1, 7):  # made-up: one payment and one event a month, the event up to 5 days later
        day = d(2019, month, 28)
        land_parquet(spark.createDataFrame([(month, "A", "Payment", 1, day, dt.datetime(2019, month, 28))],
                                           SCHEMAS["ledger_transactions"]), f"{scratch}/tx")
        booked = dt.datetime(2019, month, 28, 23) + dt.timedelta(days=month - 1)
        land_parquet(spark.createDataFrame([(f"e{month}", "A", "Settled", "EUR", D(1), D(0), D(1), booked, month, "f")],
                                           SCHEMAS["gateway_settlements"]), f"{scratch}/gw")
        got = payment_matching_feed(spark, f"{scratch}/tx", f"{scratch}/gw", p)
        assert {r.transaction_id: r.matched_events for r in got.collect()} == {m: int(m <= 4) for m in range(1, month + 1)}
    appended = [r.transaction_id for r in spark.read.parquet(f"{p.output}/matched").collect()]
    assert sorted(appended) == [1, 2, 3, 4, 5]


def test_an_export_in_parts_keeps_its_name_and_line_numbers(spark, scratch):
    header = "psp reference,bad header"
    lines = [(name, i, f"{header} {i}") for name in ("report 1%+é.csv", "b.csv") for i in range(1, 41)]
    table = spark.createDataFrame(lines, SCHEMAS["gateway_report_lines"])
    (table.repartitionByRange(5, "file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(f"{scratch}/landing"))
    p = paths(scratch)
    ingest_export_files(spark, f"{scratch}/landing", p, files_per_trigger=None)
    got = quarantined_lines(spark, p.output).select("file_name", "line_no", "line").collect()
    assert sorted(map(tuple, got)) == sorted(row for row in lines if row[1] > 1)
