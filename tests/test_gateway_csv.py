"""The export parser agrees with a plain Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from ledgerlens.sources.gateway_csv import STAGED_COLUMNS, parse_report_lines, report_lines_from_files
from ledgerlens.sources.tables import SCHEMAS

CANONICAL = ["psp reference", "merchant reference", "type", "booking date", "currency", "gross",
             "fee", "net"]
AMOUNT = re.compile(r"-?[0-9]+\.[0-9]{2}")
BOOKING = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def split_csv(line: str):
    """RFC 4180 fields of one line, or None when the quoting is malformed."""
    fields, cur, i, n = [], [], 0, len(line)
    quoted_field = False
    while True:
        if i < n and line[i] == '"' and not cur and not quoted_field:
            quoted_field = True
            i += 1
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                cur.append(line[i])
                i += 1
            if i < n and line[i] != ",":
                return None
        while i < n and line[i] != ",":
            if line[i] == '"':
                return None
            cur.append(line[i])
            i += 1
        fields.append("".join(cur))
        cur, quoted_field = [], False
        if i >= n:
            return fields
        i += 1


def brute_force(rows):
    files = {}
    for file_name, line_no, line in rows:
        files.setdefault(file_name, {})[line_no] = line
    good, bad = [], []
    for file_name, lines in files.items():
        header = [h.strip().lower() for h in lines.get(1, "").lstrip("﻿").split(",")]
        pos = {c: header.index(c) for c in CANONICAL if c in header}
        for no, line in sorted(lines.items()):
            if no == 1 or line == "":
                continue
            f = split_csv(line)
            if len(pos) < 8 or f is None or len(f) != 8:
                bad.append((file_name, no))
                continue
            v = {c: f[pos[c]] for c in CANONICAL}
            try:
                when = dt.datetime.strptime(v["booking date"], "%Y-%m-%d %H:%M:%S")
            except ValueError:
                when = None
            if (v["psp reference"] == ""
                    or not all(AMOUNT.fullmatch(v[c]) for c in ("gross", "fee", "net"))
                    or not BOOKING.fullmatch(v["booking date"]) or when is None):
                bad.append((file_name, no))
                continue
            good.append((v["psp reference"], v["merchant reference"] or None, v["type"], when,
                         v["currency"] or None, Decimal(v["gross"]), Decimal(v["fee"]),
                         Decimal(v["net"]), file_name, no))
    return sorted(good, key=str), sorted(bad)


def check(lines_df):
    parsed = parse_report_lines(lines_df)
    rows = [tuple(r) for r in lines_df.collect()]
    good, bad = brute_force(rows)
    got = sorted((tuple(r) for r in parsed.rows.collect()), key=str)
    assert got == good
    assert sorted((r.file_name, r.line_no) for r in parsed.quarantine.collect()) == bad
    return parsed


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_given_exports(spark, data_root, folder):
    df = spark.read.parquet(f"{data_root}/{folder}/gateway_report_lines.parquet")
    parsed = check(df)
    assert parsed.rows.count() > 0


# Export lines made up for the test: a BOM and mixed-case header, swapped Fee
# and Net columns, quoted references with commas and doubled quotes, and
# malformed lines of every kind the exports are known to contain.
MADE_UP = {
    "a.csv": ["﻿PSP Reference, Merchant Reference ,TYPE,Booking Date,Currency,Gross,Net,Fee",
              '1,W1,Settled,2019-01-02 10:00:00,EUR,100.00,97.00,3.00',
              '2,"W2, W3",Settled,2019-01-02 10:00:00,EUR,10.00,9.70,0.30',
              '3,"say ""hi""",Refunded,2019-01-03 00:00:00,USD,-5.00,-5.00,0.00',
              '', '4,,Settled,2019-01-03 00:00:00,,1.00,1.00,0.00',
              '5,W5,Settled,2019/01/03,EUR,1.00,1.00,0.00',
              '6,W6,Settled,2019-01-03 00:00:00,EUR,"1,00",1.00,0.00',
              '7,W7,Settled,2019-01-03 00:00:00,EUR,N/A,1.00,0.00',
              '8,W8,Settled,2019-01-03 00:00:00,EUR,1.00',
              '9,"W9,Settled,2019-01-03 00:00:00,EUR,1.00,1.00,0.00',
              '10,W"10,Settled,2019-01-03 00:00:00,EUR,1.00,1.00,0.00',
              ',W11,Settled,2019-01-03 00:00:00,EUR,1.00,1.00,0.00',
              '12,W12,Settled,2019-02-30 00:00:00,EUR,1.00,1.00,0.00',
              '13, W13,Settled,2019-01-03 00:00:00,EUR, 1.00,1.00,0.00',
              '14,"W14"x,Settled,2019-01-03 00:00:00,EUR,1.00,1.00,0.00',
              '15,W15,Settled,2019-01-03 00:00:00,EUR,1.00,1.00,0.00,extra'],
    "b.csv": ["Psp Reference,Merchant Reference,Type,Booking Date,Currency,Gross,Fee",
              "20,W20,Settled,2019-01-02 10:00:00,EUR,100.00,3.00,97.00"],
}


def made_up_lines(spark):
    rows = [(f, i + 1, line) for f, lines in MADE_UP.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["gateway_report_lines"])


def test_made_up_exports(spark):
    parsed = check(made_up_lines(spark))
    by_psp = {r.psp_reference: r for r in parsed.rows.collect()}
    assert sorted(by_psp) == ["1", "2", "3", "4"]
    # Fee and Net are bound by header name, not position.
    assert (by_psp["1"].fee, by_psp["1"].net) == (Decimal("3.00"), Decimal("97.00"))
    assert by_psp["2"].order_ref == "W2, W3"
    assert by_psp["3"].order_ref == 'say "hi"'
    assert by_psp["4"].order_ref is None and by_psp["4"].currency is None
    reasons = {(r.file_name, r.line_no): r.reason for r in parsed.quarantine.collect()}
    assert reasons[("b.csv", 2)] == "bad_header"
    assert reasons[("a.csv", 11)] == "malformed_quoting"
    assert reasons[("a.csv", 10)] == "field_count"
    assert reasons[("a.csv", 13)] == "missing_psp_reference"
    assert reasons[("a.csv", 8)] == "bad_amount"
    assert reasons[("a.csv", 7)] == "bad_booking_date"


def test_files_round_trip(spark, scratch):
    folder = f"{scratch}/exports"
    import os
    os.makedirs(folder)
    for name, lines in MADE_UP.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
    from_files = report_lines_from_files(spark, folder)
    # The file reader drops a leading byte-order mark; nothing else changes.
    expected = [(f, n, line.removeprefix("\ufeff") if n == 1 else line)
                for f, n, line in made_up_lines(spark).collect()]
    assert sorted(tuple(r) for r in from_files.collect()) == sorted(expected)


def test_line_numbers_exact_across_splits(spark, scratch):
    """A file cut into many small splits still gets exact line numbers."""
    import os
    folder = f"{scratch}/big"
    os.makedirs(folder)
    expected = []
    for name, count in (("big.csv", 3000), ("small.csv", 7)):
        lines = [",".join(CANONICAL)] + [
            f"P{name[0]}{i},O{i % 97},Settled,2019-01-02 03:04:05,EUR,{i}.00,0.{i % 10}0,"
            f"{i - 1}.{10 - i % 10 if i % 10 else 0}0" for i in range(1, count)]
        lines.insert(500 % len(lines), "")
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [(name, n, line) for n, line in enumerate(lines, start=1)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = report_lines_from_files(spark, folder)
        assert got.rdd.getNumPartitions() > 10
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stored_ingest_splits_outcomes(spark, scratch):
    """One stored parse gives the staging rows and the quarantine; reruns are refused."""
    from ledgerlens.plans.settlement_loading import ingest_exports, quarantined_lines, staged_rows
    lines = made_up_lines(spark)
    parsed = parse_report_lines(lines)
    work = f"{scratch}/ingest"
    returned = ingest_exports(spark, lines, work)
    assert returned.columns == list(STAGED_COLUMNS)
    assert sorted(map(tuple, returned.collect()), key=str) == \
        sorted(map(tuple, parsed.rows.collect()), key=str)
    assert sorted(map(tuple, staged_rows(spark, work).collect()), key=str) == \
        sorted(map(tuple, parsed.rows.collect()), key=str)
    stored_bad = quarantined_lines(spark, work)
    assert stored_bad.columns == ["file_name", "line_no", "line", "reason"]
    assert sorted(map(tuple, stored_bad.collect()), key=str) == \
        sorted(map(tuple, parsed.quarantine.collect()), key=str)
    assert stored_bad.count() > 0
    with pytest.raises(Exception):
        ingest_exports(spark, lines, work)


def test_line_numbers_gzip_and_cr_endings(spark, scratch):
    """Compressed exports (read whole) and lone-CR line ends number exactly."""
    import gzip
    import os
    folder = f"{scratch}/mixed"
    os.makedirs(folder)
    header = ",".join(CANONICAL)
    gz_lines = [header] + [f"G{i},O{i},Settled,2019-01-02 03:04:05,EUR,{i}.00,0.10,{i - 1}.90"
                           for i in range(1, 400)]
    with gzip.open(f"{folder}/weekly.csv.gz", "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(gz_lines) + "\n")
    cr_lines = [header, "C1,O1,Settled,2019-01-02 03:04:05,EUR,1.00,0.10,0.90", "",
                "C2,O2,Settled,2019-01-02 03:04:05,EUR,2.00,0.10,1.90"]
    with open(f"{folder}/old.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("\r".join(cr_lines) + "\r")
    got = sorted(tuple(r) for r in report_lines_from_files(spark, folder).collect())
    expected = sorted([("weekly.csv.gz", n, line) for n, line in enumerate(gz_lines, start=1)]
                      + [("old.csv", n, line) for n, line in enumerate(cr_lines, start=1)])
    assert got == expected


def test_long_fields_large_amounts_and_line_ends(spark):
    """Made-up lines that a parser may choke on give a row or a reason."""
    head = "psp reference,merchant reference,type,booking date,currency,gross,fee,net"
    rest = "Settled,2019-01-01 10:00:00,EUR"
    long = "x,\"\"" * 25_000
    lines = [head, f'p1,"{long}",{rest},1.00,0.10,0.90', f'p2,"{long},{rest},1.00,0.10,0.90',
             f"p3,A,{rest},{'9' * 20}.00,0.10,0.90", f"p4,A,{rest},1.00,0.10,0.90\r"]
    parsed = parse_report_lines(spark.createDataFrame([("f", n, x) for n, x in enumerate(lines, 1)],
                                                      "file_name string, line_no int, line string"))
    assert [(r.psp_reference, r.order_ref) for r in parsed.rows.collect()] == [("p1", long.replace('""', '"'))]
    assert {r.line_no: r.reason for r in parsed.quarantine.collect()} == {
        3: "malformed_quoting", 4: "amount_out_of_range", 5: "bad_amount"}


def test_file_names_are_kept_as_they_are(spark, tmp_path):
    (tmp_path / "report 1%+é.csv").write_text("a\nb\n")
    got = report_lines_from_files(spark, str(tmp_path)).collect()
    assert {(r.file_name, r.line_no) for r in got} == {("report 1%+é.csv", 1), ("report 1%+é.csv", 2)}
