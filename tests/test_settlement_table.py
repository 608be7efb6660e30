"""The lasting settlement table: deliveries in any portions, repeats, and what a corrected file leaves out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources import settlement_table
from ledgerlens.sources.settlement_table import SettlementTable
from ledgerlens.sources.tables import SCHEMAS, Tables

HEADER = "Psp Reference,Merchant Reference,Type,Booking Date,Currency,Gross,Fee,Net"


def lines(spark, *files):
    """Made-up export files: (delivery, name, lines); a number stands for a good line with that fee."""
    rows = []
    for delivery, name, content in files:
        text = [HEADER, *(x if isinstance(x, str) else f"{x[0]},ORDER,Settled,2019-01-01 10:00:00,EUR,10.00,{x[1]}.00,{10 - x[1]}.00" for x in content)]
        rows += [(name, delivery, n, line) for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, SCHEMAS["gateway_deliveries"])


def start(spark, path, buckets=5):
    stored = [(f"p{i}", "ORDER", "Settled", "EUR", D(10), D(0), D(10), dt.datetime(2019, 1, 1), 1, "first") for i in range(8)]
    return SettlementTable.create(spark.createDataFrame(stored + [("p1", "OLD", *stored[1][2:8], 0, "zero")], SCHEMAS["gateway_settlements"]), path, buckets)


def fees(table):
    return {r.psp_reference: (int(r.fee), r.delivery_no) for r in table.read().collect()}


def test_a_corrected_file_replaces_its_earlier_version_whole(spark, scratch):
    table = start(spark, f"{scratch}/t")
    first = lines(spark, (1, "a.csv", [("p1", 1), ("p2", 1), ("new", 1), "broken"]), (1, "b.csv", [("p2", 2), ("p3", 2)]))
    table.merge(first)
    assert fees(table) == {f"p{i}": (0, None) for i in (0, 4, 5, 6, 7)} | {"p1": (1, 1), "p2": (2, 1), "p3": (2, 1), "new": (1, 1)}
    table.merge(lines(spark, (2, "a.csv", [("p1", 3)]), (2, "b.csv", [])))  # p2, p3 and new are no longer stated by any file
    corrected = {f"p{i}": (0, None) for i in (0, 2, 3, 4, 5, 6, 7)} | {"p1": (3, 2)}
    assert fees(table) == corrected
    table.merge(first)  # late and repeated: its files have newer versions
    assert fees(table) == corrected
    assert [(r.delivery_no, r.file_name, r.line_no, r.line, r.reason) for r in table.quarantine().collect()] == [(1, "a.csv", 5, "broken", "field_count")]
    with pytest.raises(ValueError):
        start(spark, f"{scratch}/t")


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    table = start(spark, f"{scratch}/t", buckets=50)
    before = table._store.versions()
    table.merge(lines(spark, (1, "a.csv", [("p1", 1)])))
    after = table._store.versions()
    assert len(after) == 50 and 1 <= sum(after[b] != before[b] for b in after) <= 2  # the line's and the file's


def test_tasks_write_few_rows_of_one_bucket(spark, scratch, monkeypatch):
    monkeypatch.setattr(settlement_table, "TASK_ROWS", 500, raising=False)
    stored = spark.range(9000).selectExpr("concat('p', id) as psp_reference", "1 as batch_number", "'first' as source_file")
    empty = spark.createDataFrame([], SCHEMAS["gateway_settlements"])
    table = SettlementTable.create(empty.unionByName(stored, allowMissingColumns=True), f"{scratch}/t", buckets=3)
    for most in (9000, 9001):
        task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
        tasks = table._store.read().groupBy(task).agg(F.count("*").alias("rows"), F.count_distinct("bucket").alias("buckets")).collect()
        assert max(r["rows"] for r in tasks) < 700 and {r["buckets"] for r in tasks} == {1}
        assert table.read().count() == most
        table.merge(lines(spark, (1, "a.csv", [("new", 1), *((f"p{i}", 1) for i in range(50))])))


def test_portions_of_deliveries_give_one_table(spark, data_root, scratch):
    tables = Tables(spark, f"{data_root}/sf0.01")
    deliveries = tables.gateway_deliveries
    found = []
    for name, portions in (("all", [""]), ("two", ["delivery_no <= 2", "delivery_no > 2", "delivery_no = 2"]), ("late", ["delivery_no > 2", "delivery_no <= 2"])):
        table = SettlementTable.create(tables.gateway_settlements, f"{scratch}/{name}", buckets=3)
        for portion in portions:
            table.merge(deliveries.where(portion) if portion else deliveries)
        found.append(sorted(map(tuple, table.read().collect()), key=str))
    assert found[0] == found[1] == found[2]
