"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("ledger_accounts", "ledger_currencies", "ledger_transactions", "ledger_lines",
          "gateway_settlements", "gateway_report_lines", "shop_countries", "shop_products",
          "shop_customers", "sales_orders", "order_items", "fx_rates", "gateway_deliveries", "ledger_adjustments")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 4):.4f}"))
        elif isinstance(v, decimal.Decimal):
            key.append((1, f"{v:.6f}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return _norm(a) == _norm(b)


def diff_rows(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when they agree)."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(ref_rows, key=_sort_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != sql {y}")
            if len(problems) >= limit:
                break
    return problems
