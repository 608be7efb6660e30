"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

The SQL is written join-first, the way the original analysis queries are,
so it independently checks the aggregate-before-join plans of the jobs.
"""

from __future__ import annotations

import pytest

from compare import diff_rows, duckdb_rows
from ledgerlens.jobs import JOBS
from ledgerlens.plans.sql import load_all

SQL = load_all()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, odd_dir, name, dataset):
    folder = odd_dir if dataset == "odd" else f"{data_root}/{dataset}"
    cols, expected = duckdb_rows(folder, SQL[name])
    df = JOBS[name](spark, folder)
    assert list(df.columns) == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) > 0
    assert diff_rows(got, expected) == []
