"""Table-folder entry points of the incremental and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming.incremental import IncrementalReconciler


def incremental_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring a stored order-totals table up to date with everything received.

    With an existing ``state_dir`` only the orders touched since its
    high-water marks are recomputed; a new state starts from nothing.
    """
    state = state_dir or new_run_dir(spark, "recon_incremental")
    return IncrementalReconciler(spark, Tables(spark, tables_dir), state).refresh()
