"""Gateway export loading jobs: parse, quarantine, merge and compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.settlements import merge_upsert, resend_changes
from ledgerlens.session import new_run_dir
from ledgerlens.sources.gateway_csv import (
    OUTCOME_SCHEMA,
    parse_report_lines,
    quarantine_from_outcomes,
    report_lines_from_files,
    staged_from_outcomes,
)
from ledgerlens.sources.settlement_table import SettlementTable
from ledgerlens.sources.sinks import store_table
from ledgerlens.sources.tables import Tables


def ingest_exports(spark: SparkSession, report_lines: DataFrame, work_dir: str) -> DataFrame:
    """Parse export lines once and store the outcome partitioned by validity.

    ``<work_dir>/parsed/valid=true`` is the staging table of typed rows and
    ``valid=false`` the quarantine of rejected lines with their reasons
    (read them with :func:`staged_rows` and :func:`quarantined_lines`).  An
    existing target is refused.  Returns the staged rows.
    """
    outcomes = parse_report_lines(report_lines).outcomes
    outcomes.write.mode("errorifexists").partitionBy("valid").parquet(f"{work_dir}/parsed")
    return staged_rows(spark, work_dir)


def _stored_outcomes(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{work_dir}/parsed")


def staged_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored staging rows of an ingest run."""
    return staged_from_outcomes(_stored_outcomes(spark, work_dir))


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored quarantine of an ingest run."""
    return quarantine_from_outcomes(_stored_outcomes(spark, work_dir))


def ingest_and_merge(spark: SparkSession, report_lines: DataFrame, settlements: DataFrame,
                     work_dir: str) -> DataFrame:
    """Stage the exports, then store the settlement table with the new rows
    merged in by psp reference (newest file wins)."""
    staged = ingest_exports(spark, report_lines, work_dir)
    return store_table(merge_upsert(settlements, staged), f"{work_dir}/settlements")


def csv_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed settlement rows of the received export lines (bad lines quarantined)."""
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_dir(spark, "settlement_ingest")
    return ingest_exports(spark, t.gateway_report_lines, work)


def csv_files_to_table(spark: SparkSession, paths: str | list[str], target: str) -> DataFrame:
    """Load CSV export files into a stored staging table (quarantine beside it)."""
    return ingest_exports(spark, report_lines_from_files(spark, paths), target)


def merge_upsert_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The settlement table after merging the received exports into it."""
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_dir(spark, "settlement_merge")
    return ingest_and_merge(spark, t.gateway_report_lines, t.gateway_settlements, work)


def table_upkeep(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The lasting settlement table after merging every delivery of export files into it, one after the other."""
    t = Tables(spark, tables_dir)
    table = SettlementTable.create(t.gateway_settlements, path or new_run_dir(spark, "settlement_table"))
    for row in t.gateway_deliveries.select("delivery_no").distinct().orderBy("delivery_no").collect():
        table.merge(t.gateway_deliveries.where(F.col("delivery_no") == row["delivery_no"]))
    return table.read()


def resend_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that re-sent events change relative to the stored settlements."""
    t = Tables(spark, tables_dir)
    rows = parse_report_lines(t.gateway_report_lines).rows
    return resend_changes(rows, t.gateway_settlements)
