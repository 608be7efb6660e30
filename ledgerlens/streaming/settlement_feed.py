"""Streaming jobs over the gateway's export files and settlement feed."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.gateway_csv import (
    OUTCOME_SCHEMA,
    number_lines,
    parse_report_lines,
    quarantine_from_outcomes,
    staged_from_outcomes,
)
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming.common import latest_by, read_batches, run_until_caught_up, write_batch


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    checkpoint: str
    output: str


def ingest_export_files(spark: SparkSession, landing_dir: str, paths: StreamPaths,
                        files_per_trigger: int | None = 1) -> DataFrame:
    """Ingest gateway CSV export files as they land, exactly once.

    The file source reads the exports as splittable text and records in
    the checkpoint which files every micro-batch covered, so a file is
    never processed twice and a restart resumes where it stopped.  Each
    micro-batch numbers its lines per file, is parsed once with the batch
    parser and stores the outcome under its batch id, partitioned by
    validity: typed staging rows and quarantined lines.  Returns the
    staging rows.

    An export may also be a folder ``file_name=<name>`` of part files in name
    order, as Spark writes a large one.  Its parts belong in one micro-batch:
    pass ``files_per_trigger=None``, which takes all that has landed at once.
    """
    source = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if files_per_trigger is not None:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    path = F.col("_metadata.file_path")
    folder = F.regexp_replace(path, r"/file_name=([^/]+)/part-[^/]*$", "/$1")
    # Spark escapes the folder's name once more than the path of a plain file.
    export = F.when(folder == path, path).otherwise(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))))
    files = source.load(landing_dir).select(
        export.alias("_path"), F.struct(path, F.col("_metadata.file_block_start")).alias("_block"), F.col("value").alias("line"))

    def process(batch: DataFrame, batch_id: int) -> None:
        scan = batch.select("_path", "_block", F.monotonically_increasing_id().alias("_rid"),
                            "line")
        outcomes = parse_report_lines(number_lines(scan)).outcomes
        (outcomes.write.mode("overwrite").partitionBy("valid")
         .parquet(f"{paths.output}/parsed/batch_id={batch_id}"))

    run_until_caught_up(files.writeStream.foreachBatch(process)
                        .option("checkpointLocation", paths.checkpoint))
    return staged_rows(spark, paths.output)


def _outcomes(spark: SparkSession, output: str) -> DataFrame:
    schema = T.StructType(OUTCOME_SCHEMA.fields[:-1] + [
        T.StructField("batch_id", T.LongType()), OUTCOME_SCHEMA.fields[-1]])
    try:
        return spark.read.schema(schema).parquet(f"{output}/parsed")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def staged_rows(spark: SparkSession, output: str) -> DataFrame:
    return staged_from_outcomes(_outcomes(spark, output))


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    return quarantine_from_outcomes(_outcomes(spark, output))


DEDUP_COLUMNS = ("psp_reference", "order_ref", "record_type", "currency", "gross", "fee", "net",
                 "booking_time", "batch_number", "source_file")


def dedup_settlement_feed(spark: SparkSession, source_dir: str, paths: StreamPaths,
                          files_per_trigger: int = 1) -> DataFrame:
    """Keep one row per psp_reference from the settlement feed, latest batch winning.

    A streaming aggregate keyed by psp_reference holds, in the checkpointed
    state store, the row with the greatest (batch_number, source_file).
    Each micro-batch emits the references it changed (update mode), and
    they are upserted into the table by appending them under the batch id;
    the table is read as the latest update per reference, which is the same
    ordering the state applies, so it never depends on arrival order.
    """
    schema = SCHEMAS["gateway_settlements"]
    feed = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))
    rest = [c for c in DEDUP_COLUMNS if c not in ("psp_reference", "batch_number", "source_file")]
    latest = (feed.groupBy("psp_reference")
              .agg(F.max(F.struct("batch_number", "source_file", *rest)).alias("_r"))
              .select("psp_reference", *[F.col(f"_r.{c}").alias(c)
                                         for c in ("batch_number", "source_file", *rest)]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{paths.output}/updates", batch_id)

    run_until_caught_up(latest.writeStream.outputMode("update").foreachBatch(upsert)
                        .option("checkpointLocation", paths.checkpoint))
    return deduplicated_settlements(spark, paths.output)


def deduplicated_settlements(spark: SparkSession, output: str) -> DataFrame:
    """The deduplicated settlement table: latest upsert per reference."""
    schema = T.StructType([f for f in SCHEMAS["gateway_settlements"].fields])
    updates = read_batches(spark, f"{output}/updates", schema).drop("batch_id")
    return latest_by(updates, ["psp_reference"], ["batch_number", "source_file"]).select(
        *DEDUP_COLUMNS)


ALERT_SCHEMA = T.StructType([
    T.StructField("batch_number", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("fee_rate", T.DoubleType()),
    T.StructField("baseline_rate", T.DoubleType()),
])
# Stored alerts also record through which batch the feed was complete.
STORED_ALERT_SCHEMA = T.StructType(
    list(ALERT_SCHEMA.fields) + [T.StructField("closed_through", T.IntegerType())])

#: Changes to the sums of a batch and currency; the currency is null for events that don't count.
_CHANGES = "batch_number int, currency string, fee_cents long, gross_cents long, events long"


def batch_fee_rates(latest: DataFrame) -> DataFrame:
    """Per batch and currency: fee and gross sums of settled rows."""
    rows = latest.where((F.col("record_type") == "Settled") & F.col("currency").isNotNull()
                        & F.col("gross").isNotNull())
    return (rows.groupBy("batch_number", "currency")
            .agg(F.sum("fee").alias("fee_sum"), F.sum("gross").alias("gross_sum")))


def fee_alerts(sums: DataFrame, lookback: int = 4, threshold: float = 0.005) -> DataFrame:
    """Batches whose fee rate departs from the previous ``lookback`` batches'.

    The baseline pools the fee and gross sums of the ``lookback`` greatest
    smaller batch numbers of the same currency.  The per-batch sums table
    has one row per batch and currency, so the window is tiny.
    """
    w = (Window.partitionBy("currency").orderBy("batch_number")
         .rowsBetween(-lookback, -1))
    with_base = sums.select(
        "batch_number", "currency", "fee_sum", "gross_sum",
        F.sum("fee_sum").over(w).alias("_bf"), F.sum("gross_sum").over(w).alias("_bg"),
        F.count(F.lit(1)).over(w).alias("_n"))
    fee_rate = F.col("fee_sum").cast("double") / F.col("gross_sum").cast("double")
    base_rate = F.col("_bf").cast("double") / F.col("_bg").cast("double")
    return (with_base
            .where((F.col("_n") == lookback) & (F.col("gross_sum") != 0) & (F.col("_bg") != 0))
            .select(F.col("batch_number").cast("int"), "currency", fee_rate.alias("fee_rate"),
                    base_rate.alias("baseline_rate"))
            .where(F.abs(F.col("fee_rate") - F.col("baseline_rate")) > threshold))


def _changed_sums(feed: DataFrame) -> DataFrame:
    """Take the copy of each event that counted so far out of the sums and put its latest one in.

    The state holds an event's few copies, each with the time of the micro-batch that
    brought it.  That time is one value throughout a micro-batch, also when it is
    replayed, so it tells the copies that have just come from those known before.
    """
    now = F.current_timestamp()
    fields = ["batch_number", "source_file", "currency", "fee_cents", "gross_cents"]
    copies = feed.withColumn("arrived", now).groupBy("psp_reference").agg(F.collect_set(F.struct(*fields, "arrived")).alias("copies"))
    events = copies.select(F.array_max("copies").alias("new"), F.array_max(F.filter("copies", lambda x: x["arrived"] != now)).alias("old"))

    def change(copy: str, sign: int) -> Column:
        row = F.col(copy)
        return F.struct(row["batch_number"].alias("batch_number"), row["currency"].alias("currency"), (row["fee_cents"] * sign).alias("fee_cents"),
                        (row["gross_cents"] * sign).alias("gross_cents"), F.lit(sign).cast("long").alias("events"))

    later = F.struct("new.batch_number", "new.source_file") > F.struct("old.batch_number", "old.source_file")
    return events.select(F.inline(F.when(F.col("old").isNull(), F.array(change("new", 1)))
                                  .when(later, F.array(change("new", 1), change("old", -1)))))


def fee_rate_alert_feed(spark: SparkSession, source_dir: str, paths: StreamPaths,
                        files_per_trigger: int = 1, settle_batches: int = 1,
                        lookback: int = 4, threshold: float = 0.005) -> DataFrame:
    """Alert when a batch's fee rate for a currency departs from its recent past.

    The stream's state remembers the copies of each event.  A
    micro-batch turns its events into changes of the sums per batch and
    currency, so an event sent again is corrected wherever it stood, and
    nothing received earlier is read again but those few sums.  A batch is
    complete once ``settle_batches`` later batches have arrived; its alerts
    are then appended to the folder ``alerts`` once.

    Returns the alerts of all batches as everything received states them,
    those of batches still open included.
    """
    cents = {f"{c}_cents": F.coalesce((F.col(c) * 100).cast("long"), F.lit(0)) for c in ("fee", "gross")}
    counts = (F.col("record_type") == "Settled") & F.col("gross").isNotNull()
    feed = (spark.readStream.schema(SCHEMAS["gateway_settlements"]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir).withColumns(cents)
            .select("psp_reference", "batch_number", "source_file", F.when(counts, F.col("currency")).alias("currency"), *cents))
    out = paths.output

    def alert(batch: DataFrame, batch_id: int) -> None:
        totals = [F.sum(c).alias(c) for c in ("fee_cents", "gross_cents", "events")]
        write_batch(batch.groupBy("batch_number", "currency").agg(*totals), f"{out}/sums", batch_id)
        seen = _stored_sums(spark, out).agg(F.max("batch_number")).first()[0]
        # A replayed batch replaces its own alerts, so it must not read them.
        done = read_batches(spark, f"{out}/alerts", STORED_ALERT_SCHEMA).where(
            F.col("batch_id") < batch_id)
        closed = done.agg(F.coalesce(F.max("closed_through"), F.lit(-1))).first()[0]
        complete = (seen or 0) - settle_batches
        fresh = (fee_alerts(fee_sums(spark, out), lookback, threshold)
                 .where((F.col("batch_number") <= complete) & (F.col("batch_number") > closed))
                 .withColumn("closed_through", F.lit(complete)))
        write_batch(fresh, f"{out}/alerts", batch_id)

    run_until_caught_up(_changed_sums(feed).writeStream.outputMode("update").foreachBatch(alert)
                        .option("checkpointLocation", paths.checkpoint))
    return fee_alerts(fee_sums(spark, out), lookback, threshold)


def _stored_sums(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/sums", T.StructType.fromDDL(_CHANGES))


def fee_sums(spark: SparkSession, output: str) -> DataFrame:
    """Fee and gross sums per batch and currency over everything received, as :func:`batch_fee_rates` gives them."""
    amounts = [(F.sum(f"{c}_cents").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).alias(f"{c}_sum") for c in ("fee", "gross")]
    sums = _stored_sums(spark, output).where("currency is not null").groupBy("batch_number", "currency")
    return sums.agg(F.sum("events").alias("events"), *amounts).where("events > 0").drop("events")
