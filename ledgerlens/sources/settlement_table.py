"""The lasting settlement table, kept current from deliveries of gateway export files.

The table holds, for each payment event, every line that could state it: the row
that was loaded first and the valid lines of the files delivered since.  The line
that counts is marked.  Keeping the others means that a file delivered again can
replace its earlier version whole: where a line disappears, the next best one takes
its place.

Rows are stored in buckets of payment references.  A merge reads and rewrites the
buckets that a delivery touches and publishes them all at once, so a merge stopped
half-way leaves the table as it was and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.operators.gateway import latest_per_reference
from ledgerlens.session import TASK_ROWS, dealt_by, materialize
from ledgerlens.sources.gateway_csv import OUTCOME_SCHEMA, parse_report_lines
from ledgerlens.sources.sinks import PeriodStore

COLUMNS = ("psp_reference", "order_ref", "record_type", "currency", "gross", "fee", "net", "booking_time", "source_file", "delivery_no")

#: Rows for which one more bucket is made when a table is created.
BUCKET_ROWS = 2_000_000

_SCHEMA = ("psp_reference string, order_ref string, record_type string, currency string, gross decimal(18,2), fee decimal(18,2), "
           "net decimal(18,2), booking_time timestamp_ntz, source_file string, delivery_no long, line_no int, current boolean")

_PARSED = StructType([*OUTCOME_SCHEMA.fields, StructField("delivery_no", LongType())])


class SettlementTable:
    """One row for each payment event at ``path``; one job merges at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._store = PeriodStore(spark, f"{path}/settlements", "bucket", _SCHEMA)

    @classmethod
    def create(cls, settlements: DataFrame, path: str, buckets: int | None = None) -> "SettlementTable":
        """A new table at ``path`` with the latest copy of each event in ``settlements``."""
        table = cls(settlements.sparkSession, path)
        if table._store.versions():
            raise ValueError(f"{path} already holds a settlement table")
        count = settlements.count()
        buckets = buckets or count // BUCKET_ROWS + 1
        first = latest_per_reference(dealt_by(settlements.where("psp_reference is not null"), "psp_reference"))
        rows = first.withColumns({"delivery_no": F.lit(None).cast("long"), "line_no": F.lit(None).cast("int"), "current": F.lit(True)})
        table._write(_in_buckets(rows, buckets), list(range(buckets)), count)
        return table

    def read(self) -> DataFrame:
        """The current row of each event; ``delivery_no`` is null for rows that no delivered file states."""
        return self._store.read().where("current").select(*COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rejected lines of all merged deliveries: delivery_no, file_name, line_no, line and reason."""
        lines = self.spark.read.schema(_PARSED).parquet(f"{self.path}/deliveries").where("not valid")
        return lines.select("delivery_no", F.col("source_file").alias("file_name"), "line_no", "line", "reason").distinct()

    def merge(self, lines: DataFrame) -> None:
        """Merge the lines of one or more deliveries: ``delivery_no``, ``file_name``, ``line_no`` and ``line``.

        A file counts in its latest delivery only, whatever the order of the merges,
        so merging a delivery again changes nothing.  Among valid lines of one event
        the greatest delivery, file name and line number wins; any of them goes before
        the row that was there first.
        """
        buckets = len(self._store.versions())
        if not buckets:
            raise ValueError(f"{self.path} holds no settlement table yet")
        parsed = self._parse(lines)
        files = lines.groupBy(F.col("file_name").alias("source_file")).agg(F.max("delivery_no").cast("long").alias("delivery_no"))
        markers = _in_buckets(files, buckets, "source_file")
        # A line without a reference, in the bucket of its file's name, tells which delivery of the file counts.
        marked = self._store.read(periods=[r["bucket"] for r in markers.select("bucket").distinct().collect()])
        known = marked.where("psp_reference is null").select("source_file", F.col("delivery_no").alias("known_no"))
        newest = materialize(markers.join(known, "source_file", "left").where("known_no is null or known_no <= delivery_no"))
        valid = parsed.where("valid").join(newest.select("source_file", "delivery_no"), ["source_file", "delivery_no"], "left_semi")
        new = _in_buckets(valid, buckets).unionByName(newest.drop("known_no"), allowMissingColumns=True)
        again = newest.where("known_no is not null").select("source_file")
        changed = new.select("bucket")
        if not again.isEmpty():  # lines that only the earlier version has may lie in any bucket
            earlier = self._store.read().where("delivery_no is not null").join(again, "source_file", "left_semi")
            changed = changed.union(earlier.select("bucket"))
        touched = [r["bucket"] for r in changed.distinct().collect()]
        if not touched:
            return
        kept = self._store.read(periods=touched)
        count = kept.count() + new.count()
        kept = kept.join(newest.select("source_file", F.lit(0).cast("long").alias("from_file")), "source_file", "left")
        kept = kept.where("delivery_no is null or from_file is null").drop("from_file")
        self._write(kept.unionByName(new.select(*(c for c in new.columns if c in kept.columns)), allowMissingColumns=True), touched, count)

    def _parse(self, lines: DataFrame) -> DataFrame:
        """The outcome of each line, stored below ``deliveries`` for the quarantine."""
        # The same file has another header in each delivery, so both name it for the parser.
        named = lines.withColumn("file_name", F.concat_ws("/", "delivery_no", "file_name"))
        found = parse_report_lines(named).outcomes.withColumns({
            "delivery_no": F.substring_index("source_file", "/", 1).cast("long"),
            "source_file": F.expr("substring(source_file, locate('/', source_file) + 1)")})
        path = f"{self.path}/deliveries/merge={uuid.uuid4().hex}"
        found.write.partitionBy("valid").parquet(path)
        return self.spark.read.schema(_PARSED).parquet(path)

    def _write(self, rows: DataFrame, buckets: list[int], count: int) -> None:
        """Replace ``buckets`` by ``rows``, of which there are at most ``count``.

        A bucket is marked and written in parts of about ``TASK_ROWS`` rows, each by a
        task of its own, so memory doesn't grow with the table.  All lines of an event
        are in one part.
        """
        parts = count // (len(buckets) * TASK_ROWS) + 1
        place = F.array_position(F.lit(buckets), F.col("bucket")) - 1
        rows = rows.withColumn("task", (place * parts + F.pmod(F.hash("psp_reference"), F.lit(parts))).cast("int"))
        best = Window.partitionBy("bucket", "task", "psp_reference").orderBy(
            F.col("delivery_no").desc_nulls_last(), F.col("source_file").desc(), F.col("line_no").desc())
        marked = (rows.repartitionById(len(buckets) * parts, "task")
                  .withColumn("current", (F.row_number().over(best) == 1) & F.col("psp_reference").isNotNull()))
        self._store.write(marked.select(*(c.split()[0] for c in _SCHEMA.split(", ")), "bucket"), *buckets)


def _in_buckets(rows: DataFrame, buckets: int, key: str = "psp_reference") -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
