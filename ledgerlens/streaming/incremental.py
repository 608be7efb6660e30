"""Incremental order-level reconciliation.

Ledger transactions arrive in ``last_modified`` order (each with its lines)
and gateway rows in ``batch_number`` order.  Each refresh takes the rows
past the stored high-water marks, finds the order references they touch,
recomputes only those orders' totals and merges them into the stored totals.
After every refresh the table equals a full recomputation over the rows
received.

Totals add up distinct amounts, so the history that a refresh needs is kept
as the distinct amounts of each order and side, in buckets of order
references.  A refresh reads the source rows that are new and the buckets
that they touch.

Storage is merge-on-read: refresh ``n`` writes the new amounts and the touched
orders' new totals (or a tombstone for an order not on both sides) under
``refresh=n``, then its high-water marks, which commit it.  The table is the
latest row per order.  A refresh that stopped part-way is redone under the
same number, replacing its own partial output, so a rerun never loses or
doubles rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ledger import reconcilable_lines
from ledgerlens.operators.reconcile import TOTAL_COLUMNS, order_totals
from ledgerlens.sources.tables import Tables

_MARKS = T.StructType([
    T.StructField("refresh", T.LongType()),
    T.StructField("ledger_mark", T.TimestampNTZType()),
    T.StructField("gateway_mark", T.IntegerType()),
    T.StructField("buckets", T.IntegerType()),
])
_AMOUNTS = "order_ref string, side string, amount decimal(38,2), refresh long, bucket int"


class IncrementalReconciler:
    """Keeps a stored order-totals table current, refresh by refresh.

    ``buckets`` holds for a new ``state_dir``; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, tables: Tables, state_dir: str, buckets: int = 64):
        self.spark = spark
        self.t = tables
        self.state_dir = state_dir.rstrip("/")
        self.buckets = buckets

    # -- stored state -------------------------------------------------------
    def _marks(self) -> DataFrame:
        try:
            return (self.spark.read.parquet(f"{self.state_dir}/marks")
                    .select(F.col("refresh").cast("long"), "ledger_mark", "gateway_mark", "buckets"))
        except AnalysisException:
            return self.spark.createDataFrame([], _MARKS)

    def last_marks(self) -> tuple[int, dt.datetime | None, int | None]:
        """(refresh number, ledger mark, gateway mark) of the last committed refresh."""
        rows = self._marks().orderBy(F.col("refresh").desc()).limit(1).collect()
        if not rows:
            return 0, None, None
        r = rows[0]
        self.buckets = r["buckets"]
        return r["refresh"], r["ledger_mark"], r["gateway_mark"]

    def totals(self) -> DataFrame:
        """The current stored totals: the latest row per order, tombstones dropped."""
        marks = self._marks().select("refresh")
        try:
            rows = self.spark.read.parquet(f"{self.state_dir}/totals")
        except AnalysisException:
            schema = "order_ref string, ledger_amount decimal(38,2), gateway_amount decimal(38,2), " \
                     "difference decimal(38,2)"
            return self.spark.createDataFrame([], schema)
        # Only refreshes whose marks were committed are visible.
        rows = rows.join(marks, "refresh", "left_semi")
        latest = (rows.groupBy("order_ref")
                  .agg(F.max(F.struct("refresh", "present", "ledger_amount", "gateway_amount",
                                      "difference")).alias("_r")))
        return (latest.where(F.col("_r.present"))
                .select("order_ref", *[F.col(f"_r.{c}").alias(c) for c in TOTAL_COLUMNS[1:]]))

    # -- one refresh --------------------------------------------------------
    def refresh(self, ledger_mark: dt.datetime | None = None,
                gateway_mark: int | None = None) -> DataFrame:
        """Take in rows up to the given marks (default: everything) and merge.

        Returns the stored totals after the refresh.
        """
        n, old_l, old_g = self.last_marks()
        tx_all = self.t.ledger_transactions
        gw_all = self.t.gateway_settlements
        if ledger_mark is None:
            ledger_mark = tx_all.agg(F.max("last_modified")).first()[0]
        if gateway_mark is None:
            gateway_mark = gw_all.agg(F.max("batch_number")).first()[0]
        def moment(mark):
            return F.lit(str(mark)).cast("timestamp_ntz")

        tx_new = tx_all.where(F.col("last_modified") <= moment(ledger_mark))
        gw_new = gw_all.where(F.col("batch_number") <= gateway_mark)
        if old_l is not None:
            tx_new = tx_new.where(F.col("last_modified") > moment(old_l))
        if old_g is not None:
            gw_new = gw_new.where(F.col("batch_number") > old_g)
        first, last = tx_new.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        lines = self.t.ledger_lines.where(F.col("transaction_id").between(first, last))  # skips most lines where ids grow with time
        ledger = reconcilable_lines(tx_new, lines, self.t.ledger_accounts)
        bucket = F.pmod(F.xxhash64("order_ref"), F.lit(self.buckets)).cast("int")
        new = (_amounts(ledger, "ledger", "amount_foreign").unionByName(_amounts(gw_new, "gateway", "gross"))
               .distinct().withColumn("bucket", bucket))
        # Orders whose new rows are all offsetting lines have no new amounts and keep their totals.
        number = n + 1
        path = f"{self.state_dir}/amounts/refresh={number}"
        new.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        amounts = self.spark.read.schema(_AMOUNTS).parquet(f"{self.state_dir}/amounts").where(F.col("refresh") <= number)
        arrived = amounts.where(F.col("refresh") == number)
        buckets = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
        touched = arrived.select("order_ref").distinct()
        known = amounts.where(F.col("bucket").isin(buckets)).join(touched, "order_ref", "left_semi")
        fresh = (order_totals(known.where("side = 'ledger'").withColumnRenamed("amount", "amount_foreign"),
                              known.where("side = 'gateway'").withColumnRenamed("amount", "gross"))
                 .withColumn("_hit", F.lit(True)))
        rows = (touched.join(fresh, "order_ref", "left")
                .select("order_ref", F.coalesce("_hit", F.lit(False)).alias("present"),
                        *TOTAL_COLUMNS[1:]))
        rows.write.mode("overwrite").parquet(f"{self.state_dir}/totals/refresh={number}")
        # The marks are written last: they commit the refresh.
        (self.spark.createDataFrame([(ledger_mark, gateway_mark, self.buckets)],
                                    "ledger_mark timestamp_ntz, gateway_mark int, buckets int")
         .coalesce(1).write.mode("overwrite")
         .parquet(f"{self.state_dir}/marks/refresh={number}"))
        return self.totals()


def _amounts(rows: DataFrame, side: str, amount: str) -> DataFrame:
    return rows.where("order_ref is not null").select(
        "order_ref", F.lit(side).alias("side"), F.abs(amount).cast("decimal(38,2)").alias("amount"))
