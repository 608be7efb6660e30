"""Merging newly received gateway export rows into the settlement table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.gateway import latest_per_reference

MERGED_COLUMNS = ("psp_reference", "order_ref", "record_type", "currency", "gross", "fee", "net",
                  "booking_time")

CHANGE_FIELDS = ("order_ref", "record_type", "booking_time", "currency", "gross", "fee", "net")


def merge_upsert(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One row per payment event, new export rows replacing stored ones.

    Among new rows of one reference the greatest file name, then line
    number, wins; a reference only in the stored table keeps its latest
    stored copy.  ``stored`` may be the raw feed or the result of an earlier
    merge, which has one row per reference and needs no file or batch columns.
    One window over the union of both inputs picks the rows, so merging the
    same files again yields the same table.
    """
    def stored_order(name: str, dtype: str) -> Column:
        return (F.col(name) if name in stored.columns else F.lit(None)).cast(dtype)

    vals = [c for c in MERGED_COLUMNS if c != "psp_reference"]
    # New rows rank above stored ones; new rows by file name then line
    # number, stored rows by batch number then source file.
    old = stored.select("psp_reference", *vals, F.lit(0).alias("_p"),
                        stored_order("batch_number", "long").alias("_k1"),
                        stored_order("source_file", "string").alias("_k2"))
    new = new_rows.select("psp_reference", *vals, F.lit(1).alias("_p"),
                          F.col("line_no").cast("long").alias("_k1"),
                          F.col("source_file").alias("_k2"))
    w = Window.partitionBy("psp_reference").orderBy(
        F.col("_p").desc(), F.when(F.col("_p") == 1, F.col("_k2")).desc(),
        F.col("_k1").desc(), F.col("_k2").desc())
    return (old.unionByName(new).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select("psp_reference", *vals))


def resend_changes(new_rows: DataFrame, settlements: DataFrame) -> DataFrame:
    """Fields of re-sent events that differ from the stored copy.

    The stored copy of a reference is its latest row; each new row of a
    stored reference yields one row per changed field (NULL equals only
    NULL), with both values as text.
    """
    stored = latest_per_reference(settlements).select(
        "psp_reference", *[F.col(c).alias(f"_s_{c}") for c in CHANGE_FIELDS])
    j = new_rows.join(stored, "psp_reference")
    entries = []
    for c in CHANGE_FIELDS:
        dtype = dict(j.dtypes)[c]
        if dtype.startswith("decimal"):
            sv = F.col(f"_s_{c}").cast("string")
            nv = F.col(c).cast("string")
        elif dtype.startswith("timestamp"):
            sv = F.date_format(F.col(f"_s_{c}"), "yyyy-MM-dd HH:mm:ss")
            nv = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        else:
            sv = F.col(f"_s_{c}").cast("string")
            nv = F.col(c).cast("string")
        entries.append(F.struct(F.lit(c).alias("field"),
                                (~F.col(c).eqNullSafe(F.col(f"_s_{c}"))).alias("changed"),
                                sv.alias("stored_value"), nv.alias("new_value")))
    exploded = j.select("psp_reference", "source_file", "line_no",
                        F.explode(F.array(*entries)).alias("_e"))
    return (exploded.where(F.col("_e.changed"))
            .select("psp_reference", "source_file", "line_no", F.col("_e.field").alias("field"),
                    F.col("_e.stored_value").alias("stored_value"),
                    F.col("_e.new_value").alias("new_value")))
