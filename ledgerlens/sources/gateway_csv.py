"""Parsing gateway settlement CSV exports into typed rows.

Exports arrive as one table row per physical line (file_name, line_no,
line), or as CSV files that :func:`report_lines_from_files` turns into that
shape (lines end at LF, CR LF or CR).  Line 1 of each file is its header; fields are bound to columns by
header name, because some exports swap the Fee and Net columns.

Parsing runs entirely in Spark SQL expressions: a regular expression checks
the RFC 4180 structure of a line and extracts its fields, so no Python runs
per line.  Lines that fail validation go to a quarantine frame with the file,
line number and reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical header names of a settlement detail export and the output column
# each one fills.
HEADER_COLUMNS = (
    ("psp reference", "psp_reference"),
    ("merchant reference", "order_ref"),
    ("type", "record_type"),
    ("booking date", "booking_time"),
    ("currency", "currency"),
    ("gross", "gross"),
    ("fee", "fee"),
    ("net", "net"),
)

STAGED_COLUMNS = ("psp_reference", "order_ref", "record_type", "booking_time", "currency",
                  "gross", "fee", "net", "source_file", "line_no")

# One RFC 4180 field: quoted (quotes doubled inside) or unquoted without quotes.
# Possessive quantifiers never step back, so fields of any length are safe.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_OK = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Each field preceded by a comma; lines get a leading comma so that every match
# consumes a separator (an empty match at the start would make the scan skip
# the next character).
_FIELD_CAPTURE = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_AMOUNT = r"\A-?[0-9]+\.[0-9]{2}\z"
_BOOKING = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


@dataclass
class ParsedExports:
    """The outcome of parsing a set of exports, one row per data line.

    ``outcomes`` has the staged columns (typed values set for valid lines),
    the raw ``line`` and ``reason`` of rejected lines, and ``valid``.  It is
    one pass over the lines, so a job can store it once, partitioned by
    ``valid``, and read the staging rows and the quarantine back from it.
    """

    outcomes: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Typed settlement rows of the valid lines."""
        return staged_from_outcomes(self.outcomes)

    @property
    def quarantine(self) -> DataFrame:
        """Rejected lines with their file, line number and reason."""
        return quarantine_from_outcomes(self.outcomes)


def staged_from_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("valid")).select(*STAGED_COLUMNS)


def quarantine_from_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(~F.col("valid")).select(
        F.col("source_file").alias("file_name"), "line_no", "line", "reason")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def _fields(line: Column) -> Column:
    """The unquoted fields of a structurally valid CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_CAPTURE), 1)
    return F.transform(raw, _unquote)


def _headers(lines: DataFrame) -> DataFrame:
    """Per file, the 1-based position of each canonical column in its header."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(F.split(F.regexp_replace("line", "^\ufeff", ""), ","),
                    lambda n: F.lower(F.trim(n))).alias("_names"))
    return head.select(
        "file_name",
        F.size("_names").alias("_header_width"),
        *[F.array_position("_names", name).cast("int").alias(f"_pos_{col}")
          for name, col in HEADER_COLUMNS])


def parse_report_lines(lines: DataFrame) -> ParsedExports:
    """Parse export lines into typed settlement rows plus a quarantine.

    A data line is valid when it is well-formed CSV with exactly eight
    fields, a non-empty psp reference, amounts written as an optional minus,
    digits, a dot and two digits, and a booking date ``YYYY-MM-DD HH:MM:SS``.
    Empty lines are skipped.  The header table has one row per file; Spark
    broadcasts it when its checked size allows, else joins on file_name.
    """
    headers = _headers(lines)
    data = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .join(headers, "file_name", "left"))
    well_formed = F.col("line").rlike(_LINE_OK)
    data = data.withColumn("_f", F.when(well_formed, _fields(F.col("line"))))

    def field(col: str) -> Column:
        pos = F.col(f"_pos_{col}")
        return F.when(pos > 0, F.try_element_at(F.col("_f"), pos))

    data = data.select("file_name", "line_no", "line", "_f", "_header_width",
                       *[field(col).alias(col) for _, col in HEADER_COLUMNS],
                       *[F.col(f"_pos_{col}") for _, col in HEADER_COLUMNS])
    header_ok = F.col("_header_width").isNotNull()
    for _, col in HEADER_COLUMNS:
        header_ok = header_ok & (F.col(f"_pos_{col}") > 0)
    booking = F.try_to_timestamp(F.col("booking_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    amounts_ok = F.lit(True)
    for col in ("gross", "fee", "net"):
        amounts_ok = amounts_ok & F.coalesce(F.col(col).rlike(_AMOUNT), F.lit(False))
    reason = (F.when(~header_ok, F.lit("bad_header"))
              .when(F.col("_f").isNull(), F.lit("malformed_quoting"))
              .when(F.size("_f") != 8, F.lit("field_count"))
              .when(F.coalesce(F.col("psp_reference"), F.lit("")) == "",
                    F.lit("missing_psp_reference"))
              .when(~amounts_ok, F.lit("bad_amount"))
              .when(~F.coalesce(F.col("booking_time").rlike(_BOOKING), F.lit(False))
                    | booking.isNull(), F.lit("bad_booking_date"))
              .when(F.col("gross").try_cast("decimal(18,2)").isNull() | F.col("fee").try_cast("decimal(18,2)").isNull()
                    | F.col("net").try_cast("decimal(18,2)").isNull(), F.lit("amount_out_of_range")))
    # The parsed fields and the verdict travel as one struct through a
    # one-element ``inline``.  A filter on a generated column cannot be pushed
    # below the generator, so the split and the checks run once per line
    # instead of once per reference to them in the filter.
    fenced = data.select(F.inline(F.array(F.struct(
        *[F.col(c) for c in data.columns], reason.alias("_reason")))))
    valid = F.col("_reason").isNull()
    typed = {
        "psp_reference": F.col("psp_reference"),
        "order_ref": F.when(F.col("order_ref") != "", F.col("order_ref")),
        "record_type": F.col("record_type"),
        "booking_time": F.to_timestamp_ntz(F.col("booking_time"),
                                           F.lit("yyyy-MM-dd HH:mm:ss")),
        "currency": F.when(F.col("currency") != "", F.col("currency")),
        "gross": F.col("gross").try_cast("decimal(18,2)"),
        "fee": F.col("fee").try_cast("decimal(18,2)"),
        "net": F.col("net").try_cast("decimal(18,2)"),
    }
    # Typed values only for valid lines (a rejected line's fields may not
    # cast); the raw line and the reason only for rejected ones.
    outcomes = fenced.select(
        *[F.when(valid, c).alias(name) for name, c in typed.items()],
        F.col("file_name").alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.when(~valid, F.col("line")).alias("line"),
        F.col("_reason").alias("reason"),
        valid.alias("valid"))
    return ParsedExports(outcomes)


def report_lines_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV export files as (file_name, line_no, line) rows.

    Files are read as splittable text, so a very large export is spread
    over many tasks; :func:`number_lines` then numbers the lines exactly.
    ``file_name`` is the file's base name; a leading byte-order mark is
    dropped by the reader.
    """
    return number_lines(text_scan(spark.read.text(paths)))


def text_scan(text: DataFrame) -> DataFrame:
    """Tag the rows of a text file scan with their file, split and position.

    Must be applied directly to the scan (no shuffle in between): the row
    id is then the partition index and the row's place within the
    partition, and each split's lines are contiguous and in file order.
    """
    return text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("line"))


def number_lines(scan: DataFrame) -> DataFrame:
    """Exact 1-based line numbers for a :func:`text_scan` frame.

    A line is numbered by its place within its split plus the line count
    of the file's earlier splits.  Only the per-split summary (one row per
    split) is aggregated and windowed per file, so no file's lines are
    gathered into one task; the summary is joined back to the lines, and
    adaptive execution broadcasts it once its measured size allows.
    """
    splits = scan.groupBy("_path", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("_path").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return scan.join(offsets, ["_path", "_block"]).select(
        # Paths come URL-encoded, but for plus signs, which decoding would turn into spaces.
        F.url_decode(F.replace(F.regexp_extract("_path", r"([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
        .alias("file_name"),
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line")


STAGED_SCHEMA = T.StructType([
    T.StructField("psp_reference", T.StringType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("booking_time", T.TimestampNTZType()),
    T.StructField("currency", T.StringType()),
    T.StructField("gross", T.DecimalType(18, 2)),
    T.StructField("fee", T.DecimalType(18, 2)),
    T.StructField("net", T.DecimalType(18, 2)),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

# The stored parse outcome: staged columns, the rejected line and reason, and
# the partition column ``valid``.
OUTCOME_SCHEMA = T.StructType(STAGED_SCHEMA.fields + [
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("valid", T.BooleanType()),
])
