"""Declared schemas of the source tables and a loader for a table folder.

The ERP ledger (accounts, currencies, transactions, lines), the gateway
settlement data and the shop's sales tables are read from one folder holding
``<name>.parquet`` per table, or from a catalog database.  Each table is read
with its declared columns only, so Parquet column pruning starts at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ledger_accounts": _schema(
        ("account_id", T.LongType()), ("account_number", T.StringType()),
        ("full_name", T.StringType()), ("account_type", T.StringType())),
    "ledger_currencies": _schema(
        ("currency_id", T.LongType()), ("symbol", T.StringType())),
    "ledger_transactions": _schema(
        ("transaction_id", T.LongType()), ("order_ref", T.StringType()),
        ("transaction_type", T.StringType()), ("currency_id", T.LongType()),
        ("tran_date", T.DateType()), ("last_modified", T.TimestampNTZType())),
    "ledger_lines": _schema(
        ("transaction_id", T.LongType()), ("line_id", T.IntegerType()),
        ("account_id", T.LongType()), ("amount_foreign", MONEY), ("memo", T.StringType())),
    "gateway_settlements": _schema(
        ("psp_reference", T.StringType()), ("order_ref", T.StringType()),
        ("record_type", T.StringType()), ("currency", T.StringType()),
        ("gross", MONEY), ("fee", MONEY), ("net", MONEY),
        ("booking_time", T.TimestampNTZType()), ("batch_number", T.IntegerType()),
        ("source_file", T.StringType())),
    "gateway_report_lines": _schema(
        ("file_name", T.StringType()), ("line_no", T.IntegerType()), ("line", T.StringType())),
    "gateway_deliveries": _schema(
        ("file_name", T.StringType()), ("delivery_no", T.LongType()), ("line_no", T.LongType()), ("line", T.StringType())),
    "ledger_adjustments": _schema(
        ("adjustment_id", T.LongType()), ("line_id", T.LongType()), ("order_ref", T.StringType()),
        ("account_id", T.LongType()), ("currency_id", T.LongType()), ("amount_foreign", MONEY),
        ("amount_usd", MONEY), ("tran_date", T.DateType()), ("memo", T.StringType())),
    "shop_countries": _schema(
        ("country_id", T.LongType()), ("name", T.StringType()), ("region", T.StringType())),
    "shop_products": _schema(
        ("product_id", T.LongType()), ("name", T.StringType()), ("family", T.StringType())),
    "shop_customers": _schema(
        ("customer_id", T.LongType()), ("country_id", T.LongType()),
        ("customer_type", T.StringType()), ("signup_date", T.DateType())),
    "sales_orders": _schema(
        ("order_id", T.LongType()), ("order_ref", T.StringType()),
        ("customer_id", T.LongType()), ("exec_date", T.DateType()),
        ("currency", T.StringType()), ("is_paid", T.IntegerType()),
        ("created_at", T.TimestampNTZType())),
    "order_items": _schema(
        ("item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("license_type", T.StringType()), ("quantity", T.IntegerType()),
        ("price_item", MONEY), ("amount_total", MONEY)),
    "fx_rates": _schema(
        ("rate_date", T.DateType()), ("currency", T.StringType()), ("rate", RATE)),
}


class Tables:
    """Named access to the source tables of one folder or catalog database.

    ``Tables(spark, "/data/erp")`` reads ``/data/erp/<name>.parquet``;
    ``Tables(spark, "erp_db", catalog=True)`` reads ``erp_db.<name>``.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog
        self._overrides: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this source where ``name`` is replaced by ``df``."""
        other = Tables(self.spark, self.root, self.catalog)
        other._overrides = dict(self._overrides)
        other._overrides[name] = df
        return other

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.catalog:
            df = self.spark.table(f"{self.root}.{name}")
        else:
            df = self.spark.read.parquet(self.path(name))
        schema = SCHEMAS.get(name)
        if schema is None:
            return df
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
