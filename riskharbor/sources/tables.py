"""Readers for exported tables.

Raw order lines are always read with a fixed all-text schema: the export is
dirty, and type inference would turn a stray ``abc`` into a failed job or a
silently different column type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 23 columns of the order-line export that the jobs use, in export order.
RAW_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_segment",
    "market",
    "order_region",
    "order_country",
    "order_city",
    "product_name",
    "category_name",
    "department_name",
    "shipping_mode",
    "delivery_status",
    "days_for_shipment_scheduled",
    "days_for_shipping_real",
    "late_delivery_risk",
    "sales",
    "order_item_quantity",
    "order_profit_per_order",
    "benefit_per_order",
    "order_date",
    "shipping_date",
    "order_status",
)

# Header text of the same columns in the original Latin-1 CSV export.
RAW_CSV_HEADERS = {
    "Order Id": "order_id",
    "Order Item Id": "order_item_id",
    "Customer Id": "customer_id",
    "Customer Segment": "customer_segment",
    "Market": "market",
    "Order Region": "order_region",
    "Order Country": "order_country",
    "Order City": "order_city",
    "Product Name": "product_name",
    "Category Name": "category_name",
    "Department Name": "department_name",
    "Shipping Mode": "shipping_mode",
    "Delivery Status": "delivery_status",
    "Days for shipment (scheduled)": "days_for_shipment_scheduled",
    "Days for shipping (real)": "days_for_shipping_real",
    "Late_delivery_risk": "late_delivery_risk",
    "Sales": "sales",
    "Order Item Quantity": "order_item_quantity",
    "Order Profit Per Order": "order_profit_per_order",
    "Benefit per order": "benefit_per_order",
    "order date (DateOrders)": "order_date",
    "shipping date (DateOrders)": "shipping_date",
    "Order Status": "order_status",
}

RAW_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line export with ``line_no`` and the 23 used columns as text."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "order_lines"))


def first_lines(raw: DataFrame, max_rows: int | None) -> DataFrame:
    """Keep the lines whose ``line_no`` is among the ``max_rows`` smallest
    distinct values, with their identical repeats.

    The cut-off is a top-k over distinct line numbers, evaluated once as a
    scalar subquery, so the rows themselves are only filtered.
    """
    if max_rows is None:
        return raw
    if max_rows <= 0:
        return raw.limit(0)
    cutoff = raw.select("line_no").distinct().orderBy("line_no").limit(int(max_rows)).agg(F.max("line_no"))
    return raw.filter(F.col("line_no") <= cutoff.scalar())


def read_raw_orders(spark: SparkSession, data_dir: str, max_rows: int | None = None) -> DataFrame:
    """Order lines as stored text, optionally capped to the first lines of the export."""
    return first_lines(read_order_lines(spark, data_dir), max_rows)


def read_raw_orders_csv(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", max_rows: int | None = None
) -> DataFrame:
    """Read an original CSV export (Latin-1, with a header) as all-text columns.

    ``line_no`` is the arrival order: a position that grows along the file and
    across the files of a folder in listing order.  It is unique but not
    necessarily contiguous, which keeps the numbering free of any shuffle.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .csv(path)
    )
    present = set(raw.columns)
    cols = [
        (F.col(f"`{header}`") if header in present else F.lit(None).cast("string")).alias(name)
        for header, name in RAW_CSV_HEADERS.items()
    ]
    numbered = raw.select((F.monotonically_increasing_id() + 1).alias("line_no"), *cols)
    return first_lines(numbered, max_rows)


# Column order and types of the base tables, as in their database exports.
BASE_TABLE_SCHEMAS = {
    "suppliers": T.StructType(
        [
            T.StructField("supplier_id", T.StringType()),
            T.StructField("supplier_name", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("reliability_score", T.DoubleType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "shipments": T.StructType(
        [
            T.StructField("shipment_id", T.StringType()),
            T.StructField("supplier_id", T.StringType()),
            T.StructField("origin_country", T.StringType()),
            T.StructField("destination_country", T.StringType()),
            T.StructField("product_category", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("scheduled_date", T.DateType()),
            T.StructField("actual_date", T.DateType()),
            T.StructField("delay_days", T.IntegerType()),
            T.StructField("status", T.StringType()),
            T.StructField("transport_mode", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "demand_signals": T.StructType(
        [
            T.StructField("signal_id", T.LongType()),
            T.StructField("product_category", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("demand_quantity", T.IntegerType()),
            T.StructField("signal_date", T.DateType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "supplier_risk_scores": T.StructType(
        [
            T.StructField("score_id", T.LongType()),
            T.StructField("supplier_id", T.StringType()),
            T.StructField("risk_score", T.DoubleType()),
            T.StructField("risk_label", T.StringType()),
            T.StructField("scored_at", T.TimestampType()),
        ]
    ),
}


def read_export_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A UTF-8 CSV export of a base table, read by column position with the
    table's fixed schema: the header line is skipped, an empty field is null,
    and a malformed line fails the read rather than being dropped."""
    return (
        spark.read.schema(BASE_TABLE_SCHEMAS[table])
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )
