"""Readers for the exported tables, and writers for the stored tables."""

from riskharbor.sources.tables import (
    RAW_COLUMNS,
    RAW_CSV_HEADERS,
    read_table,
    read_order_lines,
    read_raw_orders,
    read_raw_orders_csv,
    read_export_csv,
    BASE_TABLE_SCHEMAS,
)
from riskharbor.sources.warehouse import Warehouse

__all__ = [
    "RAW_COLUMNS",
    "RAW_CSV_HEADERS",
    "read_table",
    "read_order_lines",
    "read_raw_orders",
    "read_raw_orders_csv",
    "read_export_csv",
    "BASE_TABLE_SCHEMAS",
    "Warehouse",
]
