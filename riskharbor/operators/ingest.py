"""Ingestion: raw order lines to events, shipments, demand signals and suppliers.

Batch loads and the event stream share these operators; only the reader and
writer differ.  Everything here is narrow (one row in, one row out) except
the supplier aggregate and the first-line-per-shipment choice, which are
single ``groupBy`` aggregations with map-side partial aggregation, so a hot
country or a shipment id repeated many times never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskharbor.functions import (
    is_missing,
    parse_order_date,
    round_even,
    safe_int,
    supplier_key,
    text_or,
    trim_ws,
)
from riskharbor.functions.parsing import decimal_number, int_from_number

# Event fields that keep the cell text, with '' when the cell is missing.
ID_AND_DATE_FIELDS = ("order_id", "order_item_id", "customer_id", "order_date", "shipping_date")
# Event fields that keep the cell text, with 'Unknown' when the cell is missing.
LABEL_FIELDS = (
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
    "order_status",
)
UNKNOWN = "Unknown"
RAW_TEXT_FIELDS = ID_AND_DATE_FIELDS + LABEL_FIELDS

# Event field order (the 24 fields of a cleaned event besides line_no).
EVENT_FIELDS = (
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
    "days_scheduled",
    "days_actual",
    "delay_days",
    "late_delivery_risk",
    "sales",
    "order_quantity",
    "order_profit",
    "benefit_per_order",
    "order_date",
    "shipping_date",
    "order_status",
)
INT_EVENT_FIELDS = ("days_scheduled", "days_actual", "delay_days", "late_delivery_risk", "order_quantity")
DOUBLE_EVENT_FIELDS = ("sales", "order_profit", "benefit_per_order")

SHIPMENT_COLUMNS = (
    "shipment_id",
    "supplier_id",
    "origin_country",
    "destination_country",
    "product_category",
    "quantity",
    "scheduled_date",
    "actual_date",
    "delay_days",
    "status",
    "transport_mode",
)
SUPPLIER_COLUMNS = ("supplier_id", "supplier_name", "country", "region", "category", "reliability_score")

# Maximum text lengths of the stored tables.
SHIPMENT_TEXT_LIMITS = {
    "shipment_id": 50,
    "supplier_id": 50,
    "origin_country": 100,
    "destination_country": 100,
    "product_category": 100,
    "status": 50,
    "transport_mode": 50,
}
DEMAND_TEXT_LIMITS = {"region": 100}


# Numeric cells of the export and the event fields read from them.
INT_CELLS = {
    "days_scheduled": "days_for_shipment_scheduled",
    "days_actual": "days_for_shipping_real",
    "late_delivery_risk": "late_delivery_risk",
    "order_quantity": "order_item_quantity",
}
DOUBLE_CELLS = {
    "sales": "sales",
    "order_profit": "order_profit_per_order",
    "benefit_per_order": "benefit_per_order",
}


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw order lines (all text) to typed events, one per line.

    Missing cells (null, empty or ``nan``) take defaults: '' for ids and
    dates, 'Unknown' for labels, 0 for numbers.  Numbers are read as decimal
    text and truncated toward zero for integer fields.  Each numeric cell is
    parsed once, in a first projection, and the typed fields are derived
    from the parsed values.
    """
    parsed = raw.select(
        "line_no",
        *[c for c in RAW_TEXT_FIELDS],
        *[decimal_number(cell).alias(f"_n_{field}") for field, cell in {**INT_CELLS, **DOUBLE_CELLS}.items()],
    )
    ints = {field: int_from_number(F.col(f"_n_{field}")) for field in INT_CELLS}
    fields = {
        **{c: text_or(c, "") for c in ID_AND_DATE_FIELDS},
        **{c: text_or(c, UNKNOWN) for c in LABEL_FIELDS},
        **ints,
        # a difference outside the integer range counts as missing, like such a cell
        "delay_days": F.coalesce((ints["days_actual"].cast("long") - ints["days_scheduled"]).try_cast("int"), F.lit(0)),
        **{field: F.coalesce(F.col(f"_n_{field}"), F.lit(0.0)) for field in DOUBLE_CELLS},
    }
    return parsed.select("line_no", *[fields[c].alias(c) for c in EVENT_FIELDS])


def shipment_columns(events: DataFrame) -> list[Column]:
    """Shipment fields of a cleaned event (origin trimmed, supplier key, dates parsed)."""
    origin = trim_ws(F.col("order_country"))
    return [
        F.col("order_item_id").alias("shipment_id"),
        supplier_key(origin).alias("supplier_id"),
        origin.alias("origin_country"),
        F.col("market").alias("destination_country"),
        F.col("category_name").alias("product_category"),
        F.col("order_quantity").alias("quantity"),
        parse_order_date("order_date").alias("scheduled_date"),
        parse_order_date("shipping_date").alias("actual_date"),
        F.col("delay_days"),
        F.col("delivery_status").alias("status"),
        F.col("shipping_mode").alias("transport_mode"),
    ]


def to_shipments(events: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One shipment row per cleaned event; ``keep`` columns are carried along."""
    return events.select(*keep, *shipment_columns(events))


def demand_columns() -> list[Column]:
    return [
        F.col("category_name").alias("product_category"),
        F.col("order_region").alias("region"),
        F.col("order_quantity").alias("demand_quantity"),
        parse_order_date("order_date").alias("signal_date"),
    ]


def to_demand_signals(events: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One demand signal per cleaned event; never deduplicated."""
    return events.select(*keep, *demand_columns())


def build_suppliers(raw: DataFrame) -> DataFrame:
    """Suppliers from the order-line export: one per supplying country.

    Reliability is 1 - (late flags / lines) of the country, to 4 decimals.
    When two countries give the same supplier key, the country first in
    code-point order keeps it.  The aggregate is a two-step ``groupBy``:
    per country, then per key, both partially aggregated before the shuffle.
    """
    country = trim_ws(F.col("order_country"))
    per_country = (
        raw.filter(~is_missing("order_country"))
        .select(country.alias("country"), safe_int("late_delivery_risk").alias("late"))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("late").alias("late"))
    )
    reliability = round_even(F.lit(1.0) - F.col("late") / F.col("lines"), 4)
    per_key = (
        per_country.select(
            supplier_key("country").alias("supplier_id"),
            F.struct("country", reliability.alias("reliability_score")).alias("c"),
        )
        .groupBy("supplier_id")
        .agg(F.min("c").alias("c"))
    )
    return per_key.select(
        "supplier_id",
        F.concat(F.col("c.country"), F.lit(" Supply Node")).alias("supplier_name"),
        F.col("c.country").alias("country"),
        F.lit("Global").alias("region"),
        F.lit("Mixed").alias("category"),
        F.col("c.reliability_score").alias("reliability_score"),
    )


def too_long(limits: dict[str, int]) -> Column:
    """True when any of the named text columns exceeds its limit."""
    cond = F.lit(False)
    for name, limit in limits.items():
        cond = cond | F.coalesce(F.length(name) > limit, F.lit(False))
    return cond


def first_per_key(df: DataFrame, key: str, order_col: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col``.

    Computed as ``min(struct(order_col, ...))``, an aggregate Spark combines
    map-side, so a key repeated millions of times costs one buffer per task.
    """
    others = [c for c in columns if c not in (key, order_col)]
    picked = df.groupBy(key).agg(F.min(F.struct(order_col, *others)).alias("_first"))
    out = [F.col(key)] + [F.col(f"_first.{c}").alias(c) for c in [order_col] + others]
    return picked.select(*out).select(*columns)


def line_checks(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per shipment line: ``known_supplier`` and ``text_too_long`` flags.

    ``shipments`` carries the demand ``region`` as well, so one check covers
    both rows that a line writes.
    """
    known = suppliers.select("supplier_id", F.lit(True).alias("known_supplier"))
    return shipments.join(known, on="supplier_id", how="left").select(
        *shipments.columns,
        F.coalesce(F.col("known_supplier"), F.lit(False)).alias("known_supplier"),
        too_long({**SHIPMENT_TEXT_LIMITS, **DEMAND_TEXT_LIMITS}).alias("text_too_long"),
    )


@dataclass
class LoadResult:
    """Outputs of a bulk load: the three tables and the rejected lines."""

    shipments: DataFrame
    demand_signals: DataFrame
    rejects: DataFrame


def checked_lines(raw: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every order line parsed once: its shipment and demand columns and the
    flags of ``line_checks``."""
    events = clean_events(raw)
    lines = events.select(
        "line_no",
        *shipment_columns(events),
        F.col("order_region").alias("region"),
        F.col("order_quantity").alias("demand_quantity"),
        "order_id",
        F.col("late_delivery_risk").alias("late_flag"),
    )
    return line_checks(lines, suppliers)


def accepted_lines(checked: DataFrame) -> DataFrame:
    """The lines of ``checked_lines`` that a load takes in."""
    return checked.filter(F.col("known_supplier") & ~F.col("text_too_long"))


def stored_lines(checked: DataFrame) -> DataFrame:
    """Shipments with the ``order_id`` and ``late_flag`` of the line each came from."""
    columns = ("line_no", *SHIPMENT_COLUMNS, "order_id", "late_flag")
    return first_per_key(accepted_lines(checked), "shipment_id", "line_no", columns).drop("line_no")


def bulk_load(checked: DataFrame) -> LoadResult:
    """Shipments, demand signals and rejects from ``checked_lines``.

    A line is rejected (both its rows) when its supplier is unknown or a text
    exceeds its stored length.  Among accepted lines sharing a shipment id the
    smallest ``line_no`` is stored; demand keeps every accepted line, with its
    ``signal_id`` and load time once the lines have been stored.
    """
    accepted = accepted_lines(checked)
    shipments = first_per_key(accepted, "shipment_id", "line_no", ("line_no",) + SHIPMENT_COLUMNS).drop("line_no")
    stamp = [c for c in ("signal_id", "created_at") if c in checked.columns]
    demand = accepted.select(
        "line_no",
        *stamp,
        F.col("product_category"),
        F.col("region"),
        F.col("demand_quantity"),
        F.col("scheduled_date").alias("signal_date"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("text_too_long"), F.lit("text_too_long")),
            F.when(~F.col("known_supplier"), F.lit("unknown_supplier")),
        )
    )
    rejects = checked.filter(~F.col("known_supplier") | F.col("text_too_long")).select(
        "line_no", "shipment_id", "supplier_id", reasons.alias("reasons")
    )
    return LoadResult(shipments=shipments, demand_signals=demand, rejects=rejects)


def check_shipment_constraints(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Validate shipment rows against key, length and supplier rules.

    ``shipments`` holds ``line_no`` and the shipment columns (repeats kept).
    Reasons, in order: ``empty_key``, ``duplicate_key`` (a smaller line_no
    has the same id), ``text_too_long`` and ``unknown_supplier``.
    """
    first_line = shipments.groupBy("shipment_id").agg(F.min("line_no").alias("_first_line"))
    known = suppliers.select("supplier_id", F.lit(True).alias("_known"))
    joined = shipments.join(first_line, on="shipment_id", how="left").join(known, on="supplier_id", how="left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("shipment_id") == "", F.lit("empty_key")),
            F.when(F.col("line_no") > F.col("_first_line"), F.lit("duplicate_key")),
            F.when(too_long(SHIPMENT_TEXT_LIMITS), F.lit("text_too_long")),
            F.when(F.col("_known").isNull(), F.lit("unknown_supplier")),
        )
    )
    return joined.select("line_no", "shipment_id", reasons.alias("reasons")).select(
        "line_no", "shipment_id", (F.size("reasons") == 0).alias("accepted"), "reasons"
    )


def first_shipments(candidates: DataFrame) -> DataFrame:
    """One shipment per id: that of the smallest ``line_no``."""
    columns = ("line_no",) + SHIPMENT_COLUMNS
    return first_per_key(candidates, "shipment_id", "line_no", columns).drop("line_no")


def check_export_shipments(history: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Shipment export rows with the reasons each would be rejected for.

    A row is rejected when its (non-null) supplier is not in ``suppliers`` or a
    text exceeds its stored length.
    """
    known = suppliers.select("supplier_id", F.lit(True).alias("_known"))
    joined = history.join(known, on="supplier_id", how="left")
    reasons = F.array_compact(
        F.array(
            F.when(too_long(SHIPMENT_TEXT_LIMITS), F.lit("text_too_long")),
            F.when(F.col("supplier_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_supplier")),
        )
    )
    return joined.select(*history.columns, reasons.alias("reasons"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, one aggregate per table, unioned."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
