"""Ingestion jobs: raw export to events, base tables, merges and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.operators import ingest
from riskharbor.operators.scoring import SUPPLIER_SCORES_SCHEMA
from riskharbor.plans.workspace import LOAD_STEPS, Workspace
from riskharbor.sources import tables


def read_raw_orders(spark: SparkSession, data_dir: str, max_rows: int | None = None) -> DataFrame:
    """The export's 23 used columns as stored text, optionally only its first lines."""
    return tables.read_raw_orders(spark, data_dir, max_rows)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shipment events, one per order line."""
    return Workspace.of(spark, data_dir).events()


def to_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shipment row per event (before any check or deduplication)."""
    return ingest.to_shipments(Workspace.of(spark, data_dir).events())


def to_demand_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A demand signal per event (never deduplicated)."""
    return ingest.to_demand_signals(Workspace.of(spark, data_dir).events())


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored suppliers table built from the export's supplying countries."""
    ws = Workspace.of(spark, data_dir)
    ws.redo("suppliers")
    return ws.suppliers().select(*ingest.SUPPLIER_COLUMNS)


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload shipments and demand; the shipments table after the load."""
    ws = Workspace.of(spark, data_dir)
    ws.redo(*LOAD_STEPS)
    return ws.shipments()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each base table after a bulk load, which fills no supplier scores."""
    ws = Workspace.of(spark, data_dir)
    ws.load()
    risk_scores = ws.warehouse.ensure("supplier_risk_scores", SUPPLIER_SCORES_SCHEMA)
    return ingest.table_counts(
        {
            "suppliers": ws.suppliers(),
            "shipments": ws.shipments(),
            "demand_signals": ws.demand_signals(),
            "supplier_risk_scores": risk_scores,
        }
    )


def check_shipment_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected, with reasons, for each shipment line of the export;
    rejected lines are written to a reject table."""
    ws = Workspace.of(spark, data_dir)
    checked = ingest.check_shipment_constraints(ingest.to_shipments(ws.events()), ws.suppliers())
    stored = ws.warehouse.overwrite(checked, "shipment_checks")
    ws.warehouse.overwrite(stored.filter(~F.col("accepted")), "shipment_check_rejects")
    return stored


def merge_new_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert export shipments whose id the stored shipments table lacks.

    The stored table starts as the shipment export; the merge appends only
    absent keys, so a second run adds nothing.
    """
    wh = Workspace.of(spark, data_dir).warehouse.within("merged")
    if not wh.exists("shipments"):
        history = tables.read_table(spark, data_dir, "shipment_history")
        wh.overwrite(history.select(*ingest.SHIPMENT_COLUMNS, F.lit("existing").alias("source")), "shipments", bucket_by="shipment_id")
    events = ingest.clean_events(tables.read_order_lines(spark, data_dir))
    candidates = ingest.first_shipments(ingest.to_shipments(events)).withColumn("source", F.lit("new"))
    return wh.insert_if_absent(candidates, "shipments", "shipment_id")


def fast_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace suppliers from the registry export, then shipments from the
    shipment export, keeping rejected rows with their reasons."""
    wh = Workspace.of(spark, data_dir).warehouse.within("exports")
    suppliers = wh.overwrite(tables.read_table(spark, data_dir, "supplier_registry"), "suppliers")
    checked = ingest.check_export_shipments(tables.read_table(spark, data_dir, "shipment_history"), suppliers)
    checked = wh.overwrite(checked, "shipment_export_checked")
    wh.overwrite(checked.filter(F.size("reasons") > 0), "shipment_export_rejects")
    shipments = wh.overwrite(
        checked.filter(F.size("reasons") == 0).select(*ingest.SHIPMENT_COLUMNS, "created_at"), "shipments"
    )
    counts = ingest.table_counts(
        {"suppliers": suppliers, "shipments": shipments, "shipment_export_rejects": wh.read("shipment_export_rejects")}
    )
    wh.overwrite(counts, "load_counts")
    return shipments

