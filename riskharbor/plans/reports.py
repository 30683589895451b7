"""Dashboard report jobs over the stored feature store and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskharbor.operators import history, reports
from riskharbor.plans.workspace import Workspace


def kpi_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers over the feature store."""
    return reports.kpi_metrics(Workspace.of(spark, data_dir).feature_store())


def supplier_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-supplier risk table for suppliers with at least ten shipments."""
    ws = Workspace.of(spark, data_dir)
    return reports.supplier_risk_summary(ws.feature_store(), ws.suppliers())


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments per delivery status with shares."""
    return reports.status_breakdown(Workspace.of(spark, data_dir).shipments())


def transport_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate and mean transport score per transport mode."""
    return reports.transport_risk(Workspace.of(spark, data_dir).feature_store())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, lateness and reliability per calendar month, years pooled."""
    return reports.monthly_trend(Workspace.of(spark, data_dir).feature_store())


def country_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk per origin country with at least ten shipments."""
    return reports.country_risk_map(Workspace.of(spark, data_dir).feature_store())


def category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen categories with the highest late rate."""
    return reports.category_risk(Workspace.of(spark, data_dir).features())


def top_risk_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen suppliers with the highest mean composite risk."""
    return reports.top_risk_suppliers(supplier_risk_summary(spark, data_dir))


def top_risk_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the highest late rate."""
    return reports.top_risk_categories(category_risk(spark, data_dir))


def search_suppliers(spark: SparkSession, data_dir: str, pattern: str = "") -> DataFrame:
    """Supplier risk rows whose name or country matches a regular expression."""
    ws = Workspace.of(spark, data_dir)
    return reports.search_suppliers(supplier_risk_summary(spark, data_dir), ws.suppliers(), pattern)


def suppliers_above_risk(spark: SparkSession, data_dir: str, min_risk: float = 0.5) -> DataFrame:
    """Suppliers whose mean composite risk reaches ``min_risk``."""
    return reports.suppliers_above_risk(supplier_risk_summary(spark, data_dir), min_risk)


def high_risk_alerts(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The highest-risk shipments for the alert feed."""
    ws = Workspace.of(spark, data_dir)
    return reports.high_risk_alerts(ws.features(), ws.suppliers(), limit)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty alerts with a severity tier."""
    return reports.alert_feed(high_risk_alerts(spark, data_dir, 100))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical and high counts of the alert feed."""
    return reports.alert_counts(alert_feed(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked suppliers with their risk band and share of delayed shipments."""
    ws = Workspace.of(spark, data_dir)
    return reports.supplier_scorecard(supplier_risk_summary(spark, data_dir), ws.shipments(), ws.suppliers())


def supplier_risk_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and month, whether orders were late significantly more often than before."""
    return history.risk_shifts(Workspace.of(spark, data_dir).stored_lines())
