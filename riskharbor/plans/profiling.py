"""Profiling jobs over the loaded shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskharbor.functions.parsing import decimal_number, text_or
from riskharbor.operators import profiling
from riskharbor.operators.ingest import UNKNOWN
from riskharbor.plans.workspace import Workspace


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the enriched shipment table."""
    return profiling.missing_profile(Workspace.of(spark, data_dir).enriched())


def delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of shipment delay."""
    return profiling.delay_stats(Workspace.of(spark, data_dir).shipments())


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of shipment delay."""
    return profiling.delay_histogram(spark, Workspace.of(spark, data_dir).shipments())


def reliability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of supplier reliability."""
    return profiling.reliability_histogram(spark, Workspace.of(spark, data_dir).enriched())


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of delay per delivery status."""
    return profiling.delay_box_stats(Workspace.of(spark, data_dir).shipments())


def sales_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of an order line's sales per product category.

    Lines without a readable amount do not count; a line that arrived twice counts once."""
    raw = Workspace.of(spark, data_dir).raw()
    category = text_or("category_name", UNKNOWN).alias("product_category")
    sales = raw.select("line_no", category, decimal_number("sales").alias("sales")).distinct()
    return profiling.box_stats(sales, "product_category", "sales")


def delay_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen origin countries most often delayed."""
    return profiling.delay_by_country(Workspace.of(spark, data_dir).shipments())


def delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay profile per transport mode."""
    return profiling.delay_by_mode(Workspace.of(spark, data_dir).shipments())


def delay_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay profile per destination market with at least 100 shipments."""
    return profiling.delay_by_market(Workspace.of(spark, data_dir).shipments())


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen product categories most often delayed."""
    return profiling.delay_by_category(Workspace.of(spark, data_dir).shipments())


def reliability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten least reliable suppliers and the overall reliability range."""
    return profiling.reliability_profile(Workspace.of(spark, data_dir).enriched())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of delay, quantity and reliability."""
    return profiling.correlation_matrix(Workspace.of(spark, data_dir).enriched())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the loaded data."""
    return profiling.dataset_summary(Workspace.of(spark, data_dir).enriched())
