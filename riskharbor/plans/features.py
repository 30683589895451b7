"""Feature jobs: the feature store and each of its feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.operators import features as feat
from riskharbor.plans import streaming
from riskharbor.plans.workspace import FEATURE_STEPS, Workspace
from riskharbor.sources.warehouse import Warehouse


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the 28-column feature store, one row per loaded shipment."""
    ws = Workspace.of(spark, data_dir)
    ws.redo(*FEATURE_STEPS)
    return ws.feature_store()


def add_load(store: Warehouse, load: str, enriched: DataFrame) -> None:
    """Add those of the enriched shipments that no other load has brought.

    Their group counts are saved beside those of earlier loads, whose shipments
    are not counted again; only their ids are compared.  The same load taken
    in again replaces itself.
    """
    labelled = feat.label_shipments(enriched).withColumn("load", F.lit(load))
    if store.exists("shipments"):
        others = store.read("shipments").filter(F.col("load") != load).select("shipment_id")
        labelled = labelled.join(others, "shipment_id", "left_anti")
    store.overwrite_partitions(labelled, "shipments", "load")
    added = store.read("shipments", labelled.schema).filter(F.col("load") == load)
    store.overwrite_partitions(feat.group_counts(added).withColumn("load", F.lit(load)), "load_counts", "load")


def renew_features(store: Warehouse) -> DataFrame:
    """Features of the shipments of all loads, with lookups from the saved counts."""
    counts = store.overwrite(feat.sum_counts(store.read("load_counts")), "group_counts")
    lookups = feat.lookups_from_counts(counts)
    lookups.category_codes = store.overwrite(lookups.category_codes, "category_codes")
    features = feat.apply_feature_lookups(store.read("shipments"), lookups)
    return store.overwrite(feat.feature_store(features), "feature_store")


def update_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature store after the shipments of the event stream have joined those of the export.

    It is kept apart from the store of the export, from which it starts; after
    another bulk load it starts anew."""
    ws = Workspace.of(spark, data_dir)
    exported = ws.enriched()
    store = ws.warehouse.within("growing").within(ws.warehouse.path("shipments").split("/")[-1])
    if not store.exists("load_counts"):
        add_load(store, "export", exported)
    arrived = streaming.stream_ingest(spark, data_dir).drop("offset")
    add_load(store, "stream", feat.enrich_shipments(arrived, ws.suppliers()))
    return renew_features(store)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features that use only what was known when each shipment was ordered."""
    known = Workspace.of(spark, data_dir).features_when_ordered()
    return known.select("shipment_id", "scheduled_date", *feat.MODEL_FEATURES, "is_late")


def enrich_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded shipments with their supplier's reliability and country."""
    return Workspace.of(spark, data_dir).enriched()


def late_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late label and the early, on-time and delay-bucket outcomes per shipment."""
    shipments = Workspace.of(spark, data_dir).shipments()
    return feat.late_label_features(shipments).select(
        "shipment_id", "is_late", "is_early", "is_on_time", "delay_bucket"
    )


def transport_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport risk score and mode flags per shipment."""
    shipments = Workspace.of(spark, data_dir).shipments()
    return feat.transport_features(shipments).select("shipment_id", "transport_risk_score", *feat.MODE_FLAGS)


def supplier_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier late rate, smoothed risk index and composite risk per shipment."""
    return Workspace.of(spark, data_dir).features().select(
        "shipment_id", "supplier_id", "supplier_late_rate", "supplier_risk_index", "supplier_composite_risk"
    )


def group_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed country and category late risk per shipment."""
    return Workspace.of(spark, data_dir).features().select(
        "shipment_id", "country_risk_score", "category_risk_score"
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored category code mapping."""
    return Workspace.of(spark, data_dir).lookups().category_codes


def quantity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log quantity and bulk flag per shipment."""
    return Workspace.of(spark, data_dir).features().select("shipment_id", "quantity_log", "is_bulk_order")


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each shipment's order date."""
    shipments = Workspace.of(spark, data_dir).shipments()
    return feat.date_features(shipments).select(
        "shipment_id", "order_month", "order_dayofweek", "order_quarter", "is_month_end", "is_q4"
    )


def analysis_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """22 numeric features (with the outcome columns) and the label per stored row."""
    return feat.analysis_matrix(Workspace.of(spark, data_dir).feature_store())


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input table: 19 features in model order and the label."""
    return Workspace.of(spark, data_dir).training_matrix()
