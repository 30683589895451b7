"""Whole-chain jobs: the full refresh of every derived table, and a
consistent snapshot of all dashboard reports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.operators import reports
from riskharbor.plans import anomaly, forecast, modeling
from riskharbor.plans.workspace import LOAD_STEPS, Workspace


def _counts(spark: SparkSession, rows: list[tuple[str, str, DataFrame]]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(step).alias("step"), F.lit(name).alias("table_name"), "row_count"
        )
        for step, name, df in rows
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Run the chain in order - suppliers, bulk load, feature store, training,
    scoring, anomaly detection, demand forecasts - and report the rows of
    each refreshed table."""
    ws = Workspace.of(spark, data_dir)
    ws.redo("suppliers", *LOAD_STEPS)
    suppliers = ws.suppliers()
    load = ws.load()
    store = ws.feature_store()
    metrics = modeling.train_risk_model(spark, data_dir)
    scores = modeling.score_feature_store(spark, data_dir)
    anomalies = anomaly.detect_anomalies(spark, data_dir, run_date)
    forecasts = forecast.forecast_demand(spark, data_dir)
    return _counts(
        spark,
        [
            ("1 suppliers", "suppliers", suppliers),
            ("2 bulk load", "shipments", load.shipments),
            ("2 bulk load", "demand_signals", load.demand_signals),
            ("2 bulk load", "load_rejects", load.rejects),
            ("3 features", "feature_store", store),
            ("4 training", "model_metrics", metrics),
            ("5 scoring", "shipment_scores", scores),
            ("6 anomalies", "anomaly_scores", anomalies),
            ("7 forecasts", "demand_forecasts", forecasts),
        ],
    )


def risk_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every dashboard report from the same stored feature store and
    shipments, write them together under one snapshot id, and list them."""
    ws = Workspace.of(spark, data_dir)
    features = ws.features()
    store = ws.feature_store()
    shipments = ws.shipments()
    suppliers = ws.suppliers()
    summary = reports.supplier_risk_summary(store, suppliers)
    categories = reports.category_risk(features)
    alerts = reports.high_risk_alerts(features, suppliers, 100)
    feed = reports.alert_feed(alerts)
    tables = {
        "kpi_metrics": reports.kpi_metrics(store),
        "supplier_risk_summary": summary,
        "status_breakdown": reports.status_breakdown(shipments),
        "transport_risk": reports.transport_risk(store),
        "monthly_trend": reports.monthly_trend(store),
        "country_risk_map": reports.country_risk_map(store),
        "category_risk": categories,
        "top_risk_suppliers": reports.top_risk_suppliers(summary),
        "top_risk_categories": reports.top_risk_categories(categories),
        "high_risk_alerts": alerts,
        "alert_feed": feed,
        "alert_counts": reports.alert_counts(feed),
    }
    snapshot = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    written = []
    for name, df in tables.items():
        stored = ws.warehouse.overwrite(df, f"dashboard/{snapshot}/{name}")
        written.append((name, stored))
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(snapshot).alias("snapshot_id"), F.lit(name).alias("report"), "row_count"
        )
        for name, df in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
