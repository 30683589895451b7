"""Supplier anomaly jobs: profiles, z-scores, isolation forest, flags and
the anomaly history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.operators import anomaly
from riskharbor.plans import reports as report_jobs
from riskharbor.plans.workspace import Workspace

STAND_IN_RUN_DATE = dt.date(2018, 2, 1)
Z_COLUMNS = [f"z_{c}" for c in anomaly.PROFILE_FEATURES]


def _profiles(ws: Workspace) -> DataFrame:
    def build():
        ws.warehouse.overwrite(anomaly.supplier_profiles(ws.feature_store(), ws.suppliers()), "supplier_profiles")

    return ws.table_once("supplier_profiles", build)


def supplier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each supplier with at least ten shipments."""
    return _profiles(Workspace.of(spark, data_dir))


def standardize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the seven profile features."""
    return anomaly.standardize(_profiles(Workspace.of(spark, data_dir)))


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest unusualness of each profiled supplier (200 trees)."""
    z = standardize_profiles(spark, data_dir)
    forest, psi = anomaly.fit_isolation_forest(z, Z_COLUMNS)
    return anomaly.isolation_scores(z, forest, Z_COLUMNS, psi).select("supplier_id", "raw_score")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags and 0-1 scores from the stand-in score (sum of squared z-scores)."""
    scored = anomaly.squared_z_score(standardize_profiles(spark, data_dir))
    return anomaly.flag_anomalies(scored).select("supplier_id", "raw_score", "anomaly_score", "is_anomaly")


def detect_anomalies(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Isolation-forest anomalies of the profiled suppliers, stored as the
    run date's partition of the anomaly_scores table (other dates stay)."""
    ws = Workspace.of(spark, data_dir)
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    profiles = _profiles(ws)
    z = anomaly.standardize(profiles)
    forest, psi = anomaly.fit_isolation_forest(z, Z_COLUMNS)
    flagged = anomaly.flag_anomalies(anomaly.isolation_scores(z, forest, Z_COLUMNS, psi))
    rows = anomaly.anomaly_rows(flagged, profiles, run_date)
    ws.warehouse.overwrite_partitions(rows, "anomaly_scores", "detection_date")
    return ws.warehouse.read("anomaly_scores").filter(F.col("detection_date") == F.lit(run_date)).select(
        "supplier_id", "anomaly_score", "is_anomaly", "risk_score", "detection_date", "features_used"
    )


def _stand_in_history(ws: Workspace) -> DataFrame:
    def build():
        profiles = _profiles(ws)
        flagged = anomaly.flag_anomalies(anomaly.squared_z_score(anomaly.standardize(profiles)))
        rows = anomaly.anomaly_rows(flagged, profiles, STAND_IN_RUN_DATE)
        ws.warehouse.overwrite_partitions(rows, "stand_in_anomaly_scores", "detection_date")

    return ws.table_once("stand_in_anomaly_scores", build)


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged suppliers of the anomaly history with names, most unusual first."""
    ws = Workspace.of(spark, data_dir)
    return anomaly.anomaly_alerts(_stand_in_history(ws), ws.suppliers())


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of flagged rows and the highest anomaly score."""
    return anomaly.anomaly_summary(anomaly_alerts(spark, data_dir))


def supplier_anomaly_view(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The supplier scorecard with each supplier's anomaly score and flag of
    the run date, so the risk ranking and the anomaly view read one table."""
    scorecard = report_jobs.supplier_scorecard(spark, data_dir)
    flags = detect_anomalies(spark, data_dir, run_date).select(
        "supplier_id", "anomaly_score", "is_anomaly", "detection_date"
    )
    return scorecard.join(flags, on="supplier_id", how="left").select(
        "rank",
        "supplier_id",
        "supplier_name",
        "avg_risk_score",
        "risk_band",
        "delayed_pct",
        "anomaly_score",
        "is_anomaly",
        "detection_date",
    )
