"""Scoring jobs that need no trained model: request checks, risk bands and
explanations from a fixed stand-in probability, what-if inputs, and
classification metrics of the stand-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.operators import evaluation, sampling, scoring
from riskharbor.operators.features import MODEL_FEATURES
from riskharbor.plans.workspace import Workspace


def feature_weights(ws: Workspace) -> tuple[dict[str, float], dict[str, str]]:
    """Global importance and display name of each model feature, from the
    deployed model's 19-row feature table."""
    rows = ws.table("feature_weights").select("feature", "importance", "position").collect()
    importance, names = {}, {}
    for r in rows:
        model_name = r["feature"].replace(" ", "_")
        importance[model_name] = float(r["importance"])
        names[model_name] = r["feature"]
    return importance, names


def checked_requests(ws: Workspace) -> DataFrame:
    """Checked and aligned scoring requests, stored once per workspace."""

    def build():
        _, names = feature_weights(ws)
        checked = scoring.checked_requests(ws.table("scoring_requests"), names)
        stored = ws.warehouse.overwrite(checked, "checked_requests")
        ws.warehouse.overwrite(stored.filter(~F.col("valid")).select("request_id", "reasons"), "invalid_requests")

    return ws.table_once("checked_requests", build)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and reasons of each raw scoring request; invalid ones are stored."""
    return checked_requests(Workspace.of(spark, data_dir)).select("request_id", "shipment_id", "valid", "reasons")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request features in the model's fixed order and types."""
    checked = checked_requests(Workspace.of(spark, data_dir))
    return checked.filter(F.col("has_features")).select("request_id", *MODEL_FEATURES)


def _stand_in_scored(ws: Workspace) -> DataFrame:
    valid = checked_requests(ws).filter(F.col("valid"))
    return valid.withColumn("late_probability", scoring.stand_in_probability())


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score, band and action of each valid request, from the stand-in probability."""
    scored = _stand_in_scored(Workspace.of(spark, data_dir))
    return scoring.risk_bands(scored).select("request_id", "late_probability", "risk_score", "risk_label", "action")


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest risk-factor contributions of each valid request."""
    ws = Workspace.of(spark, data_dir)
    importance, names = feature_weights(ws)
    valid = checked_requests(ws).filter(F.col("valid"))
    return scoring.top_risk_factors(valid, importance, 5, names)


def batch_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the stand-in scored batch."""
    return scoring.batch_risk_summary(risk_bands(spark, data_dir))


def what_if_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of each what-if scenario."""
    return scoring.what_if_features(Workspace.of(spark, data_dir).table("whatif_scenarios"))


def _stand_in_matrix(ws: Workspace) -> DataFrame:
    matrix = ws.training_matrix()
    return matrix.withColumn("p", scoring.stand_in_probability()).withColumn(
        "predicted", (F.col("p") > 0.5).cast("int")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC of the stand-in probability."""
    return evaluation.classification_metrics(_stand_in_matrix(Workspace.of(spark, data_dir)), "p", "is_late")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts of the stand-in prediction."""
    return evaluation.confusion_matrix(_stand_in_matrix(Workspace.of(spark, data_dir)), "is_late", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stand-in prediction."""
    return evaluation.classification_report(confusion_matrix(spark, data_dir))


def split_rows(ws: Workspace) -> DataFrame:
    """Stored train/validation/test assignment of the feature rows (seed 42)."""

    def build():
        rows = ws.training_matrix().select("shipment_id", "is_late")
        split = sampling.stratified_split(rows, "is_late", "shipment_id", seed=42)
        ws.warehouse.overwrite(split.select("shipment_id", "is_late", "split"), "model_splits")

    return ws.table_once("model_splits", build)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 stratified split with 10% of the training part held out."""
    return split_rows(Workspace.of(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds of the non-test rows."""
    rows = split_rows(Workspace.of(spark, data_dir)).filter(F.col("split") != "test").select("shipment_id", "is_late")
    folds = sampling.stratified_folds(rows, "is_late", "shipment_id", k=5, seed=42)
    return folds.select("shipment_id", "is_late", "fold")
