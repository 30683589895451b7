"""Classifier jobs: training with cross-validation and early stopping,
feature importance, and batch scoring of requests, scenarios and the
feature store.

A trained model is saved in a model store under the shared folder, keyed by
the stored features and settings, with its feature order, settings, metrics
and version.  Scoring jobs load it from there; only when no model for the
same data and settings exists is one trained.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.functions import risk_label, round_even
from riskharbor.operators import evaluation, sampling, scoring, training
from riskharbor.operators import features as feat
from riskharbor.operators.binned_trees import BinnedTrees, TreeSettings
from riskharbor.operators.features import MODEL_FEATURES
from riskharbor.plans import scoring as scoring_jobs
from riskharbor.plans.workspace import Workspace
from riskharbor.sources.warehouse import shared_folder

_MODEL_LOCK = threading.Lock()
_CV_LOCK = threading.Lock()


# Version of how models are split, trained and described; a change makes
# stored models of earlier versions unused.
MODEL_STORE_VERSION = "4"
# Weights of late rows that a settings search compares by default.
TRIED_WEIGHTS = (1.0, 1.5, 3.0)


def _fingerprint(ws: Workspace, *settings: TreeSettings) -> str:
    """Digest of the settings and of the rows in the feature store, in any order."""
    store = ws.feature_store()
    version = ("features digest", ws.warehouse.path("feature_store"))
    if ws.recall(version) is None:
        row_hash = F.xxhash64(*store.columns).cast("decimal(38,0)")
        ws.remember(version, tuple(store.agg(F.count(F.lit(1)), F.sum(row_hash)).first()))
    parts = [MODEL_STORE_VERSION, json.dumps([asdict(s) for s in settings], sort_keys=True), *map(str, ws.recall(version))]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()


class TrainedModel:
    """A fitted classifier with its metadata, as saved in the model store."""

    def __init__(self, model: BinnedTrees, meta: dict):
        self.model = model
        self.meta = meta

    @property
    def version(self) -> str:
        return self.meta["model_version"]

    def importances(self) -> dict[str, float]:
        return dict(zip(self.meta["feature_order"], self.model.importances))


def _store_path(spark: SparkSession, fingerprint: str) -> str:
    return f"{shared_folder(spark)}/riskharbor/models/{fingerprint}"


def _write_json(spark: SparkSession, rows: list, path: str) -> None:
    lines = spark.createDataFrame([(json.dumps(r),) for r in rows], "value string")
    lines.coalesce(1).write.mode("overwrite").text(path)


def _read_json(spark: SparkSession, path: str) -> list | None:
    """The stored values, or None when nothing is stored there."""
    try:
        return [json.loads(r[0]) for r in spark.read.text(path).collect()] or None
    except AnalysisException:
        return None


def load_model(spark: SparkSession, path: str) -> TrainedModel | None:
    """The model saved at ``path``, or None when there is none."""
    found = _read_json(spark, path)
    return found and TrainedModel(BinnedTrees(**found[0]["model"]), found[0]["meta"])


def _splits(ws: Workspace) -> DataFrame:
    return sampling.split_again(ws.training_matrix(), scoring_jobs.split_rows(ws), "is_late", "shipment_id", seed=42)


def _folds(ws: Workspace, seed: int) -> DataFrame:
    """The rows outside the test part in five folds; stored, as fits and metrics read them."""
    rows = _splits(ws).filter(F.col("split") != "test")
    folds = sampling.stratified_folds(rows, "is_late", "shipment_id", k=5, seed=seed)
    return ws.warehouse.overwrite(folds, "fold_rows")


def _train(ws: Workspace, settings: TreeSettings, path: str) -> TrainedModel:
    """Fit on the training part with early stopping on the validation part,
    evaluate on the test part, and save the model with its metadata."""
    rows = _splits(ws)
    fit_rows = rows.filter(F.col("split") != "test").withColumn("held", F.col("split") == "validation")
    model = training.fit_classifier(fit_rows, "held", settings)
    scored = training.late_probability(model, rows.filter(F.col("split") == "test"), dp=None)
    test_metrics = evaluation.classification_metrics(scored, "late_probability", "is_late").first()
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    metrics = [("test", m, test_metrics[m]) for m in training.METRICS]
    metrics += [("rows", s, float(counts.get(s, 0))) for s in ("train", "validation", "test")]
    meta = {
        "model_version": f"late-risk-trees-{path.split('/')[-2][:12]}",
        "feature_order": list(MODEL_FEATURES),
        "settings": asdict(settings),
        "trees_kept": len(model.leaves),
        "metrics": metrics,
    }
    _write_json(ws.spark, [{"model": asdict(model), "meta": meta}], path)
    return TrainedModel(model, meta)


def cross_validation(ws: Workspace, settings: TreeSettings | None = None) -> list[dict]:
    """Five-fold cross-validation on the non-test rows, without class weight,
    stored next to the model (computed once per data and settings)."""
    s = settings or training.deployed_settings()
    with _CV_LOCK:
        path = _store_path(ws.spark, _fingerprint(ws, s)) + "/cross_validation"
        found = _read_json(ws.spark, path)
        if found is None:
            found = training.summarise_folds(training.fold_metrics(_folds(ws, s.seed), replace(s, positive_weight=1.0)))
            _write_json(ws.spark, found, path)
        # fold numbers sort before "mean" and "std"
        return sorted(found, key=lambda r: r["fold"])


def trained_model(ws: Workspace, settings: TreeSettings | None = None) -> TrainedModel:
    """The model for this workspace's data and settings: from the model store,
    or trained now and saved."""
    s = settings or training.deployed_settings()
    with _MODEL_LOCK:
        path = _store_path(ws.spark, _fingerprint(ws, s)) + "/model"
        return load_model(ws.spark, path) or _train(ws, s, path)


def settings_search(ws: Workspace, settings: list[TreeSettings]) -> list[dict]:
    """Mean cross-validation metrics of each of ``settings``, in their order,
    on the non-test rows; stored, and computed once per data and settings."""
    with _CV_LOCK:
        path = _store_path(ws.spark, _fingerprint(ws, *settings)) + "/settings_search"
        found = _read_json(ws.spark, path)
        if found is None:
            per_setting = training.compare_settings(_folds(ws, settings[0].seed), settings)
            found = [{"place": i} | next(r for r in training.summarise_folds(m) if r["fold"] == "mean") for i, m in enumerate(per_setting)]
            _write_json(ws.spark, found, path)
        return sorted(found, key=lambda r: r["place"])


def tune_risk_model(spark: SparkSession, data_dir: str, settings: list[TreeSettings] | None = None) -> DataFrame:
    """Compare classifier settings by cross-validation and save the model fitted
    with the best: the highest ROC AUC, on ties the highest F1, then the
    smallest weight of late rows.  By default three such weights compete."""
    ws = Workspace.of(spark, data_dir)
    tried = settings or [replace(training.deployed_settings(), positive_weight=w) for w in TRIED_WEIGHTS]
    results = settings_search(ws, tried)
    best = min(range(len(tried)), key=lambda i: (-(results[i]["roc_auc"] or 0), -results[i]["f1"], tried[i].positive_weight))
    trained_model(ws, tried[best])
    rows = [(s.positive_weight, *[r[m] for m in training.METRICS], i == best) for i, (s, r) in enumerate(zip(tried, results))]
    metrics = ", ".join(f"{m} double" for m in training.METRICS)
    out = spark.createDataFrame(rows, f"positive_weight double, {metrics}, chosen boolean")
    return ws.warehouse.overwrite(out, "settings_search")


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, cross-validate and evaluate the classifier; one row per
    (stage, metric), also written as the model's metrics table."""
    ws = Workspace.of(spark, data_dir)
    scoring_jobs.split_rows(ws)
    ws.feature_store()
    # the final fit and the cross-validation are independent Spark jobs
    with ThreadPoolExecutor(max_workers=2) as pool:
        model_future = pool.submit(trained_model, ws)
        cv_future = pool.submit(cross_validation, ws)
        tm, folds = model_future.result(), cv_future.result()
    metrics = [tuple(m) for m in tm.meta["metrics"] if m[0] in ("test", "rows")]
    for r in folds:
        if r["fold"] in ("mean", "std"):
            metrics += [(f"cv_{r['fold']}", m, r[m]) for m in training.METRICS]
    out = spark.createDataFrame(metrics, "stage string, metric string, value double")
    return ws.warehouse.overwrite(out, "model_metrics")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation metrics of the classifier, with mean and std."""
    rows = [(r["fold"], *[r[m] for m in training.METRICS]) for r in cross_validation(Workspace.of(spark, data_dir))]
    return spark.createDataFrame(
        rows, "fold string, accuracy double, precision double, recall double, f1 double, roc_auc double"
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late probability of each held-out test row, with the number of trees kept."""
    ws = Workspace.of(spark, data_dir)
    tm = trained_model(ws)
    splits = scoring_jobs.split_rows(ws).filter(F.col("split") == "test").select("shipment_id")
    test = ws.training_matrix().join(splits, on="shipment_id", how="inner")
    scored = training.late_probability(tm.model, test)
    return scored.select("shipment_id", "late_probability", F.lit(int(tm.meta["trees_kept"])).alias("trees"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's ten most important features, normalised."""
    tm = trained_model(Workspace.of(spark, data_dir))
    return training.importance_table(spark, tm.model, 10)


def _banded(scored: DataFrame) -> DataFrame:
    p = F.col("late_probability")
    return scored.withColumns(
        {
            "predicted_late": p > 0.5,
            "risk_score": round_even(p * F.lit(100.0), 2),
            "risk_label": risk_label(p),
        }
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid scoring requests with the trained classifier."""
    ws = Workspace.of(spark, data_dir)
    tm = trained_model(ws)
    valid = scoring_jobs.checked_requests(ws).filter(F.col("valid")).select("request_id", *MODEL_FEATURES)
    scored = _banded(training.late_probability(tm.model, valid))
    return scored.select(
        "request_id",
        "late_probability",
        "predicted_late",
        "risk_score",
        "risk_label",
        scoring.top_factor_structs(tm.importances(), 5).alias("top_risk_factors"),
        F.lit(tm.version).alias("model_version"),
    )


def what_if_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every what-if scenario with the trained classifier."""
    ws = Workspace.of(spark, data_dir)
    tm = trained_model(ws)
    feats = scoring.what_if_features(ws.table("whatif_scenarios"))
    filled = feats.select(
        "scenario_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).cast(feats.schema[c].dataType).alias(c) for c in MODEL_FEATURES],
    )
    scored = _banded(training.late_probability(tm.model, filled))
    return scored.select("scenario_id", "late_probability", "risk_score", "risk_label")


def score_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored shipment and store the scores."""
    ws = Workspace.of(spark, data_dir)
    tm = trained_model(ws)
    scored = _banded(training.late_probability(tm.model, ws.training_matrix()))
    out = scored.select(
        "shipment_id",
        "late_probability",
        "predicted_late",
        "risk_score",
        "risk_label",
        scoring.top_factor_structs(tm.importances(), 5).alias("top_risk_factors"),
        "is_late",
    )
    return ws.warehouse.overwrite(out, "shipment_scores")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean probability and band shares of the scored requests, to
    notice when the deployed model drifts."""
    received = Workspace.of(spark, data_dir).table("scoring_requests").select("request_id", "received_at")
    return scoring.score_drift(score_requests(spark, data_dir).join(received, on="request_id"))


def score_suppliers(spark: SparkSession, data_dir: str, scored_at: dt.datetime | None = None) -> DataFrame:
    """Score every supplier by its shipments and add the scores to the
    supplier_risk_scores table; a repeated ``scored_at`` adds nothing.

    The history of scores is kept apart from the tables that a bulk load
    renews."""
    ws = Workspace.of(spark, data_dir)
    when = F.lit(scored_at or dt.datetime.now(dt.timezone.utc))
    owners = ws.feature_store().select("shipment_id", "supplier_id")
    scores = scoring.supplier_scores(score_feature_store(spark, data_dir).join(owners, on="shipment_id"))
    score_id = F.concat_ws("@", "supplier_id", F.unix_micros(when).cast("string"))
    rows = scores.select(score_id.alias("score_id"), "*", when.alias("scored_at"))
    history = ws.warehouse.within("scored")
    history.ensure("supplier_risk_scores", scoring.SUPPLIER_SCORES_SCHEMA)
    stored = history.insert_if_absent(rows, "supplier_risk_scores", "score_id")
    return stored.filter(F.col("scored_at") == when).drop("score_id")


def backtest_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the classifier predicts each year from the years before it."""
    ws = Workspace.of(spark, data_dir)
    known = ws.features_when_ordered()
    rows = known.select("shipment_id", "scheduled_date", "actual_date", *feat.fill_zero(known, MODEL_FEATURES), "is_late")
    # stored, as every year reads it
    results = training.backtest(ws.warehouse.overwrite(rows, "features_when_ordered"))
    columns = ("test_year", "train_shipments", "rows", "positives", *training.METRICS)
    metrics = ", ".join(f"{m} double" for m in training.METRICS)
    schema = f"test_year int, train_shipments bigint, test_shipments bigint, late_shipments bigint, {metrics}"
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in results], schema)


def calibrate_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out shipments with the classifier's probability and a corrected one,
    learned on the validation rows and saved with the model."""
    ws = Workspace.of(spark, data_dir)
    tm = trained_model(ws)
    held_out = training.late_probability(tm.model, _splits(ws).filter(F.col("split") != "train"), dp=None)
    scored = ws.warehouse.overwrite(held_out.select("shipment_id", "split", "is_late", "late_probability"), "held_out_scores")
    calibration = training.fit_calibration(scored.filter(F.col("split") == "validation"))
    _write_json(spark, [calibration], _store_path(spark, _fingerprint(ws, training.deployed_settings())) + "/calibration")
    return training.calibrated(scored, calibration)
