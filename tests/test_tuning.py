"""The search for classifier settings, and which model is in use afterwards."""

from riskharbor.operators import sampling, training
from riskharbor.operators.binned_trees import TreeSettings
from riskharbor.plans import features, ingest, modeling, scoring, streaming
from riskharbor.plans.workspace import Workspace
from riskharbor.sources import tables
from tests.test_training import planted


def test_search_finds_the_setting_that_can_learn(spark):
    folds = sampling.stratified_folds(planted(spark), "is_late", "shipment_id", k=3)
    settings = [TreeSettings(trees=1, depth=1, feature_sample=0.05), TreeSettings(trees=12, depth=3, learning_rate=0.3)]
    weak, strong = (training.summarise_folds(m)[3] for m in training.compare_settings(folds, settings, k=3))
    assert strong["roc_auc"] > weak["roc_auc"]
    assert training.fold_metrics(folds, settings[1], k=3) == training.compare_settings(folds, settings, k=3)[1]


def test_best_setting_is_saved(spark, sf0001):
    tried = {w: TreeSettings(trees=t, depth=3, learning_rate=0.3, positive_weight=w) for t, w in ((1, 1.0), (15, 3.0), (15, 1.5))}
    rows = {r["positive_weight"]: r for r in modeling.tune_risk_model(spark, sf0001, list(tried.values())).collect()}
    best = max(rows.values(), key=lambda r: (r["roc_auc"], r["f1"], -r["positive_weight"]))
    assert [r for r in rows.values() if r["chosen"]] == [best] and best["roc_auc"] > 0.6
    assert rows[3.0]["recall"] >= rows[1.5]["recall"]
    ws = Workspace.of(spark, sf0001)
    path = modeling._store_path(spark, modeling._fingerprint(ws, tried[best["positive_weight"]])) + "/model"
    stored = modeling.load_model(spark, path)
    assert stored.meta["settings"]["positive_weight"] == best["positive_weight"]


def test_model_follows_the_stored_features(spark, sf0001, tmp_path, monkeypatch):
    """A model asked for before the input is loaded again must not stay in use."""
    monkeypatch.setattr(training, "deployed_settings", lambda: TreeSettings(trees=5, depth=2))
    raw = tables.read_order_lines(spark, sf0001)
    data = str(tmp_path)
    raw.write.parquet(f"{data}/order_lines.parquet")
    features.build_feature_store(spark, data)
    raw.filter("line_no % 2 = 0").write.mode("overwrite").parquet(f"{data}/order_lines.parquet")
    rows = lambda: sum(v for stage, name, v in modeling.trained_model(Workspace.of(spark, data)).meta["metrics"] if stage == "rows")
    before = rows()  # still of the features that are stored
    ingest.load_suppliers(spark, data)
    loaded = ingest.bulk_load(spark, data).count()
    assert rows() == loaded < before


def test_jobs_do_not_depend_on_earlier_ones(spark, sf0001, tmp_path):
    """A body with a repeated key, and the count of supplier scores."""
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    raw = tables.read_table(spark, sf0001, "scoring_requests").limit(1)
    body = '{"shipment_id": "1", "shipment_id": "2", "features": {}}'  # made up
    raw.selectExpr("request_id", "received_at", "client", f"'{body}' as body").write.parquet(f"{tmp_path}/scoring_requests.parquet")
    tables.read_table(spark, sf0001, "feature_weights").write.parquet(f"{tmp_path}/feature_weights.parquet")
    first = scoring.validate_requests(spark, str(tmp_path)).collect()
    streaming.decode_event_messages(spark, sf0001).collect()
    Workspace.forget_all()
    assert scoring.validate_requests(spark, str(tmp_path)).collect() == first
    assert "malformed" not in first[0]["reasons"]


def test_supplier_scores_and_table_counts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(training, "deployed_settings", lambda: TreeSettings(trees=5, depth=2))
    counts = lambda: {r["table_name"]: r["row_count"] for r in ingest.table_counts(spark, sf0001).collect()}
    before = counts()
    scored = modeling.score_suppliers(spark, sf0001)
    assert scored.columns == ["supplier_id", "shipments", "risk_score", "risk_label", "scored_at"] and scored.count() > 0
    assert counts() == before and before["supplier_risk_scores"] == 0
