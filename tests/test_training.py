import json
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskharbor.operators import evaluation, sampling, training
from riskharbor.operators.binned_trees import BinnedTrees, TreeSettings, fit_binned_trees, to_bins
from riskharbor.operators.features import MODEL_FEATURES


def planted(spark, n=600, seed=3):
    """Made-up feature rows: lateness follows the transport score and order month."""
    cols = [F.lit(0.0).alias(f) for f in MODEL_FEATURES if f not in ("transport_risk_score", "order_month")]
    df = spark.range(n).select(
        F.concat(F.lit("S"), F.col("id").cast("string")).alias("shipment_id"),
        (F.floor(F.rand(seed) * 4) + 1).alias("transport_risk_score"),
        (F.floor(F.rand(seed + 1) * 12) + 1).alias("order_month"),
        F.rand(seed + 2).alias("noise"),
        *cols,
    )
    late = ((F.col("transport_risk_score") >= 3).cast("int") + (F.col("noise") > 0.8).cast("int")) % 2
    return df.withColumn("is_late", late).drop("noise")


def test_one_split_gives_the_leaf_values_of_log_loss():
    x, y = np.array([[1.0], [1.0], [5.0], [5.0]]), np.array([0, 0, 1, 1])
    s = TreeSettings(trees=1, depth=1, learning_rate=1.0, row_sample=1.0, feature_sample=1.0, min_child_weight=0.1)
    model = fit_binned_trees(x, y, None, s)
    # half of the rows are late: start at 0; each leaf has gradient +-1 and curvature 0.5
    assert model.base == 0.0
    assert np.allclose(model.leaves[0], [-1 / 1.5, 1 / 1.5])
    assert np.allclose(model.probability(np.array([[0.0], [9.0]])), 1 / (1 + np.exp([1 / 1.5, -1 / 1.5])))
    assert model.importances == [1.0]


def test_fit_stops_early_and_keeps_the_best_number_of_trees():
    rng = np.random.default_rng(5)
    x, y = rng.random((400, 3)), rng.integers(0, 2, 400)  # nothing to learn
    held = np.arange(400) % 4 == 0
    model = fit_binned_trees(x, y, held, TreeSettings(trees=200, depth=4, patience=5))
    # the same trees without early stopping, and the held rows' loss after each
    full = fit_binned_trees(x[~held], y[~held], None, TreeSettings(trees=200, depth=4))
    losses = []
    for n in range(1, 201):
        p = replace(full, features=full.features[:n], cuts=full.cuts[:n], leaves=full.leaves[:n]).probability(x[held])
        losses.append(-np.mean(np.log(np.where(y[held] == 1, p, 1 - p))))
    best = next(i for i in range(200) if min(losses[i + 1 : i + 6], default=9) >= losses[i] == min(losses[: i + 1]))
    assert len(model.leaves) == best + 1 < 200
    assert model.leaves == full.leaves[: best + 1]
    constant = fit_binned_trees(np.ones((6, 2)), np.ones(6), None, TreeSettings(trees=3, depth=2))
    assert (constant.probability(np.array([[np.nan, 7.0]])) > 0.99).all()


def test_rows_reach_the_leaf_that_single_steps_reach():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(203, 4))
    x[rng.random(x.shape) < 0.1] = np.nan
    x[:, 2] = 1.0  # never split
    model = fit_binned_trees(x, np.nan_to_num(x[:, 0]) > 0.3, None, TreeSettings(trees=6, depth=5, feature_sample=1.0))
    bins, margin = to_bins(x, model.edges), np.full(len(x), model.base)
    for feature, cut, leaf in zip(model.features, model.cuts, model.leaves):
        for row in range(len(x)):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(bins[feature[node], row] > cut[node])
            margin[row] += leaf[node - len(feature)]
    assert (model.probability(x) == 1 / (1 + np.exp(-margin))).all()
    assert (model.compact().probability(x[:3]) == model.probability(x)[:3]).all()
    assert len(model.probability(x[:0])) == 0


def test_classifier_beats_chance_and_round_trips(spark):
    data = planted(spark).withColumn("held", F.col("shipment_id") >= "S5")
    s = TreeSettings(trees=12, depth=3, patience=3, learning_rate=0.3)
    model = training.fit_classifier(data, "held", s)
    assert 1 <= len(model.leaves) <= 12
    scored = training.late_probability(model, data)
    auc = evaluation.roc_auc(scored, "late_probability", "is_late").first()["roc_auc"]
    assert auc > 0.7
    again = training.late_probability(BinnedTrees.from_json(model.to_json()), data)
    assert scored.exceptAll(again).count() == 0
    assert training.fit_classifier(data.repartition(7), "held", s).to_json() == model.to_json()
    assert len(model.importances) == len(MODEL_FEATURES)
    assert abs(sum(model.importances) - 1.0) < 1e-9


def test_folds_are_fitted_apart_and_scored_whole(spark):
    folds = sampling.stratified_folds(planted(spark), "is_late", "shipment_id", k=3)
    per_fold = training.fold_metrics(folds, TreeSettings(trees=8, depth=3, learning_rate=0.3), k=3)
    assert [m["fold"] for m in per_fold] == ["0", "1", "2"]
    assert all(m["roc_auc"] > 0.6 for m in per_fold)


def test_sample_for_a_fit_keeps_class_shares(spark):
    data = planted(spark)
    sizes = sampling.class_sizes(data, "is_late")
    sample = sampling.stratified_sample(data, "is_late", "shipment_id", 100)
    kept = sampling.class_sizes(sample, "is_late")
    assert sum(kept.values()) == 100
    assert all(abs(kept[c] - sizes[c] / 6) <= 1 for c in sizes)
    assert sampling.stratified_sample(data, "is_late", "shipment_id", 600).count() == 600


def test_training_jobs_store_one_model_and_reload_it(spark, sf0001, monkeypatch):
    from riskharbor.plans import modeling
    from riskharbor.plans.workspace import Workspace

    small = TreeSettings(trees=10, depth=3, learning_rate=0.3, positive_weight=1.5)
    monkeypatch.setattr(training, "deployed_settings", lambda: small)
    metrics = {(r["stage"], r["metric"]): r["value"] for r in modeling.train_risk_model(spark, sf0001).collect()}
    assert len(metrics) == 18
    assert all(0 <= v <= 1 for (stage, _), v in metrics.items() if stage != "rows")
    folds = modeling.cross_validate(spark, sf0001).collect()
    assert [r["fold"] for r in folds] == ["0", "1", "2", "3", "4", "mean", "std"]
    assert folds[5]["f1"] == metrics["cv_mean", "f1"]

    test_rows = modeling.train_classifier(spark, sf0001)
    assert test_rows.count() == metrics["rows", "test"]
    stored = modeling.trained_model(Workspace.of(spark, sf0001))
    assert json.loads(stored.model.to_json())["depth"] == 3
    everything = modeling.score_feature_store(spark, sf0001)
    both = test_rows.join(everything.withColumnRenamed("late_probability", "p"), "shipment_id")
    assert both.filter("p = late_probability").count() == test_rows.count()

    requests = modeling.score_requests(spark, sf0001).collect()
    assert requests and all(r["predicted_late"] == (r["late_probability"] > 0.5) for r in requests)
    assert all(len(r["top_risk_factors"]) == 5 for r in requests)
    scenarios = modeling.what_if_risk(spark, sf0001).collect()
    assert scenarios and all(r["risk_score"] == round(r["late_probability"] * 100, 2) for r in scenarios)


def test_fold_summary_mean_and_population_std():
    folds = [{"fold": str(i), **{m: v for m in training.METRICS}} for i, v in enumerate([0.5, 0.7, 0.6, 0.6, 0.6])]
    out = training.summarise_folds(folds)
    mean = next(r for r in out if r["fold"] == "mean")
    std = next(r for r in out if r["fold"] == "std")
    assert mean["f1"] == 0.6 and std["f1"] == round((0.02 / 5) ** 0.5, 4)


def test_scores_agree_with_their_probability(spark):
    from riskharbor.functions import risk_label
    from riskharbor.operators import scoring

    data = planted(spark, n=300)
    model = training.fit_classifier(data, None, TreeSettings(trees=5, depth=2))
    twice = data.unionByName(data.withColumn("shipment_id", F.concat(F.col("shipment_id"), F.lit("b"))))
    scored = training.late_probability(model, twice).withColumn("label", risk_label("late_probability"))
    rows = scored.collect()
    by_features = {}
    for r in rows:
        key = tuple(r[f] for f in MODEL_FEATURES)
        by_features.setdefault(key, set()).add(r["late_probability"])
        assert 0.0 <= r["late_probability"] <= 1.0
    assert all(len(v) == 1 for v in by_features.values())
    banded = scoring.risk_bands(scored).collect()
    for r in banded:
        assert r["risk_score"] == round(r["late_probability"] * 100, 2)


def test_small_batches_are_scored_together_in_their_order():
    values, asked = np.arange(11.0), []

    def score(x):
        asked.append(len(x))
        return x[:, 0] * 10 + x[:, 1]

    batches = ((pd.Series(part), pd.Series(-part)) for part in np.split(values, [3, 6, 9]))
    scores = list(training._in_large_batches(score, batches, 5))
    assert asked == [6, 5]
    assert np.concatenate(scores).tolist() == (values * 9).tolist()
    assert list(training._in_large_batches(score, iter([]), 5)) == []
