import itertools
import random

import pandas as pd
from pyspark.sql import functions as F

from riskharbor.operators import evaluation, sampling


def brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_as_half(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.8, 0), (0.2, 0), (0.9, 1), (0.5, 0), (0.7, 1)]
    df = spark.createDataFrame(rows, "p double, y int")
    got = evaluation.roc_auc(df, "p", "y").first()["roc_auc"]
    assert abs(got - brute_auc(rows)) < 1e-12


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "p double, y int")
    assert evaluation.roc_auc(df, "p", "y").first()["roc_auc"] is None


def test_metrics_and_report(spark):
    rows = [(0.9, 1), (0.6, 0), (0.2, 1), (0.1, 0), (0.7, 1)]
    df = spark.createDataFrame(rows, "p double, y int")
    m = evaluation.classification_metrics(df, "p", "y").first()
    # tp=2 fp=1 fn=1 tn=1
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.6, 0.6667, 0.6667)
    pred = df.withColumn("pred", (F.col("p") > 0.5).cast("int"))
    cm = {(r["actual"], r["predicted"]): r["count"] for r in evaluation.confusion_matrix(pred, "y", "pred").collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    rep = {r["label"]: r for r in evaluation.classification_report(evaluation.confusion_matrix(pred, "y", "pred")).collect()}
    assert rep["accuracy"]["f1"] == 0.6 and rep["accuracy"]["precision"] is None
    assert rep["0"]["support"] == 2 and rep["1"]["support"] == 3
    assert abs(rep["macro avg"]["recall"] - (0.5 + 2 / 3) / 2) < 1e-12


def test_confusion_matrix_zero_fills(spark):
    df = spark.createDataFrame([(1, 1)], "y int, pred int")
    cm = {(r["actual"], r["predicted"]): r["count"] for r in evaluation.confusion_matrix(df, "y", "pred").collect()}
    assert cm == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def test_stratified_split_sizes_and_partition_independence(spark):
    n = 1003
    df = spark.createDataFrame([(f"id{i}", 1 if i % 3 == 0 else 0) for i in range(n)], "shipment_id string, is_late int")
    a = sampling.stratified_split(df, "is_late", "shipment_id", seed=42)
    b = sampling.stratified_split(df.repartition(7), "is_late", "shipment_id", seed=42)
    ra = {r["shipment_id"]: r["split"] for r in a.collect()}
    rb = {r["shipment_id"]: r["split"] for r in b.collect()}
    assert ra == rb
    test = [k for k, v in ra.items() if v == "test"]
    assert len(test) == 201  # ceil(0.2 * 1003)
    valid = [k for k, v in ra.items() if v == "validation"]
    assert len(valid) == 81  # ceil(0.1 * 802)
    late = {f"id{i}" for i in range(n) if i % 3 == 0}
    for part in (test, valid):
        share = len(late) / n
        assert abs(sum(1 for k in part if k in late) - share * len(part)) < 1
    other = sampling.stratified_split(df, "is_late", "shipment_id", seed=7)
    assert {r["shipment_id"]: r["split"] for r in other.collect()} != ra


def test_folds_balance_each_class(spark):
    df = spark.createDataFrame([(f"id{i}", i % 2) for i in range(53)], "shipment_id string, is_late int")
    folds = sampling.stratified_folds(df, "is_late", "shipment_id", k=5, seed=42)
    counts = {}
    for r in folds.collect():
        counts.setdefault(r["is_late"], {}).setdefault(r["fold"], 0)
        counts[r["is_late"]][r["fold"]] += 1
    for per_class in counts.values():
        assert set(per_class) == set(range(5))
        assert max(per_class.values()) - min(per_class.values()) <= 1


def test_metrics_of_a_group_are_those_of_its_rows_alone(spark):
    rows = [(g, (i * 7 % 10) / 10, int(i % 3 == 0 or g == "b")) for g in "ab" for i in range(30)]
    scored = spark.createDataFrame(rows, "g string, p double, y int")
    got = {r["g"]: r for r in evaluation.metrics_by_group(scored, "g", "p", "y").collect()}
    for g in "ab":
        alone = evaluation.classification_metrics(scored.filter(F.col("g") == g), "p", "y").first()
        assert {k: got[g][k] for k in alone.asDict()} == alone.asDict()
        assert (got[g]["rows"], got[g]["positives"]) == (30, 10 if g == "a" else 30)
    assert got["b"]["roc_auc"] is None


def test_metrics_of_groups_equal_those_of_each_alone(spark):
    """Unrounded scores, ties, a group of one class and a null group."""
    rng = random.Random(5)
    rows = [(g, rng.choice([rng.random(), 0.5]), int(rng.random() < 0.4) if g else 1) for g in ("a", "b", None, "") for _ in range(60)]
    table = spark.createDataFrame(rows, "g string, p double, y int")
    by_group = {r["g"]: r for r in evaluation.metrics_by_group(table, "g", "p", "y").collect()}
    assert len(by_group) == 4 and by_group[""]["roc_auc"] is None
    for group, got in by_group.items():
        alone = evaluation.classification_metrics(table.filter(F.col("g").eqNullSafe(F.lit(group))), "p", "y").first()
        assert got["rows"] == 60 and all(got[m] == alone[m] for m in alone.asDict())


def test_metrics_compute_each_prediction_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.pandas_udf("double")
    def predict(x: pd.Series) -> pd.Series:
        computed.add(len(x))
        return x / 1000

    scored = spark.range(1000).select((F.col("id") % 2).alias("y"), (F.col("id") % 3).alias("g"), predict(F.col("id").cast("double")).alias("p"))
    assert len(evaluation.metrics_by_group(scored, "g", "p", "y").collect()) == 3
    assert computed.value == 1000


def test_split_is_found_again_without_the_other_rows(spark):
    df = spark.range(1003).select(F.concat(F.lit("id"), "id").alias("shipment_id"), (F.col("id") % 3 == 0).cast("int").alias("is_late"))
    splits = sampling.stratified_split(df, "is_late", "shipment_id", seed=7)
    again = sampling.split_again(df, splits, "is_late", "shipment_id", seed=7)
    assert sorted(again.select("shipment_id", "split").collect()) == sorted(splits.select("shipment_id", "split").collect())
    assert "Exchange" not in again._jdf.queryExecution().executedPlan().toString()


def test_sample_orders_only_the_buckets_it_needs(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 4 == 0).cast("int").alias("y"))
    everything = sampling.stratified_rank(df, "y", "k", 1, rows=5000)
    first = sampling.stratified_rank(df, "y", "k", 1, rows=5000, first={0: 75, 1: 25})
    wanted = "_rank < if(y = 1, 25, 75)"
    assert first.count() < 300
    assert sorted(first.filter(wanted).collect()) == sorted(everything.filter(wanted).collect())
