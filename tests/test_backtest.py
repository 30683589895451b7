"""Training on the past, calibrated probabilities and point-in-time features."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskharbor.operators import history, training
from riskharbor.operators.binned_trees import TreeSettings
from riskharbor.plans import modeling
from tests.test_training import planted

SMALL = TreeSettings(trees=10, depth=3, learning_rate=0.3, positive_weight=1.5)


def test_later_outcomes_never_change_earlier_years(spark):
    data = planted(spark)
    day = F.date_add(F.lit(dt.date(2015, 6, 1)), F.pmod(F.xxhash64("shipment_id"), F.lit(900)).cast("int"))
    dated = data.withColumns({"scheduled_date": day, "actual_date": F.date_add(day, 5)})
    before = training.backtest(dated, SMALL)
    assert [r["test_year"] for r in before] == [2016, 2017] and all(r["roc_auc"] > 0.6 for r in before)
    learned = dated.filter("scheduled_date < '2016-01-01' and actual_date < '2016-01-01'").count()
    assert before[0]["train_shipments"] == learned
    flipped = dated.withColumn("is_late", F.when(F.year("scheduled_date") == 2017, 1 - F.col("is_late")).otherwise(F.col("is_late")))
    assert training.backtest(flipped, SMALL)[0] == before[0]
    assert training.backtest(dated.filter("scheduled_date is null"), SMALL) == []


def test_calibration_is_the_best_monotone_fit(spark):
    rng = random.Random(2)
    rows = [(p, int(rng.random() < p * p)) for p in (rng.choice([0.1, 0.35, 0.4, 0.42, 0.7, 0.9]) for _ in range(400))]
    table = spark.createDataFrame(rows, "late_probability double, is_late int")
    # pool neighbours that decrease, in plain Python
    blocks = []
    for p in sorted({p for p, _ in rows}):
        labels = [y for q, y in rows if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + ps]
    want = {p: s / n for s, n, ps in blocks for p in ps}
    calibration = training.fit_calibration(table)
    for r in training.calibrated(table, calibration).distinct().collect():
        assert r["calibrated_probability"] == pytest.approx(want[r["late_probability"]])
    ends = spark.createDataFrame([(0.0,), (1.0,), (0.8,)], "late_probability double")
    low, high, middle = [r["calibrated_probability"] for r in training.calibrated(ends, calibration).collect()]
    assert (low, high, middle) == pytest.approx((want[0.1], want[0.9], (want[0.7] + want[0.9]) / 2))


def test_backtest_and_calibration_jobs(spark, sf0001, monkeypatch):
    monkeypatch.setattr(training, "deployed_settings", lambda: SMALL)
    years = modeling.backtest_risk_model(spark, sf0001).collect()
    assert years and all(r["late_shipments"] <= r["test_shipments"] for r in years)
    rows = modeling.calibrate_risk_model(spark, sf0001).collect()
    validation = [r for r in rows if r["split"] == "validation"]
    mean = lambda name: sum(r[name] for r in validation) / len(validation)
    assert {r["split"] for r in rows} == {"validation", "test"} and mean("calibrated_probability") == pytest.approx(mean("is_late"))


def test_own_and_same_day_outcomes_are_no_past(spark):
    """Made-up shipments of one supplier; the last arrived before it was ordered."""
    day = lambda n: dt.date(2017, 1, n)
    rows = [("a", day(1), day(5), 1, 1), ("b", day(5), day(6), 0, 0), ("c", day(6), None, 0, 1), ("d", day(7), day(2), 1, 1), ("e", None, day(1), 0, 0)]
    table = spark.createDataFrame(rows, "shipment_id string, scheduled_date date, actual_date date, is_late int, late_flag int").withColumns(
        {c: F.lit("x") for c in ("supplier_id", "origin_country", "product_category")}
    )
    got = {r["shipment_id"]: (r["supplier_late_rate"], r["reliability_score"]) for r in history.point_in_time_risks(table).collect()}
    # past of b: d and e; of c: a, d, e; of d: a, b, e; a is ordered on the day on which e arrives
    assert got == {"a": (None, None), "b": (0.5, 0.5), "c": (2 / 3, 0.3333), "d": (1 / 3, 0.6667), "e": (None, None)}
