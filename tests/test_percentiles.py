"""Exact percentiles against Spark's own, which keeps every distinct value."""

import random

import pytest
from pyspark.sql import functions as F

from riskharbor.operators.anomaly import flag_anomalies
from riskharbor.operators.percentiles import exact_percentiles
from riskharbor.operators.profiling import box_stats

FRACTIONS = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    """Groups of 1 to 20,000 values: continuous, with ties, one value only, nulls, and a null group."""
    rng = random.Random(8)
    rows = [("wide", rng.gauss(0, 1) * 10 ** rng.randint(-3, 6)) for _ in range(20_000)]
    rows += [("ties", float(rng.randint(0, 3))) for _ in range(5_000)]
    rows += [(None, rng.random()) for _ in range(997)]
    rows += [("same", 7.5)] * 300 + [("one", 1.25), ("two", 1.0), ("two", 2.0), ("none", None), ("wide", None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "kind string, v double").repartition(7).persist()


@pytest.mark.parametrize("accuracy", [50, 1_000, 100_000])
def test_groups_equal_sparks_percentile(values, accuracy):
    want = values.filter("v is not null").groupBy("kind").agg(F.count("v"), F.percentile("v", FRACTIONS)).collect()
    got = exact_percentiles(values, "v", FRACTIONS, "kind", accuracy).collect()
    assert {tuple(map(str, r)) for r in got} == {tuple(map(str, r)) for r in want}


def test_whole_table_and_no_rows(values):
    want = values.agg(F.percentile("v", [0.9, 0.1])).first()[0]
    assert exact_percentiles(values, "v", [0.9, 0.1], accuracy=200).first()["percentiles"] == want
    assert exact_percentiles(values.limit(0), "v", [0.5]).count() == 0


def test_box_stats_of_a_continuous_column(values):
    got = {r["kind"]: r for r in box_stats(values, "kind", "v").collect()}
    assert set(got) == {"wide", "ties", None, "same", "one", "two"}
    for kind, r in got.items():
        own = [x["v"] for x in values.filter(F.col("kind").eqNullSafe(F.lit(kind)) & F.col("v").isNotNull()).collect()]
        reach = 1.5 * (r["q3"] - r["q1"])
        inside = [v for v in own if r["q1"] - reach <= v <= r["q3"] + reach]
        assert (r["n"], r["outliers"]) == (len(own), len(own) - len(inside))
        assert (r["lower_whisker"], r["upper_whisker"]) == (min(inside), max(inside))


def test_flags_use_the_exact_threshold(values):
    scores = values.filter("kind = 'wide' and v is not null").select(F.col("v").alias("raw_score"))
    limit = scores.agg(F.percentile("raw_score", 0.95)).first()[0]
    assert flag_anomalies(scores, contamination=0.05).filter("is_anomaly = 1").count() == scores.filter(F.col("raw_score") > limit).count()
