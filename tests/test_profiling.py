import numpy as np

from riskharbor.operators import profiling


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 5, 0.5), (2, 5, 0.7), (3, 5, 0.2)], "delay_days int, quantity int, reliability_score double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profiling.correlation_matrix(df).collect()}
    assert got[("quantity", "quantity")] is None
    assert got[("delay_days", "quantity")] is None
    assert got[("delay_days", "delay_days")] == 1.0
    assert got[("delay_days", "reliability_score")] == got[("reliability_score", "delay_days")]
    expected = round(float(np.corrcoef([1, 2, 3], [0.5, 0.7, 0.2])[0, 1]), 3)
    assert got[("delay_days", "reliability_score")] == expected


def test_histogram_of_equal_values_widens_the_range(spark):
    df = spark.createDataFrame([(3,), (3,), (None,)], "delay_days int")
    got = profiling.delay_histogram(spark, df, bins=4).collect()
    assert [r["count"] for r in got] == [0, 0, 2, 0]
    assert got[0]["lower"] == 2.5 and got[-1]["upper"] == 3.5


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(v,) for v in (-2, -1, 0, 1, 4)], "delay_days int")
    got = profiling.delay_histogram(spark, df, bins=3).collect()
    # bins [-2, 0), [0, 2), [2, 4]
    assert [r["count"] for r in got] == [2, 2, 1]


def test_box_stats_match_numpy(spark):
    values = [-2, -1, -1, 0, 0, 0, 1, 2, 9]
    df = spark.createDataFrame([("s", v) for v in values] + [("s", None)], "status string, delay_days int")
    r = profiling.delay_box_stats(df).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    inside = [v for v in values if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert (r["q1"], r["median"], r["q3"]) == (q1, med, q3)
    assert (r["lower_whisker"], r["upper_whisker"]) == (min(inside), max(inside))
    assert r["outliers"] == len(values) - len(inside) and r["n"] == len(values)


def test_missing_profile_counts_nan_and_null(spark):
    df = spark.createDataFrame([(None, float("nan"), "x"), ("a", 1.0, "")], "a string, b double, c string")
    got = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in profiling.missing_profile(df).collect()}
    assert got == {"a": (1, 50.0), "b": (1, 50.0)}


def test_delay_stats_brute_force(spark):
    values = [3, -1, 0, 2, 2, 5, -2]
    df = spark.createDataFrame([(v,) for v in values], "delay_days int")
    r = profiling.delay_stats(df).first()
    assert r["n"] == 7 and r["min"] == -2 and r["max"] == 5
    assert abs(r["std"] - float(np.std(values, ddof=1))) < 1e-12
    assert r["median"] == float(np.percentile(values, 50))
    assert r["delayed"] == 4 and r["not_delayed"] == 3
    assert r["mean_positive_delay"] == 3.0
