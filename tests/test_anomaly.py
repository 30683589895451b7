from pyspark.sql import functions as F

from riskharbor.operators import anomaly


def test_flags_above_the_95th_percentile(spark):
    df = spark.createDataFrame([(f"S{i}", float(i)) for i in range(144)], "supplier_id string, raw_score double")
    got = anomaly.flag_anomalies(df).collect()
    assert sum(r["is_anomaly"] for r in got) == 8
    scores = {r["supplier_id"]: r["anomaly_score"] for r in got}
    assert scores["S143"] == 1.0 and scores["S0"] == 0.0


def test_equal_scores_flag_nothing(spark):
    df = spark.createDataFrame([(f"S{i}", 0.3) for i in range(10)], "supplier_id string, raw_score double")
    got = anomaly.flag_anomalies(df).collect()
    assert {r["is_anomaly"] for r in got} == {0} and {r["anomaly_score"] for r in got} == {0.0}


def test_standardize_uses_population_sd_and_zero_for_constants(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0), ("c", None, 5.0)], "supplier_id string, x double, k double")
    got = {r["supplier_id"]: r for r in anomaly.standardize(df, ("x", "k")).collect()}
    xs = [got[s]["z_x"] for s in "abc"]
    assert abs(sum(xs)) < 1e-12 and abs(sum(v * v for v in xs) / 3 - 1.0) < 1e-12
    assert {got[s]["z_k"] for s in "abc"} == {0.0}


def test_planted_outlier_ranks_first(spark):
    rows = [(f"S{i:03d}", float(i % 7) / 10, float(i % 5) / 10) for i in range(60)]
    rows.append(("OUT", 9.0, -9.0))
    z = spark.createDataFrame(rows, "supplier_id string, z_a double, z_b double")
    forest, psi = anomaly.fit_isolation_forest(z, ["z_a", "z_b"], trees=50, sample_size=32, seed=7)
    assert psi == 32
    assert forest.select("tree_id").distinct().count() == 50
    scored = anomaly.isolation_scores(z, forest, ["z_a", "z_b"], psi)
    top = scored.orderBy(F.col("raw_score").desc()).first()
    assert top["supplier_id"] == "OUT"
    again = anomaly.isolation_scores(z.repartition(3), anomaly.fit_isolation_forest(z.repartition(5), ["z_a", "z_b"],
                                                                                   trees=50, sample_size=32, seed=7)[0],
                                     ["z_a", "z_b"], psi)
    a = {r["supplier_id"]: r["raw_score"] for r in scored.collect()}
    b = {r["supplier_id"]: r["raw_score"] for r in again.collect()}
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_tree_samples_are_bounded(spark):
    z = spark.createDataFrame([(f"S{i}",) for i in range(2000)], "supplier_id string")
    samples = anomaly.tree_samples(z, "supplier_id", trees=10, sample_size=16, seed=1)
    per_tree = {r["tree_id"]: r["n"] for r in samples.groupBy("tree_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(per_tree) == set(range(10)) and set(per_tree.values()) == {16}


def test_one_set_of_rows_per_run_date(spark):
    import datetime as dt
    import tempfile

    from riskharbor.sources.warehouse import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="anomaly-test-") + "/wh")
    flagged = spark.createDataFrame([("S1", 0.5, 1), ("S2", 0.0, 0)], "supplier_id string, anomaly_score double, is_anomaly int")
    profiles = spark.createDataFrame([("S1", 0.7), ("S2", 0.4)], "supplier_id string, avg_composite_risk double")
    day1, day2 = dt.date(2018, 2, 1), dt.date(2018, 2, 2)
    for day in (day1, day1, day2):
        wh.overwrite_partitions(anomaly.anomaly_rows(flagged, profiles, day), "anomaly_scores", "detection_date")
    counts = {r["detection_date"]: r["n"] for r in
              wh.read("anomaly_scores").groupBy("detection_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {day1: 2, day2: 2}
    alerts = anomaly.anomaly_alerts(wh.read("anomaly_scores"), spark.createDataFrame([("S1", "One")], "supplier_id string, supplier_name string"))
    assert [(r["supplier_id"], r["detection_date"]) for r in alerts.collect()] == [("S1", day1), ("S1", day2)]
    assert anomaly.anomaly_summary(alerts).first()["flagged"] == 2
