import json
import math
import random

from riskharbor.operators import scoring
from riskharbor.operators.features import MODEL_FEATURES

GOOD = {
    "transport_risk_score": 4,
    "reliability_score": 0.5,
    "supplier_late_rate": 0.5,
    "supplier_risk_index": 0.5,
    "supplier_composite_risk": 0.6,
    "country_risk_score": 0.5,
    "category_risk_score": 0.5,
    "category_encoded": 2,
    "quantity_log": 0.7,
    "is_bulk_order": 0,
    "order_month": 11,
    "order_dayofweek": 0,
    "order_quarter": 4,
    "is_month_end": 0,
    "is_q4": 1,
    "mode_First Class": True,
    "mode_Same Day": False,
    "mode_Second Class": False,
    "mode_Standard Class": False,
}


def requests(spark, bodies):
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(bodies)], "request_id long, body string")


def test_validation_reasons(spark):
    # made-up request bodies for the test
    missing = {k: v for k, v in GOOD.items() if k != "order_month"}
    typed = {**GOOD, "category_encoded": 2.5, "reliability_score": "0.5", "mode_Same Day": 2}
    ranged = {**GOOD, "reliability_score": 1.3, "order_month": 13, "transport_risk_score": 5, "quantity_log": -1.0}
    nulls = {**GOOD, "is_q4": None}
    underscored = {(k.replace(" ", "_") if k.startswith("mode_") else k): v for k, v in GOOD.items()}
    bodies = [
        json.dumps({"shipment_id": "S1", "features": GOOD}),
        None,
        '{"features": {"transport_risk_score": 4',
        json.dumps({"features": [1, 2]}),
        json.dumps({"features": missing}),
        json.dumps({"features": typed}),
        json.dumps({"features": ranged}),
        json.dumps({"features": nulls}),
        json.dumps({"features": {**underscored, "is_month_end": 1.0}}),
    ]
    got = {r["request_id"]: r for r in scoring.validate_requests(requests(spark, bodies)).collect()}
    assert got[1]["valid"] and got[1]["shipment_id"] == "S1" and got[1]["reasons"] == []
    assert got[2]["reasons"] == ["body_null"]
    assert got[3]["reasons"] == ["malformed"]
    assert got[4]["reasons"] == ["malformed"]
    assert got[5]["reasons"] == ["missing:order_month"]
    assert got[6]["reasons"] == ["type:reliability_score", "type:category_encoded", "type:mode_Same_Day"]
    assert got[7]["reasons"] == [
        "range:transport_risk_score", "range:reliability_score", "range:quantity_log", "range:order_month"
    ]
    assert got[8]["reasons"] == ["null:is_q4"]
    assert got[9]["valid"]


def test_alignment_prefers_the_spaced_flag(spark):
    body = {**{k: v for k, v in GOOD.items() if k != "order_month"}, "mode_First_Class": 0, "order_dayofweek": 3.9}
    got = scoring.align_features(requests(spark, [json.dumps({"features": body}), None])).collect()
    assert len(got) == 1
    row = got[0]
    assert row["mode_First_Class"] == 1 and row["order_month"] == 0 and row["order_dayofweek"] == 3
    assert list(row.asDict())[1:] == list(MODEL_FEATURES)


def test_raw_values_dominate_factors(spark):
    row = {f: 0.0 for f in MODEL_FEATURES}
    row.update(transport_risk_score=4.0, mode_First_Class=1.0)
    df = spark.createDataFrame([tuple([1] + [row[f] for f in MODEL_FEATURES])], "request_id long, " + ", ".join(
        f"{f} double" for f in MODEL_FEATURES))
    imps = {"transport_risk_score": 0.165, "mode_First_Class": 0.4827}
    got = scoring.top_risk_factors(df, imps).orderBy("rank").collect()
    assert [r["feature"] for r in got[:2]] == ["transport_risk_score", "mode_First_Class"]
    assert got[0]["contribution"] == 0.66
    # ties (all zero) keep feature order
    assert [r["feature"] for r in got[2:]] == ["reliability_score", "supplier_late_rate", "supplier_risk_index"]


def test_what_if_rules(spark):
    scen = spark.createDataFrame(
        [(1, "Standard Class", 1, 6, 0.5, 0.55, 0.3, "X", "Y"), (2, "Drone", 1, 6, 0.5, 0.5, 0.3, "X", "Y"),
         (3, "First Class", 8, 12, None, 0.5, 0.3, "X", "Y")],
        "scenario_id long, transport_mode string, quantity int, order_month int, reliability double, "
        "supplier_late_rate double, country_risk double, origin_country string, product_category string",
    )
    got = {r["scenario_id"]: r for r in scoring.what_if_features(scen).collect()}
    assert set(got) == {1, 3}
    a = got[1]
    assert (a["supplier_risk_index"], a["supplier_composite_risk"], a["order_quarter"], a["is_bulk_order"]) == (
        0.535, 0.521, 2, 0)
    assert math.isclose(a["quantity_log"], math.log(2))
    b = got[3]
    assert b["supplier_risk_index"] is None and b["is_q4"] == 1 and b["is_bulk_order"] == 1 and b["mode_First_Class"] == 1


def test_bands_and_summary(spark):
    df = spark.createDataFrame([(p,) for p in (0.3499, 0.35, 0.55, 0.75, 1.0)], "late_probability double")
    banded = scoring.risk_bands(df).collect()
    assert [r["risk_label"] for r in banded] == ["LOW", "MEDIUM", "HIGH", "CRITICAL", "CRITICAL"]
    assert [r["action"] for r in banded][:2] == ["routine monitoring", "watch"]
    s = scoring.batch_risk_summary(scoring.risk_bands(df)).first()
    assert (s["total_shipments"], s["high_risk_count"]) == (5, 3)


def test_number_beyond_the_integer_range_fails_only_its_request(spark, sf001):
    import json

    from pyspark.sql import functions as F

    from riskharbor.operators import scoring

    requests = spark.read.parquet(f"{sf001}/scoring_requests.parquet")
    good = scoring.validate_requests(requests).filter("valid").select("request_id").first()[0]
    body = json.loads(requests.filter(F.col("request_id") == good).first()["body"])
    body["features"]["category_encoded"] = 1e12
    large = requests.filter(F.col("request_id") == good).withColumn("body", F.lit(json.dumps(body)))
    row = scoring.checked_requests(large).first()
    assert not row["valid"] and row["reasons"] == ["range:category_encoded"] and row["category_encoded"] == 0


def test_weekly_drift_and_supplier_scores(spark):
    import datetime as dt

    utc = dt.timezone.utc
    # the Sunday's last second and the next Monday's first lie in different weeks
    rows = [
        ("a", 0.2, "LOW", dt.datetime(2018, 2, 4, 23, 59, 59, tzinfo=utc)),
        ("a", 0.9, "CRITICAL", dt.datetime(2018, 2, 5, tzinfo=utc)),
        ("b", 0.1, "LOW", dt.datetime(2018, 2, 11, tzinfo=utc)),
    ]
    scored = spark.createDataFrame(rows, "supplier_id string, late_probability double, risk_label string, received_at timestamp")
    weeks = {r["week_end"]: tuple(r)[1:] for r in scoring.score_drift(scored).collect()}
    assert weeks == {dt.date(2018, 2, 4): (1, 0.2, 1.0, 0.0, 0.0, 0.0), dt.date(2018, 2, 11): (2, 0.5, 0.5, 0.0, 0.0, 0.5)}
    suppliers = {r["supplier_id"]: (r["shipments"], r["risk_score"]) for r in scoring.supplier_scores(scored).collect()}
    assert suppliers == {"a": (2, 55.0), "b": (1, 10.0)}


def test_top_factors_are_sorted_without_a_lambda_and_match_plain_python(spark):
    """Made-up features with ties, nulls and a zero weight."""
    rng = random.Random(4)
    cells = [[rng.choice([None, 0.0, -1.0, 1.0, 2.5, 0.12345]) for _ in MODEL_FEATURES] for _ in range(40)]
    weights = {f: (i % 4) / 8 for i, f in enumerate(MODEL_FEATURES)}
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cells)], "id int, " + ", ".join(f"{f} double" for f in MODEL_FEATURES))
    ranked = df.select("id", scoring.top_factor_structs(weights, 5).alias("top"))
    assert "lambda" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    for row in ranked.collect():
        all_factors = []
        for place, (f, v) in enumerate(zip(MODEL_FEATURES, cells[row["id"]])):
            share = None if v is None else round(weights[f] * abs(v), 4)
            order = (0, 0, place) if v is None else (1, -share, place)  # missing values come first
            all_factors.append((order, (f, None if v is None else round(v, 4), weights[f], share)))
        assert [tuple(t) for t in row["top"]] == [x for _, x in sorted(all_factors)[:5]]
