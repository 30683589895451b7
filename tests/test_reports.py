from pyspark.sql import functions as F

from riskharbor.operators import reports
from riskharbor.operators.features import FEATURE_STORE_COLUMNS

STORE_DDL = ", ".join(
    f"{c} {'string' if c in ('shipment_id', 'supplier_id', 'origin_country', 'destination_country', 'transport_mode') else ('double' if c in ('reliability_score', 'supplier_late_rate', 'supplier_risk_index', 'supplier_composite_risk', 'country_risk_score', 'category_risk_score', 'quantity_log') else 'int')}"
    for c in FEATURE_STORE_COLUMNS
)


def store(spark, rows):
    out = []
    for i, over in enumerate(rows):
        base = {c: 0 for c in FEATURE_STORE_COLUMNS}
        base.update(
            shipment_id=f"S{i:03d}", supplier_id="SUP_A", origin_country="A", destination_country="M",
            transport_mode="Standard Class", reliability_score=0.5, supplier_late_rate=0.5, supplier_risk_index=0.5,
            supplier_composite_risk=0.5, country_risk_score=0.5, category_risk_score=0.5, quantity_log=0.0,
            transport_risk_score=1,
        )
        base.update(over)
        out.append(tuple(base[c] for c in FEATURE_STORE_COLUMNS))
    return spark.createDataFrame(out, STORE_DDL)


def suppliers(spark):
    return spark.createDataFrame(
        [("SUP_A", "A Supply Node", "Östmark-Lavene"), ("SUP_B", "B Supply Node", "Norvania")],
        "supplier_id string, supplier_name string, country string",
    )


def test_summary_needs_ten_rows_and_breaks_mode_ties_by_text(spark):
    rows = [{"supplier_id": "SUP_A", "transport_mode": "Same Day"}] * 5 + [
        {"supplier_id": "SUP_A", "transport_mode": "First Class"}
    ] * 5 + [{"supplier_id": "SUP_B"}] * 9
    out = reports.supplier_risk_summary(store(spark, rows), suppliers(spark)).collect()
    assert [r["supplier_id"] for r in out] == ["SUP_A"]
    assert out[0]["dominant_transport"] == "First Class"
    assert out[0]["total_shipments"] == 10


def test_half_up_rounding_of_rates(spark):
    # 1 late of 8 = 12.5% -> 12.5; mean reliability 0.0005 -> 0.001 (half away from zero)
    rows = [{"is_late": 1, "reliability_score": 0.004}] + [{"reliability_score": 0.0}] * 7
    kpi = reports.kpi_metrics(store(spark, rows)).first()
    assert kpi["late_rate_pct"] == 12.5
    assert kpi["avg_reliability"] == 0.001
    assert kpi["total_late"] == 1


def test_kpi_on_empty_store(spark):
    kpi = reports.kpi_metrics(store(spark, [{}]).limit(0)).first()
    assert kpi["total_shipments"] == 0 and kpi["total_late"] == 0 and kpi["late_rate_pct"] is None


def test_alert_counts_include_critical_in_high(spark):
    feed = spark.createDataFrame([(80.0,), (60.0,), (40.0,)], "risk_score double")
    got = reports.alert_counts(feed).first()
    assert (got["critical_count"], got["high_count"]) == (1, 2)


def test_search_ignores_case_of_accented_letters(spark):
    summary = spark.createDataFrame(
        [("SUP_A", "A Supply Node", 0.5), ("SUP_B", None, 0.4)], "supplier_id string, supplier_name string, avg_risk_score double"
    )
    got = [r["supplier_id"] for r in reports.search_suppliers(summary, suppliers(spark), "öst").collect()]
    assert got == ["SUP_A"]
    assert reports.search_suppliers(summary, suppliers(spark), "").count() == 2
    assert [r["supplier_id"] for r in reports.search_suppliers(summary, suppliers(spark), "nor").collect()] == ["SUP_B"]


def test_alerts_rank_by_composite_with_nulls_first(spark):
    rows = [
        {"supplier_composite_risk": 0.7},
        {"supplier_composite_risk": None, "transport_risk_score": 4},
        {"supplier_composite_risk": 0.6},
        {"supplier_composite_risk": 0.66},
    ]
    feats = store(spark, rows).withColumns({"product_category": F.lit("C"), "scheduled_date": F.lit(None).cast("date")})
    got = reports.high_risk_alerts(feats, suppliers(spark), 10).orderBy("rank").collect()
    assert [r["shipment_id"] for r in got] == ["S001", "S000", "S003"]
    assert [r["risk_score"] for r in got] == [None, 70.0, 66.0]


def test_every_shipment_over_the_rule_raises_an_alert(spark):
    rows = [("a", 1, 0.65, 3), ("b", 2, 0.6501, 1), ("c", 3, 0.1, 4), ("d", 4, 0.75, 1), ("e", 5, None, 4)]
    features = spark.createDataFrame(
        rows, "shipment_id string, offset long, supplier_composite_risk double, transport_risk_score int"
    ).selectExpr("*", "'S' AS supplier_id", "'M' AS transport_mode")
    got = {r["shipment_id"]: (r["risk_score"], r["severity"]) for r in reports.shipment_alerts(features).collect()}
    assert got == {"b": (65.0, "HIGH"), "c": (10.0, "MEDIUM"), "d": (75.0, "CRITICAL"), "e": (None, "MEDIUM")}
