import datetime as dt

from riskharbor.operators import features as feat
from riskharbor.operators import ingest

SHIPMENT_DDL = (
    "shipment_id string, supplier_id string, origin_country string, destination_country string, "
    "product_category string, quantity int, scheduled_date date, actual_date date, delay_days int, "
    "status string, transport_mode string"
)


def shipments(spark, rows):
    full = []
    for i, over in enumerate(rows):
        base = {
            "shipment_id": f"S{i:03d}",
            "supplier_id": "SUP_A",
            "origin_country": "A",
            "destination_country": "M",
            "product_category": "C1",
            "quantity": 1,
            "scheduled_date": dt.date(2017, 1, 2),
            "actual_date": None,
            "delay_days": 0,
            "status": "Shipping on time",
            "transport_mode": "Standard Class",
        }
        base.update(over)
        full.append(tuple(base[c] for c in ingest.SHIPMENT_COLUMNS))
    return spark.createDataFrame(full, SHIPMENT_DDL)


def suppliers(spark, rows):
    return spark.createDataFrame(
        rows, "supplier_id string, supplier_name string, country string, region string, category string, reliability_score double"
    )


def test_all_late_supplier_index_and_composite(spark):
    ships = shipments(spark, [{"status": "Late delivery"} for _ in range(6)])
    sups = suppliers(spark, [("SUP_A", "A Supply Node", "A", "Global", "Mixed", 0.0)])
    out = feat.shipment_features(feat.enrich_shipments(ships, sups)).collect()
    assert {r["supplier_risk_index"] for r in out} == {0.5964}
    assert {r["supplier_composite_risk"] for r in out} == {0.7578}
    assert {r["supplier_late_rate"] for r in out} == {1.0}


def test_delay_buckets_and_labels(spark):
    delays = [-3, -2, -1, 0, 1, 2, 3, 4, 1000, None]
    ships = shipments(spark, [{"delay_days": d, "status": "late delivery"} for d in delays])
    got = {r["shipment_id"]: r for r in feat.late_label_features(ships).collect()}
    buckets = [got[f"S{i:03d}"]["delay_bucket"] for i in range(len(delays))]
    assert buckets == [0, 0, 0, 1, 2, 3, 3, 4, 4, None]
    assert {r["is_late"] for r in got.values()} == {0}
    assert got["S000"]["is_early"] == 1 and got["S003"]["is_on_time"] == 1


def test_unknown_modes_score_two_with_no_flags(spark):
    ships = shipments(spark, [{"transport_mode": m} for m in ("Drone", None, "First Class ", "First Class")])
    got = [r for r in feat.transport_features(ships).orderBy("shipment_id").collect()]
    assert [r["transport_risk_score"] for r in got] == [2, 2, 2, 4]
    assert [r["mode_First_Class"] for r in got] == [0, 0, 0, 1]
    assert sum(r["mode_Standard_Class"] + r["mode_Same_Day"] + r["mode_Second_Class"] for r in got) == 0


def test_bulk_threshold_is_interpolated_and_strict(spark):
    ships = shipments(spark, [{"quantity": q} for q in (1, 2, 3, 10)])
    sups = suppliers(spark, [("SUP_A", "A Supply Node", "A", "Global", "Mixed", 0.5)])
    assert feat.fit_feature_lookups(feat.label_shipments(feat.enrich_shipments(ships, sups))).bulk_threshold == 4.75
    got = {r["quantity_log"]: r["is_bulk_order"] for r in
           feat.shipment_features(feat.enrich_shipments(ships, sups)).collect()}
    assert sorted(got.values()) == [0, 0, 0, 1]


def test_date_parts(spark):
    ships = shipments(spark, [{"scheduled_date": dt.date(2018, 1, 28)}, {"scheduled_date": None}])
    got = feat.date_features(ships).orderBy("shipment_id").collect()
    assert (got[0]["order_dayofweek"], got[0]["is_month_end"], got[0]["order_month"], got[0]["order_quarter"]) == (6, 1, 1, 1)
    assert (got[1]["order_month"], got[1]["order_dayofweek"], got[1]["is_month_end"], got[1]["is_q4"]) == (None, None, 0, 0)


def test_category_codes_follow_first_shipment_id(spark):
    ships = shipments(
        spark,
        [
            {"shipment_id": "b", "product_category": "Z"},
            {"shipment_id": "a", "product_category": "Y"},
            {"shipment_id": "c", "product_category": "X"},
            {"shipment_id": "0", "product_category": "Z"},
        ],
    )
    sups = suppliers(spark, [("SUP_A", "A Supply Node", "A", "Global", "Mixed", 0.5)])
    lookups = feat.fit_feature_lookups(feat.label_shipments(feat.enrich_shipments(ships, sups)))
    got = {r["product_category"]: r["category_encoded"] for r in lookups.category_codes.collect()}
    assert got == {"Z": 0, "Y": 1, "X": 2}


def test_null_supplier_gets_null_statistics(spark):
    ships = shipments(spark, [{"supplier_id": None, "origin_country": None}, {}])
    sups = suppliers(spark, [("SUP_A", "A Supply Node", "A", "Global", "Mixed", 0.5)])
    got = {r["shipment_id"]: r for r in feat.shipment_features(feat.enrich_shipments(ships, sups)).collect()}
    assert got["S000"]["supplier_risk_index"] is None
    assert got["S000"]["country_risk_score"] is None
    assert got["S000"]["supplier_composite_risk"] is None
    assert got["S001"]["supplier_late_rate"] == 0.0


def test_lookups_fitted_on_a_subset_and_a_data_prior(spark):
    ships = shipments(spark, [{"status": "Late delivery"}] * 3 + [{}] * 1)
    sups = suppliers(spark, [("SUP_A", "A Supply Node", "A", "Global", "Mixed", 0.5)])
    labelled = feat.label_shipments(feat.enrich_shipments(ships, sups))
    own = feat.fit_feature_lookups(labelled, prior=None)
    risk = own.kind("supplier").first()["smoothed_risk"]
    assert risk == 0.75  # 4 rows, 3 late, smoothed toward their own rate 0.75
    part = feat.fit_feature_lookups(labelled.filter(labelled.shipment_id != "S000"))
    assert part.kind("supplier").first()["n"] == 3


def test_group_counts_repeat_only_combinations_of_keys(spark):
    """Each kind of group sees the shipments once they are combined, not all of them."""
    rows = [(f"S{i}", "A" if i % 2 else None, "Oz", f"c{i % 3}", i % 5, i % 2) for i in range(60)]
    columns = "shipment_id string, supplier_id string, origin_country string, product_category string, quantity int, is_late int"
    counts = feat.group_counts(spark.createDataFrame(rows, columns))
    found = {(r["kind"], r["key"]): (r["n"], r["late"], r["first_shipment_id"]) for r in counts.collect()}
    assert found["supplier", "A"] == (30, 30, "S1") and ("supplier", None) not in found
    assert found["country", "Oz"] == (60, 30, "S0") and found["category", "c2"] == (20, 10, "S11")
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Expand")[1]
