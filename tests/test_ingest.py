from pyspark.sql import functions as F

from riskharbor.operators import ingest
from riskharbor.sources.tables import first_lines
from riskharbor.sources.warehouse import Warehouse
from tests.rows import raw_lines


def test_clean_events_defaults(spark):
    raw = raw_lines(
        spark,
        [
            (1, {"market": None, "order_item_quantity": "3.7", "sales": "abc", "order_date": "nan", "order_status": ""}),
            (2, {"days_for_shipping_real": " 2 ", "days_for_shipment_scheduled": "4", "customer_segment": "nan"}),
        ],
    )
    rows = {r["line_no"]: r for r in ingest.clean_events(raw).collect()}
    assert rows[1]["market"] == "Unknown"
    assert rows[1]["order_quantity"] == 3
    assert rows[1]["sales"] == 0.0
    assert rows[1]["order_date"] == ""
    assert rows[1]["order_status"] == "Unknown"
    assert rows[2]["delay_days"] == -2
    assert rows[2]["customer_segment"] == "Unknown"


def test_suppliers_first_country_wins_a_shared_key(spark):
    raw = raw_lines(
        spark,
        [
            (1, {"order_country": "Confederación Aurelia del Sur", "late_delivery_risk": "1"}),
            (2, {"order_country": "Confederación Aurelia del Norte", "late_delivery_risk": "0"}),
            (3, {"order_country": "  Norvania\t", "late_delivery_risk": "1"}),
            (4, {"order_country": "Norvania", "late_delivery_risk": "0"}),
            (5, {"order_country": "nan"}),
            (6, {"order_country": None}),
        ],
    )
    rows = {r["supplier_id"]: r for r in ingest.build_suppliers(raw).collect()}
    assert set(rows) == {"SUP_CONFEDERACIÓN_AURELI", "SUP_NORVANIA"}
    shared = rows["SUP_CONFEDERACIÓN_AURELI"]
    assert shared["country"] == "Confederación Aurelia del Norte"
    assert shared["reliability_score"] == 1.0
    assert rows["SUP_NORVANIA"]["reliability_score"] == 0.5
    assert rows["SUP_NORVANIA"]["supplier_name"] == "Norvania Supply Node"


def test_bulk_load_rejects_and_first_line_wins(spark):
    raw = raw_lines(
        spark,
        [
            (1, {"order_item_id": "A", "order_item_quantity": "1"}),
            (1, {"order_item_id": "A", "order_item_quantity": "1"}),  # identical repeat of line 1
            (2, {"order_item_id": "A", "order_item_quantity": "9"}),  # re-export, later line
            (3, {"order_item_id": "B", "order_country": "nan"}),  # unknown supplier
            (4, {"order_item_id": "C", "category_name": "x" * 101}),  # text too long
            (5, {"order_item_id": "D"}),
        ],
    )
    suppliers = ingest.build_suppliers(raw)
    result = ingest.bulk_load(ingest.checked_lines(raw, suppliers))
    ships = {r["shipment_id"]: r for r in result.shipments.collect()}
    assert set(ships) == {"A", "D"}
    assert ships["A"]["quantity"] == 1
    assert result.demand_signals.count() == 4  # lines 1, 1, 2 and 5
    rejects = {r["shipment_id"]: r["reasons"] for r in result.rejects.collect()}
    assert rejects == {"B": ["unknown_supplier"], "C": ["text_too_long"]}


def test_check_constraints_reasons_in_order(spark):
    raw = raw_lines(
        spark,
        [
            (1, {"order_item_id": "A"}),
            (1, {"order_item_id": "A"}),
            (2, {"order_item_id": "A", "shipping_mode": "y" * 60}),
            (3, {"order_item_id": "nan", "order_country": "Nowhere"}),
        ],
    )
    suppliers = ingest.build_suppliers(raw.filter(F.col("order_country") != "Nowhere"))
    checked = ingest.check_shipment_constraints(ingest.to_shipments(ingest.clean_events(raw)), suppliers)
    got = sorted((r["line_no"], r["accepted"], r["reasons"]) for r in checked.collect())
    assert got == [
        (1, True, []),
        (1, True, []),
        (2, False, ["duplicate_key", "text_too_long"]),
        (3, False, ["empty_key", "unknown_supplier"]),
    ]


def test_merge_inserts_only_absent_ids(spark, tmp_path):
    lines = [
        (1, {"order_item_id": "A", "order_item_quantity": "5"}),
        (4, {"order_item_id": "B", "order_item_quantity": "7"}),
        (2, {"order_item_id": "B"}),
    ]
    candidates = ingest.first_shipments(ingest.to_shipments(ingest.clean_events(raw_lines(spark, lines))))
    existing = ingest.to_shipments(ingest.clean_events(raw_lines(spark, [(9, {"order_item_id": "A"})]))).drop("line_no")
    stored = Warehouse(spark, str(tmp_path / "wh"))
    stored.overwrite(existing.withColumn("source", F.lit("existing")), "shipments")
    for _ in range(2):
        merged = stored.insert_if_absent(candidates.withColumn("source", F.lit("new")), "shipments", "shipment_id")
    got = sorted((r["shipment_id"], r["source"], r["quantity"]) for r in merged.collect())
    assert got == [("A", "existing", 1), ("B", "new", 1)]


def test_first_lines_keeps_repeats(spark):
    raw = raw_lines(spark, [(1, {}), (1, {}), (3, {}), (2, {}), (7, {})])
    got = sorted(r["line_no"] for r in first_lines(raw, 2).collect())
    assert got == [1, 1, 2]
    assert first_lines(raw, None).count() == 5


def test_delay_beyond_the_integer_range_counts_as_missing(spark, sf001):
    from pyspark.sql import functions as F

    from riskharbor.operators import ingest

    raw = spark.read.parquet(f"{sf001}/order_lines.parquet").limit(1)
    far = raw.withColumns({"days_for_shipping_real": F.lit("2147483647"), "days_for_shipment_scheduled": F.lit("-5")})
    assert ingest.clean_events(far).first()["delay_days"] == 0
