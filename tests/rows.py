"""Builders of small made-up input rows for tests."""

from riskharbor.sources.tables import RAW_COLUMNS, RAW_SCHEMA

BASE_LINE = {
    "order_id": "1",
    "order_item_id": "10",
    "customer_id": "7",
    "customer_segment": "Retail",
    "market": "Northreach",
    "order_region": "Northreach Central",
    "order_country": "Norvania",
    "order_city": "Torvik",
    "product_name": "Lumen 1",
    "category_name": "Art Supplies",
    "department_name": "Kitchen",
    "shipping_mode": "Standard Class",
    "delivery_status": "Late delivery",
    "days_for_shipment_scheduled": "4",
    "days_for_shipping_real": "5",
    "late_delivery_risk": "1",
    "sales": "10.5",
    "order_item_quantity": "1",
    "order_profit_per_order": "1.0",
    "benefit_per_order": "1.0",
    "order_date": "1/31/2017 22:56",
    "shipping_date": "2/5/2017 22:56",
    "order_status": "COMPLETE",
}


def raw_lines(spark, lines):
    """``lines``: list of (line_no, {column: text}) overriding the base line."""
    rows = []
    for line_no, over in lines:
        d = {**BASE_LINE, **over}
        rows.append(tuple([line_no] + [d[c] for c in RAW_COLUMNS]))
    return spark.createDataFrame(rows, RAW_SCHEMA)
