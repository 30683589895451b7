import datetime as dt
import os
import tempfile

from riskharbor.sources import tables
from riskharbor.sources.warehouse import Warehouse


def test_export_csv_round_trip_with_empty_fields(spark):
    folder = tempfile.mkdtemp(prefix="export-test-")
    path = os.path.join(folder, "shipments.csv")
    rows = [
        ("S1", "SUP_A", "A", "M", "C", 3, dt.date(2017, 1, 2), None, 1, "Late delivery", "First Class",
         dt.datetime(2018, 1, 1, 12, 0)),
        ("S2", None, "B", "M", "C", None, None, None, 0, "Shipping on time", "Same Day", dt.datetime(2018, 1, 2)),
    ]
    src = spark.createDataFrame(rows, tables.BASE_TABLE_SCHEMAS["shipments"])
    src.coalesce(1).write.option("header", True).option("nullValue", "").csv(path)
    back = tables.read_export_csv(spark, path, "shipments")
    assert sorted(back.collect()) == sorted(src.collect())


def test_raw_csv_export_reads_by_header(spark):
    folder = tempfile.mkdtemp(prefix="raw-csv-test-")
    path = os.path.join(folder, "raw.csv")
    headers = list(tables.RAW_CSV_HEADERS)
    # made-up Latin-1 export lines for the test
    lines = [",".join(f'"{h}"' for h in headers + ["Unused"])]
    for i in range(3):
        values = [f"v{i}"] * len(headers) + ["x"]
        values[headers.index("Order Country")] = "Côte d'Émbral"
        lines.append(",".join(f'"{v}"' for v in values))
    with open(path, "w", encoding="latin-1") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = tables.read_raw_orders_csv(spark, path)
    got = raw.orderBy("line_no").collect()
    assert len(got) == 3 and got[0]["order_country"] == "Côte d'Émbral" and got[0]["order_id"] == "v0"
    assert tables.read_raw_orders_csv(spark, path, max_rows=2).count() == 2


def test_base_tables_are_created_once(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-") + "/wh")
    wh.ensure_base_tables(tables.BASE_TABLE_SCHEMAS)
    for name in tables.BASE_TABLE_SCHEMAS:
        assert wh.exists(name) and wh.read(name, tables.BASE_TABLE_SCHEMAS[name]).count() == 0
    new = spark.createDataFrame([("SUP_A", "A Supply Node", "A", "Global", "Mixed", 0.5, None)],
                                tables.BASE_TABLE_SCHEMAS["suppliers"])
    wh.insert_if_absent(new, "suppliers", "supplier_id")
    wh.insert_if_absent(new, "suppliers", "supplier_id")
    assert wh.read("suppliers").count() == 1
