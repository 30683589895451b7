"""Stored tables that outlive one application."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskharbor.operators.ingest import build_suppliers
from riskharbor.plans import anomaly, features, ingest, reports
from riskharbor.plans.workspace import Workspace
from riskharbor.sources import tables
from riskharbor.sources.warehouse import ROOT_SETTING, Warehouse


@pytest.fixture
def lasting_root(spark, tmp_path):
    spark.conf.set(ROOT_SETTING, str(tmp_path / "warehouse"))
    yield str(tmp_path / "warehouse")
    spark.conf.unset(ROOT_SETTING)
    Workspace.forget_all()


def test_a_replaced_table_stays_whole_for_its_readers(spark, tmp_path):
    root = str(tmp_path / "wh")
    writer = Warehouse(spark, root)
    writer.overwrite(spark.range(3), "numbers")
    reader = Warehouse(spark, root)
    before = reader.read("numbers")
    # a table may be replaced by rows read from itself
    writer.overwrite(writer.read("numbers").filter("id > 0"), "numbers")
    assert before.count() == 3 and reader.read("numbers").count() == 3
    assert writer.read("numbers").count() == Warehouse(spark, root).read("numbers").count() == 2


def test_tables_outlive_an_application(spark, sf0001, tmp_path, lasting_root):
    data = str(tmp_path / "exports")
    raw = tables.read_order_lines(spark, sf0001)
    country = build_suppliers(raw).agg(F.max("country")).first()[0]
    most = raw.filter(~F.coalesce(F.col("order_country"), F.lit("")).contains(country))
    tables.read_table(spark, sf0001, "shipment_history").write.parquet(f"{data}/shipment_history.parquet")
    most.write.parquet(f"{data}/order_lines.parquet")

    suppliers = ingest.load_suppliers(spark, data).collect()
    loaded = ingest.bulk_load(spark, data).count()
    first_day, second_day = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    anomaly.detect_anomalies(spark, data, first_day)
    merged = ingest.merge_new_shipments(spark, data).count()

    # a new application, after the export has grown by one country
    Workspace.forget_all()
    raw.write.mode("overwrite").parquet(f"{data}/order_lines.parquet")
    assert reports.kpi_metrics(spark, data).first()["total_shipments"] == loaded  # reads what is stored
    again = ingest.load_suppliers(spark, data).collect()
    assert len(again) == len(suppliers) + 1 and set(suppliers) < set(again)
    now_loaded = ingest.bulk_load(spark, data).count()
    assert now_loaded > loaded
    assert features.build_feature_store(spark, data).count() == now_loaded
    anomaly.detect_anomalies(spark, data, second_day)
    history = Workspace.of(spark, data).warehouse.read("anomaly_scores")
    assert {r[0] for r in history.select("detection_date").distinct().collect()} == {first_day, second_day}

    grown = ingest.merge_new_shipments(spark, data).count()
    assert grown >= merged
    assert ingest.merge_new_shipments(spark, data).count() == grown


def test_a_date_filter_skips_most_of_the_stored_rows(spark, sf001):
    """Row groups are made small here; each spans few dates, as rows are stored by date."""
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.setInt("parquet.block.size", 20_000)
    try:
        ws = Workspace(spark, sf001)
        ws.load()
    finally:
        settings.unset("parquet.block.size")
    first, last = dt.date(2016, 5, 1), dt.date(2016, 5, 31)
    for table in ("shipments", "checked_lines"):
        needed = []
        for file in glob.glob(f"{ws.warehouse.path(table)}/*.parquet"):
            stored = pq.ParquetFile(file).metadata
            for group in (stored.row_group(i) for i in range(stored.num_row_groups)):
                dates = next(c for c in map(group.column, range(group.num_columns)) if c.path_in_schema == "scheduled_date")
                needed.append(dates.statistics.has_min_max and dates.statistics.min <= last and dates.statistics.max >= first)
        assert len(needed) > 8 and 0 < sum(needed) < len(needed) / 3
