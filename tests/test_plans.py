"""Physical-plan checks: scans read only the columns a job uses, filters
reach the Parquet scan, and no row-at-a-time Python runs in the batch chain."""

import os
import re

from riskharbor.operators import features as feat
from riskharbor.operators import ingest, profiling, reports
from riskharbor.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bulk_load_prunes_columns_and_pushes_filters(spark, sf0001):
    raw = tables.read_order_lines(spark, sf0001)
    result = ingest.bulk_load(ingest.checked_lines(raw, ingest.build_suppliers(raw)))
    plan = plan_text(result.shipments)
    assert "product_image" not in plan and "customer_street" not in plan
    assert "PushedFilters: [IsNotNull(order_country)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_store_joins_lookups_without_python(spark, sf0001):
    raw = tables.read_order_lines(spark, sf0001)
    sup = ingest.build_suppliers(raw)
    enriched = feat.enrich_shipments(ingest.bulk_load(ingest.checked_lines(raw, sup)).shipments, sup)
    store = feat.feature_store(feat.shipment_features(enriched))
    plan = plan_text(store)
    assert "Expand" in plan  # the three group statistics share one grouping-sets aggregation
    assert "EvalPython" not in plan


def test_reports_read_only_needed_columns(spark, sf0001, tmp_path, capsys):
    raw = tables.read_order_lines(spark, sf0001)
    sup = ingest.build_suppliers(raw)
    enriched = feat.enrich_shipments(ingest.bulk_load(ingest.checked_lines(raw, sup)).shipments, sup)
    path = os.path.join(str(tmp_path), "store")
    feat.feature_store(feat.shipment_features(enriched)).write.parquet(path)
    capsys.readouterr()
    reports.kpi_metrics(spark.read.parquet(path)).explain("formatted")
    plan = capsys.readouterr().out
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "quantity_log" not in read and "country_risk_score" in read


def test_box_stats_count_values_before_the_shuffle(spark):
    rows = spark.range(1000).selectExpr("concat('late', id div 1000) as status", "cast(id % 5 as int) as delay_days")
    plan = plan_text(profiling.delay_box_stats(rows))
    # shipments are counted before they are exchanged, by status and delay together
    lowest = plan[plan.rindex("Exchange hashpartitioning("):]
    assert re.match(r"Exchange hashpartitioning\(\w+#\d+, \w+#\d+, ", lowest) and "partial_count" in lowest
    assert profiling.delay_box_stats(rows).first().asDict() == {
        "status": "late0", "n": 1000, "q1": 1.0, "median": 2.0, "q3": 3.0,
        "lower_whisker": 0, "upper_whisker": 4, "outliers": 0,
    }
