"""Merging new keys into a large stored table."""

from pyspark.sql import functions as F

from riskharbor.sources.warehouse import Warehouse, absent


def test_merge_does_not_shuffle_the_stored_side(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = lambda lo, hi, source: spark.range(lo, hi).select(F.col("id").cast("string").alias("key"), F.lit(source).alias("source"))
    wh.overwrite(rows(0, 500, "old"), "items", bucket_by="key")
    assert wh.insert_if_absent(rows(400, 900, "new"), "items", "key").count() == 900
    again = Warehouse(spark, str(tmp_path))  # as another application finds it
    stored = again.insert_if_absent(rows(0, 950, "newer"), "items", "key")
    assert {r["source"]: r["count"] for r in stored.groupBy("source").count().collect()} == {"old": 500, "new": 400, "newer": 50}
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("opened_")]

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both sides were large
    try:
        with again._opened(again.path("items"), stored.schema, "key") as table:
            plan = absent(rows(0, 10, "x"), spark.table(table), "key")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1  # of the new rows
