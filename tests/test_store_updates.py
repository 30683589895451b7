"""A feature store that takes in loads equals one that is built from nothing."""

import pytest
from pyspark.sql import functions as F

from riskharbor.operators import features as feat
from riskharbor.plans import features, streaming
from riskharbor.plans.workspace import Workspace
from riskharbor.sources.warehouse import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.select(*feat.FEATURE_STORE_COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def shipments(spark, sf0001):
    return Workspace.of(spark, sf0001).enriched()


@pytest.mark.parametrize("loads", [1, 3])
def test_loads_add_up_to_a_full_build(spark, shipments, tmp_path, loads):
    store = Warehouse(spark, str(tmp_path))
    part = F.pmod(F.xxhash64("shipment_id"), F.lit(loads))
    for load in range(loads):
        features.add_load(store, f"load {load}", shipments.filter(part == load))
    whole = rows(feat.shipment_features(shipments))
    assert rows(features.renew_features(store)) == whole
    # a load that comes again, and one that brings nothing new
    features.add_load(store, "load 0", shipments.filter(part == 0))
    features.add_load(store, "repeats", shipments.limit(50))
    assert rows(features.renew_features(store)) == whole


def test_counts_of_a_load_do_not_read_earlier_shipments(spark, shipments, tmp_path):
    """Earlier shipments can be damaged; their saved counts are enough for the lookups."""
    store = Warehouse(spark, str(tmp_path))
    late = F.col("status") == feat.LATE_STATUS
    features.add_load(store, "a", shipments.filter(late))
    store.overwrite_partitions(store.read("shipments").withColumns({"is_late": F.lit(0), "quantity": F.lit(99)}), "shipments", "load")
    features.add_load(store, "b", shipments.filter(~F.coalesce(late, F.lit(False))))
    features.renew_features(store)
    want = feat.group_counts(feat.label_shipments(shipments))
    assert store.read("group_counts").select(*want.columns).exceptAll(want).isEmpty()


def test_store_after_the_event_stream(spark, sf0001, shipments):
    ws = Workspace.of(spark, sf0001)
    before = rows(features.build_feature_store(spark, sf0001))
    arrived = feat.enrich_shipments(streaming.stream_ingest(spark, sf0001).drop("offset"), ws.suppliers())
    together = shipments.unionByName(arrived.join(shipments, "shipment_id", "left_anti"))
    assert rows(features.update_feature_store(spark, sf0001)) == rows(feat.shipment_features(together))
    assert rows(ws.feature_store()) == before
