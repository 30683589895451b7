import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from riskharbor.sources.warehouse import Warehouse
from riskharbor.streaming import events
from riskharbor.streaming import ingest as consumer

EVENT = {
    "order_id": "6000000001",
    "order_item_id": "7000000001",
    "customer_id": "501797",
    "customer_segment": "Small Office",
    "market": "Northreach",
    "order_region": "Northreach Central",
    "order_country": "Anduvia ",
    "order_city": "Torron",
    "product_name": "Lumen 44 Court",
    "category_name": "Court Shoes",
    "department_name": "Footwear",
    "shipping_mode": "Standard Class",
    "delivery_status": "Late delivery",
    "days_scheduled": 4,
    "days_actual": 6,
    "delay_days": 2,
    "late_delivery_risk": 1,
    "sales": 46.42,
    "order_quantity": 1,
    "order_profit": -1.0,
    "benefit_per_order": -1.0,
    "order_date": "9/6/2016 8:03",
    "shipping_date": "9/12/2016 8:03",
    "event_timestamp": "2018-02-01T00:04:30.424146",
    "order_status": "CLOSED",
}


def messages(spark, values):
    rows = [(i, i % 3, "topic", "k", v, dt.datetime(2018, 2, 1, 0, 0, i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, consumer.MESSAGE_SCHEMA)


def suppliers(spark):
    return spark.createDataFrame([("SUP_ANDUVIA", "Anduvia Supply Node", "Anduvia")],
                                 "supplier_id string, supplier_name string, country string")


def test_decode_reads_fields_by_kind(spark):
    # made-up messages for the test
    odd = {**EVENT, "order_quantity": "3", "days_actual": 6.0, "sales": "46.42", "market": 5}
    del odd["order_city"]
    df = messages(spark, [json.dumps(EVENT), json.dumps(odd), '{"order_id"= "1"', None, "[1]"])
    got = events.decode_messages(df).orderBy("offset").collect()
    assert [r["decoded"] for r in got] == [True, True, False, False, False]
    assert got[0]["order_country"] == "Anduvia " and got[0]["sales"] == 46.42 and got[0]["delay_days"] == 2
    o = got[1]
    assert (o["order_quantity"], o["days_actual"], o["sales"], o["market"], o["order_city"]) == (3, None, None, None, None)
    assert got[2]["order_id"] is None


def land(messages, folder, files):
    """Write the messages as ``files`` files, each holding a range of offsets."""
    messages.repartitionByRange(files, "offset").write.parquet(folder)


def _run(spark, landing_batches, wh, checkpoint):
    for folder in landing_batches:
        stream = consumer.message_stream(spark, folder, batch_bytes=1)  # one file per batch
        consumer.run_consumer(stream, consumer.StreamTables(wh, suppliers(spark)), checkpoint)


def test_redelivery_malformed_and_unknown_supplier(spark):
    # made-up messages: one event twice, one malformed value, one unknown supplier
    values = [json.dumps(EVENT), json.dumps(EVENT), '{"order_id"= "x"}', json.dumps({**EVENT, "order_item_id": "9", "order_country": "Nowhere"})]
    root = tempfile.mkdtemp(prefix="stream-test-")
    wh = Warehouse(spark, f"{root}/wh")
    land(messages(spark, values), f"{root}/landing", files=2)
    _run(spark, [f"{root}/landing"], wh, f"{root}/ckpt")
    assert consumer.final_shipments(wh).count() == 1
    assert consumer.demand_signals(wh).count() == 2
    rejects = sorted(r["reason"] for r in consumer.rejects(wh).collect())
    assert rejects == ["malformed", "unknown_supplier"]
    c = consumer.ingest_counts(wh).first()
    assert (c["processed"], c["shipments_inserted"], c["duplicate_shipments"], c["failed"]) == (2, 1, 1, 2)


def test_restart_resumes_and_matches_one_run(spark):
    values = []
    for i in range(12):
        e = {**EVENT, "order_item_id": str(100 + i % 7), "order_quantity": i}
        values.append(json.dumps(e) if i != 5 else "not json")
    msgs = messages(spark, values)
    root = tempfile.mkdtemp(prefix="stream-test-")
    land(msgs, f"{root}/all", files=4)

    one = Warehouse(spark, f"{root}/one")
    _run(spark, [f"{root}/all"], one, f"{root}/ckpt-one")

    two = Warehouse(spark, f"{root}/two")
    landing = f"{root}/growing"
    land(msgs.filter(F.col("offset") < 6), landing + "/first", files=2)
    _run(spark, [landing], two, f"{root}/ckpt-two")
    land(msgs.filter(F.col("offset") >= 6), landing + "/second", files=2)
    _run(spark, [landing], two, f"{root}/ckpt-two")

    for table in (consumer.final_shipments, consumer.demand_signals, consumer.rejects):
        assert sorted(map(tuple, table(one).collect())) == sorted(map(tuple, table(two).collect()))
    assert consumer.read_table(one, consumer.MESSAGES).select("batch_id").distinct().count() == 4
    first = {r["shipment_id"]: r["offset"] for r in consumer.final_shipments(one).collect()}
    # item 105 only arrives at offset 5, which is not JSON, so it is never stored
    assert first == {"100": 0, "101": 1, "102": 2, "103": 3, "104": 4, "106": 6}


def test_retried_batch_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    wh = Warehouse(spark, f"{root}/wh")
    tables = consumer.StreamTables(wh, suppliers(spark))
    tables.ensure()
    batch = messages(spark, [json.dumps(EVENT), json.dumps({**EVENT, "order_item_id": "2"})])
    tables.process_batch(batch, 0)
    tables.process_batch(batch, 0)
    assert consumer.demand_signals(wh).count() == 2
    assert consumer.final_shipments(wh).count() == 2
    later = messages(spark, [json.dumps(EVENT)]).withColumn("offset", F.lit(50).cast("long"))
    tables.process_batch(later, 1)
    assert consumer.final_shipments(wh).count() == 2
    assert consumer.ingest_counts(wh).first()["duplicate_shipments"] == 1


def test_failed_write_leaves_no_half_stored_message(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-test-")
    wh = Warehouse(spark, f"{root}/wh")
    tables = consumer.StreamTables(wh, suppliers(spark), {consumer.SCORES: lambda shipments: 1 / 0})
    tables.ensure()
    # a made-up scorer that fails after the messages were stored
    batch = messages(spark, [json.dumps(EVENT), "not json"])
    with pytest.raises(ZeroDivisionError):
        tables.process_batch(batch, 0)
    assert (consumer.final_shipments(wh).count(), consumer.demand_signals(wh).count(), consumer.rejects(wh).count()) == (1, 1, 1)

    def stop(*args):
        raise OSError("made-up failure")

    monkeypatch.setattr(Warehouse, "overwrite_partitions", stop)
    with pytest.raises(OSError):
        tables.process_batch(messages(spark, [json.dumps({**EVENT, "order_item_id": "2"})]), 1)
    assert (consumer.final_shipments(wh).count(), consumer.demand_signals(wh).count(), consumer.rejects(wh).count()) == (1, 1, 1)


def test_published_events_decode_to_the_same_values(spark):
    from riskharbor.operators import ingest
    from tests.rows import raw_lines

    raw = raw_lines(spark, [(1, {"sales": "1.2e3", "order_item_quantity": "3.7"}), (2, {"market": None}), (2, {"market": None})])
    evs = ingest.clean_events(raw)
    published = events.encode_events(evs)
    assert published.count() == 3
    msgs = published.select(
        F.monotonically_increasing_id().alias("offset"), F.lit(0).alias("partition"), F.lit("t").alias("topic"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.current_timestamp().alias("broker_ts"))
    back = events.decode_messages(msgs)
    fields = [c for c in ingest.EVENT_FIELDS]
    assert sorted(tuple(r) for r in back.select(*fields).collect()) == sorted(tuple(r) for r in evs.select(*fields).collect())
    assert all(r["decoded"] and r["event_timestamp"] for r in back.collect())
    assert {r["msg_key"] for r in back.collect()} == {"1"}


def test_last_value_of_a_repeated_key_counts(spark):
    from riskharbor.streaming import events

    # a made-up message
    message = spark.createDataFrame([(1, '{"market": "A", "market": "B"}')], "offset long, msg_value string")
    row = events.decode_messages(message).first()
    assert row["decoded"] and row["market"] == "B"


def test_late_messages_and_what_they_would_change(spark):
    # made-up messages: values, and the hour they reach the broker
    at = {**EVENT, "event_timestamp": "2018-02-01T00:00:00"}
    rows = [
        ("orders", 0, at, 1),  # stored first, exactly an hour old
        ("fixes", 0, {**at, "sales": 1.0}, 2),
        ("fixes", 1, {**at, "delay_days": 9, "market": "Elsewhere"}, 3),
        ("fixes", 2, {**at, "order_item_id": "new"}, 3),
        ("fixes", 3, {**at, "order_country": "Nowhere"}, 3),
        ("fixes", 4, {**at, "event_timestamp": "soon"}, 3),
    ]
    df = spark.createDataFrame(
        [(o, 0, t, "k", json.dumps(v), dt.datetime(2018, 2, 1, h, tzinfo=dt.timezone.utc)) for t, o, v, h in rows],
        consumer.MESSAGE_SCHEMA,
    )
    arrivals = events.checked_arrivals(events.decode_messages(df), suppliers(spark))
    got = {(r["topic"], r["offset"]): (r["shipment_id"], r["effect"], r["changed_columns"]) for r in events.late_effects(arrivals).collect()}
    item = EVENT["order_item_id"]
    assert got == {
        ("fixes", 0): (item, "unchanged", []),
        ("fixes", 1): (item, "changed", ["destination_country", "delay_days"]),
        ("fixes", 2): ("new", "new", []),
        ("fixes", 3): (item, "rejected", []),
    }


def test_newest_message_counts_however_it_arrives(spark):
    """Made-up messages: outdated ones that come late, repeats, and times that are equal or unreadable."""
    times = ["2018-02-01T05:00:00", "2018-02-01T07:00:00.5", "2018-02-01T06:00:00", None, "soon", "2018-02-01T07:00:00.500"]
    values = [
        json.dumps({**EVENT, "order_item_id": str(i % 3), "order_quantity": i, "event_timestamp": times[(i * 5) % 6 if i % 3 else 3 + i % 2]})
        for i in range(30)
    ] + ["broken"]
    msgs = messages(spark, values).withColumn("topic", F.when(F.col("offset") % 2 == 0, "a").otherwise("b"))
    readable = lambda t: dt.datetime.fromisoformat(t) if t and t != "soon" else None
    want = {}
    for r in sorted(msgs.collect(), key=lambda r: (r["broker_ts"], r["topic"], r["offset"])):
        if r["msg_value"] != "broken":
            e = json.loads(r["msg_value"])
            t, best = readable(e["event_timestamp"]), want.get(e["order_item_id"])
            if best is None or (t and (best[0] is None or t > best[0])):
                want[e["order_item_id"]] = (t, r["topic"], r["offset"], e["order_quantity"])
    root = tempfile.mkdtemp(prefix="stream-test-")
    for files, order in ((1, "offset"), (5, "offset"), (5, "-offset")):
        wh, folder = Warehouse(spark, f"{root}/wh{files}{order}"), f"{root}/{files}{order}"
        for part in range(files):
            msgs.filter(F.expr(f"pmod({order}, 31) div 7 = {part}") if files > 1 else F.lit(True)).coalesce(1).write.mode("append").parquet(folder)
        tables = consumer.StreamTables(wh, suppliers(spark), rule=consumer.NEWEST)
        consumer.run_consumer(consumer.message_stream(spark, folder, batch_bytes=1), tables, f"{folder}-checkpoint")
        got = {r["shipment_id"]: (r["topic"], r["offset"], r["quantity"]) for r in consumer.current_shipments(wh).collect()}
        assert got == {k: v[1:] for k, v in want.items()}
        # the table is up to date, so that reading it groups nothing
        plan = consumer.current_shipments(wh)._jdf.queryExecution().toString()
        assert "Aggregate" not in plan and wh.read("current_shipments").count() == 3


def test_next_application_reads_only_new_messages(spark, sf0001, tmp_path):
    from riskharbor.plans import streaming
    from riskharbor.plans.workspace import Workspace
    from riskharbor.sources import tables
    from riskharbor.sources.warehouse import ROOT_SETTING

    data = str(tmp_path / "exports")
    tables.read_order_lines(spark, sf0001).write.parquet(f"{data}/order_lines.parquet")
    topic = tables.read_table(spark, sf0001, "order_messages")
    middle = topic.approxQuantile("offset", [0.5], 0)[0]
    batches = []
    try:
        spark.conf.set(ROOT_SETTING, str(tmp_path / "lasting"))
        for part in (topic.filter(F.col("offset") <= middle), topic.filter(F.col("offset") > middle)):
            part.coalesce(1).write.mode("append").parquet(f"{data}/order_messages.parquet")
            Workspace.forget_all()  # as in a new application
            rows = streaming.stream_ingest(spark, data).collect()
            counts = Workspace.of(spark, data).warehouse.within("stream").read("stream_counts")
            batches.append([tuple(r) for r in counts.orderBy("batch_id").collect()])
            totals = streaming.stream_ingest_counts(spark, data).first()
    finally:
        spark.conf.unset(ROOT_SETTING)
        Workspace.forget_all()
    assert len(batches[0]) == 1 and len(batches[1]) == 2 and batches[1][0] == batches[0][0]
    assert totals["processed"] + totals["failed"] == topic.count() and totals["shipments_inserted"] == len(rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, streaming.stream_ingest(spark, sf0001).collect()))
