"""Streaming jobs: publish events, decode messages, and consume the event
stream into shipments, demand signals, rejects and scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.functions import risk_label, round_even, utc_date, week_ending_sunday
from riskharbor.operators import features as feat
from riskharbor.operators import alternatives, evaluation, reports, training
from riskharbor.operators.binned_trees import BinnedTrees
from riskharbor.plans.modeling import trained_model
from riskharbor.plans.workspace import Workspace
from riskharbor.sources import tables
from riskharbor.sources.warehouse import Warehouse
from riskharbor.streaming import events
from riskharbor.streaming import ingest as consumer

PROBABILITY_THRESHOLD = 0.5


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every cleaned order-line event as a keyed JSON message.

    Without a Kafka connector, the messages go to a folder of JSON files, the
    stand-in sink; the job returns what was written."""
    ws = Workspace.of(spark, data_dir)
    path = ws.warehouse.path("published_events")
    events.encode_events(ws.events()).write.mode("overwrite").json(path)
    return spark.read.schema("key string, value string").json(path)


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stream messages decoded into typed events."""
    messages = Workspace.of(spark, data_dir).table("order_messages")
    decoded = events.decode_messages(messages)
    return decoded.select(*events.MESSAGE_COLUMNS, "decoded", *events.EVENT_FIELDS)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker arrival day, how many messages arrived over an hour after
    they were produced, and the largest lag."""
    messages = Workspace.of(spark, data_dir).table("order_messages")
    return events.arrival_lateness(events.decode_messages(messages))


def dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last delivery of each order item on the stream."""
    messages = Workspace.of(spark, data_dir).table("order_messages")
    return events.first_deliveries(events.decode_messages(messages))


def _consume(ws: Workspace, name: str, derived=None, rule=consumer.FIRST, topics=("order_messages",)) -> Warehouse:
    """Take in the messages that came since the last run, once per application.

    Tables and checkpoint lie in the workspace's folder.  If that is a lasting
    one, an application goes on where the one before it stopped."""
    wh = ws.warehouse.within(name)

    def build():
        target = consumer.StreamTables(warehouse=wh, suppliers=ws.suppliers(), derived=derived or {}, rule=rule)
        streams = [consumer.message_stream(ws.spark, tables.table_path(ws.data_dir, topic)) for topic in topics]
        consumer.run_consumer(reduce(DataFrame.unionByName, streams), target, f"{wh.root}/checkpoint")
        ws.remember(name, wh)

    ws.once(name, build)
    return ws.recall(name)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event stream; the final shipments table."""
    wh = _consume(Workspace.of(spark, data_dir), "stream")
    return consumer.final_shipments(wh)


def current_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments kept up to date from orders and later corrections: one row per
    shipment id, as its newest valid message gives it."""
    topics = ("order_messages", "order_corrections")
    wh = _consume(Workspace.of(spark, data_dir), "current_stream", rule=consumer.NEWEST, topics=topics)
    return consumer.current_shipments(wh)


def stream_demand_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand signals written by the stream consumer, one per valid message."""
    wh = _consume(Workspace.of(spark, data_dir), "stream")
    return consumer.demand_signals(wh)


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter table of the stream consumer."""
    wh = _consume(Workspace.of(spark, data_dir), "stream")
    return consumer.rejects(wh)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed, inserted, duplicate and failed message counts."""
    return consumer.ingest_counts(_consume(Workspace.of(spark, data_dir), "stream"))


def shipment_features(ws: Workspace):
    """Give new shipments their features by the store's fitted lookups; groups
    the store lacks get the prior risk and category code -1."""
    lookups = ws.lookups()
    suppliers = ws.suppliers()

    def derive(shipments: DataFrame) -> DataFrame:
        enriched = feat.enrich_shipments(shipments, suppliers)
        return feat.apply_feature_lookups(feat.label_shipments(enriched), lookups, unseen_prior=feat.PRIOR)

    return derive


def shipment_scorer(ws: Workspace, model: BinnedTrees):
    """Score new shipments with the model."""
    features = shipment_features(ws)

    def score(shipments: DataFrame) -> DataFrame:
        applied = features(shipments)
        matrix = applied.select("shipment_id", "offset", *feat.fill_zero(applied, feat.MODEL_FEATURES))
        scored = training.late_probability(model, matrix)
        p = F.col("late_probability")
        return scored.select(
            "shipment_id",
            "offset",
            "late_probability",
            (p > PROBABILITY_THRESHOLD).alias("predicted_late"),
            round_even(p * F.lit(100.0), 2).alias("risk_score"),
            risk_label(p).alias("risk_label"),
        )

    return score


def _scored_shipments(ws: Workspace) -> DataFrame:
    """The stream's final shipments with the scores they got on arrival."""
    model = trained_model(ws).model
    wh = _consume(ws, "scored_stream", {consumer.SCORES: shipment_scorer(ws, model)})
    final = consumer.final_shipments(wh, "broker_ts")
    scores = consumer.read_table(wh, consumer.SCORES).drop("batch_id")
    return final.join(scores, on=["shipment_id", "offset"], how="inner")


def stream_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream and score each new shipment as it arrives; the
    scores of the final shipments."""
    return _scored_shipments(Workspace.of(spark, data_dir)).select(
        "shipment_id", "late_probability", "predicted_late", "risk_score", "risk_label"
    )


def alternative_suppliers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Contingency plans: for each high-risk shipment of the stream, the ``k``
    suppliers of its category that would lower its late probability most."""
    ws = Workspace.of(spark, data_dir)
    risky = _scored_shipments(ws).filter(F.col("risk_label").isin("HIGH", "CRITICAL"))
    # stored, as it is read for the distinct situations and for the shipments
    risky = ws.warehouse.overwrite(shipment_features(ws)(risky), "risky_shipments")
    offers = alternatives.supplier_offers(ws.features())
    return alternatives.alternative_suppliers(risky, offers, trained_model(ws).model, k)


def live_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of arrival, how well the classifier's scores of stream
    shipments agree with their delivery outcomes."""
    scored = _scored_shipments(Workspace.of(spark, data_dir)).select(
        week_ending_sunday(utc_date("broker_ts")).alias("week_end"),
        "late_probability",
        F.coalesce(F.col("status") == feat.LATE_STATUS, F.lit(False)).cast("int").alias("late"),
    )
    weekly = evaluation.metrics_by_group(scored, "week_end", "late_probability", "late", PROBABILITY_THRESHOLD)
    return weekly.withColumnsRenamed({"rows": "shipments", "positives": "late_shipments"})


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each high-risk shipment as it arrives; a redelivered
    shipment keeps its first alert."""
    ws = Workspace.of(spark, data_dir)
    features = shipment_features(ws)
    wh = _consume(ws, "alerted_stream", {consumer.ALERTS: lambda new: reports.shipment_alerts(features(new))})
    final = consumer.final_shipments(wh).select("shipment_id", "offset")
    alerts = consumer.read_table(wh, consumer.ALERTS).drop("batch_id")
    return alerts.join(final, on=["shipment_id", "offset"], how="left_semi")


def late_arrival_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each late message of the order and correction topics, and whether it
    would have changed a shipment stored before it."""
    ws = Workspace.of(spark, data_dir)
    messages = ws.table("order_messages").unionByName(ws.table("order_corrections"))
    arrivals = events.checked_arrivals(events.decode_messages(messages), ws.suppliers())
    # stored, as it is read for the first messages and for the late ones
    return events.late_effects(ws.warehouse.overwrite(arrivals.drop("msg_value"), "checked_arrivals"))
