"""Structured Streaming consumer: event messages to shipments, demand signals
and a dead-letter table.

Each micro-batch is decoded, checked and stored by a single write, into the
partition of the accepted and rejected messages that carries its batch id.
Demand signals and rejects are read from that one table, so what a message
adds appears together or not at all.  A retried batch replaces its own
partition and adds nothing, and the checkpoint lets a restarted query resume
after the last committed batch.

Of a shipment id that is delivered more than once, one message counts: the first
or the newest one, as the consumer's ``ShipmentRule`` says.  The counting
messages are a table of their own that is brought up to date as messages come.
Because a rule depends on the messages alone, taking a message in again changes
nothing, whenever it comes.  The table is renewed when as many messages wait as
it has rows, so the total work stays in proportion to the messages, and once
more when the consumer stops.  A reader adds what still waits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskharbor.operators import ingest
from riskharbor.sources.warehouse import Warehouse
from riskharbor.streaming import events

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)
MESSAGES = "stream_messages"
COUNTS = "stream_counts"
SCORES = "stream_scores"
ALERTS = "stream_alerts"
SCHEMAS = {
    MESSAGES: "offset bigint, msg_key string, msg_value string, reason string, region string, "
    "shipment_id string, supplier_id string, origin_country string, destination_country string, "
    "product_category string, quantity int, scheduled_date date, actual_date date, delay_days int, "
    "status string, transport_mode string, topic string, broker_ts timestamp, produced_at bigint, batch_id bigint",
    COUNTS: "processed bigint, failed bigint, batch_id bigint",
    SCORES: "shipment_id string, offset bigint, late_probability double, predicted_late boolean, "
    "risk_score double, risk_label string, batch_id bigint",
    ALERTS: "shipment_id string, offset bigint, supplier_id string, transport_mode string, "
    "transport_risk_score int, risk_score double, severity string, batch_id bigint",
}
BATCH_BYTES = 16 << 30


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """A consumer table with its fixed schema (empty before the first batch)."""
    return warehouse.read(name, SCHEMAS[name])


def message_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES,
                   kafka_options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of raw messages from the earliest position:
    Kafka when ``kafka_options`` are given, otherwise the Parquet file or
    folder ``source`` with the fixed message schema.  A micro-batch takes whole
    files, one at least, up to ``batch_bytes``."""
    if kafka_options:
        raw = spark.readStream.format("kafka").options(startingOffsets="earliest", **kafka_options).load()
        return raw.select(
            F.col("offset"),
            F.col("partition"),
            F.col("topic"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("broker_ts"),
        )
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


@dataclass(frozen=True)
class ShipmentRule:
    """Which valid message of a shipment id counts: the smallest by ``order``, a
    list of SQL expressions.  The counting messages are kept in ``table``."""

    table: str
    order: tuple[str, ...]

    def counting(self, messages: DataFrame) -> DataFrame:
        """One row of ``messages`` for each shipment id."""
        rank, row = F.struct(*map(F.expr, self.order)).alias("rank"), F.struct(*messages.columns).alias("row")
        best = messages.groupBy("shipment_id").agg(F.min(F.struct(rank, row)).alias("best"))
        return best.select("best.row.*")


FIRST = ShipmentRule("first_shipments", ("offset",))
# messages without a readable production time come last; among equals the first to arrive counts
NEWEST = ShipmentRule("current_shipments", ("produced_at IS NULL", "-produced_at", "broker_ts", "topic", "offset"))
SHIPMENT_MESSAGE = ("topic", "offset", "broker_ts", "produced_at", *ingest.SHIPMENT_COLUMNS)


def _kept(warehouse: Warehouse, rule: ShipmentRule) -> tuple[DataFrame | None, int]:
    """The table of a rule and the last batch that it covers."""
    if not warehouse.exists(rule.table):
        return None, -1
    table = warehouse.read(rule.table)
    covered = table.agg(F.max("through")).first()[0]
    return table.drop("through"), -1 if covered is None else covered


def shipment_messages(warehouse: Warehouse, rule: ShipmentRule) -> DataFrame:
    """The counting message of each shipment id: one scan of the stored table,
    unless later batches wait."""
    table, covered = _kept(warehouse, rule)
    latest = read_table(warehouse, COUNTS).agg(F.max("batch_id")).first()[0]
    if table is not None and (latest is None or latest <= covered):
        return table
    waiting = accepted(warehouse).filter(F.col("batch_id") > covered).select(*SHIPMENT_MESSAGE)
    return rule.counting(waiting if table is None else table.unionByName(waiting))


@dataclass
class StreamTables:
    """Where the consumer writes.  ``derived`` names further tables, each with
    the function that computes it from the shipments of a batch."""

    warehouse: Warehouse
    suppliers: DataFrame
    derived: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    rule: ShipmentRule = FIRST
    _waiting: int = 0

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Decode, check and store one micro-batch (idempotent per batch id)."""
        decoded = events.decode_messages(batch).withColumn("produced_at", events.produced_micros())
        checked = events.checked_events(decoded, self.suppliers)
        # an accepted message is kept by its fields; its text would double the table
        text = F.when(~F.col("valid"), F.col("msg_value")).alias("msg_value")
        stored = checked.select(
            "offset", "msg_key", text, "reason", "region", *ingest.SHIPMENT_COLUMNS, "topic", "broker_ts", "produced_at",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        self.warehouse.overwrite_partitions(stored, MESSAGES, "batch_id")
        # counted in the batch's own files: Spark's observed metrics leave an object
        # in the session that later jobs of Spark ML fail to serialise
        valid = F.col("reason").isNull()
        counts = read_table(self.warehouse, MESSAGES).filter(F.col("batch_id") == batch_id).agg(
            F.count_if(valid).alias("processed"), F.count_if(~valid).alias("failed")
        ).first()
        row = (counts["processed"], counts["failed"], batch_id)
        self.warehouse.overwrite_partitions(batch.sparkSession.createDataFrame([row], SCHEMAS[COUNTS]).coalesce(1), COUNTS, "batch_id")

        if self.derived:
            arrived = first_deliveries(accepted(self.warehouse).filter(F.col("batch_id") == batch_id))
            for name, derive in self.derived.items():
                rows = derive(arrived).withColumn("batch_id", F.lit(batch_id).cast("long"))
                self.warehouse.overwrite_partitions(rows, name, "batch_id")

        self._waiting += counts["processed"]
        if self._waiting >= _rows(_kept(self.warehouse, self.rule)[0]):
            self.renew(batch_id)

    def renew(self, batch_id: int | None = None) -> None:
        """Bring the table of shipments up to date with the stored batches."""
        last = batch_id if batch_id is not None else read_table(self.warehouse, COUNTS).agg(F.max("batch_id")).first()[0]
        if last is not None and last > _kept(self.warehouse, self.rule)[1]:
            rows = shipment_messages(self.warehouse, self.rule).withColumn("through", F.lit(last).cast("long"))
            self.warehouse.overwrite(rows, self.rule.table)
        self._waiting = 0

    def ensure(self) -> None:
        """Create the output tables empty, so readers find them before any batch."""
        spark = self.suppliers.sparkSession
        for name in (MESSAGES, COUNTS, *self.derived):
            ddl = SCHEMAS[name]
            if not self.warehouse.exists(name):
                spark.createDataFrame([], ddl).write.mode("ignore").partitionBy("batch_id").parquet(
                    self.warehouse.path(name)
                )


def _rows(table: DataFrame | None) -> int:
    return 0 if table is None else table.count()


def run_consumer(stream: DataFrame, tables: StreamTables, checkpoint: str, available_now: bool = True):
    """Start the consumer; with ``available_now`` it processes everything
    present and stops.  Returns the finished (or running) query."""
    tables.ensure()
    writer = stream.writeStream.foreachBatch(tables.process_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        tables.renew()
    return query


def accepted(warehouse: Warehouse) -> DataFrame:
    """The stored valid messages."""
    return read_table(warehouse, MESSAGES).filter(F.col("reason").isNull())


def first_deliveries(messages: DataFrame, *more: str) -> DataFrame:
    """Per shipment id, the shipment of the message with the smallest offset,
    with ``more`` of that message's columns."""
    return ingest.first_per_key(messages, "shipment_id", "offset", ("offset", *ingest.SHIPMENT_COLUMNS, *more))


def final_shipments(warehouse: Warehouse, *more: str) -> DataFrame:
    """The shipments table: one row per shipment id, from its first valid message."""
    return shipment_messages(warehouse, FIRST).select("offset", *ingest.SHIPMENT_COLUMNS, *more)


def current_shipments(warehouse: Warehouse) -> DataFrame:
    """One row per shipment id, from its newest valid message."""
    rows = shipment_messages(warehouse, NEWEST)
    return rows.select("shipment_id", "topic", "offset", *[c for c in ingest.SHIPMENT_COLUMNS if c != "shipment_id"])


def demand_signals(warehouse: Warehouse) -> DataFrame:
    """The demand table: one signal per valid message, redeliveries included."""
    return accepted(warehouse).select(
        "offset",
        "product_category",
        "region",
        F.col("quantity").alias("demand_quantity"),
        F.col("scheduled_date").alias("signal_date"),
    )


def rejects(warehouse: Warehouse) -> DataFrame:
    """The dead-letter table: each rejected message with its reason."""
    rejected = read_table(warehouse, MESSAGES).filter(F.col("reason").isNotNull())
    return rejected.select("offset", "msg_key", "msg_value", "reason")


def ingest_counts(warehouse: Warehouse) -> DataFrame:
    """Processed (valid), inserted, duplicate and failed message counts.

    Every batch is counted once, when it is stored, so its messages are not read again."""
    counts = read_table(warehouse, COUNTS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("processed", "failed")]
    )
    inserted = F.lit(shipment_messages(warehouse, FIRST).count())
    return counts.select(
        "processed",
        inserted.cast("long").alias("shipments_inserted"),
        (F.col("processed") - inserted).cast("long").alias("duplicate_shipments"),
        "failed",
    )
