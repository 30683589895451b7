"""Shipment event messages: encoding, decoding and validation.

Messages carry one JSON event each.  Decoding parses the value once into
Spark's VARIANT type and reads each field by name and kind, so a truncated
value, a missing field or a value of the wrong kind becomes null without
failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskharbor.functions import parse_json, parse_order_date, round_even, utc_date, supplier_key, trim_ws
from riskharbor.operators import ingest

TEXT_FIELDS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_segment",
    "market",
    "order_region",
    "order_country",
    "order_city",
    "product_name",
    "category_name",
    "department_name",
    "shipping_mode",
    "delivery_status",
    "order_date",
    "shipping_date",
    "event_timestamp",
    "order_status",
)
INT_FIELDS = ("days_scheduled", "days_actual", "delay_days", "late_delivery_risk", "order_quantity")
DOUBLE_FIELDS = ("sales", "order_profit", "benefit_per_order")
# Field order of a decoded event.
EVENT_FIELDS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_segment",
    "market",
    "order_region",
    "order_country",
    "order_city",
    "product_name",
    "category_name",
    "department_name",
    "shipping_mode",
    "delivery_status",
    "days_scheduled",
    "days_actual",
    "delay_days",
    "late_delivery_risk",
    "sales",
    "order_quantity",
    "order_profit",
    "benefit_per_order",
    "order_date",
    "shipping_date",
    "event_timestamp",
    "order_status",
)
MESSAGE_COLUMNS = ("offset", "partition", "msg_key", "broker_ts")
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def encode_events(events: DataFrame) -> DataFrame:
    """``key`` (the order id) and ``value`` (the event as JSON with its UTC
    production time) for each cleaned event."""
    produced = F.date_format(
        F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    fields = [F.col(c) for c in ingest.EVENT_FIELDS if c != "order_status"]
    value = F.to_json(F.struct(*fields, produced.alias("event_timestamp"), F.col("order_status")))
    return events.select(F.col("order_id").alias("key"), value.alias("value"))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _typed(name: str) -> Column:
    """An event field from its extracted value ``_x_<name>`` and kind ``_k_<name>``."""
    x, kind = F.col(f"_x_{name}"), F.col(f"_k_{name}")
    if name in INT_FIELDS:
        as_text = F.try_variant_get(x, "$", "string")
        from_text = F.when(as_text.rlike(r"^[+-]?[0-9]+$"), as_text.try_cast("int"))
        return (
            F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(x, "$", "int"))
            .when(kind == "STRING", from_text)
            .cast("int")
        )
    if name in DOUBLE_FIELDS:
        numeric = kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(x, "$", "double"))
    return F.when(kind == "STRING", F.try_variant_get(x, "$", "string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: its position, ``decoded`` (the value is a JSON
    object) and the 25 event fields read by name and kind.

    The value is parsed once; each field's value and kind are extracted once,
    in their own projection, and the typed fields are read from them."""
    v = parse_json(messages.sparkSession, "msg_value")
    decoded = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    keep = [c for c in messages.columns if c not in ("_v", "decoded")]
    parsed = messages.select(*keep, F.when(decoded, v).alias("_v"), decoded.alias("decoded"))
    values = parsed.select(*keep, "decoded", *[_field(F.col("_v"), n).alias(f"_x_{n}") for n in EVENT_FIELDS])
    kinds = values.select(
        *keep, "decoded", *[F.col(f"_x_{n}") for n in EVENT_FIELDS],
        *[F.schema_of_variant(F.col(f"_x_{n}")).alias(f"_k_{n}") for n in EVENT_FIELDS],
    )
    return kinds.select(*keep, "decoded", *[_typed(n).alias(n) for n in EVENT_FIELDS])


def with_defaults(decoded: DataFrame) -> DataFrame:
    """Absent integers become 0, absent texts 'Unknown' (the item id '')."""
    fills = {}
    for name in EVENT_FIELDS:
        if name in INT_FIELDS:
            fills[name] = F.coalesce(F.col(name), F.lit(0))
        elif name in DOUBLE_FIELDS:
            fills[name] = F.coalesce(F.col(name), F.lit(0.0))
        elif name == "order_item_id":
            fills[name] = F.coalesce(F.col(name), F.lit(""))
        else:
            fills[name] = F.coalesce(F.col(name), F.lit(ingest.UNKNOWN))
    return decoded.withColumns(fills)


def checked_events(decoded: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Shipment and demand fields of each decoded message, ``valid`` and the
    first ``reason`` it is rejected for (null when valid)."""
    e = with_defaults(decoded)
    origin = trim_ws(F.col("order_country"))
    shaped = e.select(
        *[c for c in decoded.columns if c not in EVENT_FIELDS],
        F.col("order_item_id").alias("shipment_id"),
        supplier_key(origin).alias("supplier_id"),
        origin.alias("origin_country"),
        F.col("market").alias("destination_country"),
        F.col("category_name").alias("product_category"),
        F.col("order_quantity").alias("quantity"),
        parse_order_date("order_date").alias("scheduled_date"),
        parse_order_date("shipping_date").alias("actual_date"),
        F.col("delay_days"),
        F.col("delivery_status").alias("status"),
        F.col("shipping_mode").alias("transport_mode"),
        F.col("order_region").alias("region"),
    )
    known = suppliers.select("supplier_id", F.lit(True).alias("_known"))
    joined = shaped.join(known, on="supplier_id", how="left")
    reason = (
        F.when(~F.col("decoded"), F.lit("malformed"))
        .when(F.col("shipment_id") == "", F.lit("missing_item_id"))
        .when(ingest.too_long({**ingest.SHIPMENT_TEXT_LIMITS, **ingest.DEMAND_TEXT_LIMITS}), F.lit("text_too_long"))
        .when(F.col("_known").isNull(), F.lit("unknown_supplier"))
    )
    return joined.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_known")


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """Per order item: first and last offset and number of deliveries,
    ignoring message content and time (redeliveries any time later count)."""
    items = decoded.filter(F.col("decoded") & F.coalesce(F.col("order_item_id") != "", F.lit(False)))
    return items.groupBy("order_item_id").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("deliveries"),
    )


LATE_AFTER_HOURS = 1.0


def produced_micros() -> Column:
    """Production time of a message in microseconds since the epoch; null when
    unreadable.  A time without a zone is UTC."""
    produced = F.col("event_timestamp")
    zoned = F.when(produced.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), produced).otherwise(F.concat(produced, F.lit("Z")))
    readable = F.when(produced.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]"), zoned)
    return F.unix_micros(readable.try_cast("timestamp"))


def _lag_hours() -> Column:
    """Hours from a message's production to its arrival; null when unreadable."""
    return (F.unix_micros("broker_ts") - produced_micros()) / F.lit(3_600_000_000.0)


def arrival_lateness(decoded: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per broker arrival day (UTC): messages, decodable messages, messages
    that reached the broker more than ``late_after_hours`` after their
    production time, and the largest such lag in hours (2 decimals).

    Times are compared as microseconds since the epoch, so the session time
    zone plays no part; production times without a zone are UTC.
    """
    return (
        decoded.select(utc_date("broker_ts").alias("arrival_date"), "decoded", _lag_hours().alias("lag_hours"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("decoded")).alias("decoded"),
            F.count_if(F.col("lag_hours") > late_after_hours).alias("late_messages"),
            F.max("lag_hours").alias("_max_lag"),
        )
        .select(
            "arrival_date",
            "messages",
            "decoded",
            "late_messages",
            round_even(F.col("_max_lag"), 2).alias("max_lag_hours"),
        )
    )


def checked_arrivals(decoded: DataFrame, suppliers: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """``checked_events`` with ``late``: the message reached the broker more
    than ``late_after_hours`` after its production."""
    late = F.coalesce(_lag_hours() > late_after_hours, F.lit(False))
    return checked_events(decoded.withColumn("late", late), suppliers)


def late_effects(arrivals: DataFrame) -> DataFrame:
    """What each late message does to the shipments stored before it.

    The first valid message of a shipment id, by broker time, topic and offset,
    is the stored one.  ``effect`` is ``rejected`` (not valid), ``new`` (the
    stored message itself), ``changed`` (it disagrees in ``changed_columns``)
    or ``unchanged``."""
    fields = [c for c in ingest.SHIPMENT_COLUMNS if c != "shipment_id"]
    first = arrivals.filter("valid").groupBy("shipment_id").agg(
        F.min(F.struct("broker_ts", "topic", "offset", *fields)).alias("stored")
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in fields])
    )
    is_stored = (F.col("topic") == F.col("stored.topic")) & (F.col("offset") == F.col("stored.offset"))
    effect = (
        F.when(~F.col("valid"), "rejected")
        .when(is_stored, "new")
        .when(F.size(differing) > 0, "changed")
        .otherwise("unchanged")
    )
    none = F.array().cast("array<string>")
    return arrivals.filter("late").join(first, on="shipment_id", how="left").select(
        "topic", "offset", "shipment_id", effect.alias("effect"),
        F.when(effect == "changed", differing).otherwise(none).alias("changed_columns"),
    )
