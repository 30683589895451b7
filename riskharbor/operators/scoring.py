"""Scoring inputs and outputs: request validation and alignment, risk bands,
risk-factor explanations, batch summaries and what-if scenarios.

Request bodies are parsed once into Spark's VARIANT type, which keeps each
JSON value's kind (integer, decimal, boolean, text, null), so type rules are
checked with built-in expressions rather than a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskharbor.functions import (
    MODES,
    parse_json,
    recommended_action,
    risk_label,
    round_even,
    transport_score,
    utc_date,
    week_ending_sunday,
)
from riskharbor.functions.risk import mode_column
from riskharbor.operators.features import INT_FEATURES, MODEL_FEATURES

# Inclusive valid ranges of the model inputs (None: unbounded on that side).
FEATURE_RANGES = {
    "transport_risk_score": (1, 4),
    "reliability_score": (0, 1),
    "supplier_late_rate": (0, 1),
    "supplier_risk_index": (0, 1),
    "supplier_composite_risk": (0, 1),
    "country_risk_score": (0, 1),
    "category_risk_score": (0, 1),
    "category_encoded": (0, None),
    "quantity_log": (0, None),
    "is_bulk_order": (0, 1),
    "order_month": (1, 12),
    "order_dayofweek": (0, 6),
    "order_quarter": (1, 4),
    "is_month_end": (0, 1),
    "is_q4": (0, 1),
}
FLAG_FEATURES = tuple(mode_column(m) for m in MODES)
BANDS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
# Stored scores of suppliers, one row for each supplier and scoring time.
SUPPLIER_SCORES_SCHEMA = (
    "score_id string, supplier_id string, shipments bigint, risk_score double, risk_label string, scored_at timestamp"
)
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def spaced_name(feature: str) -> str:
    """The spaced spelling of a mode flag (``mode_First Class``); other names unchanged."""
    for mode in MODES:
        if feature == mode_column(mode):
            return "mode_" + mode
    return feature


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``_v`` (the body as VARIANT, null when not JSON) and
    ``_f`` (its features object, null when absent or not an object)."""
    v = parse_json(requests.sparkSession, "body")
    f = F.try_variant_get(v, "$.features", "variant")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    f_object = F.coalesce(F.schema_of_variant(f).startswith("OBJECT"), F.lit(False))
    return requests.withColumns(
        {
            "_v": v,
            "_f": F.when(is_object & f_object, f),
        }
    )


def _value(feature: str) -> Column:
    """The raw VARIANT value of a feature (spaced flag spelling first); SQL
    null when the key is absent under both spellings."""
    underscored = F.try_variant_get(F.col("_f"), f"$['{feature}']", "variant")
    spaced = spaced_name(feature)
    if spaced == feature:
        return underscored
    return F.coalesce(F.try_variant_get(F.col("_f"), f"$['{spaced}']", "variant"), underscored)


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _feature_values(parsed: DataFrame) -> DataFrame:
    """Each feature's raw value, kind and numeric value as columns, so the
    checks and the alignment read them without re-parsing."""
    cols = []
    for f in MODEL_FEATURES:
        value = _value(f)
        cols += [value.alias(f"_v_{f}")]
    with_values = parsed.select("*", *cols)
    kinds = []
    for f in MODEL_FEATURES:
        v = F.col(f"_v_{f}")
        kinds += [_kind(v).alias(f"_k_{f}"), F.try_variant_get(v, "$", "double").alias(f"_d_{f}")]
    return with_values.select("*", *kinds)


def _problem(feature: str, display: str) -> Column:
    """The first problem code of one feature, or null."""
    value, kind, raw = F.col(f"_v_{feature}"), F.col(f"_k_{feature}"), F.col(f"_d_{feature}")
    numeric = kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    num = F.when(numeric, raw)
    integral = num.isNotNull() & (num == F.floor(num))
    if feature in FLAG_FEATURES:
        typed = (kind == "BOOLEAN") | (integral & num.isin(0.0, 1.0))
        in_range = F.lit(True)
    else:
        typed = integral if feature in INT_FEATURES else num.isNotNull()
        lo, hi = FEATURE_RANGES[feature]
        in_range = F.lit(True)
        if feature in INT_FEATURES:
            in_range = F.abs(num) < F.lit(2.0**31)
        if lo is not None:
            in_range = in_range & (num >= F.lit(float(lo)))
        if hi is not None:
            in_range = in_range & (num <= F.lit(float(hi)))
    return (
        F.when(value.isNull(), F.lit(f"missing:{display}"))
        .when(F.is_variant_null(value), F.lit(f"null:{display}"))
        .when(~typed, F.lit(f"type:{display}"))
        .when(~in_range, F.lit(f"range:{display}"))
    )


def validate_requests(requests: DataFrame, feature_names: dict[str, str] | None = None) -> DataFrame:
    """Per request: ``valid`` and the ordered ``reasons`` it fails.

    ``feature_names`` maps each model feature to the name used in reasons
    (default: the model name); reasons follow model feature order.
    """
    checked = checked_requests(requests, feature_names)
    return checked.select("request_id", "shipment_id", "valid", "reasons")


def align_features(requests: DataFrame) -> DataFrame:
    """Request features in model order and types: either flag spelling,
    booleans as 1/0, absent or null values as 0, integers truncated."""
    p = _feature_values(parsed_requests(requests).filter(F.col("_f").isNotNull()))
    return p.select("request_id", *_aligned_columns())


def stand_in_probability() -> Column:
    """A fixed stand-in for a model's late probability, for checking the
    operators downstream of a model exactly."""
    return F.lit(0.5) * F.col("supplier_composite_risk") + F.lit(0.125) * F.col("transport_risk_score")


def risk_bands(scored: DataFrame, probability: str = "late_probability") -> DataFrame:
    """0-100 risk score (2 decimals), band from the unrounded probability and
    the recommended action."""
    p = F.col(probability)
    return scored.withColumns(
        {
            "risk_score": round_even(p * F.lit(100.0), 2),
            "risk_label": risk_label(p),
        }
    ).withColumn("action", recommended_action(F.col("risk_label")))


def top_factor_structs(importances: dict[str, float], k: int = 5, names: dict[str, str] | None = None) -> Column:
    """The ``k`` largest contributions as ``array<struct<feature, value, importance, contribution>>``,
    by rounded contribution descending, feature order breaking ties.

    Contribution = importance x |value| from unrounded inputs, to 4 decimals.
    Only contributions and places are sorted, and without a lambda, so Spark
    compiles the whole expression; the rest is looked up for the first ``k``.
    """
    names = names or {}
    weights = [float(importances.get(f, 0.0)) for f in MODEL_FEATURES]
    values = [F.col(f).cast("double") for f in MODEL_FEATURES]
    ranked = F.sort_array(
        F.array(
            *[
                F.struct((-round_even(F.lit(w) * F.abs(v), 4)).alias("below"), F.lit(place).alias("place"))
                for place, (w, v) in enumerate(zip(weights, values))
            ]
        )
    )
    labels = F.array(*[F.lit(names.get(f, f)) for f in MODEL_FEATURES])
    shares = F.array(*[round_even(F.lit(w), 4) for w in weights])
    top = [ranked[i] for i in range(min(k, len(MODEL_FEATURES)))]
    return F.array(
        *[
            F.struct(
                labels[t["place"]].alias("feature"),
                round_even(F.array(*values)[t["place"]], 4).alias("value"),
                shares[t["place"]].alias("importance"),
                (-t["below"]).alias("contribution"),
            )
            for t in top
        ]
    )


def top_risk_factors(aligned: DataFrame, importances: dict[str, float], k: int = 5,
                     names: dict[str, str] | None = None, key: str = "request_id") -> DataFrame:
    """One row per (key, rank 1..k) with the feature, its rounded value and
    importance and its contribution."""
    return aligned.select(key, F.posexplode(top_factor_structs(importances, k, names)).alias("pos", "f")).select(
        key,
        (F.col("pos") + 1).cast("int").alias("rank"),
        "f.feature",
        "f.value",
        "f.importance",
        "f.contribution",
    )


def batch_risk_summary(bands: DataFrame) -> DataFrame:
    """Rows scored, rows labelled HIGH or CRITICAL and the mean risk score."""
    return bands.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("risk_label").isin("HIGH", "CRITICAL")).alias("high_risk_count"),
        round_even(F.avg("risk_score"), 2).alias("average_risk_score"),
    )


# Fixed inputs of the what-if form that it does not ask for.
WHAT_IF_CATEGORY_RISK = 0.55
WHAT_IF_CATEGORY_CODE = 1
WHAT_IF_WEEKDAY = 2
WHAT_IF_BULK_QUANTITY = 7


def what_if_features(scenarios: DataFrame) -> DataFrame:
    """What-if scenarios to the 19 model inputs by the form's own rules.

    Scenarios with an unknown transport mode are left out.  The supplier
    index here is 0.7 x late rate + 0.3 x (1 - reliability), unlike training.
    """
    mode = F.col("transport_mode")
    rel = F.col("reliability")
    late = F.col("supplier_late_rate")
    index = round_even(F.lit(0.7) * late + F.lit(0.3) * (F.lit(1.0) - rel), 4)
    composite = round_even(F.lit(0.6) * index + F.lit(0.4) * (F.lit(1.0) - rel), 4)
    quarter = (F.floor((F.col("order_month") - 1) / 3) + 1).cast("int")
    cols = {
        "transport_risk_score": transport_score(mode),
        "reliability_score": rel.cast("double"),
        "supplier_late_rate": late.cast("double"),
        "supplier_risk_index": index,
        "supplier_composite_risk": composite,
        "country_risk_score": F.col("country_risk").cast("double"),
        "category_risk_score": F.lit(WHAT_IF_CATEGORY_RISK),
        "category_encoded": F.lit(WHAT_IF_CATEGORY_CODE),
        "quantity_log": F.log1p(F.col("quantity").cast("double")),
        "is_bulk_order": F.coalesce((F.col("quantity") > WHAT_IF_BULK_QUANTITY).cast("int"), F.lit(0)),
        "order_month": F.col("order_month").cast("int"),
        "order_dayofweek": F.lit(WHAT_IF_WEEKDAY),
        "order_quarter": quarter,
        "is_month_end": F.lit(0),
        "is_q4": F.coalesce((quarter == 4).cast("int"), F.lit(0)),
    }
    for m in MODES:
        cols[mode_column(m)] = (mode == F.lit(m)).cast("int")
    return scenarios.filter(mode.isin(*MODES)).select(
        "scenario_id", *[cols[f].alias(f) for f in MODEL_FEATURES]
    )


def _aligned_columns() -> list[Column]:
    cols = []
    for f in MODEL_FEATURES:
        value, kind, raw = F.col(f"_v_{f}"), F.col(f"_k_{f}"), F.col(f"_d_{f}")
        as_bool = F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("double"))
        num = F.coalesce(as_bool, raw, F.lit(0.0))
        cols.append((F.coalesce(num.try_cast("int"), F.lit(0)) if f in INT_FEATURES else num).alias(f))
    return cols


def checked_requests(requests: DataFrame, feature_names: dict[str, str] | None = None) -> DataFrame:
    """Validation and aligned features of each request in one pass:
    ``request_id``, ``shipment_id``, ``valid``, ``reasons`` and the 19 inputs.

    The body is parsed once, each feature's value and kind are extracted once
    (in their own projection), and the checks and aligned values read those."""
    names = feature_names or {f: f for f in MODEL_FEATURES}
    p = _feature_values(parsed_requests(requests))
    per_feature = F.array_compact(F.array(*[_problem(f, names.get(f, f)) for f in MODEL_FEATURES]))
    reasons = (
        F.when(F.col("body").isNull(), F.array(F.lit("body_null")))
        .when(F.col("_f").isNull(), F.array(F.lit("malformed")))
        .otherwise(per_feature)
    )
    checked = p.select(
        "request_id",
        F.try_variant_get(F.col("_v"), "$.shipment_id", "string").alias("shipment_id"),
        reasons.alias("reasons"),
        F.col("_f").isNotNull().alias("has_features"),
        *_aligned_columns(),
    )
    return checked.select(
        "request_id", "shipment_id", (F.size("reasons") == 0).alias("valid"), "reasons", "has_features",
        *MODEL_FEATURES,
    )


def score_drift(scored: DataFrame) -> DataFrame:
    """Per UTC week of ``received_at``: scored requests, their mean late
    probability and the share in each risk band."""
    shares = [F.avg((F.col("risk_label") == band).cast("int")).alias(f"{band.lower()}_share") for band in BANDS]
    return scored.groupBy(week_ending_sunday(utc_date("received_at")).alias("week_end")).agg(
        F.count(F.lit(1)).alias("scored_requests"), F.avg("late_probability").alias("mean_late_probability"), *shares
    )


def supplier_scores(scored: DataFrame) -> DataFrame:
    """Per supplier: shipments, and the mean of their late probabilities as a
    risk score and band."""
    means = scored.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("shipments"), F.avg("late_probability").alias("p"))
    return means.select(
        "supplier_id", "shipments", round_even(F.col("p") * 100.0, 2).alias("risk_score"), risk_label("p").alias("risk_label")
    )
