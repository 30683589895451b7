"""Late-delivery risk features of loaded shipments.

The feature store is split into a *fit* step, which learns small lookup
tables from all loaded shipments (group late rates, category codes, the bulk
threshold), and an *apply* step, which joins those lookups back to each
shipment.  The lookups are aggregates keyed by supplier, country or category,
so they stay small however many shipments there are, and Spark broadcasts
them at run time (adaptive execution checks their real size).  All three
group statistics come from one ``GROUPING SETS`` aggregation: one scan and
one shuffle of partial aggregates, not three.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskharbor.functions import (
    MODES,
    PRIOR_LATE_RATE,
    SMOOTHING_WEIGHT,
    calendar_parts,
    mode_flag,
    round_even,
    smoothed_rate,
    transport_score,
)
from riskharbor.functions.risk import mode_column

LATE_STATUS = "Late delivery"
MODE_FLAGS = tuple(mode_column(m) for m in MODES)

# The 19 model inputs in the model's fixed order.
MODEL_FEATURES = (
    "transport_risk_score",
    "reliability_score",
    "supplier_late_rate",
    "supplier_risk_index",
    "supplier_composite_risk",
    "country_risk_score",
    "category_risk_score",
    "category_encoded",
    "quantity_log",
    "is_bulk_order",
    "order_month",
    "order_dayofweek",
    "order_quarter",
    "is_month_end",
    "is_q4",
    "mode_First_Class",
    "mode_Same_Day",
    "mode_Second_Class",
    "mode_Standard_Class",
)
INT_FEATURES = frozenset(
    {
        "transport_risk_score",
        "category_encoded",
        "is_bulk_order",
        "order_month",
        "order_dayofweek",
        "order_quarter",
        "is_month_end",
        "is_q4",
        *MODE_FLAGS,
    }
)
OUTCOME_COLUMNS = ("is_early", "is_on_time", "delay_bucket")

# Columns of the stored feature store, in order.
FEATURE_STORE_COLUMNS = (
    "shipment_id",
    "supplier_id",
    "origin_country",
    "destination_country",
    "transport_mode",
    "reliability_score",
    "is_late",
    "is_early",
    "is_on_time",
    "delay_bucket",
    "transport_risk_score",
    *MODE_FLAGS,
    "supplier_late_rate",
    "supplier_risk_index",
    "supplier_composite_risk",
    "country_risk_score",
    "category_risk_score",
    "category_encoded",
    "quantity_log",
    "is_bulk_order",
    "order_month",
    "order_dayofweek",
    "order_quarter",
    "is_month_end",
    "is_q4",
)
# Shipment details kept next to the features for reports (not stored).
DETAIL_COLUMNS = ("product_category", "scheduled_date", "quantity", "delay_days", "status")

BULK_QUANTILE = 0.75


def enrich_shipments(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Shipments with their supplier's reliability and country (left join)."""
    sup = suppliers.select(
        "supplier_id", "reliability_score", F.col("country").alias("supplier_country")
    )
    return shipments.join(sup, on="supplier_id", how="left").select(
        *shipments.columns, "reliability_score", "supplier_country"
    )


def with_shipment_details(store: DataFrame, shipments: DataFrame, columns=("product_category", "scheduled_date")) -> DataFrame:
    """Stored feature rows with shipment details the store omits (by shipment id)."""
    details = shipments.select("shipment_id", *columns)
    return store.join(details, on="shipment_id", how="left")


def late_label_columns() -> dict:
    delay = F.col("delay_days")
    bucket = (
        F.when(delay.isNull(), F.lit(None))
        .when(delay <= -1, 0)
        .when(delay == 0, 1)
        .when(delay == 1, 2)
        .when(delay <= 3, 3)
        .otherwise(4)
    )
    return {
        "is_late": F.coalesce((F.col("status") == LATE_STATUS).cast("int"), F.lit(0)),
        "is_early": F.coalesce((delay < 0).cast("int"), F.lit(0)),
        "is_on_time": F.coalesce((delay == 0).cast("int"), F.lit(0)),
        "delay_bucket": bucket.cast("int"),
    }


def late_label_features(shipments: DataFrame) -> DataFrame:
    """is_late from the status text; early, on-time and delay-bucket outcomes."""
    return shipments.withColumns(late_label_columns())


def transport_columns() -> dict:
    cols = {"transport_risk_score": transport_score("transport_mode")}
    for mode in MODES:
        cols[mode_column(mode)] = mode_flag("transport_mode", mode)
    return cols


def transport_features(shipments: DataFrame) -> DataFrame:
    """Transport risk score and exact-text one-hot flags of the four modes."""
    return shipments.withColumns(transport_columns())


def date_columns(date_col: str = "scheduled_date") -> dict:
    parts = calendar_parts(F.col(date_col))
    return {
        "order_month": parts["month"],
        "order_dayofweek": parts["weekday"],
        "order_quarter": parts["quarter"],
        "is_month_end": parts["is_month_end"],
        "is_q4": parts["is_q4"],
    }


def date_features(shipments: DataFrame, date_col: str = "scheduled_date") -> DataFrame:
    """Calendar features of the scheduled (order) date."""
    return shipments.withColumns(date_columns(date_col))


@dataclass
class FeatureLookups:
    """Fitted lookups of the feature store.

    ``groups`` has one row per (kind, key) with the row count ``n``, late
    count, unrounded rate and smoothed risk; kinds are ``supplier``,
    ``country`` and ``category``.  ``category_codes`` maps each category to
    its code.  ``bulk_threshold`` is the 75th percentile of quantity.
    """

    groups: DataFrame
    category_codes: DataFrame
    bulk_threshold: float | None

    def kind(self, kind: str) -> DataFrame:
        return self.groups.filter(F.col("kind") == kind).select(
            "key", "n", "late", "late_rate", "smoothed_risk"
        )


def group_counts(labelled: DataFrame) -> DataFrame:
    """What the fitted lookups need to know of a load of shipments, from one
    grouping-sets aggregation over its distinct combinations of keys.

    One row per (``kind``, ``key``) with the row count ``n``, the ``late`` count
    and the smallest shipment id; kinds are ``supplier``, ``country``,
    ``category`` and ``quantity``.  Null keys form no group (their shipments get
    null statistics).  ``sum_counts`` adds the counts of several loads.
    """
    columns = ("supplier_id", "origin_country", "product_category", "quantity")
    # the smallest text needs sorted rows: sort each shipment once, not once per kind
    combined = labelled.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late"), F.min("shipment_id").alias("first_shipment_id")
    )
    agg = combined.groupingSets([[c] for c in columns], *columns).agg(
        F.sum("n").alias("n"),
        F.sum("late").alias("late"),
        F.min("first_shipment_id").alias("first_shipment_id"),
        F.grouping_id().alias("_gid"),
    )
    # a bit of the grouping id is 1 when its column is aggregated away
    kinds = {0b0111: "supplier", 0b1011: "country", 0b1101: "category", 0b1110: "quantity"}
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]), F.col("_gid").cast("int"))
    key = F.coalesce("supplier_id", "origin_country", "product_category", F.col("quantity").cast("string"))
    return agg.select(kind.alias("kind"), key.alias("key"), "n", "late", "first_shipment_id").filter(
        F.col("key").isNotNull()
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """The ``group_counts`` of all loads together from those of each."""
    return counts.groupBy("kind", "key").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late"), F.min("first_shipment_id").alias("first_shipment_id")
    )


def category_codes(first_ids: DataFrame) -> DataFrame:
    """Zero-based category codes in order of each category's smallest shipment id.

    The window runs over one row per category, a small table.
    """
    order = Window.orderBy(F.col("first_shipment_id"), F.col("product_category"))
    return first_ids.select(
        "product_category", (F.row_number().over(order) - 1).cast("int").alias("category_encoded")
    )


def fit_feature_lookups(
    labelled: DataFrame, prior: float | None = PRIOR_LATE_RATE, weight: float = SMOOTHING_WEIGHT
) -> FeatureLookups:
    """Learn group risks, category codes and the bulk threshold from labelled
    shipments.  Fitting on a subset (for example training rows only) and
    applying to all rows keeps the label of other rows out of the lookups.
    ``prior=None`` smooths toward the fitted rows' own late rate."""
    if prior is None:
        prior = labelled.agg(F.avg("is_late")).first()[0] or 0.0
    return lookups_from_counts(group_counts(labelled), prior, weight)


def lookups_from_counts(
    counts: DataFrame, prior: float = PRIOR_LATE_RATE, weight: float = SMOOTHING_WEIGHT, codes: DataFrame | None = None
) -> FeatureLookups:
    """The lookups that follow from ``group_counts``; ``codes`` are the category
    codes, if they are known already.

    The bulk threshold is the exact interpolated percentile of all quantities,
    taken from the count of each distinct one.
    """
    groups = counts.filter(F.col("kind") != "quantity").select(
        "kind",
        "key",
        "n",
        "late",
        (F.col("late") / F.col("n")).alias("late_rate"),
        smoothed_rate("n", "late", weight, prior).alias("smoothed_risk"),
    )
    if codes is None:
        categories = counts.filter(F.col("kind") == "category")
        codes = category_codes(categories.select(F.col("key").alias("product_category"), "first_shipment_id"))
    quantity = counts.filter(F.col("kind") == "quantity")
    threshold = quantity.agg(F.percentile(F.col("key").cast("double"), BULK_QUANTILE, F.col("n"))).first()[0]
    return FeatureLookups(groups=groups, category_codes=codes, bulk_threshold=threshold)


def composite_risk(index_col: str = "supplier_risk_index", reliability_col: str = "reliability_score"):
    """0.6 x rounded supplier index + 0.4 x (1 - reliability), to 4 decimals."""
    return round_even(F.lit(0.6) * F.col(index_col) + F.lit(0.4) * (F.lit(1.0) - F.col(reliability_col)), 4)


def apply_feature_lookups(
    labelled: DataFrame, lookups: FeatureLookups, unseen_prior: float | None = None
) -> DataFrame:
    """Join the fitted lookups back to each labelled shipment.

    With ``unseen_prior`` set, a supplier, country or category absent from
    the lookups gets that prior as its risk and code -1 (scoring new
    shipments); otherwise it gets nulls, as in the store itself.
    """
    sup = lookups.kind("supplier").select(
        F.col("key").alias("supplier_id"),
        F.col("late_rate").alias("supplier_late_rate"),
        F.col("smoothed_risk").alias("supplier_risk_index"),
    )
    cty = lookups.kind("country").select(
        F.col("key").alias("origin_country"), F.col("smoothed_risk").alias("country_risk_score")
    )
    cat = lookups.kind("category").select(
        F.col("key").alias("product_category"), F.col("smoothed_risk").alias("category_risk_score")
    )
    out = (
        labelled.join(sup, on="supplier_id", how="left")
        .join(cty, on="origin_country", how="left")
        .join(cat, on="product_category", how="left")
        .join(lookups.category_codes, on="product_category", how="left")
    )
    if unseen_prior is not None:
        prior = F.lit(float(unseen_prior))
        out = out.withColumns(
            {
                "supplier_late_rate": F.coalesce("supplier_late_rate", prior),
                "supplier_risk_index": F.coalesce("supplier_risk_index", prior),
                "country_risk_score": F.coalesce("country_risk_score", prior),
                "category_risk_score": F.coalesce("category_risk_score", prior),
                "category_encoded": F.coalesce("category_encoded", F.lit(-1)),
            }
        )
    else:
        out = out.withColumn(
            "category_encoded",
            F.when(F.col("product_category").isNull(), F.lit(-1)).otherwise(F.col("category_encoded")),
        )
    threshold = lookups.bulk_threshold
    qty = F.col("quantity")
    bulk = (qty > F.lit(threshold)) if threshold is not None else F.lit(False)
    return out.withColumns(
        {
            "supplier_composite_risk": composite_risk(),
            "quantity_log": F.log1p(qty.cast("double")),
            "is_bulk_order": F.coalesce(bulk.cast("int"), F.lit(0)),
        }
    )


def label_shipments(enriched: DataFrame) -> DataFrame:
    """Row-wise features: labels, transport and calendar columns."""
    return enriched.withColumns({**late_label_columns(), **transport_columns(), **date_columns()})


def shipment_features(enriched: DataFrame, lookups: FeatureLookups | None = None) -> DataFrame:
    """All features of each enriched shipment, plus its details for reports.

    ``lookups`` defaults to those fitted on the same shipments, so every group
    statistic uses all loaded shipments.
    """
    labelled = label_shipments(enriched)
    if lookups is None:
        lookups = fit_feature_lookups(labelled)
    featured = apply_feature_lookups(labelled, lookups)
    return featured.select(*FEATURE_STORE_COLUMNS, *DETAIL_COLUMNS)


def feature_store(features: DataFrame) -> DataFrame:
    """The 28 stored columns of the feature store."""
    return features.select(*FEATURE_STORE_COLUMNS)


def fill_zero(df: DataFrame, columns) -> list:
    return [
        F.coalesce(F.col(c), F.lit(0 if c in INT_FEATURES or c in OUTCOME_COLUMNS or c == "is_late" else 0.0)).alias(c)
        for c in columns
    ]


def analysis_matrix(store: DataFrame) -> DataFrame:
    """The 19 model features, the three outcome columns and the label; nulls as 0."""
    return store.select("shipment_id", *fill_zero(store, (*MODEL_FEATURES, *OUTCOME_COLUMNS, "is_late")))


def training_matrix(store: DataFrame) -> DataFrame:
    """The 19 model features in model order and the label; nulls as 0.

    The outcome columns are left out: they are derived from the delay and
    would reveal the label.
    """
    return store.select("shipment_id", *fill_zero(store, (*MODEL_FEATURES, "is_late")))


PRIOR = PRIOR_LATE_RATE
