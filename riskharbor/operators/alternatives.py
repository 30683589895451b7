"""Contingency plans: which other supplier would make a shipment less risky.

Shipments that differ only in their supplier have the same alternatives, so
these are scored once for each distinct situation (category, mode, quantity,
calendar), of which there is a limited number however many shipments there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskharbor.operators import training
from riskharbor.operators.binned_trees import BinnedTrees
from riskharbor.operators.features import MODEL_FEATURES, fill_zero

# Model inputs that change with the supplier; the rest describe the shipment.
OWN_RATES = ("reliability_score", "supplier_late_rate", "supplier_risk_index", "supplier_composite_risk")
SUPPLIER_FEATURES = (*OWN_RATES, "country_risk_score")
SITUATION = ("product_category", *[f for f in MODEL_FEATURES if f not in SUPPLIER_FEATURES])


def supplier_offers(features: DataFrame) -> DataFrame:
    """Each supplier of each category with the model inputs it brings to a shipment.

    The country risk is the mean over all shipments of the supplier.  It has four
    decimals, so it is summed exactly, in any order of the rows.
    """
    served = features.filter("supplier_id is not null").groupBy("supplier_id", "product_category").agg(
        *[F.max(c).alias(c) for c in OWN_RATES],
        F.sum(F.col("country_risk_score").cast("decimal(10,4)")).alias("risk"),
        F.count("country_risk_score").alias("rows"),
    )
    everywhere = Window.partitionBy("supplier_id")
    mean = F.try_divide(F.sum("risk").over(everywhere), F.sum("rows").over(everywhere)).cast("double")
    offers = served.withColumn("country_risk_score", mean).filter("product_category is not null")
    return offers.select("supplier_id", "product_category", *fill_zero(offers, SUPPLIER_FEATURES))


def alternative_suppliers(shipments: DataFrame, offers: DataFrame, model: BinnedTrees, k: int = 3) -> DataFrame:
    """The ``k`` suppliers of a shipment's category that would lower its late probability most.

    ``shipments`` holds ``shipment_id``, ``supplier_id``, ``product_category``,
    the model inputs and ``late_probability``.  Ranks follow the probability with
    the other supplier, then the supplier id.  A shipment that no other supplier
    improves, or without a category, has no row.
    """
    placed = shipments.select(
        "shipment_id", "supplier_id", "late_probability", F.struct("product_category", *fill_zero(shipments, SITUATION[1:])).alias("situation")
    )
    partitions = int(shipments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # small rows that take long to score: spread them evenly
    situations = placed.select("situation").distinct().repartition(partitions).select("situation", "situation.*")
    scored = training.late_probability(model, situations.join(offers, "product_category"))
    # one more than k, as a shipment's own supplier may be among them
    order = Window.partitionBy("situation").orderBy("late_probability", "supplier_id")
    best = scored.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    ranked = best.groupBy("situation").agg(
        F.sort_array(F.collect_list(F.struct("late_probability", "supplier_id"))).alias("options")
    )
    own, current = F.col("supplier_id"), F.col("late_probability")
    better = F.filter("options", lambda o: (o["late_probability"] < current) & ~o["supplier_id"].eqNullSafe(own))
    return (
        placed.join(ranked, "situation")
        .select("shipment_id", current.alias("current_probability"), F.posexplode(F.slice(better, 1, k)).alias("place", "option"))
        .select(
            "shipment_id", (F.col("place") + 1).alias("rank"), "option.supplier_id", "option.late_probability", "current_probability"
        )
    )
