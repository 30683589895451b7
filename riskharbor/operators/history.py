"""What was known at a time: statistics over earlier shipments only.

Outcomes are first counted per group and day, or month.  Running sums over these
few rows then tell what had happened before, so no shipment is ever compared
with another one and a large group costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskharbor.functions import PRIOR_LATE_RATE, round_even, smoothed_rate
from riskharbor.operators.features import composite_risk

COUNTS = ("n", "late", "flagged")
# Orders that a period needs before its late rate can raise a warning, and the
# z-score of a one-sided test at about 2.5 %.
LEAST_ORDERS, WORSENED_ABOVE = 10, 1.96


def past_counts(shipments: DataFrame, key: str) -> DataFrame:
    """For every ``key`` and day on which one of its shipments was scheduled, the
    shipments that had arrived before: ``n``, those ``late`` and those ``flagged``."""
    arrival = F.struct(F.col("actual_date").alias("day"), F.lit(1).alias("n"), F.col("is_late").alias("late"), F.col("late_flag").alias("flagged"))
    question = F.struct(F.col("scheduled_date").alias("day"), *[F.lit(0).alias(c) for c in COUNTS])
    days = (
        shipments.select(key, F.inline(F.array(arrival, question)))
        .filter(F.col("day").isNotNull())
        .groupBy(key, "day")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
    )
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(key, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in COUNTS])


def point_in_time_risks(shipments: DataFrame) -> DataFrame:
    """Replace the six features that sum up other shipments' outcomes by what was
    known when each shipment was ordered.

    A shipment's past are the others that arrived on an earlier day than it was
    scheduled.  ``shipments`` has ``scheduled_date``, ``actual_date``, ``is_late``,
    ``late_flag`` and the group columns.  Without a past, rates are null and
    smoothed risks the prior."""
    own = {"n": F.lit(1), "late": F.col("is_late"), "flagged": F.col("late_flag")}
    in_own_past = F.coalesce(F.col("actual_date") < F.col("scheduled_date"), F.lit(False))
    out = shipments
    for kind, key in (("supplier", "supplier_id"), ("country", "origin_country"), ("category", "product_category")):
        past = past_counts(shipments, key).withColumnsRenamed({"day": "scheduled_date"} | {c: f"_{kind}_{c}" for c in COUNTS})
        out = out.join(past, [key, "scheduled_date"], "left")
        others = {f"_{kind}_{c}": F.col(f"_{kind}_{c}") - F.when(in_own_past, own[c]).otherwise(0) for c in COUNTS}
        out = out.withColumns(others)
    known = F.col("_supplier_n") > 0
    rate = lambda count: F.when(known, F.col(f"_supplier_{count}") / F.col("_supplier_n"))
    smoothed = lambda kind: F.coalesce(F.when(F.col(f"_{kind}_n") > 0, smoothed_rate(f"_{kind}_n", f"_{kind}_late")), F.lit(PRIOR_LATE_RATE))
    return out.withColumns(
        {
            "supplier_late_rate": rate("late"),
            "reliability_score": round_even(F.lit(1.0) - rate("flagged"), 4),
            "supplier_risk_index": smoothed("supplier"),
            "country_risk_score": smoothed("country"),
            "category_risk_score": smoothed("category"),
        }
    ).withColumn("supplier_composite_risk", composite_risk())


def risk_shifts(shipments: DataFrame) -> DataFrame:
    """Per supplier and month, whether its orders were late significantly more
    often than in all its earlier months.

    Shipments of an order that a supplier sends in a month travel together, so
    they count as one, late when any of them is.  The two late rates are compared
    by a pooled two-sample test of proportions."""
    orders = (
        shipments.filter(F.col("scheduled_date").isNotNull())
        .groupBy("supplier_id", F.trunc("scheduled_date", "month").alias("month"), "order_id")
        .agg(F.max("is_late").alias("late"))
    )
    months = orders.groupBy("supplier_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("late").alias("late"))
    before = Window.partitionBy("supplier_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = months.withColumns({f"earlier_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("orders", "late")})
    n, m = F.col("orders"), F.col("earlier_orders")
    late_rate, earlier_rate = F.col("late") / n, F.when(m > 0, F.col("earlier_late") / m)
    pooled = (F.col("late") + F.col("earlier_late")) / (n + m)
    spread = pooled * (1 - pooled) * (1 / n + F.when(m > 0, 1 / m))
    z_score = F.when(spread > 0, (late_rate - earlier_rate) / F.sqrt(spread))
    enough = (n >= LEAST_ORDERS) & (m >= LEAST_ORDERS)
    return earlier.select(
        "supplier_id", "month", "orders", late_rate.alias("late_rate"), "earlier_orders",
        earlier_rate.alias("earlier_late_rate"), z_score.alias("z_score"),
        F.coalesce((z_score > WORSENED_ABOVE) & enough, F.lit(False)).alias("worsened"),
    )
