"""Dashboard reports over the feature store and the loaded shipments.

Each report is one ``groupBy`` aggregation (partial aggregation before the
shuffle) followed by work on the small aggregate: names are joined after
aggregating, shares use a window over the aggregate, and top-k cuts use
``orderBy().limit()``, which Spark runs as a distributed top-k.  Report
figures round halves away from zero on exact values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskharbor.functions import mean_half_up, risk_band, round_half_up_ratio

MIN_SUPPLIER_SHIPMENTS = 10
MIN_COUNTRY_SHIPMENTS = 10
HIGH_COUNTRY_RISK = 0.7
ALERT_COMPOSITE = 0.65
FIRST_CLASS_SCORE = 4


def _count():
    return F.count(F.lit(1))


def _late_rate_pct(late: str = "_late", total: str = "_n"):
    return round_half_up_ratio(F.col(late), F.col(total), 1, scale=100)


def _percent_half_up(c, dp: int):
    """100 x a double value, rounded to ``dp`` decimals, halves away from zero."""
    return F.round(F.col(c).cast("decimal(28,10)") * F.lit(100), dp).cast("double")


def kpi_metrics(store: DataFrame) -> DataFrame:
    """Headline numbers: shipments, late, late rate, reliability, first class,
    shipments (and distinct countries) of high country risk."""
    high = F.col("country_risk_score") > HIGH_COUNTRY_RISK
    agg = store.agg(
        _count().alias("total_shipments"),
        F.coalesce(F.sum("is_late"), F.lit(0)).cast("long").alias("total_late"),
        mean_half_up("reliability_score", 3).alias("avg_reliability"),
        F.count_if(F.col("transport_risk_score") == FIRST_CLASS_SCORE).alias("first_class_count"),
        F.count_if(high).alias("high_risk_country_count"),
        F.count_distinct(F.when(high, F.col("origin_country"))).alias("high_risk_country_distinct"),
    )
    return agg.select(
        "total_shipments",
        "total_late",
        round_half_up_ratio(F.col("total_late"), F.col("total_shipments"), 1, scale=100).alias("late_rate_pct"),
        "avg_reliability",
        "first_class_count",
        "high_risk_country_count",
        "high_risk_country_distinct",
    )


def supplier_risk_summary(features: DataFrame, suppliers: DataFrame, min_rows: int = MIN_SUPPLIER_SHIPMENTS) -> DataFrame:
    """Per supplier with at least ``min_rows`` shipments: volume, late rate,
    reliability, composite and country risk and the dominant transport mode.
    Highest composite risk first (nulls first), then supplier id."""
    agg = (
        features.groupBy("supplier_id")
        .agg(
            _count().alias("_n"),
            F.sum("is_late").alias("_late"),
            mean_half_up("reliability_score", 3).alias("avg_reliability"),
            mean_half_up("supplier_composite_risk", 3).alias("avg_risk_score"),
            mean_half_up("country_risk_score", 3).alias("country_risk"),
            F.mode("transport_mode", deterministic=True).alias("dominant_transport"),
        )
        .filter(F.col("_n") >= min_rows)
    )
    names = suppliers.select("supplier_id", "supplier_name")
    out = agg.join(names, on="supplier_id", how="left").select(
        "supplier_id",
        "supplier_name",
        F.col("_n").alias("total_shipments"),
        _late_rate_pct().alias("late_rate_pct"),
        "avg_reliability",
        "avg_risk_score",
        "country_risk",
        "dominant_transport",
    )
    return out.orderBy(F.col("avg_risk_score").desc_nulls_first(), F.col("supplier_id"))


def share_of_total(counts: DataFrame, count_col: str = "count", dp: int = 1) -> DataFrame:
    """Each group's percent of the grand total; the window runs over the
    already aggregated (small) table."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("pct", round_half_up_ratio(F.col(count_col), total, dp, scale=100))


def status_breakdown(shipments: DataFrame) -> DataFrame:
    """Shipments per delivery status and each status's share, largest first."""
    counts = shipments.groupBy("status").agg(_count().alias("count"))
    return share_of_total(counts).orderBy(F.col("count").desc(), F.col("status"))


def transport_risk(features: DataFrame) -> DataFrame:
    """Per transport mode: volume, late count and rate, mean transport score."""
    agg = features.groupBy("transport_mode").agg(
        _count().alias("_n"), F.sum("is_late").alias("_late"), F.sum("transport_risk_score").alias("_score")
    )
    return agg.select(
        "transport_mode",
        F.col("_n").alias("total"),
        F.col("_late").cast("long").alias("late_count"),
        _late_rate_pct().alias("late_rate_pct"),
        round_half_up_ratio(F.col("_score"), F.col("_n"), 2).alias("avg_risk_score"),
    ).orderBy(F.col("late_rate_pct").desc(), F.col("transport_mode"))


def monthly_trend(features: DataFrame) -> DataFrame:
    """Per calendar month (years pooled): volume, late count and rate, reliability."""
    agg = features.groupBy("order_month", "order_quarter").agg(
        _count().alias("_n"),
        F.sum("is_late").alias("_late"),
        mean_half_up("reliability_score", 3).alias("avg_reliability"),
    )
    return agg.select(
        "order_month",
        "order_quarter",
        F.col("_n").alias("total_shipments"),
        F.col("_late").cast("long").alias("late_shipments"),
        _late_rate_pct().alias("late_rate_pct"),
        "avg_reliability",
    ).orderBy(F.col("order_quarter").asc_nulls_last(), F.col("order_month").asc_nulls_last())


def country_risk_map(features: DataFrame, min_rows: int = MIN_COUNTRY_SHIPMENTS) -> DataFrame:
    """Per origin country with enough shipments: smoothed risk in percent,
    late rate and reliability; highest risk first."""
    agg = (
        features.groupBy("origin_country")
        .agg(
            _count().alias("_n"),
            F.sum("is_late").alias("_late"),
            mean_half_up("country_risk_score", 1, scale=100).alias("risk_score"),
            mean_half_up("reliability_score", 3).alias("avg_reliability"),
        )
        .filter(F.col("_n") >= min_rows)
    )
    return agg.select(
        "origin_country",
        F.col("_n").alias("shipment_count"),
        "risk_score",
        _late_rate_pct().alias("late_rate_pct"),
        "avg_reliability",
    ).orderBy(F.col("risk_score").desc(), F.col("origin_country"))


def category_risk(features: DataFrame, limit: int = 15) -> DataFrame:
    """The ``limit`` categories with the highest late rate, with volume and
    smoothed category risk."""
    agg = features.groupBy("product_category").agg(
        _count().alias("_n"),
        F.sum("is_late").alias("_late"),
        mean_half_up("category_risk_score", 3).alias("risk_score"),
    )
    out = agg.select(
        "product_category",
        F.col("_n").alias("total"),
        _late_rate_pct().alias("late_rate_pct"),
        "risk_score",
    )
    return out.orderBy(F.col("late_rate_pct").desc(), F.col("product_category")).limit(limit)


def ranked(df: DataFrame, order, limit: int) -> DataFrame:
    """The first ``limit`` rows of ``df`` in ``order``, numbered from 1.

    The top-k runs first, so the numbering window sees at most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_risk_suppliers(summary: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("avg_risk_score").desc_nulls_first(), F.col("supplier_id")]
    return ranked(summary, order, n).select("rank", "supplier_id", "supplier_name", "avg_risk_score", "late_rate_pct")


def top_risk_categories(categories: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("late_rate_pct").desc(), F.col("product_category")]
    return ranked(categories, order, n).select("rank", "product_category", "late_rate_pct", "risk_score", "total")


def search_suppliers(summary: DataFrame, suppliers: DataFrame, pattern: str = "") -> DataFrame:
    """Rows whose supplier name or country matches ``pattern``, a regular
    expression, anywhere and ignoring case (accented letters too)."""
    with_country = summary.join(suppliers.select("supplier_id", "country"), on="supplier_id", how="left")
    out = with_country.select("supplier_id", "supplier_name", "country", "avg_risk_score")
    if pattern:
        rx = "(?iu)" + pattern
        hit = F.coalesce(F.col("supplier_name").rlike(rx), F.lit(False)) | F.coalesce(
            F.col("country").rlike(rx), F.lit(False)
        )
        out = out.filter(hit)
    return out


def suppliers_above_risk(summary: DataFrame, min_risk: float = 0.5) -> DataFrame:
    """Suppliers whose mean composite risk reaches ``min_risk``, with a band
    and the number of matches on every row."""
    kept = summary.filter(F.col("avg_risk_score") >= F.lit(float(min_risk)))
    return kept.select(
        "supplier_id",
        "supplier_name",
        "avg_risk_score",
        risk_band("avg_risk_score").alias("risk_band"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("matching"),
    )


def _alerting():
    """The rule that raises an alert for a shipment."""
    return (F.col("supplier_composite_risk") > ALERT_COMPOSITE) | (F.col("transport_risk_score") == FIRST_CLASS_SCORE)


def shipment_alerts(features: DataFrame) -> DataFrame:
    """Every shipment that raises an alert, with its ``offset`` on the stream."""
    score = _percent_half_up("supplier_composite_risk", 1)
    return features.filter(_alerting()).select(
        "shipment_id", "offset", "supplier_id", "transport_mode", "transport_risk_score",
        score.alias("risk_score"), severity(score).alias("severity"),
    )


def high_risk_alerts(features: DataFrame, suppliers: DataFrame, limit: int = 100) -> DataFrame:
    """Shipments with composite risk above 0.65 or first-class transport,
    highest composite first; the first ``limit`` with names and route.

    The top-k is taken before the supplier names are joined, so the join
    sees at most ``limit`` rows.
    """
    flagged = features.filter(_alerting())
    order = [F.col("supplier_composite_risk").desc_nulls_first(), F.col("shipment_id")]
    top = ranked(flagged, order, limit)
    names = suppliers.select("supplier_id", "supplier_name")
    return top.join(names, on="supplier_id", how="left").select(
        "rank",
        "shipment_id",
        "supplier_id",
        "supplier_name",
        "origin_country",
        "destination_country",
        "transport_mode",
        "product_category",
        "scheduled_date",
        _percent_half_up("supplier_composite_risk", 1).alias("risk_score"),
        _percent_half_up("country_risk_score", 1).alias("country_risk"),
        "transport_risk_score",
        "is_late",
    )


def severity(score):
    return F.when(score >= 75, "CRITICAL").when(score >= 55, "HIGH").otherwise("MEDIUM")


def alert_feed(alerts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` alerts with a severity tier (no LOW tier)."""
    return alerts.filter(F.col("rank") <= n).select(
        "rank", "shipment_id", "supplier_name", "risk_score", severity(F.col("risk_score")).alias("severity")
    )


def alert_counts(feed: DataFrame) -> DataFrame:
    """Critical (>= 75) and high (>= 55, critical included) rows of the feed."""
    return feed.agg(
        F.count_if(F.col("risk_score") >= 75).alias("critical_count"),
        F.count_if(F.col("risk_score") >= 55).alias("high_count"),
    )


def supplier_scorecard(summary: DataFrame, shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per ranked supplier: its risk-table figures, risk band and the
    share of its loaded shipments delivered after the scheduled days.

    The delay share is one aggregate over the shipments, joined to the small
    ranked summary by supplier id.
    """
    delays = shipments.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("delay_days") > 0).alias("_delayed")
    )
    order = [F.col("avg_risk_score").desc_nulls_first(), F.col("supplier_id")]
    ranked = summary.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    countries = suppliers.select("supplier_id", "country")
    return (
        ranked.join(countries, on="supplier_id", how="left")
        .join(delays, on="supplier_id", how="left")
        .select(
            "rank",
            "supplier_id",
            "supplier_name",
            "country",
            "total_shipments",
            "late_rate_pct",
            "avg_risk_score",
            risk_band("avg_risk_score").alias("risk_band"),
            "dominant_transport",
            round_half_up_ratio(F.col("_delayed"), F.col("_n"), 1, scale=100).alias("delayed_pct"),
        )
    )
