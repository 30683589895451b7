"""Data profiling of the loaded shipments: missing values, delay statistics,
histograms, box statistics, delay profiles per group, reliability and
correlations.

Quantiles are exact (linear interpolation between order statistics).  Those of
delays and quantities use Spark's ``percentile``: it keeps one counter per
distinct value, of which these columns have few.  Continuous columns use
``exact_percentiles``, which stays small with any number of distinct values.
Histogram edges come from a one-row aggregate read as two scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskharbor.functions import round_even
from riskharbor.operators.percentiles import exact_percentiles

LATE_STATUS = "Late delivery"


def _count():
    return F.count(F.lit(1))


def missing_profile(df: DataFrame) -> DataFrame:
    """Null (or NaN) count and percent per column that has any, with the
    table's shape on every row; most missing first."""
    numeric = (T.DoubleType, T.FloatType)
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(field.dataType, numeric) else c.isNull()
        aggs.append(F.count_if(missing).alias(field.name))
    counts = df.agg(_count().alias("__rows"), *aggs)
    stacked = counts.select(
        F.col("__rows").alias("table_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("null_count"))
                      for f in df.schema.fields])
        ).alias("c"),
    )
    out = stacked.select(
        F.col("c.column_name").alias("column_name"),
        F.col("c.null_count").alias("null_count"),
        round_even(F.lit(100.0) * F.col("c.null_count") / F.col("table_rows"), 2).alias("null_pct"),
        "table_rows",
        F.lit(len(df.columns)).alias("table_columns"),
    )
    return out.filter(F.col("null_count") > 0).orderBy(F.col("null_count").desc(), F.col("column_name"))


def delay_stats(shipments: DataFrame, col: str = "delay_days") -> DataFrame:
    """Count, mean, sample std, quartiles, extremes and delayed counts of delay."""
    d = F.col(col)
    agg = shipments.filter(d.isNotNull()).agg(
        _count().alias("n"),
        F.avg(d).alias("mean"),
        F.stddev_samp(d).alias("std"),
        F.min(d).alias("min"),
        F.percentile(d.cast("double"), [0.25, 0.5, 0.75]).alias("_q"),
        F.max(d).alias("max"),
        F.count_if(d > 0).alias("delayed"),
        F.count_if(d <= 0).alias("not_delayed"),
        F.avg(F.when(d > 0, d)).alias("mean_positive_delay"),
    )
    return agg.select(
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        F.col("min").cast("int").alias("min"),
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
        F.col("max").cast("int").alias("max"),
        "delayed",
        "not_delayed",
        "mean_positive_delay",
    )


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``col`` over [min, max] in ``bins`` bins, empty
    bins included; the last bin also holds the maximum.  When min equals max
    the range is widened by 0.5 on each side."""
    v = F.col(col).cast("double")
    present = values.select(v.alias("v")).filter(F.col("v").isNotNull())
    edges = present.agg(F.min("v").alias("a"), F.max("v").alias("b")).first()
    a, b = edges["a"], edges["b"]
    schema = "bin int, lower double, upper double, count bigint"
    if a is None:
        return spark.createDataFrame([], schema)
    if a == b:
        a, b = a - 0.5, b + 0.5
    width = (b - a) / bins
    bin_of = F.least(F.floor((F.col("v") - F.lit(a)) * F.lit(float(bins)) / F.lit(b - a)) + 1, F.lit(bins))
    counts = present.groupBy(bin_of.cast("int").alias("bin")).agg(_count().alias("count"))
    frame = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(a) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        (F.lit(a) + F.col("id") * F.lit(width)).alias("upper"),
    )
    return (
        counts.join(frame, on="bin", how="right")
        .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
        .orderBy("bin")
    )


def delay_histogram(spark: SparkSession, shipments: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(spark, shipments, "delay_days", bins)


def supplier_reliability_values(enriched: DataFrame) -> DataFrame:
    """Distinct (supplier, reliability, origin country) with known reliability."""
    return (
        enriched.select("supplier_id", "reliability_score", "origin_country")
        .filter(F.col("reliability_score").isNotNull())
        .distinct()
    )


def reliability_histogram(spark: SparkSession, enriched: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(spark, supplier_reliability_values(enriched), "reliability_score", bins)


def delay_box_stats(shipments: DataFrame, group: str = "status", col: str = "delay_days") -> DataFrame:
    """Per group: quartiles, whiskers within 1.5 IQR and the outlier count.

    Everything comes from the rows counted per group and value, combined
    before the shuffle, so a group with most of the rows stays small.
    """
    d = F.col(col)
    rows = shipments.filter(d.isNotNull()).groupBy(group, d.alias("d")).agg(_count().alias("rows"))
    q = rows.groupBy(group).agg(
        F.sum("rows").alias("n"), F.percentile(F.col("d").cast("double"), [0.25, 0.5, 0.75], F.col("rows")).alias("_q")
    ).select(
        group,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_lo", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    )
    joined = rows.join(q.select(group, "_lo", "_hi"), on=group, how="inner")
    inside = (F.col("d") >= F.col("_lo")) & (F.col("d") <= F.col("_hi"))
    w = joined.groupBy(group).agg(
        F.min(F.when(inside, F.col("d"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("d"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("rows"))).alias("outliers"),
    )
    return q.join(w, on=group, how="inner").select(
        group,
        "n",
        "q1",
        "median",
        "q3",
        F.col("lower_whisker").cast("int").alias("lower_whisker"),
        F.col("upper_whisker").cast("int").alias("upper_whisker"),
        "outliers",
    )


def box_stats(df: DataFrame, group: str, col: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the outlier count of a continuous column per group.

    Null values do not count; a null group is a group.  Only the values near the
    quartiles are shuffled.
    """
    quartiles = exact_percentiles(df, col, [0.25, 0.5, 0.75], group).select(
        F.col(group).alias("_group"), "n", *[F.col("percentiles")[i].alias(q) for i, q in enumerate(("q1", "median", "q3"))]
    )
    values = df.select(F.col(group), F.col(col).cast("double").alias("_v")).filter("_v is not null")
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    inside = (F.col("_v") >= F.col("q1") - reach) & (F.col("_v") <= F.col("q3") + reach)
    return (
        values.join(quartiles, F.col(group).eqNullSafe(F.col("_group")))
        .groupBy(group, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
            F.count_if(~inside).alias("outliers"),
        )
    )


def delay_profile(shipments: DataFrame, key: str, min_rows: int = 0, extra: dict | None = None) -> DataFrame:
    """Per group: shipments, delayed (delay > 0), mean delay and delayed
    percent (2 decimals, halves to even), plus ``extra`` aggregates."""
    d = F.col("delay_days")
    aggs = [_count().alias("shipments"), F.count_if(d > 0).alias("delayed"), F.avg(d).alias("mean_delay")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    out = shipments.groupBy(key).agg(*aggs)
    if min_rows:
        out = out.filter(F.col("shipments") >= min_rows)
    exact = F.lit(100.0) * F.col("delayed") / F.col("shipments")
    return out.withColumn("_exact_pct", exact).withColumn("late_pct", round_even(exact, 2))


def delay_by_country(shipments: DataFrame, min_rows: int = 3, top: int = 15) -> DataFrame:
    """The ``top`` origin countries most often delayed (delay > 0), with the
    unweighted mean of the exact rates of all qualifying countries."""
    prof = delay_profile(shipments, "origin_country", min_rows)
    prof = prof.withColumn("mean_country_late_pct", F.avg("_exact_pct").over(Window.partitionBy()))
    return (
        prof.orderBy(F.col("late_pct").desc(), F.col("origin_country"))
        .limit(top)
        .select("origin_country", "shipments", "delayed", "mean_delay", "late_pct", "mean_country_late_pct")
    )


def delay_by_mode(shipments: DataFrame) -> DataFrame:
    prof = delay_profile(shipments, "transport_mode")
    return prof.select("transport_mode", "shipments", "delayed", "mean_delay", "late_pct").orderBy(
        F.col("late_pct").desc(), F.col("transport_mode")
    )


def delay_by_market(shipments: DataFrame, min_rows: int = 100) -> DataFrame:
    prof = delay_profile(shipments, "destination_country", min_rows)
    return prof.select("destination_country", "shipments", "delayed", "mean_delay", "late_pct").orderBy(
        F.col("late_pct").desc(), F.col("destination_country")
    )


def delay_by_category(shipments: DataFrame, top: int = 15) -> DataFrame:
    prof = delay_profile(shipments, "product_category", extra={"mean_quantity": F.avg("quantity")})
    return (
        prof.orderBy(F.col("late_pct").desc(), F.col("product_category"))
        .limit(top)
        .select("product_category", "shipments", "delayed", "mean_delay", "late_pct", "mean_quantity")
    )


def reliability_profile(enriched: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` least reliable (supplier, origin) combinations, with the
    minimum, maximum and mean reliability over all combinations.

    The combinations are one row per supplier and origin text, a small
    table, so the windows over it are cheap.
    """
    combos = supplier_reliability_values(enriched)
    everything = Window.partitionBy()
    order = [F.col("reliability_score"), F.col("supplier_id"), F.col("origin_country")]
    ranked = combos.select(
        "supplier_id",
        "origin_country",
        "reliability_score",
        F.min("reliability_score").over(everything).alias("min_reliability"),
        F.max("reliability_score").over(everything).alias("max_reliability"),
        F.avg("reliability_score").over(everything).alias("mean_reliability"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )
    return ranked.filter(F.col("rank") <= top).select(
        "rank", "supplier_id", "origin_country", "reliability_score", "min_reliability", "max_reliability",
        "mean_reliability",
    ).orderBy("rank")


def correlation_matrix(df: DataFrame, cols=("delay_days", "quantity", "reliability_score")) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over rows where
    both are present, 3 decimals; null for a constant column or < 2 rows.

    All pairs come from one aggregation pass.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{j}"
            aggs += [
                F.count_if(both).alias(f"n_{tag}"),
                F.covar_samp(x, y).alias(f"c_{tag}"),
                F.stddev_samp(x).alias(f"sx_{tag}"),
                F.stddev_samp(y).alias(f"sy_{tag}"),
            ]
            pairs.append((i, j))
    stats = df.agg(*aggs)
    rows = []
    for a_i, a in enumerate(cols):
        for b_i, b in enumerate(cols):
            i, j = min(a_i, b_i), max(a_i, b_i)
            tag = f"{i}_{j}"
            denom = F.col(f"sx_{tag}") * F.col(f"sy_{tag}")
            corr = F.when(
                (F.col(f"n_{tag}") >= 2) & (denom > 0), F.try_divide(F.col(f"c_{tag}"), denom)
            )
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), round_even(corr, 3).alias("corr")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.col_a", "r.col_b", "r.corr")


def dataset_summary(enriched: DataFrame) -> DataFrame:
    """One row: late-status share, mean positive delay, worst mode, most and
    least reliable origin country, distinct countries, rows and delay range."""
    d = F.col("delay_days")
    rel = F.col("reliability_score")
    main = enriched.agg(
        _count().alias("rows"),
        (F.lit(100.0) * F.count_if(F.col("status") == LATE_STATUS) / _count()).alias("late_status_pct"),
        F.avg(F.when(d > 0, d)).alias("mean_positive_delay"),
        F.min_by(F.col("origin_country"), F.when(rel.isNotNull(), F.struct((-rel).alias("r"), F.col("origin_country").alias("c")))).alias("most_reliable_country"),
        F.min_by(F.col("origin_country"), F.when(rel.isNotNull(), F.struct(rel.alias("r"), F.col("origin_country").alias("c")))).alias("least_reliable_country"),
        F.count_distinct("origin_country").alias("distinct_countries"),
        F.min(d).alias("min_delay"),
        F.max(d).alias("max_delay"),
    ).withColumn("_k", F.lit(1))
    modes = enriched.groupBy("transport_mode").agg((F.count_if(d > 0) / _count()).alias("_share"))
    worst = modes.agg(
        F.min_by("transport_mode", F.struct((-F.col("_share")).alias("s"), F.col("transport_mode").alias("m"))).alias(
            "worst_mode"
        )
    ).withColumn("_k", F.lit(1))
    return main.join(worst, on="_k", how="left").select(
        "rows",
        "late_status_pct",
        "mean_positive_delay",
        "worst_mode",
        "most_reliable_country",
        "least_reliable_country",
        "distinct_countries",
        F.col("min_delay").cast("int").alias("min_delay"),
        F.col("max_delay").cast("int").alias("max_delay"),
    )
