"""Unusual-supplier detection with an isolation forest over supplier profiles.

Profiles are one ``groupBy`` over the feature store.  The forest is built in
Spark: each tree's sample is drawn by hashing (seed, tree, supplier), with a
per-row pre-filter so the input is never copied once per tree; trees are
grown by a grouped ``applyInPandas`` (one task per tree); and rows are
scored by ``mapInPandas`` against the forest, whose size is bounded by
trees x (2 x sample size - 1) nodes whatever the number of suppliers.
(Liu, Ting and Zhou, "Isolation Forest", ICDM 2008.)
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskharbor.functions import mean_half_up, round_even, round_half_up_ratio
from riskharbor.operators.percentiles import exact_percentiles
from riskharbor.session import ship_package

PROFILE_FEATURES = (
    "avg_composite_risk",
    "avg_reliability",
    "avg_country_risk",
    "avg_transport_risk",
    "late_rate",
    "total_shipments",
    "avg_category_risk",
)
MIN_PROFILE_SHIPMENTS = 10
CONTAMINATION = 0.05
FOREST_TREES = 200
FOREST_TASKS = 16
SAMPLE_SIZE = 256
EULER_GAMMA = 0.5772156649015329


def supplier_profiles(features: DataFrame, suppliers: DataFrame, min_rows: int = MIN_PROFILE_SHIPMENTS) -> DataFrame:
    """Per supplier with at least ``min_rows`` shipments: volume and 4-decimal
    means of composite risk, reliability, country risk, transport score,
    lateness and category risk (halves away from zero)."""
    agg = (
        features.groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            mean_half_up("supplier_composite_risk", 4).alias("avg_composite_risk"),
            mean_half_up("reliability_score", 4).alias("avg_reliability"),
            mean_half_up("country_risk_score", 4).alias("avg_country_risk"),
            F.sum("transport_risk_score").alias("_ts"),
            F.count("transport_risk_score").alias("_tn"),
            F.sum("is_late").alias("_late"),
            F.count("is_late").alias("_ln"),
            mean_half_up("category_risk_score", 4).alias("avg_category_risk"),
        )
        .filter(F.col("total_shipments") >= min_rows)
    )
    names = suppliers.select("supplier_id", "supplier_name", "country")
    return agg.join(names, on="supplier_id", how="left").select(
        "supplier_id",
        "supplier_name",
        "country",
        "total_shipments",
        "avg_composite_risk",
        "avg_reliability",
        "avg_country_risk",
        round_half_up_ratio(F.col("_ts"), F.col("_tn"), 4).alias("avg_transport_risk"),
        round_half_up_ratio(F.col("_late"), F.col("_ln"), 4).alias("late_rate"),
        "avg_category_risk",
    )


def standardize(df: DataFrame, cols=PROFILE_FEATURES, key: str = "supplier_id") -> DataFrame:
    """z-scores with the population standard deviation; nulls count as 0 and a
    constant column gives 0.  Means and deviations are one aggregate row."""
    filled = df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    stats = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = [F.col(key)]
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd == 0:
            out.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return filled.select(*out)


def flag_anomalies(scores: DataFrame, raw: str = "raw_score", contamination: float = CONTAMINATION) -> DataFrame:
    """``is_anomaly`` when the raw score is strictly above its (1 - contamination)
    percentile; ``anomaly_score`` = min-max scaled raw score (1 most unusual),
    4 decimals, 0 for all when every score is equal."""
    stats = exact_percentiles(scores, raw, [1.0 - contamination, 0.0, 1.0]).first()
    if stats is None:
        return scores.withColumns({"anomaly_score": F.lit(None).cast("double"), "is_anomaly": F.lit(0)})
    t, lo, hi = stats["percentiles"]
    spread = hi - lo
    scaled = F.lit(0.0) if spread <= 0 else round_even((F.col(raw) - F.lit(lo)) / F.lit(spread), 4)
    return scores.withColumns(
        {"anomaly_score": scaled, "is_anomaly": (F.col(raw) > F.lit(t)).cast("int")}
    )


def squared_z_score(z: DataFrame, cols=PROFILE_FEATURES) -> DataFrame:
    """A simple raw unusualness score: the sum of squared z-scores."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.col(f"z_{c}") * F.col(f"z_{c}")
    return z.withColumn("raw_score", total)


# -- isolation forest ------------------------------------------------------------

def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def tree_samples(z: DataFrame, key: str, trees: int, sample_size: int, seed: int, n: int | None = None) -> DataFrame:
    """(tree_id, row) pairs: for each tree the ``sample_size`` rows with the
    smallest hash of (seed, tree, key), or all rows when there are fewer.

    A row first passes a one-hash pre-filter sized so each tree still sees
    about three times its sample, then is paired only with the trees whose
    own hash admits it; so the pairs stay near trees x 3 x sample_size.
    """
    n = z.count() if n is None else n
    keep = min(1.0, 3.0 * sample_size / max(n, 1))
    pre = min(1.0, keep * trees)
    unit = (F.xxhash64(F.lit(seed), F.lit(-1), F.col(key)).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    candidates = z.filter(unit < F.lit(pre)) if pre < 1.0 else z
    per_tree = F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: ((F.xxhash64(F.lit(seed), t, F.col(key)).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64))
        < F.lit(keep / pre),
    )
    paired = candidates.select("*", F.explode(per_tree).alias("tree_id"))
    order = F.xxhash64(F.lit(seed), F.col("tree_id"), F.col(key))
    w = Window.partitionBy("tree_id").orderBy(order, F.col(key))
    return paired.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= sample_size).drop("_pos")


NODE_SCHEMA = "tree_id int, node_id int, feature int, threshold double, left int, right int, size int"


def _grow_isolation_tree(points: np.ndarray, depth_limit: int, rng: np.random.Generator) -> list:
    nodes: list = []

    def build(rows: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(rows)])
        if depth >= depth_limit or len(rows) <= 1:
            return me
        x = points[rows]
        lo, hi = x.min(axis=0), x.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        mask = x[:, f] < thr
        left = build(rows[mask], depth + 1)
        right = build(rows[~mask], depth + 1)
        nodes[me][0], nodes[me][1], nodes[me][2], nodes[me][3] = f, thr, left, right
        return me

    build(np.arange(points.shape[0]), 0)
    return nodes


def fit_isolation_forest(
    z: DataFrame,
    feature_cols: list[str],
    key: str = "supplier_id",
    trees: int = FOREST_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 42,
) -> tuple[DataFrame, int]:
    """Grow ``trees`` isolation trees, each on min(sample_size, n) rows, to depth
    ceil(log2(sample)).  Returns the node table and the per-tree sample size."""
    ship_package(z.sparkSession)
    n = z.count()
    samples = tree_samples(z, key, trees, sample_size, seed, n)
    psi = max(1, min(sample_size, n))
    depth_limit = max(1, math.ceil(math.log2(psi))) if psi > 1 else 1
    cols = list(feature_cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values(key)
        rng = np.random.default_rng([seed, tree_id])
        nodes = _grow_isolation_tree(pdf[cols].to_numpy(dtype=float), depth_limit, rng)
        return pd.DataFrame(
            [(tree_id, i, f, t, l, r, s) for i, (f, t, l, r, s) in enumerate(nodes)],
            columns=["tree_id", "node_id", "feature", "threshold", "left", "right", "size"],
        )

    # a tree takes milliseconds and their number is fixed, so a task grows a dozen or so
    per_tree = samples.select("tree_id", key, *cols).repartition(FOREST_TASKS, "tree_id")
    forest = per_tree.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
    return forest, psi


def isolation_scores(z: DataFrame, forest: DataFrame, feature_cols: list[str], sample_size: int) -> DataFrame:
    """Add ``raw_score`` = 2^(-mean path length / c(sample size)); higher is
    more unusual.  The forest (bounded size) is collected once and shipped
    with the scoring function."""
    ship_package(z.sparkSession)
    nodes = forest.orderBy("tree_id", "node_id").toPandas()
    trees = [g[["feature", "threshold", "left", "right", "size"]].to_numpy() for _, g in nodes.groupby("tree_id")]
    leaf_paths = [np.array([average_path(size) for size in t[:, 4]]) for t in trees]
    norm = average_path(sample_size)
    cols = list(feature_cols)

    def score(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for t, leaf_path in zip(trees, leaf_paths):
                idx = np.zeros(len(pdf), dtype=int)
                depth = np.zeros(len(pdf))
                for _ in range(64):
                    feat = t[idx, 0].astype(int)
                    inner = feat >= 0
                    if not inner.any():
                        break
                    rows = np.nonzero(inner)[0]
                    go_left = x[rows, feat[rows]] < t[idx[rows], 1]
                    idx[rows] = np.where(go_left, t[idx[rows], 2], t[idx[rows], 3]).astype(int)
                    depth[rows] += 1
                total += depth + leaf_path[idx]
            mean_path = total / max(len(trees), 1)
            out = pdf.copy()
            out["raw_score"] = np.power(2.0, -mean_path / norm) if norm > 0 else 0.5
            yield out

    schema = T.StructType(list(z.schema.fields) + [T.StructField("raw_score", T.DoubleType())])
    return z.mapInPandas(score, schema)


def anomaly_rows(flagged: DataFrame, profiles: DataFrame, run_date, cols=PROFILE_FEATURES) -> DataFrame:
    """Rows of the anomaly table: score, flag, mean composite risk, run date
    and the JSON list of the features used."""
    risk = profiles.select("supplier_id", F.col("avg_composite_risk").alias("risk_score"))
    return flagged.join(risk, on="supplier_id", how="left").select(
        "supplier_id",
        "anomaly_score",
        "is_anomaly",
        "risk_score",
        F.lit(run_date).cast("date").alias("detection_date"),
        F.lit(json.dumps(list(cols))).alias("features_used"),
    )


def anomaly_alerts(history: DataFrame, suppliers: DataFrame, run_date=None) -> DataFrame:
    """Flagged rows with supplier names, most unusual first: from all run
    dates (a supplier then repeats once per date), or from ``run_date`` only."""
    names = suppliers.select("supplier_id", "supplier_name")
    if run_date is not None:
        history = history.filter(F.col("detection_date") == F.lit(run_date).cast("date"))
    return (
        history.filter(F.col("is_anomaly") == 1)
        .join(names, on="supplier_id", how="left")
        .select("supplier_id", "supplier_name", "anomaly_score", "risk_score", "detection_date")
        .orderBy(F.col("anomaly_score").desc(), F.col("supplier_id"), F.col("detection_date"))
    )


def anomaly_summary(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.count(F.lit(1)).alias("flagged"), F.max("anomaly_score").alias("max_score"))
