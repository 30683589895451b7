"""Late-delivery classifier: boosted trees with early stopping,
cross-validation, importances and scoring.

Each model is fitted by one task on at most ``MAX_FIT_ROWS`` labelled rows,
and the models of a cross-validation are fitted side by side.  Up to that
bound every labelled row is used; beyond it, a stratified sample that depends
only on the rows' keys and the seed.  Scoring and metrics cover all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskharbor.functions import round_even
from riskharbor.operators import evaluation, sampling
from riskharbor.operators.binned_trees import BinnedTrees, TreeSettings, fit_binned_trees
from riskharbor.operators.features import MODEL_FEATURES
from riskharbor.session import ship_package

MAX_FIT_ROWS = 200_000
# Rows that a model scores at once: a tree costs much the same for fewer.
ROWS_AT_ONCE = 40_000
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def deployed_settings() -> TreeSettings:
    """Settings of the deployed model: late deliveries weigh one and a half."""
    return TreeSettings(positive_weight=1.5)


def _fit_each(rows: DataFrame, key: str, settings: list[TreeSettings]) -> list[BinnedTrees]:
    """Fit one model for each of ``settings``, on the rows whose ``fit`` is its
    place, each in its own task.  Rows with ``held`` only decide when to stop."""
    ship_package(rows.sparkSession)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([key, *MODEL_FEATURES], kind="stable")
        place = group["fit"].iloc[0]
        model = fit_binned_trees(
            group[list(MODEL_FEATURES)].to_numpy(dtype=float), group["label"], group["held"], settings[place]
        )
        return pd.DataFrame({"fit": [place], "model": [model.to_json()]})

    dealt = rows.repartitionById(len(settings), F.col("fit"))
    fitted = dealt.groupBy("fit").applyInPandas(fit, "fit int, model string")
    return [BinnedTrees.from_json(r["model"]) for r in sorted(fitted.collect(), key=lambda r: r["fit"])]


def _inputs(df: DataFrame, label: str, key: str, *more) -> DataFrame:
    features = [F.col(c).cast("double").alias(c) for c in MODEL_FEATURES]
    return df.select(F.col(key), *features, F.col(label).cast("int").alias("label"), *more)


def fit_classifier(
    rows: DataFrame,
    validation: str | None = None,
    settings: TreeSettings | None = None,
    label: str = "is_late",
    key: str = "shipment_id",
    max_rows: int = MAX_FIT_ROWS,
) -> BinnedTrees:
    """Fit the classifier; with ``validation``, the name of a boolean column,
    its true rows stop the fit early and the best number of trees is kept."""
    s = settings or deployed_settings()
    held = F.col(validation) if validation else F.lit(False)
    bounded = sampling.stratified_sample(rows, label, key, max_rows, s.seed)
    return _fit_each(_inputs(bounded, label, key, held.alias("held"), F.lit(0).alias("fit")), key, [s])[0]


def _in_large_batches(
    score: Callable[[np.ndarray], np.ndarray], batches: Iterator[tuple[pd.Series, ...]], rows: int
) -> Iterator[pd.Series]:
    """``score`` of all rows in their order, called on about ``rows`` rows at a time."""
    waiting, size = [], 0
    for columns in batches:
        waiting.append(np.column_stack(columns))
        size += len(waiting[-1])
        if size >= rows:
            yield pd.Series(score(np.concatenate(waiting)))
            waiting, size = [], 0
    if waiting:
        yield pd.Series(score(np.concatenate(waiting)))


def late_probability(model: BinnedTrees, df: DataFrame, dp: int | None = 4) -> DataFrame:
    """Add ``late_probability``: the model's probability of the late class."""
    ship_package(df.sparkSession)
    small = model.compact()

    @F.pandas_udf("double")
    def probability(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        return _in_large_batches(small.probability, batches, ROWS_AT_ONCE)

    p = probability(*[F.col(c).cast("double") for c in MODEL_FEATURES])
    return df.withColumn("late_probability", p if dp is None else round_even(p, dp))


def importance_table(spark, model: BinnedTrees, top: int = 10) -> DataFrame:
    """The ``top`` features by importance, ranked; ties keep feature order."""
    ranked = sorted(zip(MODEL_FEATURES, model.importances), key=lambda x: -x[1])[:top]
    rows = [(i, name, value) for i, (name, value) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def _metrics_by_fit(models: list[BinnedTrees], rows: DataFrame) -> dict[int, dict]:
    """Metrics of each model on the rows whose ``fit`` is its place, by place."""
    small = [m.compact() for m in models]

    def by_fit(x: np.ndarray) -> np.ndarray:
        fit, out = x[:, 0].astype(int), np.zeros(len(x))
        for place in np.unique(fit):
            own = fit == place
            out[own] = small[place].probability(x[own, 1:])
        return out

    @F.pandas_udf("double")
    def probability(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        # the models share a batch, so it holds enough rows for several
        return _in_large_batches(by_fit, batches, ROWS_AT_ONCE * min(len(small), 5))

    scored = rows.select("fit", "label", probability("fit", *MODEL_FEATURES).alias("p"))
    return {r["fit"]: r.asDict() for r in evaluation.metrics_by_group(scored, "fit", "p", "label").collect()}


def backtest(
    rows: DataFrame,
    settings: TreeSettings | None = None,
    label: str = "is_late",
    key: str = "shipment_id",
    max_rows: int = MAX_FIT_ROWS,
) -> list[dict]:
    """Train on the past and test on each calendar year of ``scheduled_date``.

    A year's model learns from the rows whose ``scheduled_date`` and
    ``actual_date`` lie before the year, a tenth of them held out to stop the
    fit.  All years are fitted side by side.  Years whose past lacks one of the
    outcomes have no result."""
    s = settings or deployed_settings()
    year = F.year("scheduled_date")
    known_from = F.greatest(year, F.year("actual_date")) + 1  # first year that may learn from the row
    dated = rows.withColumns({"_year": year, "_known_from": F.when(F.col("actual_date").isNotNull(), known_from)}).filter("_year is not null")
    years, train_counts, parts = [], [], []
    for (test_year,) in sorted(map(tuple, dated.select("_year").distinct().collect())):
        past = dated.filter(F.col("_known_from") <= test_year)
        sizes = sampling.class_sizes(past, label)
        if len(sizes) == 2:
            bounded = sampling.stratified_sample(past, label, key, max_rows, s.seed)
            held = F.pmod(F.xxhash64(F.col(key), F.lit(s.seed)), F.lit(10)) == 0
            parts.append(_inputs(bounded, label, key, held.alias("held"), F.lit(len(years)).alias("fit")))
            years.append(test_year)
            train_counts.append(sum(sizes.values()))
    if not years:
        return []
    models = _fit_each(reduce(DataFrame.unionByName, parts), key, [s] * len(years))
    place = F.array_position(F.array(*map(F.lit, years)), F.col("_year")).cast("int") - 1
    tested = _inputs(dated.filter(F.col("_year").isin(years)), label, key, place.alias("fit"))
    results = _metrics_by_fit(models, tested)
    return [{"test_year": y, "train_shipments": n} | results[i] for i, (y, n) in enumerate(zip(years, train_counts))]


def fit_calibration(scored: DataFrame, score: str = "late_probability", label: str = "is_late") -> tuple[list[float], list[float]]:
    """The never-decreasing function of the score that is nearest to the labels in
    squares, as the points between which it runs linearly.

    Rows of the same score are averaged before the fit."""
    points = scored.groupBy(F.col(score).alias("score")).agg(F.avg(label).alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="n").fit(points)
    return model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()


def calibrated(scores: DataFrame, calibration: tuple[list[float], list[float]], score: str = "late_probability") -> DataFrame:
    """Add ``calibrated_probability``; beyond the first and last point it stays constant."""

    @F.pandas_udf("double")
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series(np.interp(values, *calibration))

    return scores.withColumn("calibrated_probability", apply(score))


def fold_metrics(
    rows: DataFrame,
    settings: TreeSettings | None = None,
    k: int = 5,
    label: str = "is_late",
    key: str = "shipment_id",
    max_rows: int = MAX_FIT_ROWS,
) -> list[dict]:
    """Cross-validation over the column ``fold``: for each fold, fit on the
    other folds and score all rows of the fold.  ``max_rows`` bounds the rows
    that the fits share."""
    return compare_settings(rows, [settings or TreeSettings()], k, label, key, max_rows)[0]


def compare_settings(
    rows: DataFrame,
    settings: list[TreeSettings],
    k: int = 5,
    label: str = "is_late",
    key: str = "shipment_id",
    max_rows: int = MAX_FIT_ROWS,
) -> list[list[dict]]:
    """``fold_metrics`` of each of ``settings``.  All fits are tasks of one Spark
    job, and another one scores all rows under every setting."""
    places = F.sequence(F.lit(0), F.lit(k * len(settings) - 1))
    others = F.explode(F.filter(places, lambda fit: fit % k != F.col("fold")))
    bounded = sampling.stratified_sample(rows, label, key, max_rows, settings[0].seed)
    fits = [s for s in settings for _ in range(k)]
    models = _fit_each(_inputs(bounded, label, key, F.lit(False).alias("held"), others.alias("fit")), key, fits)

    held_out = F.explode(F.filter(places, lambda fit: fit % k == F.col("fold")))
    by_fit = _metrics_by_fit(models, _inputs(rows, label, key, held_out.alias("fit")))
    return [[{"fold": str(i)} | {m: by_fit[j * k + i][m] for m in METRICS} for i in range(k)] for j in range(len(settings))]


def summarise_folds(per_fold: list[dict]) -> list[dict]:
    """Fold rows plus their mean and population standard deviation (4 decimals)."""
    out = list(per_fold)
    for stage in ("mean", "std"):
        row = {"fold": stage}
        for name in METRICS:
            vals = [r[name] for r in per_fold if r[name] is not None]
            if not vals:
                row[name] = None
                continue
            mean = sum(vals) / len(vals)
            value = mean if stage == "mean" else math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
            row[name] = round(value, 4)
        out.append(row)
    return out
