"""Classification metrics of late-delivery predictions.

All metrics come from counts per distinct score, so rows are scored and
grouped once.  The ROC AUC is the Mann-Whitney statistic with ties counting
one half: scores are ranked within buckets of their value, and cumulative
negative counts over the (small) bucket table place the buckets, so no
window ever holds all rows in one task.  The bucket table is made from the
ranked scores themselves; a join to it would compute every prediction again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskharbor.functions import round_even

SCORE_BUCKETS = 1 << 16


def _outcomes(scored: DataFrame, score: str, label: str, *group: str, threshold: float = 0.5) -> DataFrame:
    """Per ``group`` (one row without): confusion counts at ``threshold``,
    ``rows``, ``positives`` and ``roc_auc``."""
    s = F.col(score).cast("double")
    per_score = scored.groupBy(*group, s.alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    bucket = F.floor(F.least(F.greatest(F.col("s"), F.lit(0.0)), F.lit(1.0)) * F.lit(float(SCORE_BUCKETS)))
    within = Window.partitionBy(*group, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("b", bucket).withColumn("below", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    above = F.col("s") > threshold
    outcomes = {"tp": ("pos", above), "fp": ("neg", above), "tn": ("neg", ~above), "fn": ("pos", ~above)}
    per_bucket = ranked.groupBy(*group, "b").agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.col("pos") * (F.col("below") + F.lit(0.5) * F.col("neg"))).alias("wins"),
        *[F.sum(F.when(where, F.col(count))).alias(name) for name, (count, where) in outcomes.items()],
    )
    lower = Window.partitionBy(*group).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_bucket.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return placed.groupBy(*group).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name) for name in outcomes],
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("positives"),
        F.when(pairs > 0, F.sum(F.col("wins") + F.col("pos") * F.col("below")) / pairs).alias("roc_auc"),
    )


def roc_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """One row with ``roc_auc``: P(score of a random positive > score of a random
    negative), ties counting one half; null when a class is empty."""
    return _outcomes(scored, score, label).select("roc_auc")


def confusion_counts(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row with tp, fp, tn, fn."""
    y, p = F.col(label) == 1, F.col(predicted) == 1
    return scored.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_metrics(scored: DataFrame, score: str, label: str, threshold: float = 0.5, dp: int = 4) -> DataFrame:
    """Accuracy, precision, recall, F1 (positive class) and ROC AUC, ``dp`` decimals.

    Undefined precision, recall or F1 count as 0.
    """
    return _outcomes(scored, score, label, threshold=threshold).select(*_metric_columns(dp))


def _metric_columns(dp: int) -> list:
    """The five metrics from the columns of ``_outcomes``."""
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = F.when(precision + recall > 0, F.lit(2.0) * precision * recall / (precision + recall)).otherwise(0.0)
    total = tp + fp + tn + fn
    return [
        round_even(F.when(total > 0, (tp + tn) / total), dp).alias("accuracy"),
        round_even(precision, dp).alias("precision"),
        round_even(recall, dp).alias("recall"),
        round_even(f1, dp).alias("f1"),
        round_even(F.col("roc_auc"), dp).alias("roc_auc"),
    ]


def metrics_by_group(scored: DataFrame, group: str, score: str, label: str, threshold: float = 0.5, dp: int = 4) -> DataFrame:
    """Per value of ``group``: ``rows``, ``positives`` and the metrics of
    ``classification_metrics``."""
    outcomes = _outcomes(scored, score, label, group, threshold=threshold)
    return outcomes.select(group, "rows", "positives", *_metric_columns(dp))


def confusion_matrix(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    """Four rows, one per (actual, predicted), zero counts included."""
    c = confusion_counts(scored, label, predicted)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return c.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("count"))
                      for a, p, n in cells])
        ).alias("c")
    ).select("c.actual", "c.predicted", "c.count")


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and the
    macro and weighted averages (unrounded); undefined ratios count as 0."""
    wide = confusion.agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0))
            .cast("double")
            .alias(n)
            for a, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")

    def per_class(hit, false_pos, false_neg):
        prec = _ratio(hit, hit + false_pos)
        rec = _ratio(hit, hit + false_neg)
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
        return prec, rec, f1, (hit + false_neg)

    p0, r0, f0, s0 = per_class(tn, fn, fp)
    p1, r1, f1_, s1 = per_class(tp, fp, fn)
    total = s0 + s1
    acc = _ratio(tp + tn, total)

    def row(label, prec, rec, f1, support):
        return F.struct(
            F.lit(label).alias("label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = [
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, total),
        row(
            "weighted avg",
            _ratio(p0 * s0 + p1 * s1, total),
            _ratio(r0 * s0 + r1 * s1, total),
            _ratio(f0 * s0 + f1_ * s1, total),
            total,
        ),
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
