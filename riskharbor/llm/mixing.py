"""Mixing document sources to target weights.

Every source gets a budget of words.  A budget above the source's own size is
met by complete epochs first; the rest is a weighted sample without
replacement (Efraimidis-Spirakis): each document draws an exponential key,
scaled by its quality weight, and documents are taken in the order of their
keys until their words fill what is left of the budget.

No source is ever sorted as a whole.  Its keys fall into about as many ranges
as the square root of its document count; the ranges' sums show in which of
them the budget ends, and only that one is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskharbor.llm.storage import matching_rows, stored, text_key

WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A weight for each source: ``cycle`` repeated over the sources in code point order, null last.

    The sources are ordered in one task: they are names of collections, far
    fewer than documents.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return documents.select("source").distinct().withColumn("weight", F.get(weights, rank % len(cycle)))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Word budgets of the sources: ``share`` times all words, divided by weight.

    ``sizes`` holds ``source`` and ``source_size``.  No budget exceeds ``most``
    times its source's size; what is above goes to the others by weight.  So
    each budget is the smaller of its limit and a common level times its
    weight, and sources reach their limits in the order of limit by weight.
    Sources without a positive weight get nothing.
    """
    named = weights.select(F.col("source").alias("_source"), "weight")
    limited = (
        sizes.join(named, sizes["source"].eqNullSafe(named["_source"]), "left")
        .drop("_source")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("limit", F.when(F.col("weight") > 0, most * F.col("source_size")).otherwise(0.0))
        .withColumn("reached_at", F.when(F.col("weight") > 0, F.col("limit") / F.nullif("weight", F.lit(0.0))).otherwise(0.0))
    )
    everything = Window.partitionBy()
    up_to_here = Window.orderBy("reached_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = share * F.sum("source_size").over(everything)
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(up_to_here)
    spent = F.sum("limit").over(up_to_here) + F.col("reached_at") * open_weight
    full = limited.withColumn("total", total).withColumn("full", spent <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    level = left / F.nullif(F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", level * F.col("weight")))
    return full.select("source", "source_size", target.alias("target"))


def draw(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    most: float = 2.0,
    quality: DataFrame | None = None,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` holds ``source`` and ``weight``; ``quality`` holds ``doc_id``
    and a positive ``quality_weight`` (1 where missing), of which the largest
    counts.  Returns a row for each row of ``documents``: ``doc_id``,
    ``text_key``, ``source``, ``size`` (words divided by ASCII white space; 0
    for null), ``source_size``, ``target``, ``copies`` and ``taken``
    (``size`` times ``copies``).  Reruns agree: keys are hashes of the row and
    ``seed``, and repeated rows are taken together.  A null source is a source
    of its own; an empty table gives no rows; other columns play no part.
    """
    sized = documents.select(
        "doc_id",
        text_key().alias("text_key"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    if quality is not None:
        best = quality.groupBy("doc_id").agg(F.max("quality_weight").alias("quality_weight"))
        sized = sized.join(best, "doc_id", "left")
    else:
        sized = sized.withColumn("quality_weight", F.lit(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", F.lit(seed)), 11) + 1) / F.lit(2.0**53)
    key = -F.log(uniform) / F.coalesce("quality_weight", F.lit(1.0))
    keyed = stored(sized.withColumn("key", key).drop("quality_weight"), "keys")

    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(sizes.drop("documents"), weights, share, most)
    budgets = (
        _with_source(targets, sizes.select("source", "documents"))
        .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    budgets = stored(budgets, "budgets")

    # keys are exponential, so this spreads them evenly over the ranges
    place = F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.sqrt("documents")))
    ranged = _with_source(keyed, budgets).withColumn("range", place)
    order = F.struct("key", "doc_id", "text_key")
    sums = ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    last = (
        sums.withColumn("before", before)
        .filter("before <= rest")
        .groupBy("source")
        .agg(F.max_by(F.struct("range", "before"), "range").alias("last"))
        .select("source", "last.*")
    )
    last = stored(last.withColumnsRenamed({"range": "last_range", "before": "last_before"}), "ranges")
    in_last = _with_source(ranged, last).filter("range = last_range")
    middle = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "text_key")) - F.col("size") / 2
    # the document at the end of the budget is taken if that comes nearer to it
    ends = (
        in_last.withColumn("middle", F.col("last_before") + middle)
        .filter("middle <= rest")
        .groupBy("source")
        .agg(F.max(order).alias("end"))
    )
    cutoffs = stored(_with_source(last, ends, "left"), "cutoffs")
    sampled = (F.col("range") < F.col("last_range")) | ((F.col("range") == F.col("last_range")) & (order <= F.col("end")))
    copies = F.col("epochs") + F.when(F.coalesce(sampled, F.lit(False)) & (F.col("rest") > 0), 1).otherwise(0)
    return _with_source(ranged, cutoffs, "left").select(
        "doc_id",
        "text_key",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def _with_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns that ``by_source`` has for each source, null included."""
    named = by_source.withColumnRenamed("source", "_source")
    named = named.drop(*(set(rows.columns) & set(named.columns)))
    return rows.join(named, rows["source"].eqNullSafe(named["_source"]), how).drop("_source")


def mixed(documents: DataFrame, weights: DataFrame, share: float, most: float = 2.0, quality: DataFrame | None = None) -> DataFrame:
    """The mix itself: ``documents`` with each row as often as ``draw`` takes it."""
    drawn = draw(documents, weights, share, most, quality).select("doc_id", "text_key", "copies").distinct()
    rows = matching_rows(documents, drawn.filter("copies > 0"))
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight 2 for documents labelled good, a half for those labelled bad."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality is not null")
    return labels.select("doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("quality_weight"))


#: Weights of the sources in order, and the share of all words that the mix takes.
CYCLE, SHARE = (3, 1, 2), 1.5


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the ``documents`` table takes of each document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    drawn = draw(documents, cycled_weights(documents, CYCLE), SHARE, quality=quality_weights(spark, data_dir))
    return drawn.select("doc_id", "size", "source_size", "target", "taken", "source")
