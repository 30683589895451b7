"""Exact, reproducible stratified splits and folds.

A row's place depends only on the seed and its key: rows are ordered within
their class by ``xxhash64(seed, key)``.  The rank of every row is computed in
two levels so no task holds a whole class: the hash range is cut into
buckets, counts per (class, bucket) form a small table whose running sums
give each bucket's starting rank, and rows are numbered within their bucket.
``randomSplit`` and ``sampleBy`` are avoided because their result depends on
partitioning and their sizes are only approximate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_BUCKET = 500_000
MIN_BUCKET_BITS = 8
MAX_BUCKET_BITS = 20


def bucket_bits(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hash-prefix bits so a (class, bucket) holds about ``rows_per_bucket`` rows."""
    need = max(1, math.ceil(rows / rows_per_bucket))
    return min(MAX_BUCKET_BITS, max(MIN_BUCKET_BITS, math.ceil(math.log2(need))))


def _per_class(label: str, sizes: dict):
    """The value that ``sizes`` has for the row's class, else 0."""
    size = F.lit(0)
    for c, n in sizes.items():
        size = F.when(F.col(label).eqNullSafe(F.lit(c)), F.lit(n)).otherwise(size)
    return size


def stratified_rank(
    df: DataFrame, label: str, key: str, seed: int, salt: str = "", rows: int | None = None, first: dict | None = None
) -> DataFrame:
    """Add ``_rank`` (0-based position within the row's class in hash order).

    ``rows`` (the input size, when known) sets how many hash buckets split
    each class, so a numbering window never holds more than about
    ``ROWS_PER_BUCKET`` rows.  With ``first``, a number of rows per class, only
    the buckets that hold those first rows are numbered and returned."""
    bits = bucket_bits(rows if rows is not None else 0)
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(key))
    ranked = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = ranked.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    starts = counts.select(
        label,
        "_b",
        F.coalesce(
            F.sum("_bn").over(Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    if first is not None:
        starts = starts.filter(F.col("_start") < _per_class(label, first))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    # the broadcast table has one row per class and bucket, and spares the rows a shuffle
    return (
        ranked.join(F.broadcast(starts), on=[label, "_b"], how="inner")
        .withColumn("_rank", F.col("_start") + F.row_number().over(within) - 1)
        .drop("_h", "_b", "_start")
    )


def allocate(total: int, shares: dict, fraction: float) -> dict:
    """Whole-row counts per class summing to ``total``, each within one row of
    ``fraction`` x its class size (largest remainder first)."""
    exact = {c: fraction * n for c, n in shares.items()}
    alloc = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(alloc.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - alloc[c]), str(c)))[: max(left, 0)]:
        alloc[c] += 1
    return alloc


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class; one row per class reaches the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(
    df: DataFrame, label: str, key: str, seed: int = 42, test_fraction: float = 0.2, validation_fraction: float = 0.1
) -> DataFrame:
    """Add ``split``: ``test`` (ceil(0.2 n) rows), ``validation`` (ceil(0.1 m)
    of the m other rows) or ``train``; each class's share in each part is
    within one row of proportional."""
    sizes = class_sizes(df, label)
    n = sum(sizes.values())
    test = allocate(math.ceil(test_fraction * n), sizes, test_fraction)
    rest = {c: sizes[c] - test[c] for c in sizes}
    val = allocate(math.ceil(validation_fraction * sum(rest.values())), rest, validation_fraction)
    ranked = stratified_rank(df, label, key, seed, rows=n)
    t_col = F.lit(0)
    v_col = F.lit(0)
    for c in sizes:
        t_col = F.when(F.col(label) == F.lit(c), F.lit(test[c])).otherwise(t_col)
        v_col = F.when(F.col(label) == F.lit(c), F.lit(val[c])).otherwise(v_col)
    split = (
        F.when(F.col("_rank") < t_col, F.lit("test"))
        .when(F.col("_rank") < t_col + v_col, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn("split", split).drop("_rank")


def split_again(df: DataFrame, splits: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Add the ``split`` that ``stratified_split`` gave to the rows of ``splits``,
    which has each row of ``df`` by a key of its own.

    Each part is a range of a class's hash order, so its last row tells where
    it ends, and the rows of ``df`` need no join."""
    place = F.struct(F.xxhash64(F.lit(int(seed)), F.lit(""), F.col(key)).alias("h"), F.col(key).alias("key"))
    # the key of the last row only settles equal hashes
    last = splits.groupBy(label, "split").agg(F.max(place).alias("last")).collect()
    split = F.lit("train")
    for part in ("validation", "test"):
        for r in last:
            if r["split"] == part:
                end = F.struct(F.lit(r["last"]["h"]).alias("h"), F.lit(r["last"]["key"]).cast(df.schema[key].dataType).alias("key"))
                split = F.when(F.col(label).eqNullSafe(F.lit(r[label])) & (place <= end), F.lit(part)).otherwise(split)
    return df.withColumn("split", split)


def stratified_sample(df: DataFrame, label: str, key: str, rows: int, seed: int = 42) -> DataFrame:
    """All rows when there are at most ``rows``, else that many, with each
    class's share within one row of proportional."""
    sizes = class_sizes(df, label)
    n = sum(sizes.values())
    if n <= rows:
        return df
    keep = allocate(rows, sizes, rows / n)
    ranked = stratified_rank(df, label, key, seed, salt="sample", rows=n, first=keep)
    return ranked.filter(F.col("_rank") < _per_class(label, keep)).drop("_rank")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 0..k-1: rows of each class dealt round-robin in hash
    order, so a class's fold sizes differ by at most one."""
    ranked = stratified_rank(df, label, key, seed, salt="fold", rows=df.count())
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")
