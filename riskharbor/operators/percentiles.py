"""Exact percentiles of columns with any number of distinct values.

Spark's own ``percentile`` keeps a counter for each distinct value, which for a
continuous column is a counter for each row.  Here a quantile sketch of fixed
size first gives a narrow band around each percentile.  A second pass counts
the rows on both sides of the band and sorts only the values within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Size of the sketch: a band holds about one row in ACCURACY / 4 of its group.
ACCURACY = 100_000


def exact_percentiles(
    df: DataFrame, column: str, fractions: Sequence[float], group: str | None = None, accuracy: int = ACCURACY
) -> DataFrame:
    """Percentiles of ``column``, interpolated between neighbours, for each value of ``group``.

    Returns ``group`` (if one is given), ``n``, the number of values, and
    ``percentiles``, an array in the order of ``fractions``.  Null values do not
    count, a null group is a group, and groups without values have no row.
    """
    key = F.col(group) if group else F.lit(0)
    values = df.select(key.alias("_group"), F.col(column).cast("double").alias("_v")).filter("_v is not null")
    margin = 2.0 / accuracy
    around = [min(max(f + side, 0.0), 1.0) for f in fractions for side in (-margin, margin)]
    sketch = values.groupBy("_group").agg(F.count("_v").alias("n"), F.percentile_approx("_v", around, accuracy).alias("_q"))
    bands = sketch.select(
        F.col("_group").alias("_of"),
        "n",
        F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(float(f)).alias("f"), F.col("_q")[2 * i].alias("lo"), F.col("_q")[2 * i + 1].alias("hi"))
            for i, f in enumerate(fractions)
        ]).alias("_bands"),
    )
    # rows outside a band are counted as one part on each side, of which only the value next to the band matters
    side = F.when(F.col("_v") < F.col("b.lo"), -1).when(F.col("_v") > F.col("b.hi"), 1).otherwise(0)
    parts = (
        values.join(bands, F.col("_group").eqNullSafe(F.col("_of")))
        .select("_group", "_v", "n", F.explode("_bands").alias("b"))
        .select("_group", "n", "b.i", "b.f", side.alias("side"), "_v")
        .groupBy("_group", "n", "i", "f", "side", F.when(F.col("side") == 0, F.col("_v")).alias("inside"))
        .agg(F.count("_v").alias("rows"), F.min("_v").alias("least"), F.max("_v").alias("most"))
    )
    in_order = Window.partitionBy("_group", "i").orderBy("side", "inside").rowsBetween(Window.unboundedPreceding, 0)
    place = (F.col("n") - 1) * F.col("f")
    ranked = parts.withColumn("end", F.sum("rows").over(in_order)).withColumn("place", place)

    def at(rank):
        """The value with this rank, counted from 0."""
        held = (rank < F.col("end")) & (rank >= F.col("end") - F.col("rows"))
        return F.max(F.when(held, F.when(F.col("side") < 0, F.col("most")).otherwise(F.col("least"))))

    low, high = F.col("low"), F.col("high")
    between = (F.ceil("place") - F.col("place")) * low + (F.col("place") - F.floor("place")) * high
    found = (
        ranked.groupBy("_group", "n", "i", "place")
        .agg(at(F.floor("place")).alias("low"), at(F.ceil("place")).alias("high"))
        .select("_group", "n", "i", F.when(low == high, low).otherwise(between).alias("value"))
    )
    in_turn = F.sort_array(F.collect_list(F.struct("i", "value")))  # one for each fraction
    out = found.groupBy("_group", "n").agg(in_turn["value"].alias("percentiles"))
    return out.select(*([F.col("_group").alias(group)] if group else []), "n", "percentiles")
