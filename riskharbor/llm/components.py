"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each ``a`` to the smallest of them (``a`` included)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    smallest = stored(smallest, "smallest")  # so that the join can split a node with very many neighbours
    joined = edges.join(smallest, "a")
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node.

    ``edges`` holds pairs of integers ``a`` and ``b``, in any direction and
    repeated at will.  Returns ``node`` and ``root`` for every node that an
    edge to another node names, except the roots themselves.  Each round
    links larger neighbours, then smaller ones, to the smallest neighbour; the
    edges end as stars around the roots after a logarithmic number of rounds.
    """
    down = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = stored(down(edges), "edges")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both_ways = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = down(_to_smallest(both_ways, larger_only=True))
        current = stored(down(_to_smallest(large, larger_only=False)), "edges")
