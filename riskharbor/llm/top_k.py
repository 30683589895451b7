"""Exact search for the k highest inner products, in three phases.

The components of the vectors are divided into a few slices, and a score is
the sum of one partial score for each slice.

1. The longest vectors, a fixed share of all, list their scores with each
   query.  The k-th best of a list is reached by k rows, so the largest such
   score over all blocks is a safe cutoff.
2. A row that reaches the cutoff must reach an equal part of it in some slice,
   and no partial score exceeds the product of both slices' lengths.  With the
   cutoffs at hand, rows that fall short by their lengths are not scored at all.
3. The scores of the others decide: what stays below the cutoff goes, and each
   block passes on k rows at most, ties by the smaller id.

Queries and candidates meet in blocks of bounded size, each pair of blocks in
a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored
from riskharbor.session import ship_package

SLICES = 4
#: Rows in a block of queries and of candidates, and queries that are scored at a time.
QUERY_BLOCK, CANDIDATE_BLOCK, AT_ONCE = 1024, 8192, 128
#: Share of all rows, the longest ones, whose scores give the cutoffs.
LISTED = 1 / 16
EXACT = 2**53


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; missing ones at the end are 0."""
    rows = vectors.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    values = np.floor(rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    starts = np.cumsum(lengths) - lengths
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(starts, lengths)] = values
    return out


def _slices(width: int) -> list[slice]:
    edges = np.linspace(0, width, SLICES + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Exact integer inner products of each slice."""
    width = queries.shape[1]
    if width * max(1.0, np.abs(queries).max(initial=0)) * max(1.0, np.abs(candidates).max(initial=0)) >= EXACT:
        whole = np.frompyfunc(int, 1, 1)  # too large for doubles to be exact
        queries, candidates = whole(queries), whole(candidates)
    return [queries[:, part] @ candidates[:, part].T for part in _slices(width)]


def within_reach(queries: np.ndarray, candidates: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Positions of the candidates long enough, in some slice, for an equal part of some query's ``limit``."""
    needed = np.zeros(len(candidates), bool)
    for part in _slices(queries.shape[1]):
        lengths = [np.linalg.norm(m[:, part], axis=1) for m in (queries, candidates)]
        most = lengths[0][:, None] * lengths[1][None, :] * (1 + 1e-9)  # lengths are rounded
        needed |= ~(most * SLICES < limit).all(axis=0)
    return np.flatnonzero(needed)


def _blocks(queries: pa.Table, candidates: pa.Table, scale: int):
    """For some queries at a time: their rows and components, and the candidates' ids and components."""
    candidates = candidates.sort_by("vec_id")
    lengths = [t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False) for t in (queries, candidates)]
    width = int(max(x.max(initial=0) for x in lengths))
    ids, matrix = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], width, scale)
    for first in range(0, queries.num_rows, AT_ONCE):
        part = queries.slice(first, AT_ONCE)
        yield part, _matrix(part["vector"], width, scale), ids, matrix


def _local_cutoff(k: int, scale: int):
    def find(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found, cutoffs = [], []
        for part, asked, ids, matrix in _blocks(queries, candidates, scale):
            scores = sum(_partial_scores(asked, matrix))
            for query, row in zip(part["vec_id"].to_numpy(), scores):
                others = row[ids != query]
                if len(others) >= k:
                    best = np.partition(others, -k)[-k]
                    if best >= -(2**63):  # a lower one excludes nothing
                        found.append(query)
                        cutoffs.append(_bounded(best))
        return pa.table({"vec_id": pa.array(found, pa.int64()), "cutoff": pa.array(cutoffs, pa.int64())})

    return find


def _bounded(score) -> int:
    """The score as a 64-bit integer; larger ones count as the largest."""
    return int(min(max(int(score), -(2**63)), 2**63 - 1))


def _collect(k: int, scale: int):
    def collect(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        for part, asked, ids, matrix in _blocks(queries, candidates, scale):
            cutoff = part["cutoff"].to_numpy(zero_copy_only=False)
            limit = np.where(np.isnan(cutoff), -np.inf, cutoff)[:, None] if cutoff.dtype == float else cutoff[:, None]
            near = within_reach(asked, matrix, limit)
            ids = ids[near]
            own = part["vec_id"].to_numpy()[:, None] == ids[None, :]
            full = sum(_partial_scores(asked, matrix[near]))
            rows, columns = np.nonzero(~own & (full >= limit).astype(bool))
            values = full[rows, columns]
            order = np.lexsort((columns, -values, rows))  # candidates are in the order of their ids
            rows, columns, values = rows[order], columns[order], values[order]
            nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
            rows, columns, values = rows[nth < k], columns[nth < k], values[nth < k]
            out.append(
                pa.table({
                    "query_id": pa.array(part["vec_id"].to_numpy()[rows], pa.int64()),
                    "vec_id": pa.array(ids[columns], pa.int64()),
                    "score": pa.array([_bounded(v) for v in values], pa.int64()),
                })
            )
        return pa.concat_tables(out)

    return collect


def _meet(queries: DataFrame, candidates: DataFrame, blocks: tuple[int, int], work: Callable, schema: str) -> DataFrame:
    """Run ``work`` on every block of queries with every block of candidates."""
    of_query = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[0]))
    of_candidate = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[1]))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumn("i", of_query).withColumn("j", every(blocks[1]))
    candidates = candidates.toDF(*candidates.columns)  # queries may be rows of the same table
    right = candidates.withColumn("j", of_candidate).withColumn("i", every(blocks[0]))
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(work, schema)


def highest_scores(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``.  Components count times ``scale``, rounded down.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query has fewer rows if there are fewer others.  Rows
    without an id or a vector, or with a component that is null or not finite,
    take no part.  Of rows with the same id the smallest vector counts.
    Missing components at the end of a shorter vector are 0.  An empty table
    gives no rows; other columns play no part.
    """
    ship_package(vectors.sparkSession)
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", unusable))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("vector"))
    )
    usable = stored(usable, "vectors")
    # lengths differ by up to a thousandth more, so that equally long vectors are not all listed
    spread = 1 + F.pmod(F.xxhash64("vec_id"), F.lit(1009)) / 1_009_000
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x) * spread
    rows, asked, long = usable.agg(
        F.count(F.lit(1)), F.count_if(is_query), F.percentile_approx(length, 1 - LISTED)
    ).first()
    of_size = lambda n, size: max(1, -(-int(n) // size))
    blocks = of_size(asked, QUERY_BLOCK), of_size(rows, CANDIDATE_BLOCK)
    queries, listed = usable.filter(is_query), usable.filter(length >= F.lit(long))
    few = blocks[0], of_size(rows * LISTED, CANDIDATE_BLOCK)
    local = _meet(queries, listed, few, _local_cutoff(k, scale), "vec_id long, cutoff long")
    cutoffs = local.groupBy("vec_id").agg(F.max("cutoff").alias("cutoff"))
    with_cutoff = queries.join(cutoffs, "vec_id", "left")
    found = _meet(with_cutoff, usable, blocks, _collect(k, scale), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth row of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return highest_scores(vectors, F.col("vec_id") % 20 == 0, 20)
