"""Removal of lines that many documents repeat.

What is known about lines is kept in levelled sorted runs: tables of line
hashes, each sorted and in buckets of the hash.  A batch of documents is merged
against the runs; lines that a run settles already are left out, the others
become a run of their own.  Two runs of a level are merged into one of the next
level, so a batch meets few runs however many came before it, and no stored run
is shuffled to search or to merge it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import md5

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored, stored_in_buckets
from riskharbor.session import ship_package

#: Shorter lines, in code points, never count as repeated.
SHORTEST = 20
#: A line is repeated when so many documents hold it.
DOCUMENTS = 3
#: The ``documents`` table is taken in so many batches.
BATCHES = 8
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_hash(line: bytes, shortest: int = SHORTEST) -> bytes | None:
    """128-bit hash of a line without ASCII white space at its ends and with A-Z in lower case; None if it is short."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < shortest or (not key.isascii() and len(key.decode("utf-8", "replace")) < shortest):
        return None
    return md5(key).digest()


def document_lines(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id`` and ``line`` (its hash) of each distinct line of each row that is long enough."""
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lines = [], []
            for row, text in enumerate(batch["text"]):
                found = {line_hash(line, shortest) for line in (text.as_py() or b"").split(b"\n")} - {None}
                owners += [row] * len(found)
                lines += found
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owners, pa.int64())), pa.array(lines, pa.binary())], names=["doc_id", "line"]
            )

    return rows.mapInArrow(hashes, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, line binary")


class LineRuns:
    """Levelled sorted runs of line hashes.

    A run has a row for each ``line``: ``documents`` that hold it and ``top``,
    the largest id among them.  A line counts in full until ``needed``
    documents hold it; from then on only a larger id is recorded.
    """

    def __init__(self, needed: int = DOCUMENTS):
        self.needed = needed
        #: A level has one run or none.
        self.levels: list[DataFrame | None] = []

    def runs(self) -> list[DataFrame]:
        return [run for run in self.levels if run is not None]

    def add(self, lines: DataFrame) -> None:
        """Record a batch of ``doc_id`` and ``line``; every document must be in one batch only."""
        new = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("top"))
        for run in self.runs():
            settled = run.filter(F.col("documents") >= self.needed)
            new = new.join(settled, (new["line"] == settled["line"]) & (new["top"] <= settled["top"]), "left_anti")
        run, level = self._stored(new, 0), 0
        while level < len(self.levels) and self.levels[level] is not None:
            run, self.levels[level] = self._stored(self._merged(self.levels[level], run), level + 1), None
            level += 1
        self.levels[level : level + 1] = [run]

    @staticmethod
    def _stored(rows: DataFrame, level: int) -> DataFrame:
        return stored_in_buckets(rows, f"lines_{level}", "line", sort=True)

    @staticmethod
    def _merged(one: DataFrame, other: DataFrame) -> DataFrame:
        # a join and no union: Spark 4.1 takes a union of bucketed tables for grouped by bucket, which it is not
        documents = F.coalesce(one["documents"], F.lit(0)) + F.coalesce(other["documents"], F.lit(0))
        top = F.greatest(one["top"], other["top"])  # skips nulls
        return one.join(other, "line", "full").select("line", documents.alias("documents"), top.alias("top"))

    def repeated(self) -> DataFrame:
        """``line`` and ``top`` of all lines that enough documents hold; at least one batch must have come."""
        return reduce(self._merged, self.runs()).filter(F.col("documents") >= self.needed).select("line", "top")


def _keep_lines(shortest: int):
    def keep(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        kept, counts = [], []
        for text, hashes in zip(texts, dropped):
            lines = [] if text is None else text.split(b"\n")
            gone = set() if hashes is None else set(hashes)
            stay = [line for line in lines if line_hash(line, shortest) not in gone]
            kept.append(b"\n".join(stay))
            counts.append(len(lines) - len(stay))
        return pd.DataFrame({"text": kept, "n_dropped": counts})

    return F.pandas_udf(keep, "text binary, n_dropped long")


def drop_repeated_lines(documents: DataFrame, shortest: int = SHORTEST, needed: int = DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Drop lines that ``needed`` documents or more hold, but for those of the largest ``doc_id``.

    Returns a row for each row of ``documents``: the struct ``document`` with
    the row itself, ``text`` without the dropped lines, ``n_lines`` before
    dropping and ``n_dropped``.  A null or empty text is one empty line.  Each
    row counts as a document; rows that share the largest id all keep the line,
    and a null id is smaller than any other.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    found = document_lines(documents, shortest)
    # a task writes to one batch, so that batches add no small files
    lines = stored(found.withColumn("batch", F.spark_partition_id() % batches), "lines", partition_by="batch")
    runs = LineRuns(needed)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch))
    repeated = stored(runs.repeated(), "repeated-lines")
    # stored, so that the join can split a line that very many documents hold
    dropped = (
        lines.join(repeated, "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("top")))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set("line").alias("_dropped"))
    )
    text = F.coalesce(F.col("document.text"), F.lit(""))
    rows = documents.select(F.struct("*").alias("document"))
    joined = rows.join(dropped, F.col("document.doc_id").eqNullSafe(F.col("_id")), "left")
    ship_package(spark)
    changed = F.when(F.col("_dropped").isNotNull(), text.cast("binary"))
    return joined.withColumn("_kept", _keep_lines(shortest)(changed, F.col("_dropped"))).select(
        "document",
        F.when(F.col("_dropped").isNull(), text).otherwise(F.col("_kept.text").cast("string")).alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.col("_kept.n_dropped").alias("n_dropped"),
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with all its columns, repeated lines removed from ``text``."""
    columns = [F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns]
    return drop_repeated_lines(documents).select(*columns)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated lines does to each row of the ``documents`` table."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        F.col("document.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
