"""Exact deduplication of documents by recipes of content-defined chunks.

A text is cut where its own content says so (after a sentence end that follows
certain letters), so equal passages give equal chunks wherever they stand.  A
chunk's identifier is a 128-bit digest, verified by comparing the chunks
themselves: if one digest ever stands for two different chunks, all
identifiers are made anew with another salt.  After that, documents are equal
exactly when their ordered lists of identifiers are, and only these short
lists are shuffled again; long texts move once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskharbor.llm.storage import matching_rows, stored, text_key

#: A chunk has 256 to 8,192 characters and ends where a sentence or line ends after a vowel and a letter; the rest of a text is its last chunk.
CHUNK = r"(?s).{256,8192}?[aeiou]\p{L}[.!?\n]|.{1,8192}"

Digest = Callable[[F.Column, int], F.Column]


def chunk_digest(chunk: F.Column, salt: int) -> F.Column:
    """Hexadecimal 128-bit digest of a chunk under a salt."""
    return F.md5(F.concat(F.lit(f"{salt}:"), chunk))


def _chunks() -> F.Column:
    return F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(CHUNK), F.lit(0))


def verified_salt(documents: DataFrame, digest: Digest = chunk_digest) -> int:
    """First salt under which no digest stands for two different chunks."""
    chunks = documents.select(F.explode(_chunks()).alias("chunk"))
    for salt in count():
        distinct = chunks.select(digest(F.col("chunk"), salt).alias("digest"), "chunk").distinct()
        if distinct.groupBy("digest").count().filter("count > 1").isEmpty():
            return salt


def find_copies(documents: DataFrame, digest: Digest = chunk_digest) -> DataFrame:
    """Group documents whose texts are identical; a null text counts as empty.

    Returns a row for each row of ``documents``: ``doc_id``, ``text_key``,
    ``text_sha256``, ``keep_id`` (the largest id of the group, null only when
    all are), ``group_size`` and ``kept``.  Exactly one row of a group is kept,
    also when a whole row is repeated.  An empty table gives no rows; other
    columns of ``documents`` play no part.
    """
    salt = verified_salt(documents, digest)
    recipe = F.array_join(F.transform(_chunks(), lambda chunk: digest(chunk, salt)), "")
    recipes = stored(
        documents.select(
            "doc_id",
            text_key().alias("text_key"),
            F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256"),
            F.unhex(recipe).alias("recipe"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    # stored, so that the join can split a recipe that very many documents share
    groups = stored(groups.filter("group_size > 1"), "copies")
    alone = F.col("keep").isNull()
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        "text_key",
        "text_sha256",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text, all columns kept."""
    kept = find_copies(documents).filter("kept").select("doc_id", "text_key")
    repeated = Window.partitionBy("doc_id", "text_key").orderBy(F.lit(0))
    rows = matching_rows(documents, kept).withColumn("copy", F.row_number().over(repeated))
    return rows.filter("copy = 1").select("document.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups of the ``documents`` table, dropped documents included."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")
