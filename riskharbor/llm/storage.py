"""Intermediate tables in the cluster's shared folder.

A table that several steps read is written once as Parquet and read back: the
work is not repeated, the lineage is cut, and a lost executor costs only the
tasks it ran.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskharbor.sources.warehouse import shared_folder


def stored(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the shared store and return the stored rows."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/riskharbor-llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, label: str, key: str, sort: bool = False) -> DataFrame:
    """As ``stored``, in as many buckets of ``key`` as shuffles have partitions; joins on it need not shuffle these rows.

    The catalog knows the table only while it is written and opened."""
    spark = df.sparkSession
    name = f"{label}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{shared_folder(spark)}/riskharbor-llm/{name}"
    writer = df.write.option("path", path).option("compression", "zstd").bucketBy(buckets, key)
    (writer.sortBy(key) if sort else writer).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files are in a folder of its own and stay
    return table


def text_key(text: str = "text") -> F.Column:
    """64-bit key of a text; together with the document's id it names a row."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def matching_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of ``documents`` named in ``decisions``, each as a struct ``document``.

    ``decisions`` holds ``doc_id`` and ``text_key``, one row for each pair; its
    columns follow the struct.  Null ids match each other.
    """
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("_id"), text_key().alias("_key"))
    same = rows["_id"].eqNullSafe(decisions["doc_id"]) & (rows["_key"] == decisions["text_key"])
    return rows.join(decisions, same).drop("_id", "_key")
