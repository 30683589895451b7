"""Stored tables: a folder of Parquet tables under the cluster's shared folder.

Jobs write their outputs here and read them back, which also cuts long
lineages: a downstream job starts from the written files, not from a replay of
every upstream step.  The folder is taken from the session's
``spark.checkpoint.dir`` (a shared file system on a cluster); only when the
session names none, as in a local run, a fresh local folder is made and set
as the checkpoint folder.

Tables last as long as one application unless the session setting
``spark.riskharbor.warehouse`` names a root folder for them.  Replacing a table
writes a new version beside the old one and then records it, so other jobs
read either the whole old table or the whole new one.  Old versions stay until
the owner of the folder removes them.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


ROOT_SETTING = "spark.riskharbor.warehouse"
VERSIONS_SCHEMA = "name string, version string"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        if not spark.conf.get("spark.master", "local").startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="riskharbor-")
        try:
            spark.sparkContext.setCheckpointDir(folder)
        except Exception:
            spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def absent(new: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose ``key`` is not in ``stored``."""
    return new.join(stored.select(key), on=key, how="left_anti").select(*new.columns)


class Warehouse:
    """A set of named Parquet tables under one root folder: ``root``, else the
    one that the session names, else a fresh one.  An instance sees the
    versions that were current when it first looked, and its own."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = root or spark.conf.get(ROOT_SETTING, None)
        self.root = (root or f"{shared_folder(spark)}/riskharbor/run-{uuid.uuid4().hex}").rstrip("/")
        # a fresh folder holds no versions yet
        self._versions: dict[str, str] | None = None if root else {}

    def within(self, name: str) -> "Warehouse":
        """A warehouse of its own in a folder of this one."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def _current_versions(self) -> dict[str, str]:
        if self._versions is None:
            log = self.spark.read.schema(VERSIONS_SCHEMA).option("recursiveFileLookup", "true")
            try:
                latest = log.parquet(f"{self.root}/table_versions").groupBy("name").agg(F.max("version")).collect()
            except AnalysisException:  # no table was replaced here yet
                latest = []
            self._versions = dict(map(tuple, latest))
        return self._versions

    def path(self, name: str) -> str:
        """Folder of the table's current version."""
        return f"{self.root}/{name}/{self._current_versions().get(name, 'first')}"

    def exists(self, name: str) -> bool:
        """True when the table's folder exists (it may hold no rows)."""
        try:
            self.spark.read.schema("_probe int").parquet(self.path(name)).columns
            return True
        except Exception:
            return False

    def read(self, name: str, schema: str | T.StructType | None = None) -> DataFrame:
        """The stored rows; with ``schema`` an empty table reads as no rows."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def ensure(self, name: str, schema: str | T.StructType) -> DataFrame:
        """Create an empty table with ``schema`` when it does not exist yet."""
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))
        return self.read(name)

    def overwrite(self, df: DataFrame, name: str, partition_by: str | None = None, bucket_by: str | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the stored rows.

        A table ``bucket_by`` a key takes in new keys without a shuffle of its
        rows; it has as many buckets as shuffles have partitions now."""
        versions = self._current_versions()
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        if bucket_by:
            version += f"-b{self.spark.conf.get('spark.sql.shuffle.partitions')}"
            with self._opened(f"{self.root}/{name}/{version}", df.schema, bucket_by) as table:
                df.select(*self.spark.table(table).columns).write.insertInto(table)
        else:
            df.write.parquet(f"{self.root}/{name}/{version}", partitionBy=partition_by)
        entry = self.spark.createDataFrame([(name, version)], VERSIONS_SCHEMA)
        entry.coalesce(1).write.parquet(f"{self.root}/table_versions/{version}")
        versions[name] = version
        return self.read(name)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: str) -> None:
        """Replace only the partitions present in ``df``; other partitions stay."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(self.path(name))
        )

    def append(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    @contextmanager
    def _opened(self, path: str, schema: T.StructType, key: str) -> Iterator[str]:
        """Name of a table over the buckets in ``path``, which the catalog knows only meanwhile."""
        table, buckets = f"opened_{uuid.uuid4().hex}", path.rpartition("-b")[2]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")  # the files stay, as they have a location of their own

    def insert_if_absent(self, new: DataFrame, name: str, key: str) -> DataFrame:
        """Append the rows of ``new`` whose ``key`` is not stored yet.

        ``new`` must hold one row per key.  Running it again with the same
        input adds nothing.
        """
        if re.search(r"-b\d+$", self.path(name)):
            with self._opened(self.path(name), self.read(name).schema, key) as table:
                absent(new, self.spark.table(table), key).write.insertInto(table)
            return self.read(name)
        if self.exists(name):
            new = absent(new, self.read(name), key)
        return self.append(new, name)

    def ensure_base_tables(self, schemas: dict[str, T.StructType]) -> None:
        """Create every missing base table empty, with its fixed schema."""
        for name, schema in schemas.items():
            self.ensure(name, schema)

    def count_rows(self, name: str) -> DataFrame:
        return self.read(name).agg(F.count(F.lit(1)).alias("row_count"))
