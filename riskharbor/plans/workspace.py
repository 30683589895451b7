"""The chain of stored tables built from one folder of exported tables.

A ``Workspace`` reads the exports in ``data_dir`` and materialises each base
and derived table once, in dependency order: suppliers, then the bulk load
(shipments, demand signals, rejects), then the feature store.  Each table is
written to the warehouse and read back, so downstream jobs start from the
written files and their plans stay short.  Jobs that need a table ask the
workspace, which builds it only when it is not stored yet.  Jobs whose purpose
is to load or build say so with ``redo``.
"""

from __future__ import annotations

import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskharbor.operators import features as feat
from riskharbor.operators import history, ingest
from riskharbor.sources import tables
from riskharbor.sources.warehouse import ROOT_SETTING, Warehouse

# tables derived from the loaded shipments, and those of the load itself
FEATURE_STEPS = (
    "lookups", "feature_store", "model_splits", "supplier_profiles", "stand_in_anomaly_scores"
)
LOAD_STEPS = ("bulk_load", "series_features", *FEATURE_STEPS)

_LOCK = threading.RLock()
_WORKSPACES: dict[tuple, "Workspace"] = {}


def _application_id(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", str(id(spark)))


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = warehouse or Warehouse(spark)
        self._built: set[str] = set()
        self._due: set[str] = set()
        self._values: dict[str, object] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """The workspace of ``data_dir`` in this Spark application (built once)."""
        key = (_application_id(spark), data_dir, spark.conf.get(ROOT_SETTING, None))
        with _LOCK:
            ws = _WORKSPACES.get(key)
            if ws is None or ws.spark is not spark:
                ws = cls(spark, data_dir)
                _WORKSPACES[key] = ws
            return ws

    @classmethod
    def forget_all(cls) -> None:
        """Drop the record of built tables, so the next job rebuilds them."""
        with _LOCK:
            _WORKSPACES.clear()

    # -- helpers ---------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def redo(self, *steps: str) -> None:
        """Build these steps again when they are next needed."""
        with _LOCK:
            self._built.difference_update(steps)
            self._due.update(steps)

    def once(self, step: str, build, table: str | None = None) -> None:
        """Run ``build`` unless it ran before or its last ``table`` (named as
        the step by default) is stored already."""
        with _LOCK:
            if step not in self._built:
                if step in self._due or not self.warehouse.exists(table or step):
                    build()
                self._due.discard(step)
                self._built.add(step)

    def recall(self, key):
        """A value remembered by an earlier job of this workspace, or None."""
        return self._values.get(key)

    def remember(self, key, value) -> None:
        self._values[key] = value

    def table_once(self, name: str, build) -> DataFrame:
        self.once(name, build)
        return self.warehouse.read(name)

    # -- raw input ----------------------------------------------------------------
    def raw(self) -> DataFrame:
        return tables.read_order_lines(self.spark, self.data_dir)

    def events(self) -> DataFrame:
        return ingest.clean_events(self.raw())

    # -- base tables --------------------------------------------------------------
    def suppliers(self) -> DataFrame:
        """The suppliers table: created when absent, new supplier ids inserted."""

        def build():
            new = ingest.build_suppliers(self.raw()).withColumn("created_at", F.current_timestamp())
            self.warehouse.insert_if_absent(new, "suppliers", "supplier_id")

        return self.table_once("suppliers", build)

    def load(self) -> ingest.LoadResult:
        """Bulk load: reload shipments and the checked lines, which hold demand signals and rejects.

        Both are stored by date within each file, so a filter on the date skips
        most of a file."""

        def loaded() -> ingest.LoadResult:
            lines = ingest.bulk_load(self.warehouse.read("checked_lines"))
            return replace(lines, shipments=self.warehouse.read("shipments"))

        def build():
            stamp = {"signal_id": F.monotonically_increasing_id(), "created_at": F.current_timestamp()}
            lines = ingest.checked_lines(self.raw(), self.suppliers()).withColumns(stamp)
            checked = self.warehouse.overwrite(lines.sortWithinPartitions("scheduled_date"), "checked_lines")
            shipments = ingest.bulk_load(checked).shipments.withColumn("created_at", F.current_timestamp())
            self.warehouse.overwrite(shipments.sortWithinPartitions("scheduled_date"), "shipments")
            result = loaded()
            counts = ingest.table_counts(
                {
                    "suppliers": self.suppliers(),
                    "shipments": result.shipments,
                    "demand_signals": result.demand_signals,
                    "load_rejects": result.rejects,
                }
            )
            self.warehouse.overwrite(counts, "load_counts")

        self.once("bulk_load", build, "load_counts")
        return loaded()

    def shipments(self) -> DataFrame:
        return self.load().shipments.select(*ingest.SHIPMENT_COLUMNS)

    def stored_lines(self) -> DataFrame:
        """Loaded shipments with further cells of their order lines, and their late label."""
        self.load()
        return feat.late_label_features(ingest.stored_lines(self.warehouse.read("checked_lines")))

    def demand_signals(self) -> DataFrame:
        return self.load().demand_signals

    def enriched(self) -> DataFrame:
        return feat.enrich_shipments(self.shipments(), self.suppliers())

    # -- features -------------------------------------------------------------------
    def lookups(self) -> feat.FeatureLookups:
        """Fitted feature lookups, stored so scoring reuses them."""

        def build():
            counts = self.warehouse.overwrite(feat.group_counts(feat.label_shipments(self.enriched())), "group_counts")
            fitted = feat.lookups_from_counts(counts)
            self.warehouse.overwrite(fitted.category_codes, "category_codes")
            self._values.pop("lookups", None)

        self.once("lookups", build, "category_codes")
        if "lookups" not in self._values:
            codes = self.warehouse.read("category_codes")
            self._values["lookups"] = feat.lookups_from_counts(self.warehouse.read("group_counts"), codes=codes)
        return self._values["lookups"]

    def features(self) -> DataFrame:
        """The stored features (replaced on each build) plus shipment details for reports."""

        def build():
            self.warehouse.overwrite(feat.shipment_features(self.enriched(), self.lookups()), "feature_store")

        return self.table_once("feature_store", build)

    def features_when_ordered(self) -> DataFrame:
        """The features with group statistics as they were known when each shipment was ordered."""
        lines = self.stored_lines().select("shipment_id", "actual_date", "late_flag")
        return history.point_in_time_risks(self.features().join(lines, "shipment_id"))

    def feature_store(self) -> DataFrame:
        """The 28 columns of the feature store."""
        return feat.feature_store(self.features())

    def training_matrix(self) -> DataFrame:
        return feat.training_matrix(self.feature_store())
