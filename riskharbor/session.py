"""Spark session settings suited to these jobs, for local runs and tests.

On a cluster the session comes from the platform; the jobs do not rely on
these settings, they only make local runs quick and deterministic.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "riskharbor") -> SparkSession:
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Grouped pandas functions are pickled by reference to their module, so
    executors need the package.  When it is not installed there, a zip of it
    is added to the session once (the zip is written to a fresh temporary
    folder made here).
    """
    import os
    import tempfile
    import zipfile

    try:
        key = spark.sparkContext.applicationId
    except Exception:
        key = str(id(spark))
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="riskharbor-pkg-")
    archive = os.path.join(folder, "riskharbor.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(key)
