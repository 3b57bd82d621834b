"""Session helpers: recommended settings, and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))

# Settings the jobs are tuned for: adaptive execution re-plans joins and splits
# skewed partitions with real sizes, and timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make ``showroom`` importable on executors' Python workers, once per Spark context.

    Steps that run Python on executors (model calls, vector scoring) pickle
    references to this package's functions; the package is zipped from its
    installed location and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_showroom_shipped", False):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="showroom-pkg-"), "showroom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(_PACKAGE_DIR)))
    sc.addPyFile(archive)
    sc._showroom_shipped = True
