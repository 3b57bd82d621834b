"""What cars cost and how many were in stock at any past moment, and reports that need to know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators import history
from showroom.plans import tiers
from showroom.sources import store, tables

KEY, VERSION_TIME = "Id", "LastModifiedDate"
SPECS = [c for c in tiers.CAR_CURRENT_COLUMNS if c != VERSION_TIME]


def take_in(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Merge delivered versions into the history stored at ``path``; returns the whole history.

    A delivery that brings nothing new writes nothing.
    """
    stored = store.read_version(spark, path) if store.latest_version(spark, path) else None
    new = history.new_versions(stored, feed.drop("sync_time"), KEY, VERSION_TIME).checkpoint()
    if stored is not None and new.isEmpty():
        return stored
    return store.add_version(history.merge_history(stored, new, KEY, VERSION_TIME), path)


def live_intervals(versions: DataFrame) -> DataFrame:
    """Intervals in which a record was not deleted."""
    return versions.where(~F.coalesce("IsDeleted", F.lit(False))).select(
        *SPECS, F.col(VERSION_TIME).alias("valid_from"), history.VALID_TO)


def car_record_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Every version of every car record with the time in which it held."""
    feed = tables.read_table(spark, source_root, "car_records")
    return live_intervals(take_in(spark, feed, store.job_dir(spark, "car_history")))


# DuckDB SQL stating the validity interval of every car version, as UTC wall-clock time.
CAR_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (Id, LastModifiedDate) * FROM car_records),
i AS (SELECT *, lead(LastModifiedDate) OVER (PARTITION BY Id ORDER BY LastModifiedDate) AS next FROM v)
SELECT {", ".join(SPECS)}, timezone('UTC', LastModifiedDate) AS valid_from, timezone('UTC', next) AS valid_to
FROM i WHERE NOT IsDeleted
"""
