"""The history of keyed records as intervals of validity, kept up to date from a feed of versions.

A version holds from its own time until the next version of its key.  Deleting
versions end an interval and are stored too, since a later delivery can bring a
version from before or after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_TO = "valid_to"


def close_intervals(versions: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``valid_to``, the time of the key's next version, or null for the last one.

    Versions are dealt by key and month, so a key with very many of them is spread
    over tasks.  The last version of a month ends when the key's next month with
    versions begins, which takes one row per key and month to find.
    """
    month = F.date_trunc("month", order)
    dated = versions.drop(VALID_TO).withColumn("_month", month)
    begins = dated.groupBy(key, "_month").agg(F.min(order).alias("_begins"))
    following = begins.select(key, "_month", F.lead("_begins").over(Window.partitionBy(key).orderBy("_month")).alias("_following"))
    within = F.lead(order).over(Window.partitionBy(key, "_month").orderBy(order))
    return (dated.join(following, [key, "_month"])
            .withColumn(VALID_TO, F.coalesce(within, "_following"))
            .select(*versions.drop(VALID_TO).columns, VALID_TO))


def new_versions(history: DataFrame | None, feed: DataFrame, key: str, order: str) -> DataFrame:
    """Versions of ``feed`` that ``history`` does not hold, each once; rows equal in key and time are copies."""
    once = feed.dropDuplicates([key, order])
    return once if history is None else once.join(history.select(key, order), [key, order], "left_anti")


def merge_history(history: DataFrame | None, new: DataFrame, key: str, order: str) -> DataFrame:
    """``history`` with ``new`` versions in it, in whatever order they arrive.

    A late version splits the interval that it falls into.  Only intervals of keys
    with new versions are worked out again.
    """
    if history is None:
        return close_intervals(new, key, order)
    touched = new.select(key).distinct()
    again = history.join(touched, key, "left_semi").drop(VALID_TO).unionByName(new.select(*history.drop(VALID_TO).columns))
    return history.join(touched, key, "left_anti").unionByName(close_intervals(again, key, order))


def valid_at(history: DataFrame, moment: Column, order: str) -> DataFrame:
    """The rows that held at a moment: begun, and not yet followed by another version."""
    return history.where((F.col(order) <= moment) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > moment)))


def holding_at(events: DataFrame, at: str, name: str, intervals: DataFrame, begin: str, end: str = VALID_TO) -> DataFrame:
    """Events joined to every interval of their ``name`` that held at time ``at``; events without one keep nulls.

    Both sides meet by name and month, so an event is compared only with what held
    in its month, and a very common name is spread over as many tasks as months.
    Intervals are ``begin`` included to ``end`` excluded, and open without an end.
    """
    last = events.agg(F.max(at)).first()[0]
    until = F.least(F.coalesce(end, F.lit(last)), F.lit(last))
    month = F.date_trunc("month", F.col(begin))
    sliced = (intervals.where(F.col(begin) <= F.lit(last))
              .withColumn("_month", F.explode(F.sequence(month, F.date_trunc("month", until), F.expr("interval 1 month")))))
    e = events.withColumn("_month", F.date_trunc("month", at)).alias("e")
    i = sliced.withColumnRenamed(name, "_name").alias("i")
    held = (F.col(f"i.{begin}") <= F.col(f"e.{at}")) & (F.col(f"i.{end}").isNull() | (F.col(f"i.{end}") > F.col(f"e.{at}")))
    return (e.join(i, (F.col(f"e.{name}") == F.col("i._name")) & (F.col("e._month") == F.col("i._month")) & held, "left")
            .select("e.*", *[F.col(f"i.{c}") for c in intervals.columns if c != name]).drop("_month"))


def last_changes(versions: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """``key, before, after, changed_at``: the latest version whose ``value`` differs from the one before; nulls are passed over."""
    previous = F.lag(value).over(Window.partitionBy(key).orderBy(order))
    changes = versions.where(F.col(value).isNotNull()).select(key, order, value, previous.alias("before")).where(F.col("before") != F.col(value))
    newest = changes.groupBy(key).agg(F.max(F.struct(F.col(order).alias("changed_at"), "before", F.col(value).alias("after"))).alias("last"))
    return newest.select(key, "last.before", "last.after", "last.changed_at")
