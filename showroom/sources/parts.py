"""Tables that grow by numbered parts, of which a reader opens only what its keys need.

Rows of a part lie in buckets by a hash of their key, so finding some keys again
reads their buckets and no others.  Eight parts are merged into one of the next
level, eight of those again, and so on.  So a table of any age has at most seven
parts of each level to read, and a row is written once per level.  Larger parts have
more buckets, which keeps a bucket about as large as before.  Merging replaces
nothing: smaller parts stay, and serve where a stop kept a merge from finishing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showroom.sources import store

MERGED = 8
FEWEST_BUCKETS = 16
MOST_BUCKETS = 1024


def level_path(path: str, level: int) -> str:
    return f"{path}_merged{level}" if level else path


def bucket_count(level: int) -> int:
    """Each count divides the next, so a key's bucket in one level tells its bucket in all smaller ones."""
    return min(FEWEST_BUCKETS * MERGED ** level, MOST_BUCKETS)


def covering(spark: SparkSession, path: str, after: int, last: int) -> list[tuple[int, int]]:
    """Level and number of the largest finished parts that hold parts ``after + 1`` to ``last``."""
    finished = [store.complete_versions(spark, path)]
    while MERGED ** len(finished) <= last - after:
        finished.append(store.complete_versions(spark, level_path(path, len(finished))))
    found = []
    while last > after:
        level = max((n for n, numbers in enumerate(finished) if last in numbers and last - MERGED ** n >= after), default=0)
        found.append((level, last))
        last -= MERGED ** level
    return found


def buckets_of(rows: DataFrame, key: str) -> set[int]:
    """The buckets that hold the keys of ``rows``, as the largest parts count them."""
    bucket = F.pmod(F.xxhash64(key), F.lit(MOST_BUCKETS)).cast("int").alias("bucket")
    return {r.bucket for r in rows.select(bucket).distinct().collect()}


def read(spark: SparkSession, path: str, schema: T.StructType, last: int, after: int = 0,
         buckets: set[int] | None = None) -> DataFrame:
    """The rows of parts ``after + 1`` to ``last``, of all buckets or of those given."""
    def part(level: int, number: int) -> DataFrame:
        rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())]))
                .parquet(f"{level_path(path, level)}/v={number:06d}"))
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(sorted({b % bucket_count(level) for b in buckets})))
        return rows.drop("bucket")

    return reduce(DataFrame.unionAll, [part(*p) for p in covering(spark, path, after, last)])


def add(rows: DataFrame, path: str, number: int, key: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store part ``number`` and merge the parts that it completes a set of; ``merge`` unites rows of one key."""
    def write(part: DataFrame, level: int) -> None:
        bucket = F.pmod(F.xxhash64(key), F.lit(bucket_count(level))).cast("int")
        # Small buckets share a task, and a bucket that is too large for one is split.
        placed = part.withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
        store.write_version(placed, level_path(path, level), number, by="bucket")

    write(rows, 0)
    level = 1
    while number % MERGED ** level == 0:
        write(merge(read(rows.sparkSession, path, rows.schema, number, number - MERGED ** level)), level)
        level += 1
