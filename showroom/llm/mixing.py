"""Mixing sources to target sizes.

Every document gets a random key from a hash, and each source is read in the
order of its keys until its budget of words is spent; a source whose budget is
above its size is read again from the start.  How much stands before a document
is a prefix sum over its source.  It is computed in levels: keys are uniform, so
their leading digits cut a source into even ranges.  Sums of ranges are summed
first, then the documents inside each range, and no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.sources import store, tables

# Ranges of one level; the two levels cut a source into the square of this.
RANGES = 512

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets of sources from their sizes: ``source, source_size`` in, with ``target`` out.

    Sources in code point order, null last, have ``weights`` in turn, and divide
    ``share`` of the total by them.  A target stops at ``most`` times the source's
    size and the others take what is left by weight.  Sources stop in the order
    of limit over weight, so one pass over running sums finds the level at which
    the rest is divided.  There is one row per source, and sources are few.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
                .withColumn("limit", most * F.col("source_size")))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    stopped = (weighted.withColumn("level", level)
               .withColumn("stops", F.col("limit") / F.col("weight") <= F.col("level")))
    # The first source that does not stop has the level that holds for all that do not.
    shared = F.min(F.when(~F.col("stops"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    target = F.when(F.col("stops"), F.col("limit")).otherwise(F.col("weight") * shared["level"])
    return stopped.select("source", "source_size", target.cast("double").alias("target"))


def take_to_targets(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Decide how often each document is taken, so that its source reaches its target.

    ``docs`` has ``source``, ``size``, ``doc_id`` and ``key`` (any hash of the row)
    and ``targets`` has ``source``, ``source_size`` and ``target``.  Adds
    ``source_size``, ``target``, ``times`` and ``taken`` (``times`` by ``size``).
    Documents are taken whole: the one at the cut is in if that brings the
    source nearer to its target.  Equal rows are interchangeable; null is a source.
    """
    def same(a: Column, b: Column) -> Column:
        return a.eqNullSafe(b)

    keyed = (docs.withColumn("order", F.xxhash64(F.lit(seed), "key", "doc_id"))
             .withColumn("range1", F.pmod(F.shiftrightunsigned("order", 55), F.lit(RANGES)))
             .withColumn("range2", F.pmod(F.shiftrightunsigned("order", 46), F.lit(RANGES)))
             .withColumn("rest", F.col("order").bitwiseAND(F.lit((1 << 46) - 1))))
    fine = keyed.groupBy("source", "range1", "range2").agg(F.sum("size").alias("sum"))
    coarse = fine.groupBy("source", "range1").agg(F.sum("sum").alias("sum"))

    def before(order: str, *groups: str) -> Column:
        window = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("sum").over(window), F.lit(0))

    coarse = coarse.select(F.col("source").alias("s1"), F.col("range1").alias("r1"),
                           before("range1", "source").alias("before1"))
    fine = fine.select("source", "range1", "range2", before("range2", "source", "range1").alias("before2"))
    starts = (fine.join(coarse, same(F.col("source"), F.col("s1")) & (F.col("range1") == F.col("r1")))
              .select(F.col("source").alias("s2"), F.col("range1").alias("q1"), F.col("range2").alias("q2"),
                      (F.col("before1") + F.col("before2")).alias("range_start")))
    inside = Window.partitionBy("source", "range1", "range2").orderBy("rest", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (keyed.withColumn("upto", F.sum("size").over(inside))
              .join(starts, same(F.col("source"), F.col("s2")) & (F.col("range1") == F.col("q1"))
                    & (F.col("range2") == F.col("q2")))
              .withColumn("upto", F.col("upto") + F.col("range_start")))
    budgets = targets.select(F.col("source").alias("s3"), "source_size", "target")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cut = F.col("target") - epochs * F.col("source_size")
    again = (F.col("upto") - F.col("size") / 2 <= cut) & (cut > 0)
    return (placed.join(budgets, same(F.col("source"), F.col("s3")))
            .withColumn("times", (epochs + again.cast("int")).cast("int"))
            .withColumn("taken", (F.col("times") * F.col("size")).cast("long"))
            .drop("order", "range1", "range2", "rest", "upto", "range_start", "s2", "q1", "q2", "s3"))


def mix(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes; see ``source_targets`` for what sources aim at.

    A null text has size 0.  A document is never taken more than twice.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("text").alias("key"))
    # Sizes are needed several times; kept beside the ids, they cost one pass over the texts.
    path = f"{store.job_dir(docs.sparkSession, 'mix')}/sizes"
    sized.write.parquet(path)
    sized = docs.sparkSession.read.schema(sized.schema).parquet(path)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return take_to_targets(sized, source_targets(sizes))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, with its own columns.

    Which documents are taken is decided on ids, sizes and hashes of texts, and texts
    are joined to the decision once.  So null ids and ids that several documents share
    are decided one by one.  Only rows equal in id, source and text are not told apart:
    if a source's target falls among them, each is in by a hash of its place, with the
    chance that gives the right number.
    """
    same = ["doc_id", "source", "key"]
    times = (mix(docs).groupBy(*same).agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("rows"))
             .where("times > 0").select(*[F.col(c).alias(f"taken_{c}") for c in same], "times", "rows"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", F.xxhash64("text").alias("key"),
                       F.xxhash64(F.monotonically_increasing_id()).alias("place"))
    equal = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in same]
    chosen = F.pmod("place", "rows") < F.pmod("times", "rows")
    copies = F.floor(F.col("times") / F.col("rows")) + chosen.cast("int")
    return (rows.join(times, equal[0] & equal[1] & equal[2]).withColumn("copies", copies.cast("int"))
            .where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix over all documents: what each source should give, and what each document does."""
    return mix(tables.read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times")
