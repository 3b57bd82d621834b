"""Summing up more texts than one prompt can hold, in rounds.

Texts of a key are taken in order, some at a time, and each lot is summed up by
one model call.  The answers are the texts of the next round, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showroom.functions import text as tx
from showroom.operators import models

TEXTS_PER_PROMPT = 50


def numbered(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key, text, place``: the place from 0 of each text among those of its key, in order of code points.

    Rows are sorted over all tasks, and each task only counts its own, so a key with
    most of the texts is spread like any other.
    """
    sorted_rows = texts.select(key, text).repartitionByRange(key, text).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = sorted_rows.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(key, "_part").orderBy(text))
    return (sorted_rows.withColumn("_inside", inside).join(starts, [key, "_part"])
            .select(key, text, (F.col("_start") + F.col("_inside") - 1).alias("place")))


def sum_up(texts: DataFrame, key: str, text: str, question: Column, backend, cache_path: str, max_tokens: int = 256,
           per_prompt: int = TEXTS_PER_PROMPT) -> DataFrame:
    """``key, texts, rounds, prompts, summary`` for each key: its distinct texts summed up by the model.

    ``question`` is what follows the texts of a prompt and may use the key.  Null keys
    and texts take no part.  A lot whose call fails gives no summary for its key.
    """
    plain = texts.select(key, text).where(F.col(key).isNotNull() & F.col(text).isNotNull()).distinct()
    left = numbered(plain, key, text).withColumnRenamed(text, "_text")
    done, counted, number = None, None, 0
    while True:
        number += 1
        lots = (left.groupBy(key, F.floor(F.col("place") / per_prompt).alias("place"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "_text"))).alias("_lot"), F.count(F.lit(1)).alias("_texts")))
        prompt = F.concat(F.array_join(F.transform("_lot", lambda t: F.coalesce(t["_text"], F.lit(""))), "\n"), question)
        asked = lots.select(key, "place", "_texts", F.exists("_lot", lambda t: t["_text"].isNull()).alias("_failed"),
                            F.array(tx.message("user", prompt)).alias("messages"))
        answered = (models.generate_once(asked, backend, cache_path, "messages", 0.0, max_tokens)
                    .select(key, "place", "_texts", F.when(~F.col("_failed"), F.col("completion")).alias("_text")).checkpoint())
        of_round = answered.groupBy(key).agg(F.count(F.lit(1)).alias("_lots"), F.sum("_texts").alias("_texts"),
                                             F.first("_text").alias("_answer"))
        round_ = of_round.select(key, F.lit(number).alias("_round"), "_lots", "_texts", F.when(F.col("_lots") == 1, F.col("_answer")).alias("_answer"))
        done = round_ if done is None else done.unionByName(round_)
        more = of_round.where("_lots > 1").select(key)
        if more.isEmpty():
            break
        left = answered.join(more, key, "left_semi").select(key, "_text", "place")
    return done.groupBy(key).agg(
        F.max(F.when(F.col("_round") == 1, F.col("_texts"))).alias("texts"), F.max("_round").cast("int").alias("rounds"),
        F.sum("_lots").alias("prompts"), F.max_by("_answer", "_round").alias("summary"))
