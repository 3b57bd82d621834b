"""One reusable answer per prompt, kept from the log of model calls so that no prompt is paid for twice.

The log is read as a stream, each call once.  Per endpoint and prompt the store
keeps the earliest usable answer, how many calls there were and how many of them
were usable, which merge in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.functions import text as tx
from showroom.operators import models
from showroom.plans.model_logs import EMBED_ENDPOINT
from showroom.sources import store, tables
from showroom.streaming import pipeline

PROMPT = ["endpoint", "prompt_hash"]


def _first_answer() -> Column:
    """The earliest of several answers, by call time and then reply; null if there is none."""
    return F.min_by("answer", F.when(F.col("answer").isNotNull(), F.struct("answer.called_at", "answer.reply_id"))).alias("answer")


def answered_prompts(replies: DataFrame) -> DataFrame:
    """``endpoint, prompt_hash, answer, calls, usable`` for each prompt in a log of calls.

    A chat's answer is its message, an embedding call's its vector.  Failed calls and
    bodies without one give no answer.
    """
    ok = F.col("status_code") == 200
    content = F.when(ok & F.col("endpoint").startswith("chat"), tx.completion_text(F.col("response")))
    vector = F.when(ok & (F.col("endpoint") == EMBED_ENDPOINT), tx.embedding_vector(F.col("response")))
    read = replies.select(*PROMPT, "called_at", "reply_id", content.alias("content"), vector.alias("embedding"))
    answer = F.when(F.col("content").isNotNull() | F.col("embedding").isNotNull(),
                    F.struct("called_at", "reply_id", "content", "embedding"))
    return (read.select(*PROMPT, answer.alias("answer")).groupBy(*PROMPT)
            .agg(_first_answer(), F.count(F.lit(1)).alias("calls"), F.count("answer").alias("usable")))


def merge_answers(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Two results of ``answered_prompts`` as one; calls made later never replace an answer."""
    if stored is None:
        return new
    return (stored.unionByName(new).groupBy(*PROMPT)
            .agg(_first_answer(), F.sum("calls").alias("calls"), F.sum("usable").alias("usable")))


def follow_log(spark: SparkSession, source_root: str, paths: pipeline.TierPaths, max_files: int | None = None) -> DataFrame:
    """Take calls that were logged since the last run into the store; returns the whole store.

    Each batch of the log makes one version with its number, so a batch repeated
    after a stop is taken in once.  A run without new calls writes nothing.
    """
    path = paths.table("model_answers")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        done = store.latest_version(session, path)
        if (done or 0) <= batch_id:
            stored = store.read_version(session, path, done) if done else None
            store.write_version(merge_answers(stored, answered_prompts(batch)), path, batch_id + 1)

    pipeline._run(tables.read_stream(spark, source_root, "model_replies", max_files=max_files)
                  .writeStream.queryName("model_answers").foreachBatch(merge)
                  .option("checkpointLocation", paths.checkpoint("model_answers"))
                  .trigger(availableNow=True).start())
    if store.latest_version(spark, path) is None:
        return answered_prompts(spark.createDataFrame([], tables.MODEL_REPLIES))
    return store.read_version(spark, path)


def reuse_answers(stored: DataFrame, endpoint: str, cache_path: str) -> None:
    """Hand the stored answers of a chat endpoint to jobs that keep theirs at ``cache_path``, which then skip those prompts."""
    models.keep_answers(stored.where(F.col("endpoint") == endpoint)
                        .select("prompt_hash", F.col("answer.content").alias("completion")), cache_path)


def model_answer_store(spark: SparkSession, source_root: str) -> DataFrame:
    """The stored answer of every prompt ever sent, with its calls; prompts without one must be asked again."""
    stored = follow_log(spark, source_root, pipeline.TierPaths(store.job_dir(spark, "model_answers")))
    return stored.select(*PROMPT, "answer.reply_id", "answer.content", "answer.embedding", "calls",
                         F.greatest(F.col("usable") - 1, F.lit(0)).alias("repaid_calls"))


# DuckDB SQL stating the stored answer of every prompt.
ANSWER_STORE_SQL = """
WITH r AS (SELECT *,
    CASE WHEN status_code = 200 AND starts_with(endpoint, 'chat') AND json_valid(response)
         THEN json_extract_string(response, '$.choices[0].message.content') END AS content,
    CASE WHEN status_code = 200 AND endpoint = 'embed-text' AND json_valid(response)
         THEN try_cast(json_extract(response, '$.data[0].embedding') AS FLOAT[]) END AS embedding
  FROM model_replies),
u AS (SELECT *, content IS NOT NULL OR embedding IS NOT NULL AS usable FROM r),
first AS (SELECT DISTINCT ON (endpoint, prompt_hash) * FROM u WHERE usable ORDER BY endpoint, prompt_hash, called_at, reply_id),
calls AS (SELECT endpoint, prompt_hash, count(*) AS calls, greatest(count(*) FILTER (WHERE usable) - 1, 0) AS repaid_calls
          FROM u GROUP BY ALL)
SELECT c.endpoint, c.prompt_hash, f.reply_id, f.content, f.embedding, c.calls, c.repaid_calls
FROM calls c LEFT JOIN first f ON c.endpoint = f.endpoint AND c.prompt_hash = f.prompt_hash
"""
