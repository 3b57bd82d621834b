"""Reports over the log of model calls, and request bodies for an embedding endpoint.

Replies are parsed with native JSON functions; a cut-off or malformed body parses
to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.functions import text as tx
from showroom.operators.aggregate import utc_month
from showroom.sources import tables

EMBED_ENDPOINT = "embed-text"
LATENCY_QUANTILES = (0.5, 0.95, 0.99)
# Relative rank error of the approximate percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def _replies(spark: SparkSession, source_root: str) -> DataFrame:
    return tables.read_table(spark, source_root, "model_replies")


def completion_text_from_replies(spark: SparkSession, source_root: str) -> DataFrame:
    """First choice's content and finish reason of every logged chat reply."""
    chats = _replies(spark, source_root).filter(F.col("endpoint").startswith("chat"))
    return chats.select("reply_id", tx.completion_text(F.col("response")).alias("content"),
                        tx.finish_reason(F.col("response")).alias("finish_reason"))


def embedding_vectors_from_replies(spark: SparkSession, source_root: str) -> DataFrame:
    """First item's embedding and its length from every logged embedding reply."""
    embeds = _replies(spark, source_root).filter(F.col("endpoint") == EMBED_ENDPOINT)
    vec = tx.embedding_vector(F.col("response"))
    return (embeds.select("reply_id", vec.alias("embedding"))
            .withColumn("dim", F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int")))


def embedding_requests_for_texts(spark: SparkSession, source_root: str) -> DataFrame:
    """The JSON body an embedding endpoint takes, for every buyer request text."""
    requests = tables.read_table(spark, source_root, "buyer_requests")
    return requests.select("request_id", tx.embedding_request(F.col("request_text")).alias("body"))


def model_reply_failure_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Per endpoint: calls, failures, unusable bodies and calls repeating an earlier prompt."""
    replies = _replies(spark, source_root)
    usable = (F.when(F.col("endpoint") == EMBED_ENDPOINT, tx.embedding_vector(F.col("response")).isNotNull())
              .otherwise(tx.completion_text(F.col("response")).isNotNull()))
    ok = F.col("status_code") == 200
    return (replies.groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(~ok).alias("failed"),
                 F.count_if(ok & ~usable).alias("unusable"),
                 F.countDistinct("prompt_hash").alias("distinct_prompts"))
            .select("endpoint", F.col("calls").cast("long"), F.col("failed").cast("long"),
                    F.col("unusable").cast("long"), F.col("distinct_prompts").cast("long"),
                    (F.col("calls") - F.col("distinct_prompts")).cast("long").alias("repeated_calls")))


def model_latency_quantiles(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate p50, p95 and p99 call latency per endpoint and UTC month, exact call counts."""
    replies = _replies(spark, source_root)
    q = F.percentile_approx("latency_ms", list(LATENCY_QUANTILES), PERCENTILE_ACCURACY)
    return (replies.groupBy("endpoint", utc_month(F.col("called_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("endpoint", "month", F.col("calls").cast("long"),
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"),
                    F.col("_q")[2].cast("int").alias("p99")))


# DuckDB SQL stating the parsed chat replies (null for malformed or empty bodies).
COMPLETION_TEXT_SQL = """
SELECT reply_id,
       CASE WHEN json_valid(response) THEN json_extract_string(response, '$.choices[0].message.content') END AS content,
       CASE WHEN json_valid(response) THEN json_extract_string(response, '$.choices[0].finish_reason') END AS finish_reason
FROM model_replies WHERE starts_with(endpoint, 'chat')
"""

# DuckDB SQL stating the per-endpoint failure summary.
FAILURE_SUMMARY_SQL = """
WITH p AS (
  SELECT *, CASE WHEN NOT coalesce(json_valid(response), false) THEN false
                 WHEN endpoint = 'embed-text' THEN coalesce(json_type(response, '$.data[0].embedding') = 'ARRAY', false)
                 ELSE json_extract_string(response, '$.choices[0].message.content') IS NOT NULL
            END AS usable
  FROM model_replies)
SELECT endpoint, count(*) AS calls, count(*) FILTER (WHERE status_code <> 200) AS failed,
       count(*) FILTER (WHERE status_code = 200 AND NOT coalesce(usable, false)) AS unusable,
       count(DISTINCT prompt_hash) AS distinct_prompts, count(*) - count(DISTINCT prompt_hash) AS repeated_calls
FROM p GROUP BY endpoint
"""

# DuckDB SQL stating the embeddings read from logged embedding replies.
EMBEDDING_VECTORS_SQL = """
WITH e AS (SELECT reply_id,
                  CASE WHEN json_valid(response)
                       THEN try_cast(json_extract(response, '$.data[0].embedding') AS FLOAT[]) END AS embedding
           FROM model_replies WHERE endpoint = 'embed-text')
SELECT reply_id, embedding, len(embedding)::INTEGER AS dim FROM e
"""
