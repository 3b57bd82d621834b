"""Retrieval-augmented recommendations for whole tables of buyer texts.

Many buyers share one preference text, so every step that depends only on the
text (embedding, search, context, prompt, model call) runs once per distinct
text, keyed by the text's hash.  The per-text results are joined back to the
requests at the end; adaptive execution splits a very common text's partition
in that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.functions import text as tx
from showroom.operators import embedding as emb
from showroom.operators import models, vector

TEXT_KEY = "text_key"


def text_key(text: Column) -> Column:
    """Identity of a query text: SHA-256 of its UTF-8 bytes."""
    return F.sha2(text, 256)


def distinct_texts(requests: DataFrame, text: str) -> DataFrame:
    """One row per distinct non-null text: ``text_key, query_text``."""
    return (requests.filter(F.col(text).isNotNull())
            .select(text_key(F.col(text)).alias(TEXT_KEY), F.col(text).alias("query_text"))
            .dropDuplicates([TEXT_KEY]))


def search_texts(texts: DataFrame, index: DataFrame, k: int, payload: Sequence[str] = ("car_name", "car_MSRP"),
                 embedder=None, distinct_by: str | None = None, **blocks) -> DataFrame:
    """Top-``k`` hits per distinct text (``text_key, rank, score, Id, *payload``).

    The query vectors are checkpointed before the search, so the embedding
    model runs once per text however often the plan reads them.
    """
    vectors = emb.embed(texts.select(TEXT_KEY, "query_text"), TEXT_KEY, "query_text", embedder).checkpoint()
    return vector.knn_join(vectors, index, k, TEXT_KEY, "Id", payload, distinct_by, **blocks)


def with_payload(hits: DataFrame, index: DataFrame, columns: Sequence[str],
                 index_key: str = "Id") -> DataFrame:
    """Fetch wide index columns (descriptions) for the hits only, by key.

    Searching carries just vectors and keys through the tile shuffle; the few
    hit rows per text are then joined to the index for their payload.
    """
    return hits.join(index.select(index_key, *columns), index_key, "inner")


def hits_for(requests: DataFrame, key: str, text: str, hits: DataFrame) -> DataFrame:
    """Hits of each request, through the hash of its text."""
    keyed = requests.filter(F.col(text).isNotNull()).select(key, text_key(F.col(text)).alias(TEXT_KEY))
    return keyed.join(hits, TEXT_KEY, "inner").drop(TEXT_KEY)


def context_block(rank: Column, name: Column, description: Column) -> Column:
    return F.concat(F.lit("Car "), rank.cast("string"), F.lit(": "), tx.as_text(name), F.lit("\n"),
                    tx.as_text(description))


def assemble_context(hits: DataFrame, key: str, name: str = "car_name",
                     description: str = "automated_description") -> DataFrame:
    """One labelled context text per key: its hits in rank order, separated by a blank line."""
    blocks = F.array_sort(F.collect_list(F.struct(F.col("rank"), context_block(F.col("rank"), F.col(name),
                                                                               F.col(description)).alias("b"))))
    return (hits.groupBy(key).agg(blocks.alias("_blocks"))
            .select(key, F.array_join(F.transform("_blocks", lambda s: s["b"]), "\n\n").alias("context")))


def recommendation_prompt(context: Column, preference: Column) -> Column:
    return tx.render(tx.RECOMMENDATION_TEMPLATE, context=context, preference=preference)


def text_contexts(requests: DataFrame, text: str, index: DataFrame, k: int = 2, embedder=None, **blocks) -> DataFrame:
    """``text_key, query_text, context, cars`` for each distinct text with hits: one search per text.

    ``cars`` are the distinct names among the hits.  Checkpointed, so the search runs
    once however often the result is read.
    """
    texts = distinct_texts(requests, text)
    hits = with_payload(search_texts(texts, index, k, (), embedder, **blocks), index,
                        ("car_name", "automated_description")).checkpoint()
    cars = hits.groupBy(TEXT_KEY).agg(F.array_sort(F.collect_set("car_name")).alias("cars"))
    return (texts.join(assemble_context(hits, TEXT_KEY), TEXT_KEY).join(cars, TEXT_KEY)
            .select(TEXT_KEY, "query_text", "context", "cars").checkpoint())


def answer_texts(contexts: DataFrame, backend, cache_path: str, max_tokens: int = 128, temperature: float = 0.0) -> DataFrame:
    """Add ``recommendation`` and ``error`` to texts with their contexts: one model call per distinct prompt."""
    prompt = recommendation_prompt(F.col("context"), F.col("query_text"))
    asked = contexts.withColumn("messages", tx.chat_messages(tx.RECOMMENDATION_SYSTEM, prompt))
    return (models.generate_once(asked, backend, cache_path, "messages", temperature, max_tokens)
            .select(*contexts.columns, F.col("completion").alias("recommendation"), "error"))


RECOMMENDED = ("context", "recommendation", "error")


def recommend(requests: DataFrame, key: str, text: str, index: DataFrame, backend, cache_path: str,
              k: int = 2, max_tokens: int = 128, temperature: float = 0.0, embedder=None,
              **blocks) -> DataFrame:
    """One recommendation per request: search, context, prompt, one model call per distinct text.

    Returns ``key, buyer_preference, context, recommendation, error``.  A null
    or token-free text, or one with no hits, keeps its row with null context and
    recommendation.
    """
    answered = answer_texts(text_contexts(requests, text, index, k, embedder, **blocks), backend, cache_path,
                            max_tokens, temperature)
    return _keyed(requests, key, text).join(answered.select(TEXT_KEY, *RECOMMENDED), TEXT_KEY, "left").drop(TEXT_KEY)


def _keyed(requests: DataFrame, key: str, text: str) -> DataFrame:
    return requests.select(key, F.col(text).alias("buyer_preference"), text_key(F.col(text)).alias(TEXT_KEY))


def compare_contexts(stored: DataFrame, requests: DataFrame, key: str, text: str, contexts: DataFrame) -> DataFrame:
    """Each request's new context beside what is stored for it: ``key, buyer_preference, text_key, context, old, due``.

    ``due`` marks requests whose stored answer no longer serves: the context or the
    preference is another, or the call for it had failed.  Keys that are stored but
    have no request any more come with a null preference and context.
    """
    old = stored.select(key, F.struct("buyer_preference", *RECOMMENDED).alias("old"))
    new = (_keyed(requests, key, text).join(contexts.select(TEXT_KEY, "context"), TEXT_KEY, "left")
           .withColumn("requested", F.lit(True)))
    same = (F.col("old.context").eqNullSafe(F.col("context")) & F.col("old.error").isNull()
            & (F.col("old.buyer_preference").eqNullSafe(F.col("buyer_preference")) | F.col("context").isNull()))
    return new.join(old, key, "full").withColumn("due", ~F.coalesce(same, F.lit(False)))


def refresh_recommendations(stored: DataFrame, requests: DataFrame, key: str, text: str, index: DataFrame, backend,
                            cache_path: str, k: int = 2, max_tokens: int = 128, temperature: float = 0.0,
                            embedder=None, **blocks) -> DataFrame:
    """Bring stored recommendations in line with a new index, asking the model only where it is due.

    Returns the new table, as ``recommend`` would, with ``old`` (the stored row's
    values, null for a new request) and ``requested`` (null for a row to remove).
    """
    contexts = text_contexts(requests, text, index, k, embedder, **blocks)
    compared = compare_contexts(stored, requests, key, text, contexts).checkpoint()
    due = compared.where("due and context is not null").select(TEXT_KEY).distinct()
    answered = answer_texts(contexts.join(due, TEXT_KEY, "left_semi"), backend, cache_path, max_tokens, temperature)
    asked = answered.select(TEXT_KEY, F.struct("recommendation", "error").alias("asked"))
    given = F.when(F.col("due"), F.col("asked")).otherwise(F.struct("old.recommendation", "old.error"))
    return (compared.join(asked, TEXT_KEY, "left")
            .select(key, "buyer_preference", "context", given["recommendation"].alias("recommendation"),
                    given["error"].alias("error"), "old", "requested"))
