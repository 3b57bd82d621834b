"""The store of model answers: compared with SQL, over several deliveries of the log, and as a source for jobs."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, duckdb_rows
from showroom.functions import text as tx
from showroom.operators import models
from showroom.plans import answers
from showroom.sources import store, tables

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert as_multiset(answers.model_answer_store(spark, folder).collect()) == as_multiset(duckdb_rows(folder, answers.ANSWER_STORE_SQL))


def call(reply_id, hour, prompt, text, endpoint="chat-describe", status=200):
    """A made-up logged call; its body is empty without a text."""
    body = text and json.dumps({"choices": [{"message": {"content": text}}]})
    return (reply_id, T0 + timedelta(hours=hour), endpoint, prompt, status, 5, body)


def test_jobs_skip_logged_prompts(spark, scratch):
    chat = models.ExtractiveChat()
    rows = spark.createDataFrame([(i, f"words of {i}") for i in range(4)], "id long, t string").select(
        "id", tx.chat_messages("sys", F.col("t")).alias("messages"))
    hashes = {r.id: r.h for r in rows.select("id", models.prompt_hash(chat, "messages", 0.0, 9).alias("h")).collect()}
    log = spark.createDataFrame([call(i, i, hashes[i], f"logged {i}" if i != 2 else None) for i in range(3)], tables.MODEL_REPLIES)
    answers.reuse_answers(answers.answered_prompts(log), "chat-describe", f"{scratch}/kept")
    out = models.generate_once(rows, chat, f"{scratch}/kept", max_tokens=9)
    assert {r.id: r.completion for r in out.collect()} == {0: "logged 0", 1: "logged 1", 2: "words of 2", 3: "words of 3"}
