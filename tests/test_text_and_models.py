import hashlib
import json
import threading
import time
from decimal import Decimal

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showroom.functions import text as tx
from showroom.operators import embedding as emb
from showroom.operators import models
from showroom.sources import store

SILVER_PART = T.StructType([
    T.StructField("car_MSRP", T.DecimalType(18, 2)), T.StructField("car_type", T.StringType()),
    T.StructField("car_color", T.StringType()), T.StructField("car_seats", T.IntegerType()),
    T.StructField("car_fuel_type", T.StringType()), T.StructField("car_MPG", T.IntegerType()),
    T.StructField("car_drive_train_type", T.StringType()), T.StructField("car_towing_capacity", T.IntegerType()),
    T.StructField("car_review", T.StringType()),
])


def test_spec_text_prints_none_and_keeps_literals(spark):
    rows = [(Decimal("10000000.00"), "SUV", None, 5, "Electric", None, "AWD", 0, "{x} 100% \"q\"\nline")]
    got = spark.createDataFrame(rows, SILVER_PART).select(tx.spec_text().alias("s")).first().s
    assert got == ("Price: 10000000.00, Car Type: SUV, Color: None, Number of Seats: 5, Fuel Type: Electric, "
                   "Miles-per-gallon: None, Drive Train Type: AWD, Towing Capacity: 0, "
                   "Reviews: {x} 100% \"q\"\nline")


def test_render_fills_placeholders_once(spark):
    df = spark.createDataFrame([("{preference}", None)], "context string, preference string")
    got = df.select(tx.render(tx.RECOMMENDATION_TEMPLATE, context=F.col("context"),
                              preference=F.col("preference")).alias("p")).first().p
    assert got == ("Car descriptions:\n{preference}\n\nBuyer preferences: None\n\n"
                   "Name the best car for this buyer and say why.")
    assert tx.template_fields(tx.DESCRIPTION_TEMPLATE) == ["specs"]


def test_reply_parsing(spark):
    bodies = [
        ('{"choices": [{"message": {"content": "Hi \\u00e9"}, "finish_reason": "stop"}]}', "Hi é", "stop"),
        ('{"choices": []}', None, None),
        ('{"choices": [{"message": {"content": "cut', None, None),
        (None, None, None),
        ('{"error": "x"}', None, None),
    ]
    df = spark.createDataFrame([(b,) for b, _, _ in bodies], "r string")
    got = df.select(tx.completion_text(F.col("r")).alias("c"), tx.finish_reason(F.col("r")).alias("f")).collect()
    assert [(r.c, r.f) for r in got] == [(c, f) for _, c, f in bodies]
    emb_df = spark.createDataFrame([('{"data": [{"embedding": [0.5, 1]}]}',), ("{bad",)], "r string")
    vecs = [r.v for r in emb_df.select(tx.embedding_vector(F.col("r")).alias("v")).collect()]
    assert vecs == [[0.5, 1.0], None]


def test_embedding_request_round_trips(spark):
    texts = ['say "hi"\n\\ é 🚗', None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    bodies = [r.b for r in df.select(tx.embedding_request(F.col("t")).alias("b")).collect()]
    assert [json.loads(b) for b in bodies] == [{"input": t} for t in texts]


def _brute_embed(text, dims=64):
    if text is None:
        return None
    counts = [0] * dims
    for tok in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        counts[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % dims] += 1
    return counts


def test_hashing_embedder_matches_brute_force(spark):
    # Made-up texts covering case, punctuation, accents, emoji and other scripts.
    texts = ["Red SUV, red suv!", "", "   ", None, "Café crème 2024 — très bien", "🚗🚗 fast", "日本語の車 テスト",
             "a" * 5000 + " b", "x_y-z", "Ünïcödé ΣΑΣ"]
    df = spark.createDataFrame(list(enumerate(texts)), "k long, t string")
    got = {r.k: r for r in emb.embed(df, "k", "t").collect()}
    native = {r.k: r for r in emb.embed_with_spark(df, "k", "t").collect()}
    for k, text in enumerate(texts):
        assert (native[k].embedding, native[k].norm) == (got[k].embedding, got[k].norm)
        want = _brute_embed(text)
        if want is None:
            assert got[k].embedding is None and got[k].norm is None
        else:
            assert [int(x) for x in got[k].embedding] == want
            assert abs(got[k].norm - sum(x * x for x in want) ** 0.5) < 1e-12


def test_ascii_texts_have_the_same_tokens_as_others():
    embed_texts = emb.HashingEmbedder().client()
    text = "The 4x4's MPG_rating:\t31.5, A\x1fB\x00c~D"
    plain, accented = embed_texts([text, text + " \u00e9"])
    assert plain.sum() == 11 and accented.sum() == 12
    assert (accented - plain == embed_texts(["\u00c9"])[0]).all()


def test_many_texts_are_counted_like_single_ones(monkeypatch):
    monkeypatch.setattr(emb, "CHARS_AT_ONCE", 20)
    embed_texts = emb.HashingEmbedder().client()
    texts = ["two words", "", " - ", "caf\u00e9 au lait", "a longer text than fits at once", "two words"]
    together = embed_texts(texts)
    assert together.shape == (6, 64) and together.sum(axis=1).tolist() == [2, 0, 0, 3, 7, 2]
    assert all((row == embed_texts([text])[0]).all() for row, text in zip(together, texts))


def test_a_model_that_does_not_wait_is_called_without_threads(spark):
    class Named(models.ExtractiveChat):
        def client(self):
            return lambda *args: str(threading.current_thread() is threading.main_thread())

    df = spark.range(20).coalesce(1).select(tx.chat_messages("sys", F.lit("hello")).alias("messages"))
    assert {r.completion for r in models.generate(df, Named()).collect()} == {"True"}


def test_message_lists_with_and_without_nulls():
    kind = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))
    made_up = [[{"role": "system", "content": "a"}, {"role": "user", "content": None}], [], [{"role": "user", "content": "b"}]]
    for rows in (made_up, [*made_up, None], [*made_up, [None]]):
        assert models._message_lists(pa.array(rows, kind)[1:]) == rows[1:]


def counting_chat(calls):
    """Stand-in backend that records every call in an accumulator and fails on one marker."""

    class CountingChat:
        model_id = "counting-chat"

        def client(self):
            def answer(messages, temperature, max_tokens):
                calls.add(1)
                text = messages[-1]["content"] or ""
                if "FAIL" in text:
                    raise RuntimeError("backend refused")
                return " ".join(text.split()[:max_tokens])
            return answer

    return CountingChat()


def test_generate_once_per_distinct_prompt_and_isolates_failures(spark, scratch):
    calls = spark.sparkContext.accumulator(0)
    rows = [(i, t) for i, t in enumerate(["a b c", "a b c", "a b c", "x  y\tz", "FAIL here", None])]
    df = spark.createDataFrame(rows, "id long, t string").select(
        "id", tx.chat_messages("sys", F.col("t")).alias("messages"))
    out = models.generate_once(df, counting_chat(calls), f"{scratch}/answers", max_tokens=2, retries=1)
    got = {r.id: (r.completion, r.error is not None) for r in out.collect()}
    assert got[0] == got[1] == got[2] == ("a b", False)
    assert got[3] == ("x y", False)
    assert got[4][0] is None and got[4][1]
    assert got[5] == ("", False)
    # 4 distinct prompts, the failing one tried twice.
    assert calls.value == 5
    again = models.generate_once(df, counting_chat(calls), f"{scratch}/answers", max_tokens=2, retries=0)
    assert again.count() == 6
    assert calls.value == 6  # only the failed prompt is tried again
    assert store.exists(spark, f"{scratch}/answers")


def stopping_chat():
    """Stand-in backend whose worker ends on one prompt, as if lost, after the other tasks had time to finish."""

    class StoppingChat:
        model_id = "counting-chat"

        def client(self):
            def answer(messages, temperature, max_tokens):
                if messages[-1]["content"] == "17":
                    time.sleep(8)
                    raise SystemExit("worker lost")
                return messages[-1]["content"]
            return answer

    return StoppingChat()


def test_answers_of_finished_tasks_outlive_the_job(spark, scratch):
    df = spark.range(80).select("id", tx.chat_messages("sys", F.col("id").cast("string")).alias("messages"))
    with pytest.raises(Exception, match="worker lost|crashed"):
        models.generate_once(df, stopping_chat(), f"{scratch}/answers", calls_per_task=5)
    calls = spark.sparkContext.accumulator(0)
    out = models.generate_once(df, counting_chat(calls), f"{scratch}/answers", calls_per_task=5)
    assert {r.id: r.completion for r in out.collect()} == {n: str(n) for n in range(80)}
    assert 1 <= calls.value <= 10
    assert all(name.startswith("run=") for name in store.list_dirs(spark, f"{scratch}/answers"))


def test_calls_of_one_task_wait_together(spark):
    class SlowChat:
        model_id = "slow-chat"

        def client(self):
            barrier = threading.Barrier(4, timeout=20)

            def answer(messages, temperature, max_tokens):
                barrier.wait()
                return "ok"
            return answer

    df = spark.range(8).coalesce(1).select(tx.chat_messages("sys", F.lit("hello")).alias("messages"))
    out = models.generate(df, SlowChat(), retries=0, in_flight=4).collect()
    assert [r.completion for r in out] == ["ok"] * 8


def test_extractive_chat_uses_last_user_message():
    answer = models.ExtractiveChat().client()
    msgs = [{"role": "system", "content": "s"}, {"role": "user", "content": "first one"},
            {"role": "assistant", "content": "x"}, {"role": "user", "content": " a b\n c d "}]
    assert answer(msgs, 0.0, 3) == "a b c"


def test_bodies_that_are_not_one_json_object_are_null(spark):
    chat, embedding = '{"choices":[{"message":{"content":"ok"}}]}', '{"data":[{"embedding":[1.0]}]}'
    # Made up for the test: a valid body, and the same body spoilt in four ways.
    bodies = [(f(chat), f(embedding)) for f in (str, lambda b: b + " tail", lambda b: b + "," + b,
                                                lambda b: b.replace('"', "'"), lambda b: f"[{b}]")]
    df = spark.createDataFrame(bodies + [(None, None)], "chat string, embedding string")
    got = df.select(tx.completion_text(F.col("chat")), tx.embedding_vector(F.col("embedding"))).collect()
    assert [tuple(r) for r in got] == [("ok", [1.0])] + [(None, None)] * 5


def test_tasks_of_a_run_are_bounded(spark, scratch, monkeypatch):
    monkeypatch.setattr(models, "MOST_TASKS", 1)
    made_up = [(i, [{"role": "user", "content": f"made-up prompt {i}"}]) for i in range(100)]
    df = spark.createDataFrame(made_up, "id int, messages array<struct<role:string,content:string>>")
    out = models.generate_once(df, models.ExtractiveChat(), f"{scratch}/answers", calls_per_task=1)
    assert out.where("completion is not null").count() == 100
    written = spark.read.parquet(f"{scratch}/answers").inputFiles()
    assert len(written) <= spark.sparkContext.defaultParallelism
