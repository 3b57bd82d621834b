"""Chat-model calls over whole tables.

A chat backend is a small picklable object whose ``client()`` builds, once per
partition on the executor, a callable that answers one message list.  Real
hosted models plug in there; ``ExtractiveChat`` is a deterministic offline
stand-in that exercises the data flow and says nothing about answer quality.

Model calls are the one step that must leave the JVM, so they run in
``mapInArrow``.  They are also costly and not repeatable,
so ``generate_once`` calls the model once per distinct prompt, writes the
answers to a table before anything reads them (a retried task never changes a
stored answer), and reuses stored answers on later runs.
"""

from __future__ import annotations

import json
import math
import time
import urllib.request
import uuid
from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showroom.session import ship_package
from showroom.sources import store

Messages = list[dict]
ChatClient = Callable[[Messages, float, int], str]


@dataclass(frozen=True)
class ExtractiveChat:
    """Offline stand-in: the first ``max_tokens`` whitespace-separated words of the last user message.

    It computes its answers in the task, so there is nothing to gain from several calls at once.
    """

    model_id: str = "extractive-chat-v1"
    waits: bool = False

    def client(self) -> ChatClient:
        def answer(messages: Messages, temperature: float, max_tokens: int) -> str:
            user = [m for m in messages if m.get("role") == "user"]
            text = (user[-1].get("content") if user else None) or ""
            return " ".join(text.split()[:max_tokens])
        return answer


@dataclass(frozen=True)
class HttpChat:
    """A hosted chat-completions endpoint that takes ``messages``, ``temperature``,
    ``max_tokens`` and ``n`` and answers with ``choices[0].message.content``."""

    url: str
    model_id: str
    headers: dict = field(default_factory=dict)
    timeout_s: float = 60.0

    def client(self) -> ChatClient:
        def answer(messages: Messages, temperature: float, max_tokens: int) -> str:
            body = json.dumps({"messages": messages, "temperature": temperature,
                               "max_tokens": max_tokens, "n": 1}).encode("utf-8")
            req = urllib.request.Request(self.url, data=body, method="POST",
                                         headers={"Content-Type": "application/json", **self.headers})
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                reply = json.loads(resp.read().decode("utf-8"))
            return reply["choices"][0]["message"]["content"]
        return answer


def _plain_messages(value) -> Messages:
    out = []
    for m in list(value) if value is not None else []:
        if hasattr(m, "asDict"):
            m = m.asDict()
        out.append({"role": m["role"], "content": m["content"]})
    return out


def _message_lists(column: pa.ListArray) -> list:
    """The message lists of an Arrow column; without nulls all texts are converted at once."""
    flat = column.flatten()
    if column.null_count or flat.null_count:
        return column.to_pylist()
    fields = dict(zip((f.name for f in flat.type), flat.flatten()))
    found = [{"role": r, "content": c} for r, c in zip(fields["role"].to_pylist(), fields["content"].to_pylist())]
    ends = list(accumulate(column.value_lengths().to_pylist(), initial=0))
    return [found[start:end] for start, end in pairwise(ends)]


def generate(df: DataFrame, backend, messages: str = "messages", temperature: float = 0.0,
             max_tokens: int = 256, retries: int = 2, backoff_s: float = 0.5, in_flight: int = 8) -> DataFrame:
    """One chat completion per row, adding ``completion`` and ``error``.

    Each task keeps up to ``in_flight`` calls waiting for the model at once, so the
    callable that a backend's ``client()`` returns must be safe to share by threads.
    A backend whose ``waits`` is false is called once at a time, without threads.

    A row whose call still fails after ``retries`` retries gets a null
    completion and the error text; other rows are unaffected and the job never
    fails for one bad row.  Select only the columns the call needs before this
    step: column pruning does not reach through Python.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [
        T.StructField("completion", T.StringType()), T.StructField("error", T.StringType())])

    def run(batches):
        call = backend.client()

        def answer(value) -> tuple[str | None, str | None]:
            error = None
            for attempt in range(retries + 1):
                try:
                    return call(_plain_messages(value), temperature, max_tokens), None
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                    if attempt < retries:
                        time.sleep(backoff_s * (2 ** attempt))
            return None, error

        def answers(values: list) -> list[tuple[str | None, str | None]]:
            if not getattr(backend, "waits", True):
                return [answer(value) for value in values]
            waiting, found = deque(enumerate(values)), [(None, None)] * len(values)

            def work(_) -> None:
                while True:
                    try:
                        at, value = waiting.popleft()
                    except IndexError:
                        return
                    found[at] = answer(value)

            list(pool.map(work, range(in_flight)))
            return found

        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                found = answers(_message_lists(batch.column(messages)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array([f[i] for f in found], pa.string()) for i in (0, 1))], schema.names)

    return df.mapInArrow(run, schema)


def prompt_hash(backend, messages: str, temperature: float, max_tokens: int):
    """SHA-256 of model, parameters and message list: the identity of one model call."""
    params = json.dumps({"model": backend.model_id, "temperature": temperature, "max_tokens": max_tokens},
                        sort_keys=True)
    return F.sha2(F.concat(F.lit(params + "\n"), F.to_json(F.col(messages))), 256)


# Calls that one task makes.  Answers are kept once their task is done, so a job that
# fails loses no more than those of its running tasks.
CALLS_PER_TASK = 500
# Tasks, and so files of answers, of one run at most; beyond that, tasks make more calls.
MOST_TASKS = 400


def generate_once(df: DataFrame, backend, cache_path: str, messages: str = "messages",
                  temperature: float = 0.0, max_tokens: int = 256, retries: int = 2,
                  calls_per_task: int = CALLS_PER_TASK) -> DataFrame:
    """Add ``completion`` and ``error`` to every row, calling the model once per distinct prompt.

    Answers are appended to the table at ``cache_path`` and read back from there, so
    repeated prompts, retried tasks and later runs all see the same stored answer.
    Each finished task leaves its answers there even if the job fails later, and a run
    after a failure asks only for what is missing.  Failed calls are returned but not
    kept as answers, so a later run tries them again.
    """
    spark = df.sparkSession
    # Rows and open prompts are read several times below, mostly without their texts.
    folder = store.job_dir(spark, "prompts")
    rows = _stored(df.withColumn("prompt_hash", prompt_hash(backend, messages, temperature, max_tokens)), f"{folder}/rows")
    prompts = _stored(rows.select("prompt_hash", messages).dropDuplicates(["prompt_hash"])
                      .join(_answers(spark, cache_path).select("prompt_hash"), "prompt_hash", "left_anti"), f"{folder}/open")
    calls = prompts.count()
    cores = spark.sparkContext.defaultParallelism
    tasks = max(1, min(calls, cores), min(math.ceil(calls / calls_per_task), max(MOST_TASKS, cores)))
    run = uuid.uuid4().hex
    (generate(prompts.repartition(tasks), backend, messages, temperature, max_tokens, retries)
     .select("prompt_hash", "completion", "error")
     # This version of the committer moves a task's file into place when the task ends, not the job.
     .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(f"{cache_path}/run={run}"))
    return rows.join(_answers(spark, cache_path, run), "prompt_hash", "left")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_ANSWERS = "prompt_hash string, completion string, error string"


def keep_answers(answers: DataFrame, cache_path: str) -> None:
    """Add answers from elsewhere (``prompt_hash, completion``) to those that ``generate_once`` reuses."""
    (answers.where("completion is not null").select("prompt_hash", "completion", F.lit(None).cast("string").alias("error"))
     .write.parquet(f"{cache_path}/run={uuid.uuid4().hex}"))


def _answers(spark, cache_path: str, run: str | None = None) -> DataFrame:
    """Stored successful answers, one per prompt hash, and the errors of ``run`` for prompts that have none."""
    store.make_dir(spark, cache_path)
    wanted = F.col("error").isNull()
    if run:
        wanted |= F.contains(F.col("_metadata.file_path"), F.lit(f"run={run}"))
    answer = F.min("completion")
    return (spark.read.schema(_ANSWERS).parquet(cache_path).filter(wanted)
            .groupBy("prompt_hash").agg(answer.alias("completion"), F.when(answer.isNull(), F.min("error")).alias("error")))
