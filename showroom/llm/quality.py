"""Document quality from supervised subword embeddings.

Every word has the vector of its hash and those of its character n-grams; a
document is the average over its words, and a softmax layer turns that into the
chance that the document is worth keeping.  Vectors and layer are learned
together by stochastic gradient descent in numpy.  A word that repeats the word
before it counts as one shared token, "again", so that stuttering text is
recognised whatever word it repeats.

The layer is linear in the average, so scoring needs one number per word: the
difference that it makes to the log-odds.  Workers remember it per word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.llm.labelled import fit, held_out
from showroom.session import ship_package
from showroom.sources import tables

KEEP_FROM = 0.7
BUCKETS = 1 << 17
REMEMBERED_WORDS = 500_000
AGAIN = 0


def subword_rows(word: str) -> list[int]:
    """Rows of the vector table for a word: itself and each run of three bytes of it, with its ends marked."""
    marked = f"<{word}>".encode("utf-8", "surrogatepass")
    crc, last = zlib.crc32, BUCKETS - 1
    rows = [1 + crc(marked[i:i + 3]) % last for i in range(len(marked) - 2)]
    rows.append(1 + crc(marked) % last)
    return rows


@dataclass(frozen=True)
class QualityModel:
    """Log-odds that each row of the vector table adds, and the bias."""

    rows: np.ndarray
    bias: float

    def scorer(self):
        remembered = _WordScores(self)
        again = float(self.rows[AGAIN])

        def score(text: str | None) -> float:
            words = (text or "").split()
            if not words:
                return float(1 / (1 + np.exp(-self.bias)))
            runs = [w for w, _ in groupby(words)]
            total = sum(map(remembered.__getitem__, runs)) + again * (len(words) - len(runs))
            return float(1 / (1 + np.exp(-np.clip(self.bias + total / len(words), -30, 30))))

        return score


class _WordScores(dict):
    def __init__(self, model: QualityModel) -> None:
        super().__init__()
        self.row_scores = model.rows.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        rows = subword_rows(word)
        value = self[word] = sum(map(self.row_scores.__getitem__, rows)) / len(rows)
        return value


def train(sample: pd.DataFrame, dims: int = 8, epochs: int = 12, batch: int = 32, rate: float = 2.0,
          seed: int = 7) -> QualityModel:
    """Learn from texts and 0/1 labels; with fewer than two classes the score is the share of 1, or a half."""
    labels = sample["label"].to_numpy(dtype=np.int64)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0 if not len(labels) else 3.0 * (2 * labels[0] - 1))
    features = []
    known: dict[str, list[int]] = {}
    for text in sample["text"]:
        words = text.split()
        runs = Counter(w for w, _ in groupby(words))
        weights: Counter[int] = Counter()
        for word, n in runs.items():
            rows = known.setdefault(word, subword_rows(word))
            for r in rows:
                weights[r] += n / len(rows)
        weights[AGAIN] += len(words) - sum(runs.values())
        features.append((np.fromiter(weights.keys(), np.int64), np.fromiter(weights.values(), np.float32)
                         / max(1, len(words))))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, dims)).astype(np.float32) / dims
    layer = np.zeros((dims, 2), np.float32)
    bias = np.zeros(2, np.float32)
    # Both classes weigh the same in training, whatever their share.
    class_weight = len(labels) / (2.0 * np.bincount(labels, minlength=2))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            rows = np.concatenate([features[i][0] for i in chosen])
            weights = np.concatenate([features[i][1] for i in chosen])
            lengths = np.array([len(features[i][0]) for i in chosen])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            means = np.add.reduceat(vectors[rows] * weights[:, None], starts, axis=0)
            logits = means @ layer + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(chosen)), labels[chosen]] -= 1
            p *= (class_weight[labels[chosen]] / len(chosen))[:, None]
            pull = np.repeat(p @ layer.T, lengths, axis=0) * weights[:, None]
            layer -= step * means.T @ p
            bias -= step * p.sum(axis=0)
            np.subtract.at(vectors, rows, (step * len(chosen)) * pull)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def score(df: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the chance from 0 to 1 that the whole text is of good quality.

    A null or empty text gets the score of a text without evidence.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = shared.value.scorer()
        for batch in batches:
            yield pa.array([one(t.as_py()) for t in batch], pa.float64())

    return df.withColumn(out, F.arrow_udf(scores, "double").asNondeterministic()(F.col(text)))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labels that are not held out."""
    model = fit(docs, labels, "quality", train)
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, for choosing what a corpus keeps."""
    labels = spark.read.parquet(tables.table_path(folder, "labels"))
    return judge(tables.read_table(spark, folder, "documents"), labels)
