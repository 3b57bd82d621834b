"""Toxicity from a bidirectional gated recurrent network with attention pooling.

A word enters the network as its own vector plus the mean vector of its runs of
four characters, so a known insult and a new form of it look alike.  Two gated
recurrent layers read a window of words in both directions, attention weighs
their states, and a logistic unit scores the window.  A document is as toxic as
the worst of its overlapping windows, which together cover its whole text.

Labels belong to documents, not windows.  Training therefore keeps choosing the
window that scores highest in each document and learns from that one (and, in
documents that are not toxic, from a random one too).  Vectors start from how
much more often a word or a run of characters occurs in toxic documents.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.llm.labelled import fit, held_out
from showroom.session import ship_package
from showroom.sources import tables

TOXIC_FROM = 0.3
WINDOW = 48
STRIDE = 40
BUCKETS = 1 << 17
DIMS = 6
STATES = 8
REMEMBERED_WORDS = 250_000
WINDOWS_AT_ONCE = 1_536
# A word gets a vector of its own when it occurs in so many documents of the sample.
KNOWN_FROM = 3

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def input_rows(word: str, known: dict[str, int]) -> list[int]:
    """Rows of the vector table: the word's own (a row of zeros if unknown), then its runs of four bytes."""
    marked = f"<{word}>".encode("utf-8", "surrogatepass")
    crc, mask = zlib.crc32, BUCKETS - 1
    return [known.get(word, BUCKETS), *[crc(marked[i:i + 4]) & mask for i in range(max(1, len(marked) - 3))]]


def window_starts(n_words: int) -> np.ndarray:
    return np.arange(0, max(1, n_words - (WINDOW - STRIDE)), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(inputs, recur: np.ndarray, keep: bool):
    """States after each step of one direction; ``inputs`` yields what each step adds to the three gates."""
    states, steps, h = [], [], None
    for x in inputs:
        if h is None:
            h = np.zeros((len(x), STATES), np.float32)
        g = h @ recur
        gates = _sigmoid(x[:, :2 * STATES] + g[:, :2 * STATES])
        hold, reset = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(x[:, 2 * STATES:] + reset * g[:, 2 * STATES:])
        if keep:
            steps.append((h, hold, reset, new, g[:, 2 * STATES:]))
        h = new + hold * (h - new)
        states.append(h)
    return np.stack(states), steps


def _read_back(grad: np.ndarray, steps, recur: np.ndarray):
    """Gradients of a direction's inputs and recurrent weights from those of its states."""
    grad_in = np.empty((*grad.shape[:2], 3 * STATES), np.float32)
    grad_recur, later = np.zeros_like(recur), 0.0
    for t in range(len(steps) - 1, -1, -1):
        before, hold, reset, new, recurrent = steps[t]
        d = grad[t] + later
        d_new = d * (1 - hold) * (1 - new * new)
        d_hold = d * (before - new) * hold * (1 - hold)
        d_reset = d_new * recurrent * reset * (1 - reset)
        grad_in[t] = np.concatenate([d_hold, d_reset, d_new], axis=1)
        d_g = np.concatenate([d_hold, d_reset, d_new * reset], axis=1)
        grad_recur += before.T @ d_g
        later = d * hold + d_g @ recur.T
    return grad_in, grad_recur


def _attend(states: np.ndarray, real: np.ndarray, p: dict[str, np.ndarray]):
    """Weights of the steps, their mean state, and the log-odds of each window."""
    weights = np.where(real, states @ p["attend"], -1e9)
    weights = np.exp(weights - weights.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weights, states)
    return weights, pooled, pooled @ p["out"] + p["bias"][0]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned arrays by name, and the row of each known word; their size follows the training sample."""

    params: dict[str, np.ndarray]
    known: dict[str, int]

    def scorer(self):
        """A function from a list of texts to their scores, which remembers the words that it has met."""
        p = self.params
        width = 6 * STATES
        project = np.concatenate([p["in_forth"], p["in_back"]], axis=1)
        offset = np.concatenate([p["gate_forth"], p["gate_back"]])
        # Row 0 fills a window that is longer than its text: its gate holds the state as it is.
        added = np.zeros((REMEMBERED_WORDS + 1, width), np.float32)
        added[0, :STATES] = added[0, 3 * STATES:4 * STATES] = 40.0
        place: dict[str, int] = {}

        def learn(words: list[str]) -> None:
            rows = [input_rows(w, self.known) for w in words]
            lengths = np.array([len(r) for r in rows])
            start = len(place) + 1
            vectors = _word_vectors(p["vectors"], np.array([r for rs in rows for r in rs]), lengths)
            added[start:start + len(words)] = vectors @ project + offset
            place.update(zip(words, range(start, start + len(words))))

        def score_windows(windows: np.ndarray) -> np.ndarray:
            forth, _ = _read((added[w, :3 * STATES] for w in windows.T), p["recur_forth"], False)
            back, _ = _read((added[w, 3 * STATES:] for w in windows.T[::-1]), p["recur_back"], False)
            states = np.concatenate([forth, back[::-1]], axis=2)
            return _attend(states, windows.T > 0, p)[2]

        def places(words: list[str]) -> np.ndarray:
            new = list(set(words).difference(place))
            if len(place) + len(new) > REMEMBERED_WORDS:
                place.clear()
                new = list(set(words))
            if new:
                learn(new)
            return np.fromiter(map(place.__getitem__, words), np.int32, len(words))

        def window_scores(words: list[str]) -> np.ndarray:
            """Log-odds of each window of one long text, a bounded number of windows at a time."""
            out = []
            for first in range(0, max(1, len(words) - (WINDOW - STRIDE)), STRIDE * WINDOWS_AT_ONCE):
                part = words[first:first + STRIDE * WINDOWS_AT_ONCE + WINDOW - STRIDE]
                out.append(score_windows(cut(places(part))))
            return np.concatenate(out)

        def cut(ids: np.ndarray) -> np.ndarray:
            starts = window_starts(len(ids))
            filled = np.zeros(int(starts[-1]) + WINDOW, np.int32)
            filled[:len(ids)] = ids
            return filled[starts[:, None] + np.arange(WINDOW)]

        def by_window(texts: list[str | None]) -> list[np.ndarray]:
            """Log-odds of every window of every text."""
            result: list[np.ndarray] = [np.empty(0)] * len(texts)
            held: list[tuple[int, np.ndarray]] = []

            def flush() -> None:
                if held:
                    ends = np.cumsum([len(w) for _, w in held])[:-1]
                    for (i, _), part in zip(held, np.split(score_windows(np.concatenate([w for _, w in held])), ends)):
                        result[i] = part
                    held.clear()

            waiting = 0
            for i, text in enumerate(texts):
                words = words_of(text)
                if len(words) > STRIDE * WINDOWS_AT_ONCE:
                    flush()
                    result[i], waiting = window_scores(words), 0
                    continue
                if len(place) + len(words) > REMEMBERED_WORDS:
                    flush()
                    place.clear()
                    waiting = 0
                windows = cut(places(words))
                held.append((i, windows))
                waiting += len(windows)
                if waiting >= WINDOWS_AT_ONCE:
                    flush()
                    waiting = 0
            flush()
            return result

        def score(texts: list[str | None]) -> list[float]:
            return [float(_sigmoid(w.max())) for w in by_window(texts)]

        score.by_window = by_window
        return score


def _word_vectors(table: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The word's own vector plus the mean of its character runs; ``rows`` as ``input_rows`` gives them."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    own = table[rows[starts]]
    return own + (np.add.reduceat(table[rows], starts, axis=0) - own) / (lengths - 1)[:, None]


def _first_vectors(documents: list[list[str]], labels: np.ndarray,
                   rng: np.random.Generator) -> tuple[np.ndarray, dict[str, int]]:
    """Small random vectors whose first number tells how much a row points to toxic documents."""
    distinct = [set(words) for words in documents]
    spread = Counter(w for words in distinct for w in words)
    known = {w: BUCKETS + 1 + i for i, w in enumerate(sorted(w for w, n in spread.items() if n >= KNOWN_FROM))}
    seen = np.zeros((2, BUCKETS + 1 + len(known)))
    rows_of = {w: input_rows(w, known) for w in spread}
    for words, label in zip(distinct, labels):
        seen[label, list({r for w in words for r in rows_of[w]})] += 1
    share = labels.mean()
    doubt = 4.0  # documents of the usual mix that every row counts as seen in
    odds = np.log((seen[1] + doubt * share) / (seen[0] + doubt * (1 - share))) - np.log(share / (1 - share))
    vectors = rng.normal(0, 0.05, (seen.shape[1], DIMS)).astype(np.float32)
    vectors[:, 0] = np.where(seen.sum(axis=0) > 0, odds, 0) / 2
    vectors[BUCKETS] = 0
    return vectors, known


def train(sample: pd.DataFrame, rounds: int = 4, steps: int = 80, batch: int = 64, rate: float = 0.01,
          seed: int = 3) -> ToxicityModel:
    """Learn from texts and 0/1 labels; with a single class every text gets that class."""
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy(dtype=np.int64)

    def small(*shape: int) -> np.ndarray:
        return (rng.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)

    p = {"vectors": np.zeros((BUCKETS + 1, DIMS), np.float32), "attend": small(2 * STATES), "out": small(2 * STATES),
         "bias": np.zeros(1, np.float32)}
    for side in ("forth", "back"):
        p |= {f"in_{side}": small(DIMS, 3 * STATES), f"recur_{side}": small(STATES, 3 * STATES),
              f"gate_{side}": np.zeros(3 * STATES, np.float32)}
    if len(set(labels.tolist())) < 2:
        p["bias"][0] = -4.0 if not labels.sum() else 4.0
        p["out"][:] = 0
        return ToxicityModel(p, {})
    documents = [words_of(t) for t in sample["text"]]
    texts = sample["text"].tolist()
    p["vectors"], known = _first_vectors(documents, labels, rng)
    # The network starts as a detector of the first number, so that the first choice of windows is sound.
    for side in ("forth", "back"):
        p[f"in_{side}"][0, 2 * STATES:] = np.abs(p[f"in_{side}"][0, 2 * STATES:])
    p["out"][:] = np.abs(p["out"])
    p["attend"][:] = np.abs(p["attend"])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items() if k != "vectors"}
    moved = np.zeros(len(p["vectors"]), np.float32)
    made = 0
    for _ in range(rounds):
        scores = ToxicityModel(p, known).scorer().by_window(texts)
        windows, wanted = [], []
        for words, found, label in zip(documents, scores, labels):
            picks = [int(np.argmax(found))] if label else [int(np.argmax(found)), int(rng.integers(len(found)))]
            for w in picks:
                windows.append(words[w * STRIDE:w * STRIDE + WINDOW])
                wanted.append(label)
        wanted = np.array(wanted)
        weight = np.where(wanted == 1, 0.5 / wanted.mean(), 0.5 / (1 - wanted.mean())).astype(np.float32)
        for _ in range(steps):
            made += 1
            chosen = rng.integers(0, len(windows), batch)
            grads, rows, pull = _gradients(p, known, [windows[i] for i in chosen], wanted[chosen], weight[chosen])
            moved[rows] += np.square(pull).mean(axis=1)
            p["vectors"][rows] -= 5 * rate * pull / np.sqrt(moved[rows] + 1e-8)[:, None]
            p["vectors"][BUCKETS] = 0
            for k, g in grads.items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                p[k] -= rate * (mean / (1 - 0.9 ** made)) / (np.sqrt(square / (1 - 0.99 ** made)) + 1e-6)
    return ToxicityModel(p, known)


def _gradients(p: dict[str, np.ndarray], known: dict[str, int], windows: list[list[str]], labels: np.ndarray,
               weight: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Gradients of the weighted log loss of a batch of windows, by backpropagation through time.

    Those of the vector table come apart, as the rows that the batch touches and their gradients.
    """
    vocabulary = {w: i + 1 for i, w in enumerate({w for ws in windows for w in ws})}
    ids = np.zeros((WINDOW, len(windows)), np.int64)
    for b, ws in enumerate(windows):
        ids[:len(ws), b] = [vocabulary[w] for w in ws]
    rows = [input_rows(w, known) for w in vocabulary] or [[BUCKETS, BUCKETS]]
    lengths = np.array([len(r) for r in rows])
    flat = np.array([r for rs in rows for r in rs])
    vectors = np.concatenate([np.zeros((1, DIMS), np.float32), _word_vectors(p["vectors"], flat, lengths)])
    inputs = vectors[ids]
    real = ids > 0

    def side(name: str, order: slice):
        added = inputs[order] @ p[f"in_{name}"] + p[f"gate_{name}"]
        added[~real[order]] = 0
        added[~real[order], :STATES] = 40.0
        return _read(added, p[f"recur_{name}"], True)

    forth, forth_steps = side("forth", slice(None))
    back, back_steps = side("back", slice(None, None, -1))
    states = np.concatenate([forth, back[::-1]], axis=2)
    weights, pooled, logits = _attend(states, real, p)
    d_logit = ((_sigmoid(logits) - labels) * weight / len(windows)).astype(np.float32)
    d_pooled = d_logit[:, None] * p["out"]
    d_weights = np.einsum("tbh,bh->tb", states, d_pooled)
    d_attend = weights * (d_weights - (weights * d_weights).sum(axis=0))
    d_states = weights[:, :, None] * d_pooled + d_attend[:, :, None] * p["attend"]
    grads = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True),
             "attend": np.einsum("tb,tbh->h", d_attend, states)}
    d_inputs = np.zeros_like(inputs)
    for name, order, steps, d in (("forth", slice(None), forth_steps, d_states[:, :, :STATES]),
                                  ("back", slice(None, None, -1), back_steps, d_states[::-1, :, STATES:])):
        d_in, grads[f"recur_{name}"] = _read_back(d, steps, p[f"recur_{name}"])
        d_in[~real[order]] = 0
        grads[f"in_{name}"] = np.einsum("tbd,tbg->dg", inputs[order], d_in)
        grads[f"gate_{name}"] = d_in.sum(axis=(0, 1))
        d_inputs[order] += d_in @ p[f"in_{name}"].T
    d_words = np.zeros_like(vectors)
    np.add.at(d_words, ids[real], d_inputs[real])
    share = np.repeat(1.0 / (lengths - 1), lengths)
    share[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = 1.0
    touched, where = np.unique(flat, return_inverse=True)
    pull = np.zeros((len(touched), DIMS), np.float32)
    of_words = d_words[1:] if vocabulary else np.zeros((1, DIMS), np.float32)
    np.add.at(pull, where, np.repeat(of_words, lengths, axis=0) * share[:, None])
    return grads, touched, pull


def score(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the chance from 0 to 1 that the text is toxic, from all of its windows.

    A null or empty text is one window without words.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_texts = shared.value.scorer()
        for batch in batches:
            yield pa.array(score_texts(batch.to_pylist()), pa.float64())

    return df.withColumn(out, F.arrow_udf(scores, "double").asNondeterministic()(F.col(text)))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labels that are not held out."""
    model = fit(docs, labels, "toxic", train)
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, for keeping abuse out of a corpus."""
    labels = spark.read.parquet(tables.table_path(folder, "labels"))
    return judge(tables.read_table(spark, folder, "documents"), labels)
