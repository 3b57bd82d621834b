"""Secrets in texts: passwords, tokens and keys that must not reach a training corpus.

Patterns find the forms that are known.  A character convolutional network, in
numpy, judges every other candidate, a run of 12 or more characters of keys with a
digit in it, together with the text around it.  It learns from labelled findings:
all that the patterns find in the corpus, all that they leave, and made-up examples
of other forms.  A quarter of them is kept from training; on it scores are calibrated
to chances, and thresholds are set so that most secrets are still found.

Places count code points from 0, and an end is the place after the last one.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.session import ship_package
from showroom.sources import store, tables

# Known forms: pattern, group that holds the secret itself, and its least length.
FORMS = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
LIKELY = "likely"
KINDS = [*FORMS, LIKELY]
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
DIGIT = re.compile(r"[0-9]")
# Characters around a candidate that the network sees.
BEFORE, AFTER = 24, 8

# Findings that a task learns from, beside made-up ones of each class.
FINDINGS_PER_TASK = 4_000
EXAMPLES_PER_CLASS = 600
EPOCHS = 12
# Logits are counted in steps of this size to calibrate them.
LOGIT_STEP = 0.01
# Share of the secrets kept from training that thresholds must find.
RECALL = 0.95

WIDTH, FILTERS, HIDDEN = 5, 24, 16
# Positions that are convolved at once.
BLOCK = 100_000
GRADIENT_BLOCK = 20_000

_FOUND = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("window", pa.string()),
                    ("at", pa.int32()), ("size", pa.int32())])
_JUDGED = pa.struct([("score", pa.float64()), ("secret", pa.bool_())])


def findings(text: str) -> list[tuple[str, int, int, str, int, int]]:
    """Known secrets and all other candidates of a text, by start and kind, each with the text around it."""
    spans = []
    for kind, (pattern, group, least) in FORMS.items():
        spans += [(m.start(), kind, m.end(), *m.span(group)) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    known = sorted((s[0], s[2]) for s in spans)
    at = furthest = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            furthest = max(furthest, known[at][1])
            at += 1
        if furthest <= m.start() and DIGIT.search(m.group()):
            spans.append((m.start(), LIKELY, m.end(), *m.span()))
    spans.sort(key=lambda s: (s[0], KINDS.index(s[1])))
    return [(kind, start, end, text[max(0, first - BEFORE):last + AFTER], min(first, BEFORE), last - first)
            for start, kind, end, first, last in spans]


def codes(windows: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """All windows in a row as codes below 256, and the length of each; the candidate's own codes are over 127.

    Characters beyond ASCII share a code.  Zeros follow each window, so that no filter reaches the next one.
    """
    lengths = np.array([len(w) + WIDTH for w, _, _ in windows], np.int64)
    line = bytearray(b"".join(w.encode("ascii", "replace") + bytes(WIDTH) for w, _, _ in windows))
    out = np.frombuffer(line, np.uint8)
    for start, (_, at, size) in zip(np.cumsum(lengths) - lengths, windows):
        out[start + at:start + at + size] |= 128
    return out, lengths


@dataclass
class Network:
    """Filters over characters, their largest and mean response, a hidden layer and one output."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0
    thresholds: dict[bool, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        return cls({"filters": rng.normal(0, 0.2, (WIDTH, 256, FILTERS)), "bias": np.zeros(FILTERS),
                    "hidden": rng.normal(0, 0.2, (2 * FILTERS, HIDDEN)), "hidden_bias": np.zeros(HIDDEN),
                    "out": rng.normal(0, 0.3, HIDDEN), "out_bias": np.zeros(1)})

    def responses(self, line: np.ndarray) -> np.ndarray:
        """Every filter at every place where it fits into ``line``, without those between windows."""
        places = len(line) - WIDTH + 1
        total = sum(self.weights["filters"][k][line[k:k + places]] for k in range(WIDTH))
        return np.maximum(total + self.weights["bias"], 0) * (line[:places] != 0)[:, None]

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return hidden, hidden @ self.weights["out"] + self.weights["out_bias"][0]

    def pooled(self, line: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Largest and mean response of every filter in each window, whatever its length, in blocks of bounded size."""
        most, total = np.zeros((len(lengths), FILTERS)), np.zeros((len(lengths), FILTERS))
        ends = np.cumsum(lengths)
        line = np.append(line, np.zeros(WIDTH - 1, np.uint8))
        for start in range(0, int(lengths.sum()), BLOCK):
            seen = self.responses(line[start:start + BLOCK + WIDTH - 1])
            first = int(np.searchsorted(ends, start, side="right"))
            last = int(np.searchsorted(ends, start + len(seen), side="left")) + 1
            places = np.maximum(ends[first:last] - lengths[first:last] - start, 0)
            most[first:last] = np.maximum(most[first:last], np.maximum.reduceat(seen, places))
            total[first:last] += np.add.reduceat(seen, places)
        return np.hstack([most, total / lengths[:, None]])

    def logits(self, line: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One number per window."""
        return self.head(self.pooled(line, lengths))[1]

    def gradients(self, line: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over some windows."""
        w, n = self.weights, len(lengths)
        padded = np.append(line, np.zeros(WIDTH - 1, np.uint8))
        owner = np.repeat(np.arange(n), lengths)
        pooled = self.pooled(line, lengths)
        hidden, logit = self.head(pooled)
        pull = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / n
        into_hidden = np.outer(pull, w["out"]) * (1 - hidden ** 2)
        into_pooled = into_hidden @ w["hidden"].T
        into_mean = into_pooled[:, FILTERS:] / lengths[:, None]
        # Blocks that are gone through twice: to count the places with the largest response, and to share it among them.
        blocks = [slice(at, min(at + GRADIENT_BLOCK, len(line))) for at in range(0, len(line), GRADIENT_BLOCK)]
        ties = np.zeros((n, FILTERS))
        for block in blocks:
            seen, own = self.responses(padded[block.start:block.stop + WIDTH - 1]), owner[block]
            firsts = np.flatnonzero(np.diff(own, prepend=-1))
            ties[own[firsts]] += np.add.reduceat(seen == pooled[own, :FILTERS], firsts, dtype=np.float64)
        into_most = into_pooled[:, :FILTERS] / ties
        filters, bias = np.zeros_like(w["filters"]), np.zeros(FILTERS)
        for block in blocks:
            if len(blocks) > 1:
                seen, own = self.responses(padded[block.start:block.stop + WIDTH - 1]), owner[block]
            into_seen = ((seen == pooled[own, :FILTERS]) * into_most[own] + into_mean[own]) * (seen > 0)
            hot = np.eye(256, dtype=np.float32)[padded[block.start:block.stop + WIDTH - 1]]
            filters += np.stack([hot[k:k + len(seen)].T @ into_seen.astype(np.float32) for k in range(WIDTH)])
            bias += into_seen.sum(axis=0)
        return {"filters": filters, "bias": bias, "hidden": pooled.T @ into_hidden,
                "hidden_bias": into_hidden.sum(axis=0), "out": hidden.T @ pull, "out_bias": pull.sum(keepdims=True)}

    def judge(self, windows: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The chance that each candidate is a secret, and whether that is enough."""
        if not windows:
            return np.zeros(0), np.zeros(0, bool)
        scores = 1 / (1 + np.exp(-np.clip(self.slope * self.logits(*codes(windows)) + self.offset, -30, 30)))
        limits = np.array([self.thresholds.get(assigned(w, at), 2.0) for w, at, _ in windows])
        return scores, scores >= limits


def assigned(window: str, at: int) -> bool:
    """Whether the candidate follows an equals sign or a colon, which has a threshold of its own."""
    return window[:at].rstrip(" \"'")[-1:] in ("=", ":")


def examples(count: int, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """Made-up labelled findings: random keys of common forms, and harmless names, numbers and paths with digits."""
    rng = np.random.default_rng(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    any_key = letters + letters.upper() + "0123456789"

    def random(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabet), rng.integers(low, high)))

    def words(low: int, high: int, between: str = " ") -> str:
        return between.join(random(letters, 2, 9) for _ in range(rng.integers(low, high)))

    def pick(*choices: str) -> str:
        return choices[rng.integers(len(choices))]

    out = []
    for n in range(count):
        name = pick("client_secret", "passphrase", "credential", "auth", "bearer", "private_key", "pwd", "access")
        key = pick("", "", "sk-", "ghp_", "xoxb-", "key-", "pat_") + random(any_key, 20, 48) + "7"
        secret = (pick(f"{name}=", f'{name}: "', f"{name} ", f"{words(2, 5)} "), key, 1)
        number = str(rng.integers(1, 10_000))
        plain = pick(f"{words(2, 5, '-')}-{number}", f"{words(2, 4, '_')}_{number}", f"{words(2, 5, '/')}/{number}",
                     f"20{rng.integers(10, 40)}-{rng.integers(10, 12)}-{rng.integers(10, 28)}-{words(1, 3, '-')}",
                     random("0123456789", 12, 20), "-".join(random("0123456789", 4, 5) for _ in range(4)),
                     f"{random(letters, 10, 18)}{number}")
        harmless = (pick(f"{pick('file', 'order', 'page', 'version', 'id', 'name')}{pick('=', ': ', ' ')}", f"{words(2, 5)} "), plain, 0)
        for lead, value, label in (secret, harmless):
            before = f"{words(3, 6)} {lead}"[-BEFORE:]
            after = (pick('"', "", ",") + " " + words(2, 4))[:AFTER]
            out.append((before + value + after, len(before), len(value), label))
    return out


Finding = tuple[str, int, int, int]


def new_state() -> dict[str, np.ndarray]:
    """Weights of an untrained network, the means and mean squares of their slopes, and the number of steps."""
    weights = Network.new().weights
    nothing = {k: np.zeros_like(v) for k, v in weights.items()}
    return {"weights": weights, "mean": nothing, "square": nothing, "steps": 0}


def learn(state: dict, rows: list[Finding], seed: int, batch: int = 64, rate: float = 0.004) -> dict:
    """The state after one more pass over the rows ``window, at, size, label``; the rarer label is repeated to weigh as much."""
    rng = np.random.default_rng(seed)
    by_label = sorted(([r for r in rows if r[3] == label] for label in (0, 1)), key=len)
    few, many = by_label
    rows = rows + [few[i % len(few)] for i in range(len(many) - len(few))] if few else rows
    network = Network(dict(state["weights"]))
    mean, square = ({k: v.copy() for k, v in state[name].items()} for name in ("mean", "square"))
    steps = state["steps"]
    order, start = rng.permutation(len(rows)), 0
    while start < len(order):
        # Long windows come in smaller batches.
        sizes = np.cumsum([len(rows[i][0]) for i in order[start:start + batch]])
        taken = max(1, int(np.searchsorted(sizes, BLOCK, side="right")))
        chosen = [rows[i] for i in order[start:start + taken]]
        start += taken
        slopes = network.gradients(*codes([r[:3] for r in chosen]), np.array([r[3] for r in chosen]))
        steps += 1
        for name, slope in slopes.items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.001 * (slope ** 2 - square[name])
            step = mean[name] / (1 - 0.9 ** steps) / (np.sqrt(square[name] / (1 - 0.999 ** steps)) + 1e-8)
            network.weights[name] = network.weights[name] - rate * step
    return {"weights": network.weights, "mean": mean, "square": square, "steps": steps}


def count_logits(network: Network, rows: list[Finding]) -> Counter:
    """How many rows have each label and logit, in steps, among those after an equals sign or colon and among the others."""
    if not rows:
        return Counter()
    steps = np.rint(np.clip(network.logits(*codes([r[:3] for r in rows])), -30, 30) / LOGIT_STEP).astype(int).tolist()
    return Counter((assigned(w, at), label, step) for (w, at, _, label), step in zip(rows, steps))


def calibrated(network: Network, counts: Counter, recall: float = RECALL) -> Network:
    """The network with scores that are chances, and with thresholds, by its logits for findings kept from training.

    Candidates that follow an equals sign or colon have a threshold of their own.  It
    lies midway between the score that ``recall`` of the kept secrets reach and the
    harmless candidate next below.
    """
    groups, labels, steps = (np.array(c) for c in zip(*sorted(counts)))
    many = np.array([counts[c] for c in sorted(counts)])
    network.slope, network.offset = calibration(steps * LOGIT_STEP, labels, many)
    scores = 1 / (1 + np.exp(-np.clip(network.slope * steps * LOGIT_STEP + network.offset, -30, 30)))
    for group in (False, True):
        secrets = (groups == group) & (labels == 1)
        if secrets.any():
            # Steps are in ascending order, and so are scores.
            below = np.cumsum(many[secrets])
            reached = scores[secrets][np.searchsorted(below, int((1 - recall) * below[-1]), side="right")]
            harmless = scores[(groups == group) & (labels == 0) & (scores < reached)]
            network.thresholds[group] = float(reached + harmless.max(initial=0)) / 2
    return network


def train(sample: list[Finding], epochs: int = EPOCHS) -> Network:
    """Learn from a few ``window, at, size, label`` in this process; every fourth is kept for calibration and thresholds."""
    state = new_state()
    for epoch in range(epochs):
        state = learn(state, [r for n, r in enumerate(sample) if not kept_example(n)], epoch)
    network = Network(state["weights"])
    return calibrated(network, count_logits(network, [r for n, r in enumerate(sample) if kept_example(n)]))


def kept_example(n: int) -> bool:
    """Whether example ``n`` is kept from training: a quarter of the pairs of a secret and a harmless one."""
    return n // 2 % 4 == 0


def calibration(logits: np.ndarray, labels: np.ndarray, many: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into chances, by Newton's method; labels are softened by one row each.

    ``many`` tells how many rows have each logit and label.
    """
    positives, total = (many * labels).sum(), many.sum()
    wanted = np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (total - positives + 2))
    x = np.column_stack([logits, np.ones(len(logits))])
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = x.T @ (x * (many * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (many * (wanted - p)) - 1e-3 * (fit - [1.0, 0.0]))
        fit = fit + np.clip(step, -1, 1)
    return float(max(fit[0], 1e-3)), float(fit[1])


def _rows(batches: Iterator[pa.RecordBatch], kept: bool) -> list[Finding]:
    """Findings of a task that are kept from training, or the others, in one order on every run."""
    rows = sorted((r["order"], r["window"], r["at"], r["size"], r["label"]) for b in batches for r in b.to_pylist())
    return [r[1:] for r in rows if (r[0] % 4 == 0) == kept]


def _average(a: tuple[int, dict], b: tuple[int, dict]) -> tuple[int, dict]:
    """The mean of two states, each by the number of findings behind it."""
    total = a[0] + b[0]
    parts = {name: {k: (a[0] * v + b[0] * b[1][name][k]) / total for k, v in a[1][name].items()} for name in ("weights", "mean", "square")}
    return total, {**parts, "steps": max(a[1]["steps"], b[1]["steps"])}


def train_on(rows: DataFrame) -> Network:
    """Learn from all rows ``order, window, at, size, label``, whatever their number, and from made-up examples.

    In each epoch, every task goes through its own rows and the examples, from the same
    state; the mean of what they learn is the next state.
    """
    made_up = examples(EXAMPLES_PER_CLASS)
    state = new_state()
    for epoch in range(EPOCHS):
        def run(batches: Iterator[pa.RecordBatch], state: dict = state, epoch: int = epoch) -> Iterator[pa.RecordBatch]:
            own = _rows(batches, kept=False)
            learned = learn(state, own + [r for n, r in enumerate(made_up) if not kept_example(n)], epoch)
            yield pa.RecordBatch.from_pydict({"state": [pickle.dumps((len(own) + 1, learned))]})

        state = rows.mapInArrow(run, "state binary").rdd.map(lambda r: pickle.loads(r[0])).treeReduce(_average)[1]
    network = Network(state["weights"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = count_logits(network, _rows(batches, kept=True))
        columns = [*zip(*found)] or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.bool_()), *(pa.array(c, pa.int64()) for c in columns[1:]),
                                          pa.array(found.values(), pa.int64())], ["assigned", "label", "step", "many"])

    counted = (rows.mapInArrow(count, "assigned boolean, label long, step long, many long")
               .groupBy("assigned", "label", "step").agg(F.sum("many").alias("many")).collect())
    counts = count_logits(network, [r for n, r in enumerate(made_up) if kept_example(n)])
    counts.update({(r["assigned"], r["label"], r["step"]): r["many"] for r in counted})
    return calibrated(network, counts)


def fit(found: DataFrame) -> Network:
    """Train on all distinct windows from ``found`` and on made-up examples.

    What the patterns leave can still be a secret.  So a first network learns without
    it, and only what that one finds harmless is an example of harmless candidates.
    """
    store.shared_dir(found.sparkSession)
    windows = (found.select(F.inline("found"))
               .select("window", "at", "size", (F.col("kind") != LIKELY).cast("int").alias("label")).distinct()
               .withColumn("order", F.xxhash64("window", "at", "size")).checkpoint())
    many = windows.count()
    if not many:
        return train(examples(EXAMPLES_PER_CLASS))
    rows = windows.repartition(math.ceil(many / FINDINGS_PER_TASK)).checkpoint()
    first = train_on(rows.where("label = 1"))

    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = first.judge(list(zip(*(batch[n].to_pylist() for n in ("window", "at", "size")))))[0]
            yield batch.filter(pa.array((batch["label"].to_numpy() == 1) | (scores < 0.5)))

    return train_on(rows.mapInArrow(harmless, rows.schema).checkpoint())


def find_secrets(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, secrets`` for every row: an array of ``kind, start, end, score``, by start and then kind.

    Kinds are those of ``FORMS``, which are always kept, and ``likely`` for what the
    network adds.  A null or empty text has no secrets.  Rows are judged one by one,
    so null and repeated keys are kept as they are; other columns are ignored.
    Candidates are kept in ``folder``, a new folder that every executor reaches, so
    each text is read once.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def look(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [f.name for f in _FOUND]
        for batch in batches:
            yield pa.array([[dict(zip(names, f)) for f in findings(t.as_py() or "")] for t in batch], pa.list_(_FOUND))

    kind = "array<struct<kind:string,start:int,end:int,window:string,at:int,size:int>>"
    looked = docs.select(F.col(key), F.arrow_udf(look, kind).asNondeterministic()(F.col(text)).alias("found"))
    looked.write.parquet(f"{folder}/found")
    found = spark.read.schema(looked.schema).parquet(f"{folder}/found")
    network = spark.sparkContext.broadcast(fit(found))

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            flat = batch.flatten()
            windows = list(zip(*(flat.field(n).to_pylist() for n in ("window", "at", "size"))))
            scores, secret = network.value.judge(windows)
            values = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(secret, pa.bool_())], fields=list(_JUDGED))
            sizes = np.diff(batch.offsets.to_numpy())
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)

    judged = F.arrow_udf(judge, "array<struct<score:double,secret:boolean>>").asNondeterministic()(F.col("found"))
    both = F.zip_with("found", "judged", lambda f, j: F.struct(f["kind"].alias("kind"), f["start"].alias("start"),
                                                               f["end"].alias("end"), j["score"].alias("score"), j["secret"].alias("secret")))
    wanted = F.filter(both, lambda s: (s["kind"] != LIKELY) | s["secret"])
    return found.withColumn("judged", judged).select(
        F.col(key), F.transform(wanted, lambda s: s.dropFields("secret")).alias("secrets"))


def secret_digests(found: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their places, and all places."""
    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != LIKELY)
    return found.select("doc_id", *map(count, FORMS), F.sha2(places(known), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, to take out or to report before a corpus is used."""
    docs = tables.read_table(spark, folder, "documents")
    return secret_digests(find_secrets(docs, store.job_dir(spark, "secrets")))
