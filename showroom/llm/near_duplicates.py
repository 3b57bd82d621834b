"""Near-duplicate documents from dart-throwing MinHash.

A document is the set of its runs of five words.  Darts are thrown at every
element's region: each dart has a time, a height, and a coordinate.  A dart hits
if it lands below the element's weight, and a coordinate of the signature is the
earliest dart that hits there.  Times are drawn one after the other, so only the
few darts that can be earliest are ever made, however long the text.  Two
documents agree in a coordinate with the chance of their weighted similarity.

Documents with the same elements are one from the start.  The rest meet where a
band of their signatures is equal.  In each such bucket all are compared to its
first document.  What is then still apart is compared across the parts, but only
where two texts share enough of their differences to that document.  Pairs count
only if their similarity, computed from the texts, reaches the threshold,
and linked documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.session import ship_package
from showroom.sources import store, tables

SHINGLE_WORDS = 5
SIMILAR_FROM = 0.8
BANDS = 24
BAND_ROWS = 6
REMEMBERED_WORDS = 400_000
# Elements whose darts are thrown together.
ELEMENTS_AT_ONCE = 200_000

_NO_DART = np.iinfo(np.uint64).max


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def shingles(text: str | None, hashes: _WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, in lower case; a shorter text is one run."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(size, len(h))):
        total = _mix(total + h[i:i + n] + np.uint64(i + 1))
    return np.unique(total)


def throw_darts(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int,
                size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Signatures of weighted sets: row ``d`` belongs to the elements whose ``owner`` is ``d``.

    Weights are positive.  The region of an element is cut at heights 1, 2, 4, ...,
    and each part has its own darts, so equal elements of different weight share
    the darts below the smaller one.  An owner without elements has no darts.
    """
    total = np.bincount(owner, weights, owners)
    signature = np.full((owners, size), _NO_DART)
    open_owners = total > 0
    # By this time a coordinate is still empty with a chance of about 1 in 7 per document.
    until = np.where(open_owners, size * (np.log(size) + 2.0) / np.maximum(total, 1e-300), 0.0)
    while open_owners.any():
        signature[open_owners] = _NO_DART
        low, high = 0.0, 1.0
        while True:
            part = np.flatnonzero(open_owners[owner] & (weights > low))
            if not len(part):
                break
            _throw(signature, elements[part] + np.uint64(int(high)), weights[part], owner[part], low, high, until)
            low, high = high, high * 2
        open_owners &= (signature == _NO_DART).any(axis=1)
        until *= 2
    return signature & np.uint64(0xFFFFFFFF)


def _throw(signature: np.ndarray, keys: np.ndarray, weights: np.ndarray, owner: np.ndarray, low: float, high: float,
           until: np.ndarray) -> None:
    """Throw all darts at the heights from ``low`` to ``high`` that come before ``until`` of their owner."""
    size = np.uint64(signature.shape[1])
    flat = signature.reshape(-1)
    state, time, limit = _mix(keys), np.zeros(len(keys)), until[owner]
    while len(state):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / (high - low)
        alive = time <= limit
        state, time, limit, weights, owner = state[alive], time[alive], limit[alive], weights[alive], owner[alive]
        dart = _mix(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        if high > 1:
            height = low + (high - low) * ((dart >> np.uint64(40)).astype(np.float64) / (1 << 24))
            hit = height < weights
        else:
            hit = slice(None)
        # The time as an ordered integer stands above 32 bits that name the dart.
        when = time[hit].astype(np.float32).view(np.uint32).astype(np.uint64)
        place = owner[hit].astype(np.uint64) * size + (dart[hit] & np.uint64(0xFFFFFFFF)) % size
        np.minimum.at(flat, place.astype(np.int64), (when << np.uint64(32)) | (_mix(dart[hit]) >> np.uint64(32)))


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS)
    out = np.zeros(bands.shape[:2], np.uint64)
    for i in range(BAND_ROWS):
        out = _mix(out + bands[:, :, i] + np.uint64(i + 1))
    return out.view(np.int64)


SIGNATURES = "doc_id long, set1 long, set2 long, n int, bands array<long>"


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: two numbers that tell its set of elements, its size, and the hashes of its bands.

    A text without words has a null set and no bands.
    """
    ship_package(docs.sparkSession)

    def sign(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(s) for s in sets])
        elements = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), lengths)
        bands = _band_hashes(throw_darts(elements, np.ones(len(elements)), owner, len(sets)))
        blank = lengths == 0
        sums = [[int(_mix(s ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for seed in (0, 77)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sums[0], pa.int64(), mask=blank), pa.array(sums[1], pa.int64(), mask=blank),
             pa.array(lengths, pa.int32()), pa.array([None if b else r for b, r in zip(blank, bands)], pa.list_(pa.int64()))],
            ["doc_id", "set1", "set2", "n", "bands"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            ids, sets, held = [], [], 0
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(i)
                sets.append(shingles(text.as_py(), hashes))
                held += len(sets[-1])
                if held >= ELEMENTS_AT_ONCE:
                    yield sign(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield sign(ids, sets)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SIGNATURES)


def element_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the distinct elements of each text, for exact similarities."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingles(t.as_py(), hashes).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "elements"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, elements array<long>")


def with_elements(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with the elements of both texts as ``of_a`` and ``of_b``."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = element_sets(docs.join(wanted, "doc_id", "left_semi"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("of_b")), "b"))


def is_similar(shared: Column, n1: Column, n2: Column, threshold: float) -> Column:
    """Whether sets of ``n1`` and ``n2`` elements with ``shared`` in common reach the threshold."""
    return shared >= threshold * (n1 + n2 - shared) - 1e-9


def similar_pairs(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts are similar, by their full sets of elements."""
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return with_elements(pairs, docs).where(is_similar(shared, F.size("of_a"), F.size("of_b"), threshold)).select("a", "b")


def pairs_beside(near: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a < b`` of different parts that can be similar, among documents beside one leader.

    ``near`` has ``a`` (the leader), ``b`` (a document beside it) and ``part``.  Most
    pairs are ruled out by what each text changes against the leader: the elements
    that only one of the two has.  Texts ``x`` and ``y`` differ in all their changes
    but the common ones.  So if ``x`` is not similar to the leader, it can be similar
    to ``y`` only if it has more than about half of the changes of ``y`` too.
    Changes that no other part has are never common.  Of the rest, the rarest are
    looked up, as many as must hold a common one.  No similar pair is lost.
    """
    apart = (1 - threshold) / (1 + threshold)
    changed = F.concat(F.array_except("of_b", "of_a"), F.array_except("of_a", "of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    beside = (with_elements(near, docs)
              .select(F.col("a").alias("leader"), F.col("b").alias("id"), "part", F.size("of_b").alias("n"),
                      (~is_similar(shared, F.size("of_a"), F.size("of_b"), threshold)).alias("far"),
                      (F.size("of_b") - F.size("of_a")).alias("longer"), changed.alias("changed"))
              .withColumn("changes", F.size("changed")).checkpoint())
    single = beside.select("leader", "id", "part", F.explode("changed").alias("change"))
    common = (single.groupBy("leader", "change").agg(F.count(F.lit(1)).alias("many"), F.min("part").alias("p1"), F.max("part").alias("p2"))
              .where("p1 <> p2").select("leader", "change", "many"))
    rarest = (single.drop("part").join(common, ["leader", "change"]).groupBy("leader", "id")
              .agg(F.array_sort(F.collect_list(F.struct("many", "change")))["change"].alias("rarest")))
    needed = F.floor((F.col("changes") - apart * F.col("longer")) / 2) + 1
    known = (beside.drop("changed").join(rarest, ["leader", "id"]).withColumn("usable", F.size("rarest"))
             .withColumn("looked_up", F.greatest(F.col("usable") - needed + 1, F.lit(0)).cast("int")).drop("longer"))
    sides = known.select("*", F.posexplode("rarest").alias("at", "change")).drop("rarest").checkpoint()
    x, y = sides.where("far").alias("x"), sides.where("at < looked_up").alias("y")
    # Both lists have one order, so after the first common change only what follows it can be common too.
    still_common = F.least(F.col("x.usable") - F.col("x.at"), F.col("y.usable") - F.col("y.at"))
    must_share = F.col("x.changes") + F.col("y.changes") - apart * (F.col("x.n") + F.col("y.n"))
    return (x.join(y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.change") == F.col("y.change"))
                   & (F.col("x.part") != F.col("y.part")) & (2 * still_common >= must_share - 1e-9)
                   & (F.least("x.n", "y.n") >= threshold * F.greatest("x.n", "y.n") - 1e-9))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``id, class_id`` for every id in the links ``a, b``; a class is named by its smallest id.

    In each round every id moves to the one beside it that comes first, and links
    inside one place vanish.  By their own order in the first two rounds, which ends
    stars around a smallest id; then in a new random order each time, which shrinks
    any graph, long chains too, by a constant share.  Tables of a round are checkpointed.
    """
    store.shared_dir(links.sparkSession)
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    moved = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("place", F.col("id"))
    turn = 0
    while not links.isEmpty():
        turn += 1

        def first(column: str) -> Column:
            order = F.lit(0).cast("long") if turn <= 2 else F.xxhash64(F.lit(turn), column)
            return F.struct(order.alias("order"), F.col(column).alias("id"))

        both = links.union(links.select("b", "a"))
        step = (both.groupBy(F.col("a").alias("at")).agg(F.min(first("b")).alias("beside"))
                .select("at", F.least("beside", first("at"))["id"].alias("to")).checkpoint())
        moved = (moved.join(step, F.col("place") == F.col("at"), "left")
                 .select("id", F.coalesce("to", "place").alias("place")).checkpoint())
        links = (links.join(step.select(F.col("at").alias("a"), F.col("to").alias("a2")), "a")
                 .join(step.select(F.col("at").alias("b"), F.col("to").alias("b2")), "b")
                 .where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                 .distinct().checkpoint())
    names = moved.groupBy("place").agg(F.min("id").alias("class_id"))
    return moved.join(names, "place").select("id", "class_id")


def duplicate_classes(docs: DataFrame, threshold: float = SIMILAR_FROM) -> DataFrame:
    """``doc_id, class_id`` for each row: documents linked by similar texts share the smallest id among them.

    Texts without words are never duplicates.  Rows with the same id belong together.
    """
    spark = docs.sparkSession
    path = f"{store.job_dir(spark, 'near-duplicates')}/signatures"
    signatures(docs).write.parquet(path)
    signed = spark.read.schema(SIGNATURES).parquet(path)
    first = (signed.where("set1 is not null and doc_id is not null").groupBy("set1", "set2", "n")
             .agg(F.min("doc_id").alias("first_id")))
    # All documents with one set of elements have the same bands, so one of them stands for all.
    standing = signed.join(first.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = standing.select("doc_id", "n", F.posexplode("bands").alias("band", "hash"))
    leaders = members.groupBy("band", "hash").agg(F.min(F.struct("doc_id", "n")).alias("leader"), F.count(F.lit(1)).alias("many")) \
        .where("many > 1").drop("many")
    buckets = members.join(leaders, ["band", "hash"])

    def could_be(n1, n2):
        return F.least(n1, n2) >= threshold * F.greatest(n1, n2) - 1e-9

    to_leader = (buckets.where((F.col("doc_id") != F.col("leader.doc_id")) & could_be(F.col("n"), F.col("leader.n")))
                 .select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct().checkpoint())
    links = similar_pairs(to_leader, docs, threshold).checkpoint()

    classes = components(links)
    placed = (buckets.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("band", "hash", F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"),
                      F.coalesce("class_id", "doc_id").alias("part")))
    mixed = (placed.where("a <> b").groupBy("band", "hash").agg(F.min("part").alias("p1"), F.max("part").alias("p2"))
             .where("p1 <> p2").select("band", "hash"))
    near = placed.where("a <> b").join(mixed, ["band", "hash"], "left_semi").select("a", "b", "part").distinct()
    across = pairs_beside(near, docs, threshold).join(to_leader, ["a", "b"], "left_anti").checkpoint()
    if not across.isEmpty():
        classes = components(classes.toDF("a", "b").union(similar_pairs(across, docs, threshold)))
    return (signed.select("doc_id", "set1", "set2", "n").join(first, ["set1", "set2", "n"], "left")
            .join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select("doc_id", F.coalesce("class_id", "first_id", "doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILAR_FROM) -> DataFrame:
    """The documents without their near duplicates: of each class the one with the smallest id stays.

    Texts are told apart even where they have no id or share one.  Rows with the same
    id and text are one document.
    """
    texts = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("first"), F.max(F.xxhash64("text")).alias("last"))
    # Ids that name one text each serve as they are: the order of ids puts originals before their copies.
    named = texts.where("doc_id is null or first <> last").isEmpty()
    rows = docs.withColumn("_row", F.col("doc_id").cast("long") if named else F.xxhash64("doc_id", "text"))
    classes = duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"), threshold).withColumnRenamed("doc_id", "_row")
    if not named:
        classes = classes.join(rows.select("_row", "doc_id").distinct(), "_row")
    order = F.struct("_row") if named else F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = classes.groupBy("class_id").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, so that a corpus can keep one of each."""
    return duplicate_classes(tables.read_table(spark, folder, "documents"))
