"""How the sources of a corpus differ in their words.

Terms are runs of letters: the ASCII letters, lower-cased, and every character
beyond ASCII.  Workers count them with Arrow's own string and grouping functions,
a batch at a time, and pass on one row per language, source and term.  Merged, those
counts form columnar shards, one row per term with a column per source, over which
the differences are summed in numpy.

Shares are smoothed and kept as whole parts of a thousand million, and the
difference of two shares p and q is (p - q)^2 / (p + q) rounded down, so results
are exact and the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.session import ship_package
from showroom.sources import store, tables

# Everything between terms: ASCII characters that are no letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Texts in a language that must hold a term for it to count.
TEXTS_FROM = 10
# Terms that are reported per source.
TOP_TERMS = 10

# Characters of text that are split at once, counts that a task gathers before it passes them on,
# and numbers in a shard of counts.
SPLIT_BYTES = 4 << 20
GATHERED_COUNTS = 300_000
SHARD_NUMBERS = 1 << 20

_GROUP = ["lang", "source", "term"]
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("uses", pa.int64()), ("texts", pa.int64())])
_PARTS = pa.schema([("lang", pa.string()), ("at", pa.int32()), ("other", pa.int32()), ("term", pa.string()),
                    ("value", pa.int64())])


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Uses of each term, and texts that hold it, per language and source of a batch.

    Every language and source also has a row for the empty term, without uses.
    """
    groups = pa.table({"lang": batch["lang"], "source": batch["source"]})
    seen = groups.group_by(["lang", "source"]).aggregate([])
    none = pa.array(np.zeros(len(seen), np.int64))
    out = [pa.table([seen["lang"], seen["source"], pa.array([""] * len(seen), pa.string()), none, none], schema=_COUNTS)]
    parts = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), BETWEEN_TERMS)
    terms = pc.list_flatten(parts).dictionary_encode()
    if len(terms):
        uses = (pa.table({"row": pc.list_parent_indices(parts), "code": terms.indices})
                .group_by(["row", "code"]).aggregate([([], "count_all")]))
        uses = pa.table({"lang": groups["lang"].take(uses["row"]).combine_chunks().dictionary_encode(),
                         "source": groups["source"].take(uses["row"]).combine_chunks().dictionary_encode(),
                         "code": uses["code"], "uses": uses["count_all"]})
        uses = uses.group_by(["lang", "source", "code"]).aggregate([("uses", "sum"), ("uses", "count")])
        named = pa.table([uses["lang"].cast(pa.string()), uses["source"].cast(pa.string()),
                          terms.dictionary.take(uses["code"].combine_chunks()), uses["uses_sum"], uses["uses_count"]], schema=_COUNTS)
        out.append(named.filter(pc.not_equal(named["term"], "")))
    return pa.concat_tables(out)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of about ``SPLIT_BYTES`` of text; a longer text is a piece of its own."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SPLIT_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(counts: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(counts).group_by(_GROUP).aggregate([("uses", "sum"), ("texts", "sum")])
        return total.select([*_GROUP, "uses_sum", "texts_sum"]).rename_columns(_COUNTS.names)

    held: list[pa.Table] = []
    last = 0
    for batch in batches:
        for piece in _slices(batch):
            held.append(count_terms(piece))
            if sum(map(len, held)) > last + GATHERED_COUNTS:
                held = [merged(held)]
                last = len(held[0])
                if last > GATHERED_COUNTS:
                    yield from held.pop().cast(_COUNTS).to_batches(max_chunksize=50_000)
                    last = 0
    if held:
        yield from merged(held).cast(_COUNTS).to_batches(max_chunksize=50_000)


def term_counts(docs: DataFrame, texts_from: int = TEXTS_FROM) -> DataFrame:
    """``lang, term, counts``: the uses of each common term by source.

    A term is common if at least ``texts_from`` texts of the language hold it.  The
    empty term stands for the language itself and lists all of its sources.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = plain.mapInArrow(_partial_counts, "lang string, source string, term string, uses long, texts long")
    # Dealt by language and term, rows are in place for both steps.
    by_source = (partial.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("texts").alias("texts"), F.collect_list(F.struct("source", "uses")).alias("counts"))
            .where((F.col("texts") >= texts_from) | (F.col("term") == "")).select("lang", "term", "counts"))


def languages(counts: DataFrame) -> DataFrame:
    """``lang, terms, sources``: common terms of each language, and its sources by name with all their uses."""
    sizes = (counts.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("uses").alias("uses"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "uses"))).alias("sources")))
    terms = counts.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
    return sizes.join(terms, "lang")


def shares(uses: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares of each column's uses, ``1 + floor(10^9 * (uses + 2) / (all uses + 2 * terms))``.

    ``uses`` has a last row with the sums of all uses.  Divides three digits at a
    time, so that whole numbers of 64 bits do for up to 10^15 uses.
    """
    whole = uses[-1] + 2 * terms
    rest, share = uses[:-1] + 2, np.zeros_like(uses[:-1])
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shard_parts(lang: str, terms: pa.Array, uses: np.ndarray, totals: np.ndarray, top: int) -> pa.Table:
    """What one shard adds: differences of each two sources, and each source's leading terms.

    ``terms`` are in ascending order, ``uses`` has their row each and a column per
    source, and ``totals`` the sum of every source over all shards and the number of terms.
    """
    rows: dict[str, list[np.ndarray]] = {"at": [], "other": [], "value": []}
    named: list[pa.Array] = []

    def add(at, other, value: np.ndarray, names: pa.Array) -> None:
        rows["at"].append(np.full(len(value), at))
        rows["other"].append(np.full(len(value), -1) if other is None else other)
        rows["value"].append(value)
        named.append(names)

    p = shares(np.vstack([uses, totals[:-1]]), totals[-1])
    q = shares(np.array([*uses.sum(axis=1), totals[:-1].sum()])[:, None], totals[-1])[:, 0]
    sources = uses.shape[1]
    for at in range(sources):
        if at + 1 < sources:
            sums = difference(p[:, at:at + 1], p[:, at + 1:]).sum(axis=0)
            add(at, np.arange(at + 1, sources), sums, pa.nulls(len(sums), pa.string()))
        more = np.flatnonzero((uses[:, at] > 0) & (p[:, at] > q))
        value = difference(p[more, at], q[more])
        best = np.argsort(-value, kind="stable")[:top]
        add(at, None, value[best], terms.take(pa.array(more[best])))
    columns = {name: np.concatenate(values) for name, values in rows.items()}
    return pa.table([pa.array([lang] * len(columns["at"]), pa.string()), pa.array(columns["at"], pa.int32()),
                     pa.array(columns["other"], pa.int32()), pa.concat_arrays(named), pa.array(columns["value"])], schema=_PARTS)


def divergence(docs: DataFrame, folder: str, texts_from: int = TEXTS_FROM, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language of ``docs``.

    Part ``pair`` has every other source of the language and the summed difference
    of their shares over all common terms.  Part ``term`` has the ``top`` terms that
    the source uses most beyond its language.  Both are ranked by value, largest
    first, ties by item.

    A null text, language or source counts as the empty string.  Every row is a text
    of its own, repeated rows too.  A source without common terms has pairs of value
    0 or more and no terms; a table without rows gives none.  Counts are kept in
    ``folder``, a new folder that every executor reaches.  Other columns are ignored.
    """
    spark = docs.sparkSession
    counted = term_counts(docs, texts_from)
    counted.write.parquet(f"{folder}/counts")
    counts = spark.read.schema(counted.schema).parquet(f"{folder}/counts")
    languages(counts).write.parquet(f"{folder}/languages")
    langs = spark.read.schema(languages(counts).schema).parquet(f"{folder}/languages")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by("term").combine_chunks()
            for lang in pc.unique(table["lang"]).to_pylist():
                rows = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
                totals = np.array(rows["totals"][0].as_py(), np.int64)
                step = max(1, SHARD_NUMBERS // len(totals))
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    uses = pc.list_flatten(part["uses"]).to_numpy().reshape(len(part), -1)
                    terms = part["term"].combine_chunks()
                    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
                    yield from shard_parts(lang, terms, uses, totals, top).to_batches()

    by_source = F.map_from_entries("counts")
    wide = (counts.where("term <> ''").select("lang", "term", by_source.alias("counts")).join(langs, "lang")
            .select("lang", "term",
                    F.expr("transform(sources, s -> coalesce(counts[s.source], 0L))").alias("uses"),
                    F.expr("array_append(transform(sources, s -> s.uses), terms)").alias("totals")))
    found = wide.mapInArrow(shard, "lang string, at int, other int, term string, value long")
    found.write.parquet(f"{folder}/parts")
    found = spark.read.schema(found.schema).parquet(f"{folder}/parts")

    names = langs.select("lang", F.posexplode("sources").alias("at", "named")).select("lang", "at", "named.source")
    sums = found.where("other >= 0").groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("at", "other", "value"),
                             F.struct(F.col("other").alias("at"), F.col("at").alias("other"), "value")))
    sums = sums.select("lang", both.alias("sum")).select("lang", "sum.*")
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("at", "named"))
             .select("lang", "at", F.col("named.source").alias("source"), F.posexplode("sources").alias("other", "named"))
             .where("at <> other").join(sums, ["lang", "at", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("named.source").alias("item"),
                     F.coalesce("value", F.lit(0).cast("long")).alias("value")))
    terms = (found.where("other < 0").join(names, ["lang", "at"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of the documents differs from the others and from its language, to audit a corpus."""
    return divergence(tables.read_table(spark, folder, "documents"), store.job_dir(spark, "divergence"))
