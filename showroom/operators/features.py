"""The keyed feature table, its change feed, and the vector index that follows it.

Parquet has no primary key, MERGE or change log, so each is built from
DataFrame operations: a key check by aggregation, numbered snapshot versions,
a change feed computed as a pure function of two versions, and merges by
anti-join and union.  Each of these shuffles once on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showroom.operators import embedding as emb

# Row-level change kinds of the feed, in the order a merge applies them.
CHANGE_TYPES = ("delete", "update_preimage", "update_postimage", "insert")
# Changes whose keys and text hashes, some 20 MB, are sent to every task.
FEW_CHANGES = 200_000
INDEX_STATES = ("fresh", "stale", "missing", "orphaned")


def key_violations(df: DataFrame, key: str = "Id", label: str = "car_name") -> DataFrame:
    """Keys carried by more than one row, with their row count and sorted distinct labels."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_set(label)).alias(f"{label}s"))
            .filter(F.col("row_count") > 1)
            .select(key, F.col("row_count").cast("long"), f"{label}s"))


def mark_unique(df: DataFrame, key: str = "Id") -> DataFrame:
    """Add ``is_unique``: whether the row's key is non-null and on no other row.

    Shuffles the rows once.  Rows without a key are spread by their other values.
    """
    others = [c for c in df.columns if c != key]
    same_key = Window.partitionBy(key, F.when(F.col(key).isNull(), F.xxhash64(*others)))
    return df.withColumn("is_unique", F.col(key).isNotNull() & (F.count(F.lit(1)).over(same_key) == 1))


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of unique keys, rows of null or repeated keys) of rows from ``mark_unique``."""
    return marked.filter("is_unique").drop("is_unique"), marked.filter("not is_unique").drop("is_unique")


def split_by_key(df: DataFrame, key: str = "Id") -> tuple[DataFrame, DataFrame]:
    """(rows whose key is non-null and occurs once, rows of null or repeated keys)."""
    return split_marked(mark_unique(df, key))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def change_feed(old: DataFrame, new: DataFrame, key: str = "Id", version: int = 2,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Row-level changes that turn ``old`` into ``new``, keyed by ``key``.

    An Id only in ``new`` is an 'insert', only in ``old`` a 'delete'; an Id in
    both with any column different (nulls equal each other, doubles compared
    exactly) gives an 'update_preimage' and an 'update_postimage'.
    """
    cols = list(columns) if columns is not None else [c for c in new.columns if c != key]
    o = old.select(key, F.struct(F.col(key), *cols).alias("_o"))
    n = new.select(key, F.struct(F.col(key), *cols).alias("_n"))
    j = o.join(n, key, "full")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~_same(F.col(f"_o.{c}"), F.col(f"_n.{c}"))

    def image(side: str, kind: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in [key] + cols], F.lit(kind).alias("change_type"))

    images = (F.when(F.col("_o").isNull(), F.array(image("_n", "insert")))
              .when(F.col("_n").isNull(), F.array(image("_o", "delete")))
              .when(differs, F.array(image("_o", "update_preimage"), image("_n", "update_postimage"))))
    return (j.select(F.explode(images).alias("_c"))
            .select("_c.*")
            .withColumn("version", F.lit(version).cast("long")))


def apply_changes(table: DataFrame, feed: DataFrame, key: str = "Id") -> DataFrame:
    """Merge a change feed into a table: delete, replace and insert by key.

    Preimages are ignored.  Applying the same feed twice gives the same table.
    """
    changes = feed.filter(F.col("change_type") != "update_preimage")
    touched = changes.select(key).distinct()
    kept = table.join(touched, key, "left_anti")
    upserts = (changes.filter(F.col("change_type").isin("insert", "update_postimage"))
               .select(*table.columns))
    return kept.unionByName(upserts)


def build_index(features: DataFrame, key: str = "Id", text: str = "automated_description",
                embedder=None) -> DataFrame:
    """One vector per key from ``text``, the other feature columns kept as payload."""
    embedder = embedder or emb.HashingEmbedder()
    vectors = emb.embed(features, key, text, embedder)
    return (vectors
            .withColumn("text_hash", emb.text_hash(F.col(text)))
            .withColumn("model_id", F.lit(embedder.model_id)))


def texts_to_embed(index: DataFrame, feed: DataFrame, key: str = "Id",
                   text: str = "automated_description", model_id: str | None = None) -> DataFrame:
    """Inserted or updated rows whose text has no stored vector yet."""
    upserts = (feed.filter(F.col("change_type").isin("insert", "update_postimage"))
               .withColumn("text_hash", emb.text_hash(F.col(text))))
    stored = index if model_id is None else index.filter(F.col("model_id") == model_id)
    return upserts.join(stored.select("text_hash").distinct(), "text_hash", "left_anti")


def sync_index(index: DataFrame, feed: DataFrame, key: str = "Id", text: str = "automated_description",
               embedder=None) -> DataFrame:
    """Bring an index in step with a change feed, embedding only new or edited texts.

    Deleted keys leave; inserted and updated keys carry their new payload.  An
    updated row whose text is unchanged (a price edit, say) reuses the stored
    vector of that text, found by its hash.  Keys and hashes of a feed of up to
    ``FEW_CHANGES`` rows are sent to the index, so that unchanged vectors stay where
    they are; a larger feed is joined by shuffling both.
    """
    embedder = embedder or emb.HashingEmbedder()
    payload = [c for c in index.columns if c not in ("embedding", "norm", "text_hash", "model_id")]
    changes = feed.filter(F.col("change_type") != "update_preimage").withColumn("text_hash", emb.text_hash(F.col(text))).checkpoint()
    few = changes.count() <= FEW_CHANGES

    def changed(column: str) -> DataFrame:
        values = changes.select(column).distinct()
        return F.broadcast(values) if few else values

    kept = index.join(changed(key), key, "left_anti")
    upserts = changes.filter(F.col("change_type").isin("insert", "update_postimage")).select(*payload, "text_hash")
    stored = (index.filter(F.col("model_id") == embedder.model_id).select("text_hash", "embedding", "norm")
              .join(changed("text_hash"), "text_hash", "left_semi").dropDuplicates(["text_hash"]))
    reused = upserts.join(stored, "text_hash", "inner").withColumn("model_id", F.lit(embedder.model_id))
    fresh = build_index(upserts.join(stored.select("text_hash"), "text_hash", "left_anti").drop("text_hash"),
                        key, text, embedder)
    cols = index.columns
    return kept.select(*cols).unionByName(reused.select(*cols)).unionByName(fresh.select(*cols))


def index_status(features: DataFrame, index: DataFrame, states: DataFrame, key: str = "Id",
                 text: str = "automated_description") -> DataFrame:
    """Keys that are fresh, stale, missing from the index, or orphaned in it.

    ``states`` lists the state names (one column ``state``) so every state is
    reported, with 0 when no key is in it.
    """
    f = features.select(key, emb.text_hash(F.col(text)).alias("_fh"), F.lit(True).alias("_f"))
    i = index.select(key, F.col("text_hash").alias("_ih"), F.lit(True).alias("_i"))
    j = f.join(i, key, "full")
    in_f, in_i = F.col("_f").isNotNull(), F.col("_i").isNotNull()
    state = (F.when(in_f & in_i & F.col("_fh").eqNullSafe(F.col("_ih")), "fresh")
             .when(in_f & in_i, "stale")
             .when(in_f, "missing")
             .otherwise("orphaned"))
    counts = j.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("keys"))
    return (states.join(counts, "state", "left")
            .select("state", F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys")))
