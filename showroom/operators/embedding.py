"""Turning text columns into vectors.

An embedder is pluggable: any object with a ``model_id`` and a ``client()``
that returns a callable from a list of texts to a list of vectors.  Embedding
is a narrow, map-only step: it runs in an Arrow UDF next to the
data, with no shuffle and no join back, the way a real embedding model is
called.

``HashingEmbedder`` is the deterministic offline stand-in: lower-case the text,
take each maximal run of Unicode letters or digits as a token, and count tokens
into ``dims`` buckets by the first eight hex digits of the token's MD5.  Texts are
split and counted many at a time, and each task remembers the bucket of every token
it has seen, so a token's hash is computed once per task.  ``embed_with_spark`` computes the same vectors with
native Spark expressions (explode, hash, count) for comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showroom.session import ship_package

VECTOR = T.ArrayType(T.FloatType())

# A token of the stand-in embedder: a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# The same for ASCII texts: letters in lower case, and a space for all that is no letter or digit.
_ASCII_TOKENS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 32 for b in range(256))


# Characters of texts that are split and counted at once.
CHARS_AT_ONCE = 4_000_000


class _Buckets(dict):
    """Bucket of each token seen so far, up to ``limit`` of them."""

    def __init__(self, dims: int, limit: int):
        super().__init__()
        self.dims, self.limit = dims, limit

    def __missing__(self, token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        bucket = self[token] = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % self.dims
        return bucket


def _split_ascii(texts: list[str]) -> pa.ListArray:
    """The tokens of ASCII texts, and an empty one for white space around a text."""
    ends = np.cumsum([0, *map(len, texts)], dtype=np.int32)
    spaced = "".join(texts).encode("ascii").translate(_ASCII_TOKENS)
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(spaced)))


@dataclass(frozen=True)
class HashingEmbedder:
    """Bag of hashed tokens: counts of lower-cased letter-or-digit tokens per MD5 bucket."""

    dims: int = 64
    model_id: str = "hashing-md5-64"
    max_cached_tokens: int = 1_000_000

    def client(self) -> Callable[[list[str]], np.ndarray]:
        import regex

        token = regex.compile(TOKEN_PATTERN)
        buckets = _Buckets(self.dims, self.max_cached_tokens)
        dims = self.dims

        def counts(tokens: pa.ListArray) -> np.ndarray:
            coded = tokens.flatten().dictionary_encode()
            # Empty tokens have a bucket of their own, which is left out.
            bucket = np.array([buckets[t] if t else dims for t in coded.dictionary.to_pylist()], dtype=np.intp)
            rows = np.repeat(np.arange(len(tokens)) * (dims + 1), tokens.value_lengths().to_numpy())
            found = np.bincount(rows + bucket[coded.indices.to_numpy()], minlength=len(tokens) * (dims + 1))
            return found.reshape(-1, dims + 1)[:, :dims]

        def embed_texts(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), dims), dtype=np.float32)
            part = np.cumsum([len(text) for text in texts]) // CHARS_AT_ONCE
            # Most texts are ASCII, which is split many times faster than by a pattern.
            plain = np.array([text.isascii() for text in texts], dtype=bool)
            for p in np.unique(part):
                for rows, split in ((np.flatnonzero((part == p) & plain), _split_ascii),
                                    (np.flatnonzero((part == p) & ~plain), split_by_pattern)):
                    if len(rows):
                        out[rows] = counts(split([texts[row] for row in rows]))
            return out

        def split_by_pattern(texts: list[str]) -> pa.ListArray:
            return pa.array([token.findall(text.lower()) for text in texts], pa.list_(pa.string()))

        return embed_texts

    def tokens(self, text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)

    def bucket(self, token: Column) -> Column:
        first_8_hex = F.substring(F.md5(token), 1, 8)
        return F.pmod(F.conv(first_8_hex, 16, 10).cast("long"), F.lit(self.dims)).cast("int")


EMBEDDED = T.StructType([T.StructField("embedding", VECTOR), T.StructField("norm", T.DoubleType())])


def embed(df: DataFrame, key: str | Sequence[str] | None, text: str, embedder=None,
          out: str = "embedding", norm: str = "norm") -> DataFrame:
    """Add a vector column ``out`` and its Euclidean length ``norm`` for ``text``.

    A null text gives null vector and norm; a text with no token gives a zero
    vector and norm 0.  ``key`` is accepted for symmetry with
    ``embed_with_spark`` and not needed here.
    """
    embedder = embedder or HashingEmbedder()
    ship_package(df.sparkSession)

    def vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = embedder.client()
        for texts in batches:
            present = texts.is_valid().to_numpy(zero_copy_only=False)
            asked = texts.drop_null().to_pylist()
            found = np.asarray(client(asked), dtype=np.float32) if asked else np.zeros((0, 0), dtype=np.float32)
            ends = np.cumsum([0, *present * found.shape[1]], dtype=np.int32)
            norms = np.full(len(texts), np.nan)
            norms[present] = np.sqrt(np.einsum("ij,ij->i", found, found, dtype=np.float64))
            missing = pa.array(~present)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()), mask=missing),
                 pa.array(norms, mask=~present)], ["embedding", "norm"])

    # A model call is costly: keep the optimizer from copying it into several operators.
    udf = F.arrow_udf(vectors, EMBEDDED).asNondeterministic()
    tmp = "_embedded"
    return (df.withColumn(tmp, udf(F.col(text)))
            .withColumn(out, F.col(f"{tmp}.embedding"))
            .withColumn(norm, F.col(f"{tmp}.norm"))
            .drop(tmp))


def embed_with_spark(df: DataFrame, key: str | Sequence[str], text: str, embedder: HashingEmbedder | None = None,
                     out: str = "embedding", norm: str = "norm", partitions: int | None = None) -> DataFrame:
    """The hashing embedder as native Spark expressions.

    Tokens are exploded, bucketed and counted by an aggregation.  The input is
    hash partitioned by ``key`` (which must identify rows) once, and the counts,
    the per-key vector and the join back to the input reuse that partitioning.
    """
    emb = embedder or HashingEmbedder()
    keys = [key] if isinstance(key, str) else list(key)
    parted = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    tokens = parted.select(*keys, F.explode_outer(emb.tokens(F.col(text))).alias("_tok"))
    counts = (tokens.groupBy(*keys, emb.bucket(F.col("_tok")).alias("_b"))
              .agg(F.count(F.lit(1)).alias("_c")))
    valid = F.col("_b").isNotNull()
    per_key = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(valid, F.struct("_b", "_c")))).alias("_m"),
        F.sum(F.when(valid, F.col("_c") * F.col("_c"))).alias("_sq"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(emb.dims - 1)),
                         lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0)).cast("float"))
    joined = parted.join(per_key, keys, "inner")
    is_null = F.col(text).isNull()
    return (joined
            .withColumn(out, F.when(~is_null, vector))
            .withColumn(norm, F.when(~is_null, F.sqrt(F.coalesce(F.col("_sq"), F.lit(0)).cast("double"))))
            .drop("_m", "_sq"))


def text_hash(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text: identifies a text without storing it twice."""
    return F.md5(text)
