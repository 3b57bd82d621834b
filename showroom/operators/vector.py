"""Exact nearest-neighbour search over a vector index.

Scores are cosine similarities rounded half up to 6 places; ties are broken by
the index key ascending, so results are deterministic.

``knn_join`` searches a whole table of queries at once.  Exact search scores
every (query, indexed row) pair, so it is tiled: queries are hashed into
``QB`` blocks and indexed rows into ``IB`` blocks, each query row is sent to
every index block and each indexed row to every query block, and each of the
``QB x IB`` tiles is scored in one task with NumPy matrix products in bounded
chunks: in single precision first, and exactly where a hit is possible.  A tile emits only its best ``k`` rows per query; a window then keeps
the best ``k`` of those per query.  No pair is ever a row, nothing passes
through the driver, and a tile's memory is bounded by the block sizes,
whatever the number of queries or indexed rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showroom.functions.numeric import round_half_up
from showroom.session import ship_package

SCORE_PLACES = 6
# Bytes of scores that a task holds at once, and the documents that they are for.
CHUNK_BYTES = 2 << 20
DOC_ROWS = 2_048
# Documents that set the limits, and pairs above them that wait for their exact score.
FIRST_ROWS, PAIRS_HELD = 4_096, 1_000_000


def _blocks(df: DataFrame, rows_per_block: int, at_least: int = 1) -> int:
    """Blocks of at most ``rows_per_block`` rows, and at least ``at_least`` blocks."""
    return max(at_least, math.ceil(df.count() / rows_per_block))


def _needed_rows(docs: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the best ``k``: of equal vectors the first of each group, and only ``k`` of them."""
    whole = np.ascontiguousarray(docs).view(np.dtype((np.void, docs.itemsize * docs.shape[1]))).ravel()
    rows = pd.DataFrame({"vector": np.unique(whole, return_inverse=True)[1], "group": groups}).drop_duplicates()
    return rows.index.to_numpy()[(rows.groupby("vector").cumcount() < k).to_numpy()]


def best_matches(queries: np.ndarray, qnorm: np.ndarray, docs: np.ndarray, dnorm: np.ndarray, groups: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, document row and score of each query's best ``k`` documents of different groups.

    Equal scores go to the earlier document.  All pairs are scored in single precision
    first.  The ``k``-th best of some documents, all of different groups, is a limit that no
    hit lies below, so only pairs that reach it, less the largest possible error, are
    scored again in double precision.
    """
    scale = 10.0 ** SCORE_PLACES
    needed = _needed_rows(docs, groups, k)
    leaders = ~pd.Series(groups[needed]).duplicated().to_numpy()
    mixed = np.random.default_rng(1).permutation(len(needed))
    # One document of each group comes first, in random order.
    order = needed[mixed[np.argsort(~leaders[mixed], kind="stable")]]
    first = min(int(leaders.sum()), FIRST_ROWS)
    k = min(k, int(leaders.sum()))
    rough_docs = (docs[order] / dnorm[order, None]).astype(np.float32)
    rough_queries = (queries / qnorm[:, None]).astype(np.float32)
    error = (docs.shape[1] + 8) * 2.0 ** -23 + 1 / scale

    def best(q: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.floor(np.einsum("ij,ij->i", queries[q], docs[d]) / (qnorm[q] * dnorm[d]) * scale + 0.5)
        pairs = pd.DataFrame({"q": q, "d": d, "score": scores}).iloc[np.lexsort((d, -scores, q))]
        pairs = pairs[~pd.DataFrame({"q": pairs["q"], "group": groups[pairs["d"]]}).duplicated()]
        pairs = pairs[pairs.groupby("q").cumcount() < k]
        return pairs["q"].to_numpy(), pairs["d"].to_numpy(), pairs["score"].to_numpy()

    found = []
    rows = max(1, CHUNK_BYTES // (4 * DOC_ROWS))
    for start in range(0, len(queries), rows):
        chunk = rough_queries[start:start + rows]
        limits = np.partition(chunk @ rough_docs[:first].T, first - k, axis=1)[:, first - k, None] - np.float32(error)
        held, pending = [], 0
        for at in range(0, len(order), DOC_ROWS):
            block = rough_docs[at:at + DOC_ROWS]
            reached = np.flatnonzero(chunk @ block.T >= limits)
            held.append((start + reached // len(block), order[at + reached % len(block)]))
            pending += len(reached)
            if pending > PAIRS_HELD:
                held = [best(*map(np.concatenate, zip(*held)))[:2]]
                pending = len(held[0][0])
        found.append(best(*map(np.concatenate, zip(*held))))
    q, d, scores = map(np.concatenate, zip(*found))
    return q, d, scores / scale


def _tile_scorer(k: int, qkey: str, ikey: str, payload: Sequence[str], distinct_by: str | None,
                 out_columns: list[str]):
    def score(qpdf: pd.DataFrame, ipdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or ipdf.empty:
            return pd.DataFrame({c: pd.Series([], dtype="float64" if c == "score" else object)
                                 for c in out_columns})
        ipdf = ipdf.sort_values(ikey, kind="stable").reset_index(drop=True)
        groups = pd.factorize(ipdf[distinct_by], use_na_sentinel=False)[0] if distinct_by else np.arange(len(ipdf))
        rows_q, rows_i, scores = best_matches(
            np.vstack(qpdf["embedding"].to_numpy()).astype(np.float64), qpdf["norm"].to_numpy(dtype=np.float64),
            np.vstack(ipdf["embedding"].to_numpy()).astype(np.float64), ipdf["norm"].to_numpy(dtype=np.float64), groups, k)
        out = ipdf.iloc[rows_i][[ikey, *payload]].reset_index(drop=True)
        out.insert(0, qkey, qpdf[qkey].to_numpy()[rows_q])
        out["score"] = scores
        return out[out_columns]

    return score


def score_tiles(q: DataFrame, i: DataFrame, tile: Sequence[str], k: int, query_key: str, index_key: str,
                payload: Sequence[str], distinct_by: str | None, key_type: T.DataType,
                index_schema: T.StructType) -> DataFrame:
    """Best ``k`` indexed rows per query within each tile (rows sharing the ``tile`` columns).

    ``q`` holds ``query_key, embedding, norm`` and ``i`` holds ``index_key,
    embedding, norm, *payload``, both with the tile columns.  One task scores one
    tile with NumPy; only its top rows per query leave it.
    """
    ship_package(q.sparkSession)
    fields = [T.StructField(query_key, key_type), index_schema[index_key]]
    fields += [index_schema[c] for c in payload] + [T.StructField("score", T.DoubleType())]
    schema = T.StructType(fields)
    scorer = _tile_scorer(k, query_key, index_key, payload, distinct_by, schema.fieldNames())
    return q.groupBy(*tile).cogroup(i.groupBy(*tile)).applyInPandas(scorer, schema)


def best_per_query(tiles: DataFrame, k: int, query_key: str, index_key: str, payload: Sequence[str],
                   distinct_by: str | None) -> DataFrame:
    """Merge tile results: the best ``k`` per query by score, then key; ranks 1..k."""
    if distinct_by:
        best = Window.partitionBy(query_key, distinct_by).orderBy(F.col("score").desc(), F.col(index_key).asc())
        tiles = tiles.withColumn("_best", F.row_number().over(best)).filter(F.col("_best") == 1).drop("_best")
    order = Window.partitionBy(query_key).orderBy(F.col("score").desc(), F.col(index_key).asc())
    ranked = tiles.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(query_key, "rank", "score", index_key, *payload)


def search_columns(payload: Sequence[str], index_key: str, distinct_by: str | None) -> list[str]:
    return [c for c in payload if c not in (index_key, distinct_by)] + ([distinct_by] if distinct_by else [])


def knn_join(queries: DataFrame, index: DataFrame, k: int, query_key: str, index_key: str = "Id",
             payload: Sequence[str] = (), distinct_by: str | None = None,
             query_blocks: int | None = None, index_blocks: int | None = None,
             query_block_rows: int = 100_000, index_block_rows: int = 100_000) -> DataFrame:
    """Exact top-``k`` indexed rows for every query row.

    Both inputs carry ``embedding`` and ``norm``; rows with a null or zero
    vector match nothing.  Queries with equal vectors are searched once.
    Returns ``query_key, rank, score, index_key, *payload``.  With ``distinct_by``, each value of that column contributes
    only its best row per query, so the ``k`` hits carry different values.
    """
    payload = search_columns(payload, index_key, distinct_by)
    asked = (queries.select(query_key, "embedding", "norm").filter(F.col("norm") > 0)
             .withColumn("_vector", F.sha2(F.array_join("embedding", ",", "null"), 256)))
    q = asked.select("_vector", "embedding", "norm").dropDuplicates(["_vector"])
    i = index.select(index_key, "embedding", "norm", *payload).filter(F.col("norm") > 0)
    qb = query_blocks or _blocks(q, query_block_rows)
    # Enough index blocks that every core has a tile even when queries are few.
    ib = index_blocks or _blocks(i, index_block_rows, queries.sparkSession.sparkContext.defaultParallelism // qb)
    q_tiles = (q.withColumn("_qb", F.pmod(F.xxhash64("_vector"), F.lit(qb)).cast("int"))
               .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.lit(ib - 1)))))
    i_tiles = (i.withColumn("_ib", F.pmod(F.xxhash64(index_key), F.lit(ib)).cast("int"))
               .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    tiles = score_tiles(q_tiles, i_tiles, ["_qb", "_ib"], k, "_vector", index_key, payload, distinct_by,
                        T.StringType(), index.schema)
    hits = best_per_query(tiles, k, "_vector", index_key, payload, distinct_by).drop("rank")
    return best_per_query(asked.select(query_key, "_vector").join(hits, "_vector"), k, query_key, index_key, payload,
                          distinct_by)


def sum_vectors(df: DataFrame, key: str, dims: int, column: str = "embedding") -> DataFrame:
    """``key, embedding, norm``: the sum of each key's vectors in double, added up before the shuffle."""
    sums = [F.sum(F.col(column)[i].cast("double")) for i in range(dims)]
    summed = df.where(F.col(column).isNotNull()).groupBy(key).agg(F.array(*sums).alias("embedding"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    return summed.withColumn("norm", F.sqrt(square))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two float vectors computed in double, element by element."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.try_divide(dot, na * nb)


def search_vector(df: DataFrame, vector: Sequence[float], k: int, key: str, column: str = "embedding",
                  where: Column | None = None) -> DataFrame:
    """Top-``k`` rows of ``df`` nearest to one vector, filtering before ranking.

    A single query against a table is a scan, a score per row and a
    ``TakeOrderedAndProject`` top-k; the query vector is a literal.
    """
    rows = df.filter(where) if where is not None else df
    qvec = F.array(*[F.lit(float(x)).cast("float") for x in vector])
    scored = (rows.select(key, round_half_up(cosine(F.col(column), qvec), SCORE_PLACES).alias("score"))
              .filter(F.col("score").isNotNull()))
    top = scored.orderBy(F.col("score").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col(key).asc()))
    return top.select(rank.alias("rank"), key, "score")
