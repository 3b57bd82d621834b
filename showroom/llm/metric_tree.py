"""Exact search for the highest inner products with M-trees.

Vectors are dealt evenly to blocks, and each block is indexed by an M-tree:
pages of near vectors, each with its centre, its covering radius and the distance
to the centre of its parent.  A query takes pages in the order of the best score
that they can hold and stops when none can reach its list.  The triangle
inequality over stored distances spares most of the others a distance of their
own.  Inner products become distances by one more dimension that brings all
vectors of a block to the same length.

Distances only choose pages; scores are whole numbers and exact.  Every query
meets every block, in chunks of queries, and keeps a list of ``k`` for each, so
the work spreads over the cluster and only short lists are merged.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.session import ship_package
from showroom.sources import tables

PAGE_VECTORS = 128
BLOCK_VECTORS = 16_384
CHUNK_QUERIES = 2_048
SCALE = 1_024


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if one is null, infinite or not a number."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


class MetricTree:
    """An M-tree over whole-number vectors, held in arrays.

    ``ids`` and ``vectors`` are ordered so that a leaf page is a slice.  For each
    page: ``first`` and ``last`` (of its children, or of its vectors in a leaf),
    ``leaf``, ``centre``, ``radius`` and ``to_parent``.
    """

    FIELDS = ("ids", "vectors", "to_page", "first", "last", "leaf", "centre", "radius", "to_parent", "length")

    def __init__(self, **arrays: np.ndarray) -> None:
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> MetricTree:
        squares = np.einsum("ij,ij->i", vectors.astype(np.float64), vectors.astype(np.float64))
        longest = float(squares.max(initial=0.0))
        points = np.concatenate([vectors, np.sqrt(longest - squares)[:, None]], axis=1)
        pages: list[list] = []
        order: list[np.ndarray] = []
        placed = 0
        waiting = [(np.arange(len(ids)), None)]
        # Pages are numbered level by level, so the children of a page are neighbours.
        while waiting:
            below = []
            for rows, parent in waiting:
                centre = points[rows].mean(axis=0)
                distance = np.linalg.norm(points[rows] - centre, axis=1)
                page = [0, 0, len(rows) <= PAGE_VECTORS, centre, distance.max(),
                        0.0 if parent is None else np.linalg.norm(centre - pages[parent][3])]
                if page[2]:
                    page[:2] = placed, placed + len(rows)
                    placed += len(rows)
                    order.append(rows)
                else:
                    below.append((len(pages), cls._split(points, rows, distance)))
                pages.append(page)
            waiting = []
            for parent, groups in below:
                pages[parent][0] = len(pages) + len(waiting)
                waiting += [(g, parent) for g in groups]
                pages[parent][1] = len(pages) + len(waiting)
        rows = np.concatenate(order)
        first, last, leaf, centre, radius, to_parent = (np.array(c) for c in zip(*pages))
        to_page = np.empty(len(rows))
        for p in np.flatnonzero(leaf):
            part = slice(first[p], last[p])
            to_page[part] = np.linalg.norm(points[rows[part]] - centre[p], axis=1)
        return cls(ids=ids[rows], vectors=vectors[rows], to_page=to_page, first=first, last=last, leaf=leaf,
                   centre=centre, radius=radius, to_parent=to_parent, length=np.array(longest))

    @staticmethod
    def _split(points: np.ndarray, rows: np.ndarray, distance: np.ndarray, fan_out: int = 8) -> list[np.ndarray]:
        """Groups around vectors that lie far from each other; equal vectors are divided evenly."""
        nearest = np.linalg.norm(points[rows] - points[rows[distance.argmax()]], axis=1)
        group = np.zeros(len(rows), np.int64)
        for g in range(1, fan_out):
            if nearest.max() == 0:
                break
            away = np.linalg.norm(points[rows] - points[rows[nearest.argmax()]], axis=1)
            group[away < nearest] = g
            nearest = np.minimum(nearest, away)
        groups = [rows[group == g] for g in range(fan_out)]
        groups = [g for g in groups if len(g)]
        return groups if len(groups) > 1 else np.array_split(rows, fan_out)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f: getattr(self, f) for f in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> MetricTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**{f: arrays[f] for f in cls.FIELDS})

    def search(self, query: np.ndarray, k: int, without: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), best first, ties to the smaller id; ``without`` is an id to leave out."""
        point = np.append(query.astype(np.float64), 0.0)
        both = float(point @ point) + float(self.length)
        slack = 1e-6 * (1.0 + both ** 0.5)  # far above what rounding can do to a distance
        best: list[tuple[int, int]] = []  # of (score, -id), the worst first
        reach = np.inf
        at_root = float(np.linalg.norm(self.centre[0] - point))
        waiting = [(max(0.0, at_root - self.radius[0]), 0, at_root)]
        while waiting:
            bound, page, distance = heapq.heappop(waiting)
            if bound > reach:
                break
            part = slice(self.first[page], self.last[page])
            if not self.leaf[page]:
                near = np.abs(distance - self.to_parent[part]) - self.radius[part] <= reach
                children = np.arange(part.start, part.stop)[near]
                distances = np.linalg.norm(self.centre[children] - point, axis=1)
                for child, d in zip(children.tolist(), distances.tolist()):
                    low = max(0.0, d - self.radius[child])
                    if low <= reach:
                        heapq.heappush(waiting, (low, child, d))
                continue
            near = np.abs(distance - self.to_page[part]) <= reach
            ids, scores = self.ids[part][near], self.vectors[part][near] @ query
            if len(best) == k:
                above = scores >= best[0][0]
                ids, scores = ids[above], scores[above]
            for score, i in zip(scores.tolist(), ids.tolist()):
                if i == without:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -i))
                elif (score, -i) > best[0]:
                    heapq.heapreplace(best, (score, -i))
            if len(best) == k:
                reach = max(0.0, both - 2.0 * best[0][0]) ** 0.5 + slack
        return [(score, -i) for score, i in sorted(best, reverse=True)]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    return ids, table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def search_all(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each row of ``vec_id, vector`` that ``is_query`` marks, its ``k`` best other rows.

    Returns ``query_id, rank, vec_id, score``.  Rows without id or vector take no
    part, an id that comes several times counts once with its smallest vector, and
    a query meets only vectors of its own length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("dims", F.size("vector")).where("dims > 0"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    workers = spark.sparkContext.defaultParallelism
    blocks = max(1, -(-n // BLOCK_VECTORS), min(workers, -(-n // (8 * PAGE_VECTORS))))
    chunks = max(1, -(-n_queries // CHUNK_QUERIES))

    def dealt(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(count)).cast("int")

    def build(table: pa.Table) -> pa.Table:
        tree = MetricTree.build(*_matrix(table))
        return pa.table({"dims": table["dims"][:1].cast(pa.int32()), "block": table["block"][:1], "tree": [tree.to_bytes()]})

    def pack(table: pa.Table) -> pa.Table:
        ids, queries = _matrix(table)
        return pa.table({"dims": table["dims"][:1].cast(pa.int32()), "chunk": table["chunk"][:1],
                         "ids": [ids.astype("<i8").tobytes()], "queries": [queries.astype("<i8").tobytes()]})

    trees = (rows.withColumn("block", dealt(blocks, 1)).groupBy("dims", "block")
             .applyInArrow(build, "dims int, block int, tree binary")
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    queries = (rows.where(is_query).withColumn("chunk", dealt(chunks, 2)).groupBy("dims", "chunk")
               .applyInArrow(pack, "dims int, chunk int, ids binary, queries binary")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = MetricTree.from_bytes(row["tree"])
                ids = np.frombuffer(row["ids"], "<i8")
                found = [(int(q), i, s) for q, vector in zip(ids, np.frombuffer(row["queries"], "<i8").reshape(len(ids), -1))
                         for s, i in tree.search(vector, k, int(q))]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    lists = (trees.join(queries, ["dims", "block", "chunk"]).select("tree", "ids", "queries")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all embeddings, to judge approximate indexes by."""
    vectors = tables.read_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return search_all(vectors, F.col("vec_id") % 100 == 0)
