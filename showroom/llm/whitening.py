"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors are centred, uncorrelated and of variance 1 in every component,
which makes distances between embeddings comparable.  The matrix of all centred
vectors is as long as the table, so it is never held anywhere.  Each pass over the
table sums the small matrix of products of its columns, whose Cholesky factor is a
triangle R.  Solving by R makes the columns nearly orthogonal, and passes repeat
until they are.  The product of all triangles then has the singular values and
directions of the whole table.  A small shift on the diagonal keeps the first
factor in existence for columns that nearly depend on each other.

Entries are made whole numbers first, so counts, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.session import ship_package
from showroom.sources import tables

COMPONENTS = 32
# Entries become floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
# Components whose variance is a smaller part of the largest are rounding noise and left out.
LEAST_VARIANCE = 1e-12
# Columns count as orthogonal when no product is further off than this.
ORTHOGONAL = 1e-12
PASSES = 8
# Tasks that add up the matrices of all others before one task adds up theirs.
ADDING_TASKS = 32
# Vectors that are worked on at once.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the vectors, and the directions, variances and total variance of their components."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def projection(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and has finite entries only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def whole_numbers(column: pa.Array) -> Iterator[np.ndarray]:
    """Vectors as rows of whole numbers, some thousand at a time."""
    for start in range(0, len(column), ROWS):
        part = column.slice(start, ROWS)
        entries = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        if len(entries) % len(part) or len(set(np.diff(part.offsets.to_numpy()))) > 1:
            raise ValueError("vectors differ in length")
        yield np.floor(SCALE * entries).astype(np.int64).reshape(len(part), -1) + SHIFT


def deviations(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Each entry less its mean, times the number of vectors: whole and exact."""
    return rows * x - sums


def _added(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over all vectors, added up in tasks; None without vectors."""
    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = None
        for array in arrays:
            if out is not None and out.shape != array.shape:
                raise ValueError("vectors differ in length")
            out = array.copy() if out is None else out + array
        if out is not None:
            yield pa.RecordBatch.from_pydict({"kind": [out.dtype.str], "total": [out.tobytes()]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(r["total"], r["kind"]) for b in batches for r in b.to_pylist())

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(part(x).ravel() for b in batches for x in whole_numbers(b.column(0)))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(read(batches))

    schema = "kind string, total binary"
    sums = (vectors.select(column).mapInArrow(first, schema)
            .repartition(ADDING_TASKS).mapInArrow(again, schema)
            .repartition(1).mapInArrow(again, schema).first())
    return np.frombuffer(sums["total"], sums["kind"]) if sums else None


def products(vectors: DataFrame, column: str, rows: int, sums: np.ndarray, triangle: np.ndarray | None = None,
             projection: np.ndarray | None = None) -> np.ndarray:
    """Column products of the centred vectors, solved by a triangle or projected before, per vector."""
    def part(x: np.ndarray) -> np.ndarray:
        centred = deviations(x, rows, sums) / rows
        if triangle is not None:
            centred = np.linalg.solve(triangle.T, centred.T).T
        if projection is not None:
            centred = centred @ projection
        return centred.T @ centred / rows

    flat = _added(vectors, column, part)
    width = int(np.sqrt(len(flat)))
    return flat.reshape(width, width)


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangle whose product with itself is ``gram``, shifted if asked for or if there is none otherwise."""
    try:
        shift = 11 * len(gram) * np.finfo(float).eps * np.trace(gram) if shifted else 0.0
        return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
    except np.linalg.LinAlgError:
        if shifted:
            raise
        return _factor(gram, shifted=True)


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Components of all vectors by falling variance; None without vectors.

    The largest entry of each direction is positive, so that reruns agree.
    """
    counted = _added(vectors, column, lambda x: np.append(x.sum(axis=0), len(x)))
    if counted is None:
        return None
    rows, sums = int(counted[-1]), counted[:-1]
    width = len(sums)
    triangle, gram = np.eye(width), np.zeros((width, width))
    for done in range(PASSES):
        before, gram = gram, products(vectors, column, rows, sums, triangle)
        settled = min(np.abs(gram - np.eye(width)).max(), np.abs(gram - before).max()) < ORTHOGONAL
        if settled or done == PASSES - 1:
            break
        triangle = _factor(gram, shifted=not done) @ triangle
    # Columns that depend on others stay short of length 1, so what is left of them counts too.
    left, vectors_left = np.linalg.eigh(gram)
    _, singular, directions = np.linalg.svd(np.sqrt(np.maximum(left, 0))[:, None] * vectors_left.T @ triangle)
    variances = singular ** 2
    kept = np.flatnonzero(variances > LEAST_VARIANCE * max(variances[0], 1e-300))[:components]
    directions = directions[kept].T
    if len(kept):
        directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))])
    return Whitening(rows, sums, directions, variances[kept], float(variances.sum()))


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``key, component, n, deviation, whitened, explained, identity_error``.

    ``n`` is the number of vectors, ``deviation`` the exact squared distance from
    their mean times ``n`` squared (null beyond 64 bits), ``explained`` the
    component's share of all variance, and ``identity_error`` how far the whitened
    vectors' covariance is from the identity, measured on all of them.

    Vectors that are null, empty or hold null or non-finite entries take no part.
    Repeated vectors and keys count as often as they occur, and null keys are kept.
    Only components with variance are returned, so equal vectors, or a single one,
    give no rows.  Vectors of different lengths are an error.
    """
    ship_package(vectors.sparkSession)
    vectors = usable(vectors.select(key, column), column)
    kind = vectors.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit(vectors, column, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    found = len(model.variances)
    covariance = products(vectors, column, model.rows, model.sums, projection=model.projection)
    error = float(np.abs(covariance - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for x in whole_numbers(batch.column(1)):
                off = deviations(x, model.rows, model.sums)
                keys = batch.column(0).slice(done, len(x))
                done += len(x)
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(np.repeat(np.arange(len(x)), found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * found, model.rows)),
                    pa.array(squares(off), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), found))),
                    pa.array((off / model.rows @ model.projection).ravel()),
                    pa.array(np.tile(model.variances / model.total, len(x))),
                    pa.array(np.full(len(x) * found, error)),
                ], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def squares(off: np.ndarray) -> list[int | None] | np.ndarray:
    """Sum of squares of each row, exact; None where it has more than 63 bits."""
    if int(np.abs(off).max(initial=0)) ** 2 * off.shape[1] < 2 ** 63:
        return (off * off).sum(axis=1)
    sums = [sum(int(v) ** 2 for v in row) for row in off]
    return [s if s < 2 ** 63 else None for s in sums]


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all stored embeddings, for searches by distance."""
    return whiten(tables.read_table(spark, folder, "embeddings"))
