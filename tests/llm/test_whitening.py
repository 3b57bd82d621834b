"""Whitening against eigenvectors of the covariance that numpy finds in one piece."""

import numpy as np
import pytest

from showroom.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, v, "extra") for i, v in rows], "vec_id long, embedding array<float>, component string")


def plain(rows, most=32):
    kept = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    x = np.floor(64 * np.array([v for _, v in kept], np.float32).astype(float)).astype(np.int64) + 1_000_000
    off = len(x) * x - x.sum(axis=0)
    centred = off / len(x)
    e, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-e)[:most]
    return [i for i, _ in kept], (off ** 2).sum(axis=1), centred @ vectors[:, order] / np.sqrt(e[order]), e[order] / e.sum()


def check(got, rows, components):
    ids, deviation, whitened, explained = plain(rows, components)
    found = {}
    for r in got.collect():
        found.setdefault(r.component, []).append((r.vec_id, r.deviation, r.whitened, r.explained, r.n, r.identity_error))
    assert sorted(found) == list(range(1, components + 1))
    for c, values in found.items():
        values.sort()
        want = sorted(zip(ids, deviation.tolist(), whitened[:, c - 1]))
        assert [(v[0], v[1]) for v in values] == [(w[0], w[1]) for w in want]
        mine, theirs = np.array([v[2] for v in values]), np.array([w[2] for w in want])
        assert min(np.abs(mine - theirs).max(), np.abs(mine + theirs).max()) < 1e-7
        assert all(abs(v[3] / explained[c - 1] - 1) < 1e-9 and v[4] == len(ids) and v[5] < 1e-10 for v in values)


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * [9, 5, 3, 2, 1, .5]).tolist()) for i in range(200)]
    rows += [(500, None), (501, []), (502, [1.0] * 5 + [None]), (503, [float("nan")] * 6), (504, [float("inf")] * 6), (7, rows[7][1])]
    check(whitening.whiten(table(spark, rows).repartition(5), components=4), rows, 4)


def test_stored_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    check(whitening.whitened_embeddings(spark, folder), rows, 32)


def test_dependent_columns(spark):
    """A constant column and one that repeats another have no component of their own."""
    rng = np.random.default_rng(2)
    rows = [(i, [a, b, 3.0, a]) for i, (a, b) in enumerate((rng.integers(-500, 500, (300, 2)) / 64).tolist())]
    got = whitening.whiten(table(spark, rows))
    assert {r.component for r in got.collect()} == {1, 2}
    assert max(r.identity_error for r in got.collect()) < 1e-9


def test_without_variance(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])])).count() == 0


def test_lengths_must_agree(spark):
    with pytest.raises(Exception, match="differ in length"):
        whitening.whiten(table(spark, [(1, [0.5, 2.0]), (2, [0.5])]).repartition(1))


def test_large_deviations():
    off = np.array([[2 ** 31, 5], [2 ** 40, 1]])
    assert whitening.squares(off) == [2 ** 62 + 25, None]
    assert whitening.squares(np.array([[3, 4]])).tolist() == [25]
