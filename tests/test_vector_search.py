import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showroom.operators import vector
from showroom.plans import search


def _rows(n, dims, rng, dup_every=5):
    vecs = rng.integers(0, 3, size=(n, dims)).astype(np.float32)
    for i in range(0, n, dup_every):
        vecs[i] = vecs[0]  # exact copies force score ties
    vecs[n - 1] = 0  # an all-zero vector matches nothing
    return vecs


def _frame(spark, key, vecs, extra=None):
    rows = []
    for i, v in enumerate(vecs):
        norm = float(np.sqrt((v.astype(np.float64) ** 2).sum()))
        row = (f"{key}{i:04d}", [float(x) for x in v], norm)
        rows.append(row + ((extra[i],) if extra is not None else ()))
    schema = f"{key}id string, embedding array<float>, norm double" + (", car string" if extra is not None else "")
    return spark.createDataFrame(rows, schema)


def _brute(qvecs, dvecs, k, dkeys, labels=None):
    out = {}
    for qi, q in enumerate(qvecs.astype(np.float64)):
        qn = np.sqrt((q ** 2).sum())
        if qn == 0:
            continue
        cands = []
        for di, d in enumerate(dvecs.astype(np.float64)):
            dn = np.sqrt((d ** 2).sum())
            if dn == 0:
                continue
            s = np.floor((q @ d) / (qn * dn) * 1e6 + 0.5) / 1e6
            cands.append((-s, dkeys[di], di))
        cands.sort()
        picked, seen = [], set()
        for neg, key, di in cands:
            if labels is not None:
                if labels[di] in seen:
                    continue
                seen.add(labels[di])
            picked.append((key, -neg))
            if len(picked) == k:
                break
        out[f"q{qi:04d}"] = picked
    return out


@pytest.mark.parametrize("blocks", [(1, 1), (3, 4)])
def test_knn_join_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(3)
    qv, dv = _rows(40, 16, rng), _rows(120, 16, rng)
    got = vector.knn_join(_frame(spark, "q", qv), _frame(spark, "d", dv), 3, "qid", "did",
                          query_blocks=blocks[0], index_blocks=blocks[1]).collect()
    result = {}
    for r in sorted(got, key=lambda r: (r.qid, r.rank)):
        result.setdefault(r.qid, []).append((r.did, r.score))
    assert result == _brute(qv, dv, 3, [f"d{i:04d}" for i in range(len(dv))])


def test_knn_distinct_by_keeps_best_row_per_label(spark):
    rng = np.random.default_rng(5)
    qv, dv = _rows(20, 8, rng), _rows(60, 8, rng, dup_every=3)
    labels = [f"car{i % 7}" for i in range(len(dv))]
    got = vector.knn_join(_frame(spark, "q", qv), _frame(spark, "d", dv, labels), 2, "qid", "did",
                          distinct_by="car", query_blocks=2, index_blocks=3).collect()
    result = {}
    for r in sorted(got, key=lambda r: (r.qid, r.rank)):
        result.setdefault(r.qid, []).append((r.did, r.score))
    assert result == _brute(qv, dv, 2, [f"d{i:04d}" for i in range(len(dv))], labels)


def test_fewer_rows_than_k(spark):
    q = _frame(spark, "q", np.array([[1, 0, 1]], dtype=np.float32))
    d = _frame(spark, "d", np.array([[1, 1, 0]], dtype=np.float32))
    got = vector.knn_join(q, d, 2, "qid", "did").collect()
    assert [(r.did, r.rank, r.score) for r in got] == [("d0000", 1, 0.5)]


def test_search_vector_filters_before_ranking(spark):
    rng = np.random.default_rng(9)
    vecs = rng.normal(size=(50, 8)).astype(np.float32)
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = vector.search_vector(df, vecs[0], 5, "vec_id", where=F.col("label") == 1).collect()
    q = vecs[0].astype(np.float64)
    want = []
    for i, v in enumerate(vecs.astype(np.float64)):
        if i % 3 == 1:
            s = np.floor(sum(a * b for a, b in zip(q, v)) / (np.sqrt((q * q).sum()) * np.sqrt((v * v).sum())) * 1e6
                         + 0.5) / 1e6
            want.append((-s, i))
    want.sort()
    assert [(r.vec_id, r.rank) for r in got] == [(i, n + 1) for n, (_, i) in enumerate(want[:5])]


def test_recall_with_few_cells_probed(spark, data_dir):
    got = search.ann_recall_report(spark, f"{data_dir}/sf0.01").first()
    assert got.queries > 0 and got.mean_recall >= 0.8


def test_scores_are_held_in_small_parts(spark, monkeypatch):
    rng = np.random.default_rng(8)
    qv, dv = _rows(30, 8, rng), _rows(60, 8, rng)
    labels = [f"car{i % 7}" for i in range(len(dv))]
    frames = _frame(spark, "q", qv).toPandas(), _frame(spark, "d", dv, labels).toPandas()
    frames = [f[f["norm"] > 0] for f in frames]
    for by in (None, "car"):
        score = vector._tile_scorer(2, "qid", "did", ["car"], by, ["qid", "did", "car", "score"])
        monkeypatch.setattr(vector, "CHUNK_BYTES", 16 << 20)
        whole = score(*frames)
        monkeypatch.setattr(vector, "CHUNK_BYTES", 1)
        assert whole.equals(score(*frames)) and len(whole) == 2 * len(frames[0])


def test_queries_with_equal_vectors_are_searched_once(spark, monkeypatch):
    rng = np.random.default_rng(9)
    qv, dv = np.repeat(_rows(5, 8, rng)[:2], 20, axis=0), _rows(60, 8, rng)
    score_tiles, searched = vector.score_tiles, []
    monkeypatch.setattr(vector, "score_tiles", lambda q, *rest: searched.append(q.select("embedding").count()) or score_tiles(q, *rest))
    got = vector.knn_join(_frame(spark, "q", qv), _frame(spark, "d", dv), 3, "qid", "did", index_blocks=1).collect()
    assert searched == [2] and len(got) == 40 * 3


def test_best_matches_among_many_copies_and_groups():
    rng = np.random.default_rng(10)
    docs = np.vstack([np.ones((3_000, 4)), rng.integers(0, 9, (3_000, 4)) + [1, 0, 0, 0]]).astype(float)
    queries = rng.integers(0, 4, (20, 4)) + [0.0, 1, 0, 0]
    norms = [np.linalg.norm(m, axis=1) for m in (queries, docs)]
    for groups in (np.arange(6_000), np.arange(6_000) % 7, np.zeros(6_000, int)):
        q, d, _ = vector.best_matches(queries, norms[0], docs, norms[1], groups, 3)
        scores = np.floor(queries @ docs.T / np.outer(*norms) * 1e6 + 0.5)
        for row in range(len(queries)):
            ranked = np.argsort(-scores[row], kind="stable")
            first = np.sort(np.unique(groups[ranked], return_index=True)[1])[:3]
            assert d[q == row].tolist() == ranked[first].tolist()
