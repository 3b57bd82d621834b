import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from showroom.llm import metric_tree


def brute_force(rows, is_query, k):
    vectors = {}
    for i, v in rows:
        if i is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        vectors[i] = [math.floor(1024 * x) for x in v]
    out = []
    for q in filter(is_query, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("dims,spread", [(3, 0.05), (24, 1.0)])
def test_tree_finds_what_a_scan_finds(dims, spread):
    rng = np.random.default_rng(dims)
    vectors = np.floor(1024 * (rng.normal(size=(40, dims))[rng.integers(0, 40, 3000)]
                               + spread * rng.normal(size=(3000, dims)))).astype(np.int64)
    vectors[500:1500] = vectors[0]
    ids = rng.permutation(3000)
    tree = metric_tree.MetricTree.from_bytes(metric_tree.MetricTree.build(ids, vectors).to_bytes())
    for q in range(0, 3000, 150):
        scores = vectors @ vectors[q]
        expected = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != ids[q])[:10]
        assert [(-s, i) for s, i in tree.search(vectors[q], 10, int(ids[q]))] == expected


def test_search_over_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=5)]) for i in range(700)]
    rows += [(1000 + i, [0.25] * 5) for i in range(300)] + [(2000, None), (2005, [1.0, None, 1.0, 1.0, 1.0])]
    rows += [(2010, [float("nan")] * 5), (2015, [float("inf")] * 5), (2020, [1.0, 2.0]), (2021, [3.0, 1.0]), (2025, [])]
    rows += [(None, [9.0] * 5), rows[0], (-5, [-1.0] * 5), (3000, [0.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.select("vec_id", metric_tree.whole_numbers(F.col("embedding")).alias("vector"), F.lit(1).alias("block"))
    got = metric_tree.search_all(df, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 5 == 0, 10)


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert metric_tree.search_all(df, F.col("vec_id") > 0).count() == 0
