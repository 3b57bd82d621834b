import re
from collections import defaultdict

from showroom.llm import mixing


def expected_targets(sizes, weights=(3, 1, 2)):
    """Divide again and again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            out |= {s: left * weight[s] / total for s in open_}
            break
        out |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def check(rows, texts):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - targets[r.source]) < 1e-6 * max(1, r.target)
    longest = max((r.size for r in rows), default=0)
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= longest


def test_mix_of_uneven_sources(spark):
    rows = []
    for i in range(600):
        source = [None, "b", "ä", "a", "Z", "b", "b", "tiny"][i % 8] if i < 500 else "b"
        text = None if i % 41 == 0 else "x y z\n" * (i % 7 if source != "tiny" else i % 2)
        rows.append((i, text, source))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as target", "2 as s1")
    got = mixing.mix(df).collect()
    assert len(got) == 600
    check(got, {r[0]: r[1] for r in rows})
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(df.repartition(5)).collect()))


def test_corpus_repeats_documents(spark):
    rows = [(i, "w " * (1 + i % 5), "ab"[i % 9 == 0], i) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, times int")
    times = {r.doc_id: r.taken // r.size for r in mixing.mix(df).collect()}
    got = mixing.repeat_documents(df)
    assert got.columns == df.columns
    found = defaultdict(int)
    for r in got.collect():
        assert r.times == r.doc_id
        found[r.doc_id] += 1
    assert dict(found) == {k: n for k, n in times.items() if n}


def test_empty_and_blank_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    got = mixing.mix(spark.createDataFrame([(1, None, None), (2, " ", "a")], schema)).collect()
    assert [(r.size, r.taken, r.target) for r in got] == [(0, 0, 0.0)] * 2


def test_repeated_rows_are_each_counted(spark):
    df = spark.createDataFrame([(1, "a b", "s")] * 4 + [(2, "c", "s")], "doc_id long, text string, source string")
    got = mixing.mix(df).collect()
    assert len(got) == 5 and {r.source_size for r in got} == {9}


def test_repeated_corpus_meets_targets_with_odd_ids(spark):
    """Rows without an id, with a shared id, and wholly equal ones: each source gets about its target."""
    rows = [(None, f"one two three {i}", "a") for i in range(400)] + [(7, f"w {i} x", "b") for i in range(300)]
    rows += [(i, f"some words here {i}", "c") for i in range(500)] + [(None, "same text again", "d")] * 600
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, times int").repartition(4)
    targets = {r.source: r.target for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    taken = {}
    for r in mixing.repeat_documents(docs).collect():
        assert r.times == 5
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split())
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (0.1 * target if source == "d" else 4)
