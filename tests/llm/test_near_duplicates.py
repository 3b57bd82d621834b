import random
from itertools import combinations

import numpy as np

from showroom.llm import near_duplicates as nd


def elements(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = {i: elements(t) for i, t in rows}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and both >= 0.8 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: root(i) for i in parent}


def test_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    a, b = rng.uniform(0.2, 9, 300), rng.uniform(0.2, 9, 300)
    b[:150] = a[:150]
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    got = nd.throw_darts(np.concatenate([keys, keys]), np.concatenate([a, b]), np.repeat([0, 1], 300), 2, size=4096)
    assert abs((got[0] == got[1]).mean() - expected) < 0.035


def test_classes_match_brute_force(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))  # made up for the test
    rows, i = [], 0
    for size in (1, 3, 5, 40, 120, 400):
        for copies in (1, 2, 30):
            base = [word() for _ in range(size)]
            for c in range(copies):
                text = list(base)
                for _ in range(min(c % 4, size // 40)):
                    text[rng.randrange(size)] = word()
                rows.append((i, " ".join(text)))
                i += 1
    rows += [(i, None), (i + 1, ""), (i + 2, " \n"), (i + 3, rows[20][1].upper())]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as class_id")
    got = nd.duplicate_classes(df)
    assert {r.doc_id: r.class_id for r in got.collect()} == brute_force(rows)
    kept = nd.keep_one_of_each(df.union(df.limit(5)))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_force(rows).values()))


def edited_families(rng):
    """Made up for the test: texts with replaced, dropped and added words, some edited again, so many are just not similar."""
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for size in (60, 150):
        texts = [[word() for _ in range(size)]]
        for c in range(70):
            text = list(texts[0] if c % 3 else rng.choice(texts))
            for _ in range(rng.randrange(1, size // 20)):
                at = rng.randrange(len(text))
                text[at:at + rng.choice((0, 1, 1, 1, 2, 6))] = [word()] * rng.choice((0, 1, 1, 1))
            texts.append(text)
        rows += [(len(rows) + i, " ".join(t)) for i, t in enumerate(texts)]
    return rows


def test_no_similar_pair_beside_a_leader_is_ruled_out(spark):
    rows = edited_families(random.Random(5))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    sets = {i: elements(t) for i, t in rows}
    similar = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    near = spark.createDataFrame([(leader, i, i) for leader in (0, 71) for i in range(leader + 1, leader + 71)],
                                 "a long, b long, part long").coalesce(2)
    got = {(r.a, r.b) for r in nd.pairs_beside(near, docs, 0.8).collect()}
    wanted, others = set(), 0
    for leader in (0, 71):
        for a, b in combinations(range(leader + 1, leader + 71), 2):
            if not (similar(leader, a) and similar(leader, b)):
                others += 1
                if similar(a, b):
                    wanted.add((a, b))
    assert wanted and wanted <= got
    assert len(got) < others / 2


def test_classes_of_edited_families_match_brute_force(spark):
    rows = edited_families(random.Random(6))
    got = nd.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2))
    assert {r.doc_id: r.class_id for r in got.collect()} == brute_force(rows)


def test_a_chain_is_one_class(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {r.id: r.class_id for r in nd.components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_texts_without_an_id_or_with_a_shared_one_stay(spark):
    # Made up for the test.
    rows = [(None, "one text that has no id at all"), (None, "another text without any id"), (None, "another text without any id"),
            (None, "a text with an id and a copy"), (9, "a text with an id and a copy"), (7, "a text with an id and a copy"),
            (5, "the first text of id five"), (5, "something else under this id"), (5, "something else under this id"),
            (None, None), (None, "")]
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, set(rows) - {rows[3], rows[4]}))


def test_empty_table(spark):
    assert nd.duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
