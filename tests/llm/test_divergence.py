"""Divergence of sources against a plain version of the same sums."""

import re
from collections import Counter, defaultdict

import pytest

from showroom.llm.divergence import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain(rows, texts_from, top=10):
    uses, texts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(LOWER))
        uses[lang, source].update(terms)
        texts[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = {t for t, n in texts[lang].items() if n >= texts_from}

        def share(counts):
            whole = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // whole for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        shares = {s: share(uses[lang, s]) for s in sources}
        whole = share(sum((uses[lang, s] for s in sources), Counter()))
        for s, p in shares.items():
            pairs = [(o, sum(f(p[t], shares[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(p[t], whole[t])) for t in kept if uses[lang, s][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:limit]
                out += [(lang, s, part, item, value, n + 1) for n, (item, value) in enumerate(ranked)]
    return sorted(out)


def check(spark, rows, scratch, texts_from):
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "text string, lang string, source string, at string")
    got = divergence(docs.repartition(3), f"{scratch}/d", texts_from=texts_from)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, texts_from)


def test_odd_rows(spark, scratch):
    # Made up for the test: nulls, empty texts, repeated rows, ties, other scripts and a NUL character.
    rows = [("The cat, the CAT.", "en", "a"), ("the dog\x00cat É é", "en", "b"), ("the dog\x00cat É é", "en", "b"),
            ("", "en", "c"), (None, "en", None), ("日本 語🚗 the", None, "a"), ("ÀÉ àé the_cat", None, None),
            ("lone", "xx", "z"), ("the " * 5000 + "KK k", "en", "a"), ("word", "no", "p"), (None, "no", "q")]
    check(spark, rows, scratch, 2)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, data_dir, scratch, scale):
    docs = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").select("text", "lang", "source")
    check(spark, [tuple(r) for r in docs.collect()], scratch, 10)


def test_small_pieces(spark, data_dir, scratch, monkeypatch):
    from showroom.llm import divergence as module

    rows = [(f"alpha beta{'x' * (i % 7)} w{chr(97 + i % 26)}", "en", f"s{i % 3}") for i in range(300)]
    batch = spark.createDataFrame(rows, "text string, lang string, source string").toArrow().combine_chunks().to_batches()[0]
    whole = {tuple(r.values()) for b in module._partial_counts(iter([batch])) for r in b.to_pylist()}
    monkeypatch.setattr(module, "SPLIT_BYTES", 100)
    monkeypatch.setattr(module, "GATHERED_COUNTS", 20)
    summed = defaultdict(lambda: [0, 0])
    for b in module._partial_counts(iter([batch])):
        for r in b.to_pylist():
            summed[r["lang"], r["source"], r["term"]][0] += r["uses"]
            summed[r["lang"], r["source"], r["term"]][1] += r["texts"]
    assert {(*k, *v) for k, v in summed.items()} == whole


def test_no_rows(spark, scratch):
    check(spark, [], scratch, 1)
