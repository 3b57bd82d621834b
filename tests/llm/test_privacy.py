import hashlib
import random
import re

from pyspark.sql import functions as F

from showroom.llm import privacy

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, digits[::-1])))
    return total % 10 == 0


def expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


# Made up for the test: no address, card or phone here is real.
TEXTS = [
    None, "", "a@b.c_d@e.f x@y", "mail ü+1@x-y.co.uk, 1.2.3.4.5.6.7.8 and 256.1.1.1 or 010.0.0.255.", "4111 1111 1111 1111",
    "4111-1111-1111-1112 4111111111111111 5", "+1 (555) 010-9999. +44 20", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8", "👩‍👧 é 😀 z@z.zz +12345678",
    "1 " * 9000 + "q@r.st", "a" * 60_000 + "@", "9" * 40_000, "é" * 50_000 + " 10.0.0.1",
]


def test_patterns_against_plain_python(spark):
    rng = random.Random(8)
    texts = TEXTS + ["".join(rng.choice("a1 2-3.4@+(5)60") for _ in range(80)) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)) + [(2, texts[2])], "doc_id long, text string").selectExpr("*", "1 as spans")
    got = privacy.span_report(df).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        spans = expected(texts[r.doc_id])
        told = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(told.encode()).hexdigest(), texts[r.doc_id]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in spans) for k in PATTERNS)
        assert r.spans.startswith(told)


def test_words_that_reveal_an_address_are_found_and_taken_out(spark):
    # Made up for the test: "quibbler" stands only beside one address, "contact" beside all.
    rows = [(i, f"no {i} of the contact of quibbler is z.q@mail.test today") for i in range(8)]
    rows += [(100 + i, f"no {i} the contact of somebody is u{i}@mail.test today") for i in range(60)]
    rows += [(200 + i, f"no {i} has nothing to hide") for i in range(60)] + [(300, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "7L as n_chars", "text", "'x' as _x")
    assert {r.doc_id for r in privacy.span_report(df).where("spans like '%term%'").collect()} == set(range(8))
    clean = privacy.take_out(df)
    assert clean.columns == df.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert len(texts) == len(rows)
    assert texts[3] == "no 3 of the contact of <TERM> is <EMAIL> today"
    assert texts[103] == "no 3 the contact of somebody is <EMAIL> today"
    assert texts[203] == rows[71][1] and texts[300] is None


def cleaned(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: r.text for r in privacy.take_out(df).collect()}


# Made up for the test, like every address below.
OTHERS = [(1000 + i, f"no {i} the contact of somebody is u{i}@mail.test today") for i in range(200)]


def test_an_address_in_one_text_can_be_revealed(spark):
    texts = cleaned(spark, OTHERS + [(1, "the contact of quibbler is z.q@mail.test today")])
    assert texts[1] == "the contact of <TERM> is <EMAIL> today"
    assert texts[1003] == "no 3 the contact of somebody is <EMAIL> today"


def test_copies_of_a_text_count_once(spark):
    rows = [(i, f"no {min(i, 4)} the contact of quibbler is z.q@mail.test today") for i in range(400)]
    texts = cleaned(spark, rows + OTHERS)
    assert all(texts[i] == f"no {min(i, 4)} the contact of <TERM> is <EMAIL> today" for i in range(400))


def test_revealing_words_go_wherever_they_stand(spark):
    far = "of the " * 40
    texts = cleaned(spark, OTHERS + [(1, f'Quibbler {far}"quibbler" z.q@mail.test, +1 555 010 9999 {far}(QUIBBLER) is quibbler')])
    assert texts[1] == f'<TERM> {far}"<TERM>" <EMAIL>, <PHONE> {far}(<TERM>) is <TERM>'


def revealing(texts):
    """For each text the words that leave at most one bit of an address in it unknown, by plain counting."""
    addresses = [set(re.findall(r"\S+@\S+", t)) for t in texts]
    words = [set(re.findall(r"[a-z]{4,}", re.sub(r"\S+@\S+", " ", t))) for t in texts]

    def gives_away(word, address):
        with_word = [i for i, w in enumerate(words) if word in w]
        share = sum(address in addresses[i] for i in with_word) / (len(with_word) + 0.5)
        return share >= 0.5 and share >= 2 * sum(address in a for a in addresses) / len(texts)

    return [{w for w in words[i] if any(gives_away(w, a) for a in addresses[i])} for i in range(len(texts))]


def test_revealing_words_against_plain_counts(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60)]
    # Two addresses always stand together, one stands in most texts, and "insider" stands mostly beside a third.
    texts = []
    for i in range(150):
        found = (["all@mail.test"] * (i % 5 > 0) + ["a@mail.test", "b@mail.test"] * (i % 30 == 0)
                 + [f"u{rng.randrange(40)}@mail.test"] * (i % 3 == 0) + ["in@mail.test"] * (i < 6))
        texts.append(" ".join([f"no {i}", *rng.sample(vocabulary, rng.randrange(6)), *["insider"] * (i < 8), *found]))
    want = revealing(texts)
    # Five such corpora with other words and addresses, but for the one in most texts, have the same revealing words.
    for times in (1, 5):
        def renamed(text, n):
            other = re.sub(r"(?<!all)@mail", f"@mail{n}", text)
            return re.sub(r"(?<= )[a-z]{4,}(?= |$)", lambda m: m[0] + "xyzuv"[n], other)
        rows = [(1000 * n + i, renamed(t, n)) for n in range(times) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, "doc_id long, text string")
        got = {r.doc_id: r for r in privacy.span_report(df).collect()}
        for doc_id, text in rows:
            places = [tuple(map(int, s.split(":")[1:])) for s in got[doc_id].spans.split(",") if s.startswith("term")]
            assert {text[a:b][:-1] for a, b in places} == want[doc_id % 1000], text
            assert got[doc_id].term_chars == sum(b - a for a, b in places)
    assert "insider" in want[0] and "insider" not in want[7]


def test_addresses_in_the_same_texts_are_judged_as_one(spark):
    many = " ".join(f"u{i}@mail.test" for i in range(2000))
    held = spark.createDataFrame([(1, f"quibbler {many}"), (2, "quibbler u1@mail.test")], "copy long, text string") \
        .select("copy", privacy.personal_spans(F.col("text")).alias("spans"))
    rows = sorted((r.copy, r.entity_texts) for r in privacy.entity_groups(held).collect())
    assert rows == [(1, 1), (1, 2), (2, 2)]


def test_no_documents(spark):
    assert privacy.span_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
