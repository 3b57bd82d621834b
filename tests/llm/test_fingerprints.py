import random
from itertools import combinations

from showroom.llm import fingerprints as fp


def test_equal_texts_and_edits(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    base, other = words[:900], words[1500:2400]
    rows = [(1, " ".join(base)), (2, "\n".join(base)), (3, " ".join(base[:800] + other[:100])), (4, " ".join(other)),
            (5, None), (6, ""), (7, "  \t"), (8, " ".join(base * 300))]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as _weight")
    got = {r.doc_id: r.fingerprint for r in fp.fingerprints(df, ["doc_id"]).collect()}
    away = lambda a, b: bin((got[a] ^ got[b]) & (1 << 64) - 1).count("1")
    assert got[1] == got[2] == got[8] and got[5] == got[6] == got[7] == 0
    assert 0 < away(1, 3) < 16 < away(1, 4)


def test_pairs_within_the_radius(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        for flips in range(1, 6):
            for bit in rng.sample(range(64), flips):
                p ^= 1 << bit
            prints.append(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed + signed[:9] + [None]], "fingerprint long")
    for radius in (0, 3):
        expected = {(min(a, b), max(a, b)) for a, b in combinations(set(signed), 2)
                    if bin((a ^ b) & (1 << 64) - 1).count("1") <= radius}
        for meeting in (fp.MEETING, 2):
            got = [(r.a, r.b) for r in fp.near_pairs(df, radius, meeting=meeting).collect()]
            assert set(got) == expected and len(got) == len(expected)


def test_crowded_keys_lose_no_pair(spark):
    """Fingerprints that differ in the last 12 bits only, so nearly all share most keys."""
    prints = [(0x5A5A << 40) | n for n in range(0, 4096, 5)]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    others = {p: sum(0 < (p ^ q).bit_count() <= 3 for q in prints) for p in prints}
    got = {r.fingerprint: r.others for r in fp.near_counts(df).collect()}
    assert got == {p: n for p, n in others.items() if n}


def test_fingerprints_by_their_definition(spark):
    """Votes counted term by term, with Spark's own hash of each term."""
    text = "The quick brown fox, the lazy dog and an extraordinarily long-winded caterpillar é🚗"
    terms = text.split()
    hashes = [r.h for r in spark.createDataFrame([(t,) for t in terms], "t string").selectExpr("xxhash64(t) as h").collect()]
    votes = [0] * 64
    for term, h in zip(terms, hashes):
        for bit in range(64):
            votes[bit] += min(len(term), 12) ** 2 * (1 if h >> bit & 1 else -1)
    want = sum(1 << bit for bit in range(64) if votes[bit] > 0)
    got = fp.fingerprints(spark.createDataFrame([(1, text)], "doc_id long, text string"), ["doc_id"]).first().fingerprint
    assert got & (1 << 64) - 1 == want


def test_no_texts(spark):
    assert fp.fingerprints(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
