import random
import zlib

import pytest

from showroom.llm import quality, toxicity

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int, toxic int"


# Made up for the test: nonsense words, two mild insults, and text spoilt by symbols.
def corpus(n):
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(20, 160))]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(["nitwit", "dunderhead"]))
        docs.append((i, " ".join(text if good else [w + "###" for w in text])))
        labels.append((i, int(good), int(toxic)))
    return docs, labels


@pytest.mark.parametrize("judge,column", [(quality.judge, 1), (toxicity.judge, 2)])
def test_held_out_accuracy_and_odd_rows(spark, judge, column):
    docs, labels = corpus(500)
    odd = [(1000, None), (1001, ""), (1002, "\n"), (1003, "word " * 90_000), (0, docs[0][1])]
    df = spark.createDataFrame(docs + odd, DOCS).selectExpr("*", "1 as score", "'x' as label")
    rows = judge(df, spark.createDataFrame(labels + [(7000, None, None), (None, 1, 1)], LABELS)).collect()
    assert len(rows) == len(docs) + len(odd)
    truth = {r[0]: r[column] for r in labels}
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    judged = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert len(judged) > 90 and sum(judged) >= 0.95 * len(judged)


@pytest.mark.parametrize("judge", [quality.judge, toxicity.judge])
def test_without_labels_or_documents(spark, judge):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], DOCS)
    assert len({r.score for r in judge(docs, spark.createDataFrame([], LABELS)).collect()}) == 1
    assert judge(docs.limit(0), spark.createDataFrame([(1, 1, 0)], LABELS)).count() == 0


def test_every_window_counts():
    docs, labels = corpus(300)
    import pandas as pd
    model = toxicity.train(pd.DataFrame({"text": [d[1] for d in docs], "label": [r[2] for r in labels]}))
    score = model.scorer()
    clean = docs[1][1].split() * 60
    for place in (0, len(clean) // 2, len(clean)):
        spoilt = clean[:place] + ["nitwit", "dunderhead", "nitwit"] + clean[place:]
        assert score([" ".join(clean)])[0] < 0.3 < score([" ".join(spoilt)])[0]
