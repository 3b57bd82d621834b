"""All stages of the corpus pipeline, one after the other, on a small table with odd rows."""

import corpus_pipeline
from showroom.llm import tokens


def test_stages_follow_each_other(spark, data_dir, tmp_path):
    """Stored documents with made-up odd rows: no id, no text, a shared id, and an exact copy."""
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    shared = max(r.doc_id for r in docs) + 1
    odd = [(None, "A text without an id, about gardens and rain.", "en", "src0", 5), (shared, None, "en", "src1", 0),
           (shared, "The first of two that share an id; it speaks of trains.", None, "src1", 5),
           (shared, "Another one with the same id, on cooking beans slowly.", "en", None, 5)]
    rows = [tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) for r in docs]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows + odd + [rows[0]], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    sizes = [kept.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, kept, str(tmp_path))
        assert found.columns == kept.columns
        kept = spark.createDataFrame(found.collect(), found.schema)
        sizes.append(kept.count())
    # Toxic documents and near copies go; taking out personal data keeps every document.
    assert sizes[0] >= sizes[1] > sizes[2] == sizes[3] > 0.5 * sizes[0]

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "source", "token_ids"]
    texts = tokens.decode(encoded, tokens.ranks_file()).collect()
    assert abs(len(texts) - sizes[4]) <= 1
    words = {r.text for r in kept.collect()}
    assert sum(bytes(r.decoded).decode() in words for r in texts) >= 0.95 * len(texts)
    assert all(len(r.token_ids) % 4 == 0 for r in texts)
