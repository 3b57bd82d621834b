"""Physical plan properties that the jobs rely on for speed at scale."""

import os

from showroom.operators import embedding as emb
from showroom.operators import features, vector
from showroom.plans import search, tiers
from showroom.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_jobs_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (tiers.silver_batch, tiers.summarize_sources, tiers.agg_cars_current, tiers.rating_by_car_type,
                tiers.reviews_before_their_car):
        text = plan(job(spark, folder))
        assert "EvalPython" not in text and "InPandas" not in text, job.__name__


def test_reports_read_only_the_columns_they_need(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(tiers.unmatched_reviews_report(spark, folder))
    assert "Review__c" not in text and "MSRP_c__c" not in text


def test_embedding_runs_once_per_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = tables.read_table(spark, folder, "documents").select("doc_id", "text")
    out = emb.embed(docs, "doc_id", "text").filter("norm > 0").select("doc_id", "embedding", "norm")
    assert plan(out).count("ArrowEvalPython") == 1


def test_search_keeps_only_top_rows_before_and_after_the_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = search.embed_buyer_requests(spark, folder)
    assert df.count() > 0
    docs = emb.embed(tables.read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text")
    items = emb.embed(tables.read_table(spark, folder, "benchmark").select("item_id", "text"), "item_id", "text")
    hits = vector.knn_join(items, docs, 5, "item_id", "doc_id", query_blocks=1, index_blocks=2)
    text = hits._jdf.queryExecution().optimizedPlan().toString() + plan(hits)
    assert "WindowGroupLimit" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_sync_leaves_unchanged_vectors_in_place(spark, scratch):
    """Only stored rows whose key or text is in the feed are shuffled."""
    schema = "Id string, car_name string, automated_description string"
    old = spark.createDataFrame([(f"{i}", "Alpha", f"text {i % 50}") for i in range(200)], schema)
    new = spark.createDataFrame([(f"{i}", "Alpha" if i else "Beta", f"text {i % 50}") for i in range(199)], schema)
    features.build_index(old).write.parquet(f"{scratch}/index")
    synced = features.sync_index(spark.read.parquet(f"{scratch}/index"), features.change_feed(old, new))
    kept = plan(synced).split("Union")[1].split("BroadcastExchange")[0]
    assert "LeftAnti" in kept and "BroadcastHashJoin" in kept and "hashpartitioning" not in kept
    assert plan(synced).count("LeftSemi, BuildRight") >= 1
    assert synced.count() == 199
