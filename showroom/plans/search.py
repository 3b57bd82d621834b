"""Search and recommendation jobs over the vector index of product_ft.

Each job builds (describes, publishes and indexes) the index from the current
CRM tables, then searches it for whole tables of texts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators import embedding as emb
from showroom.operators import models, rag, relational, vector
from showroom.plans import features, tiers
from showroom.sources import store, tables

# A buyer's free text in the style of the interactive search.
DEFAULT_QUERY_TEXT = ("I ski every weekend and need a car that gets me and my friends to the mountain "
                      "without spending too much.")
DEFAULT_FIRST_NAME = "Priya"
DEFAULT_LAST_NAME = "O'Neil"
HIT_COLUMNS = ["rank", "score", "Id", "car_name", "car_MSRP"]
RECOMMEND_K = 2
RECOMMEND_MAX_TOKENS = 128


def _requests(spark: SparkSession, source_root: str) -> DataFrame:
    return tables.read_table(spark, source_root, "buyer_requests")


def request_hits(spark: SparkSession, source_root: str, index: DataFrame, k: int = 2,
                 payload=("car_name", "car_MSRP"), distinct_by: str | None = None) -> DataFrame:
    requests = _requests(spark, source_root)
    texts = rag.distinct_texts(requests, "request_text")
    hits = rag.search_texts(texts, index, k, payload, distinct_by=distinct_by)
    return rag.hits_for(requests, "request_id", "request_text", hits)


def knn_join_requests(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact top-2 indexed rows for every buyer request."""
    index = features.vector_index(spark, source_root, "knn")
    return request_hits(spark, source_root, index).select("request_id", *HIT_COLUMNS)


def knn_join_distinct_car(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact top-2 distinct cars for every buyer request, each car's best row."""
    index = features.vector_index(spark, source_root, "knn_distinct")
    hits = request_hits(spark, source_root, index, distinct_by="car_name")
    return hits.select("request_id", *HIT_COLUMNS)


def search_in_stock_cars(spark: SparkSession, source_root: str) -> DataFrame:
    """Top-2 indexed rows per request among cars that some current record has in stock."""
    index = features.vector_index(spark, source_root, "in_stock")
    cars, _ = tiers.current_views(spark, source_root, ["Name__c", "Current_Inventory_c__c"], ["Id"])
    in_stock = cars.filter(F.col("Current_Inventory_c__c") > 0).select(F.col("Name__c").alias("car_name"))
    candidates = index.join(in_stock, "car_name", "left_semi")
    return request_hits(spark, source_root, candidates).select("request_id", *HIT_COLUMNS)


def candidate_car_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Ids of the five nearest indexed rows per request, in rank order; empty when none."""
    index = features.vector_index(spark, source_root, "candidates")
    hits = request_hits(spark, source_root, index, k=5, payload=())
    ids = (hits.groupBy("request_id")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "Id"))).alias("_hits"))
           .select("request_id", F.transform("_hits", lambda h: h["Id"]).alias("ids")))
    requests = _requests(spark, source_root).select("request_id")
    return (requests.join(ids, "request_id", "left")
            .select("request_id", F.coalesce(F.col("ids"), F.array().cast("array<string>")).alias("ids")))


def recommendation_hits_by_car(spark: SparkSession, source_root: str) -> DataFrame:
    """How often each car is retrieved for buyer requests, and how often first."""
    hits = knn_join_requests(spark, source_root)
    return (hits.groupBy("car_name")
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("request_id").alias("requests"),
                 F.count_if(F.col("rank") == 1).alias("first_places"))
            .select("car_name", F.col("hits").cast("long"), F.col("requests").cast("long"),
                    F.col("first_places").cast("long")))


def search_cars_by_text(spark: SparkSession, source_root: str, text: str = DEFAULT_QUERY_TEXT,
                        k: int = 2) -> DataFrame:
    """The k indexed rows nearest to one buyer's free text."""
    index = features.vector_index(spark, source_root, "search_text")
    query = spark.createDataFrame([(text,)], "query_text string").select(
        rag.text_key(F.col("query_text")).alias(rag.TEXT_KEY), "query_text")
    hits = rag.with_payload(rag.search_texts(query, index, k, (), query_blocks=1),
                            index, ("car_name", "car_MSRP", "automated_description"))
    return hits.select("rank", "score", "Id", "car_name", "car_MSRP", "automated_description")


def search_vectors_filtered(spark: SparkSession, source_root: str, label: int | None = 3, k: int = 5) -> DataFrame:
    """Top-5 stored vectors nearest to the first stored vector, among rows with one label."""
    vectors = tables.read_table(spark, source_root, "embeddings")
    first = vectors.orderBy("vec_id").select("embedding").limit(1).collect()
    if not first or first[0][0] is None:
        return spark.createDataFrame([], "rank int, vec_id bigint, score double")
    where = None if label is None else F.col("label") == F.lit(label)
    return vector.search_vector(vectors, first[0][0], k, "vec_id", "embedding", where)


def search_documents_for_benchmark(spark: SparkSession, source_root: str, k: int = 5) -> DataFrame:
    """Top-5 documents for every benchmark text, over the whole multilingual corpus."""
    docs = emb.embed(tables.read_table(spark, source_root, "documents").select("doc_id", "text"),
                     "doc_id", "text").select("doc_id", "embedding", "norm").checkpoint()
    items = emb.embed(tables.read_table(spark, source_root, "benchmark").select("item_id", "text"),
                      "item_id", "text").select("item_id", "embedding", "norm").checkpoint()
    hits = vector.knn_join(items, docs, k, "item_id", "doc_id")
    return hits.select("item_id", "rank", "doc_id", "score")


def embed_buyer_requests(spark: SparkSession, source_root: str) -> DataFrame:
    """A vector of every buyer request text."""
    requests = _requests(spark, source_root).select("request_id", "request_text")
    return emb.embed(requests, "request_id", "request_text").select("request_id", "embedding", "norm")


def embed_long_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """A vector of every document, long texts included, with no truncation."""
    docs = tables.read_table(spark, source_root, "documents").select("doc_id", "text")
    return emb.embed(docs, "doc_id", "text").select("doc_id", "embedding", "norm")


def assemble_context(spark: SparkSession, source_root: str) -> DataFrame:
    """Each request's top-2 indexed rows as one labelled context text."""
    index = features.vector_index(spark, source_root, "context")
    hits = request_hits(spark, source_root, index, payload=())
    return rag.assemble_context(rag.with_payload(hits, index, ("car_name", "automated_description")),
                                "request_id")


def render_recommendation_prompt(spark: SparkSession, source_root: str) -> DataFrame:
    """The recommendation prompt of every request that has a context."""
    contexts = assemble_context(spark, source_root)
    requests = _requests(spark, source_root).select("request_id", "request_text")
    return (contexts.join(requests, "request_id", "inner")
            .select("request_id", rag.recommendation_prompt(F.col("context"), F.col("request_text")).alias("prompt")))


def recommend_for_requests(spark: SparkSession, source_root: str) -> DataFrame:
    """A recommendation for every free-text buyer request."""
    fs = features.FeatureStore(store.job_dir(spark, "recommend_requests"))
    index = features.index_current_rows(spark, source_root, fs)
    return rag.recommend(_requests(spark, source_root), "request_id", "request_text", index,
                         models.ExtractiveChat(), fs.answers, RECOMMEND_K, RECOMMEND_MAX_TOKENS)


def _accounts(spark: SparkSession, source_root: str) -> DataFrame:
    return tables.read_table(spark, source_root, "crm_accounts")


def recommend_accounts(spark: SparkSession, accounts: DataFrame, index: DataFrame, cache_path: str) -> DataFrame:
    return rag.recommend(accounts, "account_id", "Preferences__c", index, models.ExtractiveChat(), cache_path,
                         RECOMMEND_K, RECOMMEND_MAX_TOKENS)


def recommend_for_accounts(spark: SparkSession, source_root: str) -> DataFrame:
    """A recommendation for every CRM account from its stored preference, kept as a table."""
    fs = features.FeatureStore(store.job_dir(spark, "recommend_accounts"))
    index = features.index_current_rows(spark, source_root, fs)
    recs = recommend_accounts(spark, _accounts(spark, source_root), index, fs.answers)
    return store.add_version(recs, f"{fs.root}/recommendations")


def find_accounts_by_name(spark: SparkSession, source_root: str, first: str = DEFAULT_FIRST_NAME,
                          last: str = DEFAULT_LAST_NAME) -> DataFrame:
    """Accounts with exactly this first and last name."""
    return relational.find_accounts(_accounts(spark, source_root), first, last)


def recommend_for_named_buyer(spark: SparkSession, source_root: str, first: str = DEFAULT_FIRST_NAME,
                              last: str = DEFAULT_LAST_NAME) -> DataFrame:
    """Look a buyer up by name and recommend a car from the stored preference."""
    fs = features.FeatureStore(store.job_dir(spark, "recommend_named"))
    index = features.index_current_rows(spark, source_root, fs)
    matches = _accounts(spark, source_root).join(
        find_accounts_by_name(spark, source_root, first, last).select("account_id"), "account_id", "left_semi")
    return recommend_accounts(spark, matches, index, fs.answers)


def stream_recommendations_for_requests(spark: SparkSession, source_root: str) -> DataFrame:
    """Requests answered as they arrive, each once, against a fixed index snapshot."""
    from showroom.streaming import pipeline, requests as request_stream

    fs = features.FeatureStore(store.job_dir(spark, "stream_recommendations"))
    index = features.index_current_rows(spark, source_root, fs)
    return request_stream.stream_recommendations(
        spark, source_root, index, models.ExtractiveChat(), pipeline.TierPaths(fs.root), fs.answers,
        RECOMMEND_K, RECOMMEND_MAX_TOKENS)


# --- approximate search with k-means cells -------------------------------------

INDEX_CELLS = 64
PROBED_CELLS = 8


def _cells_path(fs: features.FeatureStore) -> str:
    return f"{fs.root}/vector_index_cells"


def trained_index(spark: SparkSession, source_root: str, job: str) -> tuple[DataFrame, DataFrame, "object"]:
    """Index, stored cell of every row, and the centroids (stored beside the index)."""
    from showroom.operators import ann

    fs = features.FeatureStore(store.job_dir(spark, job))
    index = features.index_current_rows(spark, source_root, fs)
    cells, centroids = ann.train_cells(index, INDEX_CELLS)
    cells.write.mode("overwrite").parquet(_cells_path(fs))
    spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(centroids)],
                          "cell int, centroid array<double>").write.mode("overwrite").parquet(
        f"{fs.root}/vector_index_centroids")
    return index, spark.read.parquet(_cells_path(fs)), centroids


def train_index_cells(spark: SparkSession, source_root: str) -> DataFrame:
    """The k-means cell of every indexed row with a non-zero vector."""
    _, cells, _ = trained_index(spark, source_root, "index_cells")
    return cells


def _ann_hits(spark: SparkSession, source_root: str, index, cells, centroids, n_probe: int) -> DataFrame:
    from showroom.operators import ann

    requests = _requests(spark, source_root)
    texts = rag.distinct_texts(requests, "request_text")
    vectors = emb.embed(texts, rag.TEXT_KEY, "query_text").checkpoint()
    hits = ann.ann_join(vectors, index, cells, centroids, 2, n_probe, rag.TEXT_KEY, "Id", ("car_name", "car_MSRP"))
    return rag.hits_for(requests, "request_id", "request_text", hits).select("request_id", *HIT_COLUMNS)


def ann_join_requests(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate top-2 per request, scoring only rows of the 8 nearest of 64 cells."""
    index, cells, centroids = trained_index(spark, source_root, "ann_join")
    return _ann_hits(spark, source_root, index, cells, centroids, PROBED_CELLS)


def ann_recall_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Mean recall of the approximate search against the exact search over all requests."""
    from showroom.operators import ann

    index, cells, centroids = trained_index(spark, source_root, "ann_recall")
    approx = _ann_hits(spark, source_root, index, cells, centroids, PROBED_CELLS)
    exact = request_hits(spark, source_root, index)
    return ann.recall(exact, approx, "request_id")


def nightly_refresh(spark: SparkSession, source_root: str, root: str) -> DataFrame:
    """Tiers, features, index, then recommendations for every account, all kept under ``root``.

    Each step resumes from its stored state: bronze and silver from their
    checkpoints, model answers from the answer store, the index through the
    feature change feed.  The recommendations table is written as a new version.
    """
    from showroom.streaming import pipeline

    paths = pipeline.TierPaths(f"{root}/tiers")
    pipeline.refresh_tiers(spark, source_root, paths)
    fs = features.FeatureStore(f"{root}/features")
    index = features.refresh_features(spark, source_root, fs)
    recs = recommend_accounts(spark, _accounts(spark, source_root), index, fs.answers)
    return store.add_version(recs, f"{root}/recommendations")


def nightly_recommendation_refresh(spark: SparkSession, source_root: str) -> DataFrame:
    """The whole nightly job from CRM feeds to stored recommendations for every account."""
    return nightly_refresh(spark, source_root, store.job_dir(spark, "nightly"))


# DuckDB SQL stating the default exact-name account lookup.
FIND_ACCOUNTS_SQL = """
SELECT account_id, FirstName, LastName, Preferences__c, Previous_Buyer__c FROM crm_accounts
WHERE FirstName = 'Priya' AND LastName = 'O''Neil'
"""


def request_response_times(spark: SparkSession, source_root: str) -> DataFrame:
    """How long buyer requests take to reach the dealer, per channel and month."""
    from showroom.operators import aggregate

    return aggregate.request_waits(_requests(spark, source_root))


# DuckDB SQL stating the top-5 label-3 vectors nearest to the first stored vector.
VECTORS_FILTERED_SQL = """
WITH q AS (SELECT embedding::DOUBLE[] AS v FROM embeddings ORDER BY vec_id LIMIT 1),
s AS (SELECT e.vec_id,
             floor(list_dot_product(e.embedding::DOUBLE[], q.v)
                   / (sqrt(list_dot_product(e.embedding::DOUBLE[], e.embedding::DOUBLE[]))
                      * sqrt(list_dot_product(q.v, q.v))) * 1e6 + 0.5) / 1e6 AS score
      FROM embeddings e, q WHERE e.label = 3)
SELECT (row_number() OVER (ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM s WHERE score IS NOT NULL QUALIFY rank <= 5
"""


def _hashing_embedding_sql(table: str, key: str, text: str) -> str:
    """DuckDB SQL of the stand-in embedder over ``table``: 64 MD5-bucket token counts and their norm."""
    return f"""
WITH r AS (SELECT {key} AS k, {text} AS t FROM {table}),
tok AS (SELECT k, unnest(regexp_extract_all(lower(t), '[\\p{{L}}\\p{{N}}]+')) AS w FROM r WHERE t IS NOT NULL),
c AS (SELECT k, (('0x' || substr(md5(w), 1, 8))::BIGINT % 64)::INTEGER AS b, count(*) AS n FROM tok GROUP BY 1, 2),
p AS (SELECT k, list(struct_pack(b := b, n := n)) AS pairs, sum(n * n) AS sq FROM c GROUP BY k)
SELECT r.k AS {key},
       CASE WHEN r.t IS NOT NULL THEN list_transform(range(64), lambda i: coalesce(list_sum(list_transform(
            list_filter(coalesce(p.pairs, []), lambda x: x.b = i), lambda x: x.n)), 0)::FLOAT) END AS embedding,
       CASE WHEN r.t IS NOT NULL THEN sqrt(coalesce(p.sq, 0)::DOUBLE) END AS norm
FROM r LEFT JOIN p USING (k)
"""


# DuckDB SQL stating the stand-in embeddings of buyer requests and of documents.
REQUEST_EMBEDDINGS_SQL = _hashing_embedding_sql("buyer_requests", "request_id", "request_text")
DOCUMENT_EMBEDDINGS_SQL = _hashing_embedding_sql("documents", "doc_id", "text")

# DuckDB SQL stating the top-5 documents for every benchmark text.
BENCHMARK_SEARCH_SQL = f"""
WITH d AS ({DOCUMENT_EMBEDDINGS_SQL}),
q AS ({_hashing_embedding_sql("benchmark", "item_id", "text")}),
s AS (SELECT q.item_id, d.doc_id,
             floor(list_dot_product(q.embedding::DOUBLE[], d.embedding::DOUBLE[]) / (q.norm * d.norm) * 1e6 + 0.5)
               / 1e6 AS score
      FROM q, d WHERE q.norm > 0 AND d.norm > 0)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM s QUALIFY rank <= 5
"""


def _scored_pairs_sql(candidates: str = "TRUE") -> str:
    return f"""
WITH pub AS ({features.PUBLISHED_SQL}),
e AS ({_hashing_embedding_sql("pub", "Id", "automated_description")}),
idx AS (SELECT e.Id, pub.car_name, pub.car_MSRP, pub.automated_description, e.embedding, e.norm
        FROM e JOIN pub USING (Id)),
stock AS (SELECT DISTINCT Name__c FROM (SELECT * FROM car_records
          QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC) = 1)
          WHERE NOT IsDeleted AND Current_Inventory_c__c > 0),
q AS ({REQUEST_EMBEDDINGS_SQL}),
s AS (SELECT q.request_id, idx.Id, idx.car_name, idx.car_MSRP, idx.automated_description,
             floor(list_dot_product(q.embedding::DOUBLE[], idx.embedding::DOUBLE[]) / (q.norm * idx.norm) * 1e6 + 0.5)
               / 1e6 AS score
      FROM q, idx WHERE q.norm > 0 AND idx.norm > 0 AND ({candidates}))
"""


_SCORED_PAIRS_SQL = _scored_pairs_sql()

# DuckDB SQL stating the exact top-2 indexed rows for every buyer request.
KNN_REQUESTS_SQL = _SCORED_PAIRS_SQL + """
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, Id))::INTEGER AS rank, score,
       Id, car_name, car_MSRP
FROM s QUALIFY rank <= 2
"""

# DuckDB SQL stating the exact top-2 distinct cars (each car's best row) for every buyer request.
KNN_DISTINCT_CAR_SQL = _SCORED_PAIRS_SQL + """,
best AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY request_id, car_name ORDER BY score DESC, Id) = 1)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, Id))::INTEGER AS rank, score,
       Id, car_name, car_MSRP
FROM best QUALIFY rank <= 2
"""

# DuckDB SQL stating how often each car is among the top-2 hits of buyer requests.
HITS_BY_CAR_SQL = f"""
SELECT car_name, count(*) AS hits, count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE rank = 1) AS first_places
FROM ({KNN_REQUESTS_SQL}) GROUP BY car_name
"""

# DuckDB SQL stating the exact top-2 per request among cars some current record has in stock.
IN_STOCK_SQL = _scored_pairs_sql("idx.car_name IN (SELECT Name__c FROM stock)") + """
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, Id))::INTEGER AS rank, score,
       Id, car_name, car_MSRP
FROM s QUALIFY rank <= 2
"""

_CONTEXTS_SQL = _SCORED_PAIRS_SQL + """,
top AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, Id) AS rank FROM s QUALIFY rank <= 2),
ctx AS (SELECT request_id, string_agg('Car ' || rank || ': ' || car_name || chr(10) || automated_description,
                                      chr(10) || chr(10) ORDER BY rank) AS context
        FROM top GROUP BY request_id)
"""

# DuckDB SQL stating each request's context: its top-2 rows, labelled, in rank order.
CONTEXT_SQL = _CONTEXTS_SQL + "SELECT request_id, context FROM ctx"

_PROMPT_SQL = """'Car descriptions:' || chr(10) || ctx.context || chr(10) || chr(10) || 'Buyer preferences: '
    || r.request_text || chr(10) || chr(10) || 'Name the best car for this buyer and say why.'"""

# DuckDB SQL stating the recommendation prompt of every request with a context.
PROMPT_SQL = _CONTEXTS_SQL + f"""
SELECT r.request_id, {_PROMPT_SQL} AS prompt FROM buyer_requests r JOIN ctx USING (request_id)
"""

# DuckDB SQL stating every request's recommendation from the stand-in generator (first 128 words).
RECOMMENDATIONS_SQL = _CONTEXTS_SQL + f"""
SELECT r.request_id, r.request_text AS buyer_preference, ctx.context,
       CASE WHEN ctx.context IS NOT NULL THEN array_to_string(list_slice(list_filter(regexp_split_to_array(
           {_PROMPT_SQL}, '{features._WHITE_SPACE_RE}'), lambda w: w <> ''), 1, 128), ' ') END AS recommendation,
       NULL::VARCHAR AS error
FROM buyer_requests r LEFT JOIN ctx USING (request_id)
"""
