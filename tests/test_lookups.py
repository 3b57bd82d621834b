"""Lookups, single searches and logs against plain versions over the stored tables."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from helpers import as_multiset
from showroom.operators import embedding as emb
from showroom.operators import relational
from showroom.plans import features, model_logs, search, tiers
from showroom.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def index(spark, folder):
    return features.vector_index(spark, folder, "lookups").collect()


def nearest(index, text, k):
    """The index rows most like a text, by scores one at a time."""
    if text is None:
        return []
    q = np.array(emb.HashingEmbedder().client()([text])[0], float)
    if not q.any():
        return []
    scored = []
    for r in index:
        v = np.array(r.embedding, float)
        scored.append((-math.floor(q @ v / (math.sqrt(q @ q) * math.sqrt(v @ v)) * 1e6 + 0.5) / 1e6, r.Id, r))
    return [(n + 1, -s, r) for n, (s, _, r) in enumerate(sorted(scored, key=lambda x: x[:2])[:k])]


def test_lookup_keeps_unknown_ids(spark, folder):
    columns = [c for c in relational.FEATURE_COLUMNS if c != "Id"]
    known = {r.Id: tuple(r[c] for c in columns) for r in features.publish_product_features(spark, folder).collect()}
    ids = [r.Id for r in tiers.current_car_reviews(spark, folder).collect()]
    want = [(i, *known.get(i, (None,) * len(columns))) for i in ids]
    assert 0 < len(known) < len(ids)
    assert as_multiset(features.lookup_features_for_reviews(spark, folder).collect()) == as_multiset(want)


def test_candidate_keys_in_rank_order(spark, folder, index):
    got = {r.request_id: r.ids for r in search.candidate_car_keys(spark, folder).collect()}
    requests = tables.read_table(spark, folder, "buyer_requests").collect()
    assert got == {r.request_id: [h.Id for _, _, h in nearest(index, r.request_text, 5)] for r in requests}
    assert [] in got.values()


def test_search_by_one_text(spark, folder, index):
    text = "cheap electric car for the city"
    got = search.search_cars_by_text(spark, folder, text).collect()
    assert as_multiset(got) == as_multiset((n, s, r.Id, r.car_name, r.car_MSRP, r.automated_description)
                                           for n, s, r in nearest(index, text, 2))
    assert search.search_cars_by_text(spark, folder, "?!").count() == 0


def test_named_buyer_gets_the_stored_recommendation(spark, folder):
    accounts = tables.read_table(spark, folder, "crm_accounts").where("Preferences__c is not null and FirstName is not null")
    buyer = accounts.orderBy("account_id").first()
    same = {r.account_id for r in accounts.collect()
            if (r.FirstName, r.LastName) == (buyer.FirstName, buyer.LastName)}
    got = search.recommend_for_named_buyer(spark, folder, buyer.FirstName, buyer.LastName).collect()
    every = search.nightly_recommendation_refresh(spark, folder).collect()
    assert as_multiset(every) == as_multiset(search.recommend_for_accounts(spark, folder).collect())
    assert same and as_multiset(r for r in got if r.account_id in same) == as_multiset(r for r in every if r.account_id in same)


def test_latency_quantiles_are_calls_of_that_rank(spark, folder):
    calls = defaultdict(list)
    for r in tables.read_table(spark, folder, "model_replies").collect():
        calls[r.endpoint, r.called_at.date().replace(day=1)].append(r.latency_ms)
    want = [(*k, len(v), *(sorted(v)[max(0, math.ceil(q * len(v)) - 1)] for q in (0.5, 0.95, 0.99))) for k, v in calls.items()]
    assert as_multiset(model_logs.model_latency_quantiles(spark, folder).collect()) == as_multiset(want)
