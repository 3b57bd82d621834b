"""Whole jobs on the sf0.01 tables against plain-Python versions of what they compute."""

import hashlib
import os

import numpy as np
import regex

from showroom.plans import features, search, tiers


def _embed(text):
    counts = np.zeros(64)
    for tok in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        counts[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % 64] += 1
    return counts


def test_descriptions_are_specs_then_generated_text(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    intro = "Describe the strengths of this car and the buyers who would love it.\n\nSpecifications: "
    want = sorted((r.Id, r.car_name, r.specs + "\n\n" + " ".join((intro + r.specs).split()[:256]))
                  for r in features.labelled_spec_text(spark, folder).collect())
    described = features.describe_car_rows(spark, folder).collect()
    assert sorted((r.Id, r.car_name, r.automated_description) for r in described) == want
    assert all(isinstance(r.car_MSRP, float) or r.car_MSRP is None for r in described)


def test_knn_join_requests_matches_numpy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    index = features.vector_index(spark, folder, "brute").select("Id", "car_name", "automated_description").collect()
    ids = [r.Id for r in index]
    docs = np.array([_embed(r.automated_description) for r in index])
    dnorm = np.sqrt((docs ** 2).sum(axis=1))
    requests = tiers.tables.read_table(spark, folder, "buyer_requests").collect()
    want = {}
    for req in requests:
        if req.request_text is None:
            continue
        q = _embed(req.request_text)
        qn = np.sqrt((q ** 2).sum())
        if qn == 0:
            continue
        ok = dnorm > 0
        s = np.floor((docs[ok] @ q) / (qn * dnorm[ok]) * 1e6 + 0.5) / 1e6
        cand = sorted(zip(-s, np.array(ids)[ok]))[:2]
        want[req.request_id] = [(i, -neg) for neg, i in cand]
    got = {}
    for r in sorted(search.knn_join_requests(spark, folder).collect(), key=lambda r: (r.request_id, r.rank)):
        got.setdefault(r.request_id, []).append((r.Id, r.score))
    assert got == want


def test_recommendations_follow_the_hits_and_the_prompt(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    recs = {r.request_id: r for r in search.recommend_for_requests(spark, folder).collect()}
    index = {r.Id: r for r in features.vector_index(spark, folder, "rec_check")
             .select("Id", "car_name", "automated_description").collect()}
    hits = {}
    for h in sorted(search.knn_join_requests(spark, folder).collect(), key=lambda h: (h.request_id, h.rank)):
        hits.setdefault(h.request_id, []).append(h)
    requests = tiers.tables.read_table(spark, folder, "buyer_requests").collect()
    assert len(recs) == len(requests)
    for req in requests:
        rec = recs[req.request_id]
        assert rec.buyer_preference == req.request_text
        if req.request_id not in hits:
            assert rec.context is None and rec.recommendation is None
            continue
        context = "\n\n".join(f"Car {h.rank}: {h.car_name}\n{index[h.Id].automated_description}"
                              for h in hits[req.request_id])
        assert rec.context == context
        prompt = ("Car descriptions:\n" + context + "\n\nBuyer preferences: " + req.request_text
                  + "\n\nName the best car for this buyer and say why.")
        assert rec.recommendation == " ".join(prompt.split()[:128])
        assert rec.error is None
