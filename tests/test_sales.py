"""Sales reports and review summaries against plain versions."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, duckdb_rows
from showroom.operators import models, rag, summaries
from showroom.plans import features, history, sales, tiers
from showroom.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_value_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = sales.sales_value_by_month(spark, folder).collect()
    assert as_multiset(got) == as_multiset(duckdb_rows(folder, sales.SALES_VALUE_SQL))
    assert sum(r.sales for r in got) == tables.read_table(spark, folder, "purchases").count()


def test_no_sales(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    none = tables.read_table(spark, folder, "purchases").limit(0)
    assert sales.sales_value(none, history.car_record_history(spark, folder)).count() == 0


def hits_of(spark, folder, table, key, text):
    rows = tables.read_table(spark, folder, table)
    index = features.vector_index(spark, folder, "sales_test")
    found = defaultdict(set)
    for r in rag.hits_for(rows, key, text, rag.search_texts(rag.distinct_texts(rows, text), index, 2)).collect():
        found[r[key]].add(r.car_name)
    return rows.collect(), found


def test_restock_plan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    requests, hits = hits_of(spark, folder, "buyer_requests", "request_id", "request_text")
    begin, end = sales.PERIOD_END - timedelta(days=90), sales.PERIOD_END
    stock = Counter()
    for r in tiers.current_car_records(spark, folder).collect():
        stock[r.Name__c] += max(r.Current_Inventory_c__c or 0, 0)

    def inside(at):
        return begin.replace(tzinfo=None) <= at.replace(tzinfo=None) < end.replace(tzinfo=None)

    sold = Counter(r.car_name for r in tables.read_table(spark, folder, "purchases").collect() if inside(r.purchased_at))
    asked = Counter(c for r in requests if inside(r.received_at) for c in hits[r.request_id])
    want = [(c, n, sold[c], asked[c], max(0, sold[c] - n)) for c, n in stock.items()]
    assert as_multiset(sales.restock_plan(spark, folder).collect()) == as_multiset(want)
    assert sum(sold.values()) and sum(asked.values())


def test_price_cut_leads(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    accounts, hits = hits_of(spark, folder, "crm_accounts", "account_id", "Preferences__c")
    prices = defaultdict(list)
    for r in history.car_record_history(spark, folder).orderBy("valid_from").collect():
        if r.MSRP_c__c is not None:
            prices[r.Id].append((r.MSRP_c__c, r.valid_from))
    bought = {(r.account_id, r.car_name) for r in tables.read_table(spark, folder, "purchases").collect()}
    cuts = defaultdict(list)
    for r in tiers.current_car_records(spark, folder).collect():
        changes = [(a[0], b[0], b[1]) for a, b in zip(prices[r.Id], prices[r.Id][1:]) if a[0] != b[0]]
        if changes and changes[-1][1] < changes[-1][0]:
            cuts[r.Name__c].append((r.Id, r.Name__c, *changes[-1]))
    want = [(a.account_id, *cut) for a in accounts for car in hits[a.account_id] if (a.account_id, car) not in bought
            for cut in cuts[car]]
    assert want and as_multiset(sales.price_cut_leads(spark, folder).collect()) == as_multiset(want)


def plain_summary(name, texts, size, words=256):
    lots, rounds, prompts = sorted(texts), 0, 0
    while rounds == 0 or len(lots) > 1:
        asked = ["\n".join(lots[i:i + size]) + f"\n\nSum up what buyers praise and criticise about the {name}."
                 for i in range(0, len(lots), size)]
        lots = [" ".join(p.split()[:words]) for p in asked]
        rounds, prompts = rounds + 1, prompts + len(asked)
    return (name, len(texts), rounds, prompts, lots[0])


def test_rounds_of_small_lots(spark, scratch):
    texts = {"A": {f"text {i:03d} é🚗"[: 8 + i % 4] + str(i) for i in range(40)}, "B": {"only", ""}, "C": {" "}}
    rows = [(k, t) for k, found in texts.items() for t in found] * 2 + [(None, "x"), ("D", None)]
    df = spark.createDataFrame(rows, "car_name string, car_review string").repartition(5)
    question = F.concat(F.lit("\n\nSum up what buyers praise and criticise about the "), F.col("car_name"), F.lit("."))
    got = summaries.sum_up(df, "car_name", "car_review", question, models.ExtractiveChat(), f"{scratch}/answers", per_prompt=3)
    assert as_multiset(got.collect()) == as_multiset(plain_summary(k, found, 3) for k, found in texts.items())
