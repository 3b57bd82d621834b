"""Refreshed recommendations, their outcomes, and offers for sold-out cars, against plain versions."""

import os
from datetime import datetime, timezone

import numpy as np
import pytest
from showroom.operators import aggregate, models, rag, vector
from showroom.operators import embedding as emb
from showroom.operators.vector import sum_vectors
from showroom.plans import features, search
from showroom.sources import tables


def index_of(spark, cars):
    """An index of made-up rows: id, car name and description."""
    rows = spark.createDataFrame(cars, "Id string, car_name string, automated_description string")
    return emb.embed(rows, "Id", "automated_description").checkpoint()


def counting(calls):
    class Counting(models.ExtractiveChat):
        def client(self):
            answer = super().client()

            def count(*args):
                calls.add(1)
                return answer(*args)
            return count
    return Counting()


OLD = [("1", "Alpha", "red sporty coupe"), ("2", "Beta", "big family van"), ("3", "Gamma", "cheap city car")]
ACCOUNTS = [(1, "sporty coupe"), (2, "family van"), (3, "sporty coupe"), (4, None), (5, "zzz"), (6, "electric")]


def test_contexts_take_one_search(spark, monkeypatch):
    tiles, scorer = spark.sparkContext.accumulator(0), vector._tile_scorer

    def counting_scorer(*args):
        score = scorer(*args)

        def counted(queries, documents):
            tiles.add(1)
            return score(queries, documents)
        return counted

    monkeypatch.setattr(vector, "_tile_scorer", counting_scorer)
    accounts = spark.createDataFrame(ACCOUNTS, "account_id long, Preferences__c string")
    found = rag.text_contexts(accounts, "Preferences__c", index_of(spark, OLD), 1, query_blocks=1, index_blocks=1).collect()
    cars = {r.query_text: r.cars for r in found}
    assert cars["sporty coupe"] == ["Alpha"] and cars["family van"] == ["Beta"]
    assert tiles.value == 1


def test_purchases_count_once_and_only_after_the_answer(spark):
    def day(n):
        return datetime(2025, 3, n, tzinfo=timezone.utc)

    answers = spark.createDataFrame([(1, day(5), "A", True), (1, day(9), "A", False), (None, day(5), "A", True), (2, day(5), "A", True)],
                                    "account_id long, answered_at timestamp, car_name string, recommended boolean")
    sales = spark.createDataFrame([(1, "A", day(5)), (1, "A", day(6)), (1, "A", day(7)), (2, "a", day(9)), (None, "A", day(9))],
                                  "account_id long, car_name string, purchased_at timestamp")
    got = aggregate.later_sales(answers, sales).collect()
    assert [tuple(r)[2:] for r in got] == [(4, 1, 3, 1, 1 / 3)]


def test_summed_vectors(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [2.0, 2.0]), ("b", None)], "k string, embedding array<float>")
    assert [(r.k, r.embedding, r.norm) for r in sum_vectors(df, "k", 2).collect()] == [("a", [3.0, 4.0], 5.0)]
