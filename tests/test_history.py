"""Validity intervals of car records, whatever the order in which versions arrive."""

import os
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, duckdb_rows
from showroom.operators import history as hist
from showroom.plans import history, tiers
from showroom.sources import store, tables

T0 = datetime(2025, 1, 20, tzinfo=timezone.utc)


def version(id_, day, price=100, deleted=False, delivered=0):
    """A made-up car version."""
    return (id_, f"Car {id_}", Decimal(price), 3, "SUV", None, "red", 5, "Gas", 30, "AWD", None, deleted,
            T0 + timedelta(days=day), T0 + timedelta(days=delivered))


def plain(feed):
    """Intervals by looking at all versions of a record in turn."""
    times = {}
    for r in feed:
        times.setdefault(r[0], {})[r[13]] = r
    out = []
    for versions in times.values():
        order = sorted(versions)
        for t, following in zip(order, order[1:] + [None]):
            if not versions[t][12]:
                out.append((*versions[t][:12], t.replace(tzinfo=None), following and following.replace(tzinfo=None)))
    return as_multiset(out)


FEED = [version("A", 0), version("A", 3, 90), version("A", 50, 90), version("B", 1), version("B", 5, deleted=True),
        version("B", 90, 80), version("C", 2, deleted=True), version("A", 20, 95), version("A", 20, 95), version("D", 400)]


@pytest.mark.parametrize("seed", range(3))
def test_any_order_of_deliveries_gives_the_same_history(spark, scratch, seed):
    feed = random.Random(seed).sample(FEED, len(FEED))
    path = f"{scratch}/history"
    for part in (feed[:3], feed[3:4], feed[2:7], feed[7:]):
        stored = history.take_in(spark, spark.createDataFrame(part, tables.CAR_RECORDS), path)
    assert as_multiset(history.live_intervals(stored).collect()) == plain(FEED)
    written = store.versions(spark, path)
    history.take_in(spark, spark.createDataFrame(FEED, tables.CAR_RECORDS), path)
    assert store.versions(spark, path) == written


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert as_multiset(history.car_record_history(spark, folder).collect()) == as_multiset(duckdb_rows(folder, history.CAR_HISTORY_SQL))


def test_rows_valid_at_a_moment_are_the_state_of_then(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = history.car_record_history(spark, folder).cache()
    feed = tables.read_table(spark, folder, "car_records")
    for month in (3, 9, 15):
        moment = F.lit(datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=30 * month))
        past = tiers.current_cars_from(tiers.relational.latest_versions(feed.where(F.col("LastModifiedDate") <= moment)))
        got = hist.valid_at(found, moment, "valid_from").select(*history.SPECS)
        assert as_multiset(got.collect()) == as_multiset(past.select(*history.SPECS).collect())
