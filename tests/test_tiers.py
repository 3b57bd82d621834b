import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from helpers import as_multiset, duckdb_rows
from showroom.operators import aggregate, relational
from showroom.plans import tiers
from showroom.sources import tables

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)

# Cars and reviews below are made up for the tests.


def car(id_, name, price="20000.00", stock=3, sync=0, deleted=False, modified=0, mpg=30):
    return (id_, name, Decimal(price), stock, "SUV", "Rival", "red", 5, "Gas", mpg, "AWD", 1500, deleted,
            T0 + timedelta(days=modified), T0 + timedelta(days=sync))


def review(id_, car_name, rating, text, sync=0, deleted=False, modified=0):
    return (id_, f"R-{id_}", car_name, rating, text, T0, T0 + timedelta(days=modified), deleted,
            T0 + timedelta(days=sync))


def cars_df(spark, rows):
    return spark.createDataFrame(rows, tables.CAR_RECORDS)


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, tables.CAR_REVIEWS)


@pytest.mark.parametrize("name,sql", [
    ("silver", tiers.SILVER_ROWS_SQL), ("raw", tiers.RAW_JOIN_SQL), ("rules", tiers.RULE_REPORT_SQL),
    ("gold", tiers.GOLD_SQL), ("summary", tiers.SOURCE_SUMMARY_SQL)])
def test_batch_tiers_match_sql(spark, data_dir, name, sql):
    folder = os.path.join(data_dir, "sf0.01")
    jobs = {
        "silver": tiers.silver_batch,
        "raw": tiers.join_cars_reviews_batch,
        "rules": tiers.expectation_report_car_360,
        "gold": lambda s, r: aggregate.summarize(tiers.silver_batch(s, r)),
        "summary": tiers.summarize_sources,
    }
    got = jobs[name](spark, folder).collect()
    assert as_multiset(got) == as_multiset(duckdb_rows(folder, sql))


def test_gold_edge_cases(spark):
    cars = cars_df(spark, [car("C1", "Alpha"), car("C2", "Beta"), car("C3", "Gamma")])
    rows = [review(f"A{i}", "Alpha", 1, "ok") for i in range(39)] + [review("A39", "Alpha", 2, "ok")]
    rows += [review("B1", "Beta", 5, "same"), review("B2", "Beta", 2, "same"), review("B3", "Beta", 4, "")]
    rows += [review("G1", "Gamma", 5, None), review("G2", "Gamma", 1, "x")]
    rows += [review("N1", None, 3, "no car"), review("U1", "alpha ", 3, "case")]
    reviews = reviews_df(spark, rows)
    gold = {r.car_name: r for r in aggregate.summarize(
        relational.expect_or_drop(relational.join_reviews_to_cars(reviews, cars))).collect()}
    assert gold["Alpha"].average_review_score == 1.03
    assert gold["Beta"].average_review_score == pytest.approx(3.67)
    assert gold["Beta"].concat_reviews == ", same"
    assert gold["Gamma"].average_review_score == 1.0
    summary = {r.car_name: r for r in aggregate.summarize(
        relational.join_reviews_to_cars(reviews, cars)).collect()}
    assert summary["Gamma"].average_review_score == 3.0
    assert summary["Gamma"].concat_reviews == "x"
    report = {r.rule: r for r in relational.expectation_report(
        relational.join_reviews_to_cars(reviews, cars)).collect()}
    assert report["valid_review"].failed == 1 and report["valid_review"].total == 45


def test_both_rules_broken_counts_once_per_rule(spark):
    cars = cars_df(spark, [car("C1", "Alpha")])
    reviews = reviews_df(spark, [review("R1", "Alpha", None, None), review("R2", "Alpha", 4, "fine")])
    joined = relational.join_reviews_to_cars(reviews, cars)
    report = {r.rule: (r.passed, r.failed, r.total) for r in relational.expectation_report(joined).collect()}
    assert report == {"valid_review": (1, 1, 2), "valid_rating": (1, 1, 2)}
    assert relational.expect_or_drop(joined).count() == 1


def _write_arrival(spark, folder, name, df, n):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet/part={n:03d}")


def test_summary_reduces_reviews_before_the_join(spark):
    cars = cars_df(spark, [car("C1", "Alpha"), car("C2", "Alpha"), car("C3", "Beta"), car("C4", None)])
    reviews = reviews_df(spark, [
        review("R1", "Alpha", 5, "same"), review("R2", "Alpha", 2, "same"), review("R3", "Alpha", None, "unrated"),
        review("R4", "Beta", None, None), review("R5", None, 3, "no car"), review("R6", "Gamma", 3, "unknown")])
    full = aggregate.summarize(relational.join_reviews_to_cars(reviews, cars))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = aggregate.summarize_matched(tiers._named_reviews(reviews), tiers._car_names(cars))
        plan = got._jdf.queryExecution().sparkPlan().toString()
        assert as_multiset(got.collect()) == as_multiset(full.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Plans print the last step first: the grouping by name and text stands below the join.
    below = plan[plan.index("SortMergeJoin"):]
    assert "partial_sum" in below and "car_review" in below[below.index("partial_sum") - 200:below.index("partial_sum")]
