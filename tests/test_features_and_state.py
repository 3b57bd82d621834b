from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from helpers import as_multiset
from showroom.operators import features, rag, relational

FEATURES = ("Id string, car_name string, car_MSRP double, car_type string, car_color string, car_seats int, "
            "car_fuel_type string, car_mpg int, car_drive_train_type string, car_towing_capacity int, "
            "car_review string, automated_description string")


def feature_row(id_, price=100.0, text="nice", mpg=30):
    """A made-up described row for the tests."""
    return (id_, "Alpha", price, "SUV", "red", 5, "Gas", mpg, "AWD", 0, "ok", text)


def test_change_feed_apply_and_sync(spark):
    old = spark.createDataFrame([feature_row("A"), feature_row("B"), feature_row("C"), feature_row("D"),
                                 feature_row("E", mpg=None)], FEATURES)
    new = spark.createDataFrame([feature_row("A"), feature_row("B", text="edited"), feature_row("C", price=90.0),
                                 feature_row("E", mpg=None), feature_row("F", text="brand new")], FEATURES)
    feed = features.change_feed(old, new).cache()
    kinds = sorted((r.Id, r.change_type) for r in feed.collect())
    assert kinds == [("B", "update_postimage"), ("B", "update_preimage"), ("C", "update_postimage"),
                     ("C", "update_preimage"), ("D", "delete"), ("F", "insert")]
    merged = features.apply_changes(old, feed)
    assert as_multiset(merged.collect()) == as_multiset(new.collect())
    assert as_multiset(features.apply_changes(merged, feed).collect()) == as_multiset(new.collect())
    index = features.build_index(old)
    assert features.texts_to_embed(index, feed).select("Id").count() == 2
    synced = features.sync_index(index, feed)
    rebuilt = features.build_index(new)
    assert as_multiset(synced.select(*rebuilt.columns).collect()) == as_multiset(rebuilt.collect())
    states = spark.createDataFrame([(s,) for s in features.INDEX_STATES], "state string")
    status = {r.state: r.keys for r in features.index_status(new, index, states).collect()}
    assert status == {"fresh": 3, "stale": 1, "missing": 1, "orphaned": 1}
    status = {r.state: r.keys for r in features.index_status(new, synced, states).collect()}
    assert status == {"fresh": 5, "stale": 0, "missing": 0, "orphaned": 0}


def test_repeated_keys_are_quarantined(spark):
    df = spark.createDataFrame([feature_row("A"), feature_row("A", price=1.0), feature_row("B"),
                                feature_row(None)], FEATURES)
    good, bad = features.split_by_key(df)
    assert [r.Id for r in good.collect()] == ["B"]
    assert sorted((r.Id or "") for r in bad.collect()) == ["", "A", "A"]
    v = features.key_violations(df.withColumn("car_name", F.when(F.col("car_MSRP") == 1.0, "Beta")
                                              .otherwise(F.col("car_name"))))
    assert [(r.Id, r.row_count, r.car_names) for r in v.collect()] == [("A", 2, ["Alpha", "Beta"])]


def test_rows_are_shuffled_once_to_find_repeated_keys(spark):
    good, bad = features.split_by_key(spark.createDataFrame([feature_row("A"), feature_row("A"), feature_row("B")], FEATURES))
    for part in (good, bad):
        assert part._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def version(id_, day, deleted=False, name="Alpha"):
    return (id_, name, deleted, T0 + timedelta(days=day))


def test_merge_latest_is_split_invariant_and_idempotent(spark):
    schema = "Id string, Name__c string, IsDeleted boolean, LastModifiedDate timestamp"
    feed = [version("A", 1), version("A", 3, name="Alpha2"), version("B", 2), version("B", 4, deleted=True),
            version("B", 3), version("C", 5), version("C", 5), version("A", 2)]
    one_pass = relational.merge_latest(None, spark.createDataFrame(feed, schema))
    state = None
    for chunk in (feed[:2], feed[2:4], feed[4:6], feed[6:], feed[4:6]):
        state = relational.merge_latest(state, spark.createDataFrame(chunk, schema)).checkpoint()
    assert as_multiset(state.collect()) == as_multiset(one_pass.collect())
    live = relational.current_rows(state, ["Id", "Name__c"]).collect()
    assert sorted((r.Id, r.Name__c) for r in live) == [("A", "Alpha2"), ("C", "Alpha")]


def test_find_accounts_matches_exactly(spark):
    # Made-up buyer names with quotes, accents and blank variants.
    rows = [(1, "Priya", "O'Neil", "suv", True), (2, "priya", "O'Neil", "x", False),
            (3, "Priya", "O'Neil ", "y", None), (4, None, "O'Neil", "z", None), (5, "Priya", "O'Neil", None, False)]
    df = spark.createDataFrame(rows, "account_id long, FirstName string, LastName string, Preferences__c string, "
                                     "Previous_Buyer__c boolean")
    assert sorted(r.account_id for r in relational.find_accounts(df, "Priya", "O'Neil").collect()) == [1, 5]


def _brute_history(turns, k):
    out = {}
    seen = {}
    for conv_id, turn, role, text in turns:
        seen[(conv_id, turn)] = (role, text)
    for (conv_id, turn) in seen:
        earlier = sorted((t, r, x) for (c, t), (r, x) in seen.items()
                         if c == conv_id and t < turn and r in ("user", "assistant"))
        out[(conv_id, turn)] = [(r, x) for _, r, x in earlier[-2 * k:]]
    return out


def test_assemble_context_orders_by_rank(spark):
    hits = spark.createDataFrame([(7, 2, "Beta", "b {x} 100%"), (7, 1, "Alpha", "a\nline")],
                                 "q long, rank int, car_name string, automated_description string")
    got = rag.assemble_context(hits, "q").first().context
    assert got == "Car 1: Alpha\na\nline\n\nCar 2: Beta\nb {x} 100%"
