from datetime import date, datetime, timedelta, timezone

from showroom.operators import aggregate

T0 = datetime(2025, 5, 31, 23, 0, tzinfo=timezone.utc)


def test_unmatched_reasons(spark):
    cars = spark.createDataFrame([("Alpha",), (" Beta ",)], "Name__c string")
    # Made-up review names: exact, case and blank variants, unknown and null.
    reviews = spark.createDataFrame([("1", "Alpha"), ("2", "alpha"), ("3", "\tBETA "), ("4", "Gamma"), ("5", None)],
                                    "Id string, Car_Name__c string")
    reasons = spark.createDataFrame([(r,) for r in aggregate.UNMATCHED_REASONS], "reason string")
    got = {r.reason: r.reviews for r in aggregate.unmatched_reviews(reviews, cars, reasons).collect()}
    assert got == {"null_car_name": 1, "case_or_blank": 2, "unknown_car": 1}


def test_request_waits(spark):
    rows = [(1, T0, T0 + timedelta(minutes=10), "web"), (2, T0, T0 + timedelta(minutes=30), "web"),
            (3, T0 + timedelta(hours=2), T0 + timedelta(days=3), "web"), (4, T0, T0, "phone")]
    df = spark.createDataFrame(rows, "request_id long, submitted_at timestamp, received_at timestamp, channel string")
    got = {(r.channel, r.month): r for r in aggregate.request_waits(df).collect()}
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    assert got[("web", may)].requests == 2 and got[("web", may)].max_wait_minutes == 30.0
    assert got[("web", may)].p50_wait_minutes == 10.0
    assert got[("web", june)].max_wait_minutes == 3 * 24 * 60 - 120
    assert got[("phone", may)].p95_wait_minutes == 0.0


def test_feed_health(spark):
    d = lambda days: T0 + timedelta(days=days)
    # Made-up sync feed rows: a replayed copy, an edit, a deletion and a late version.
    rows = [("A", d(0), False, d(0)), ("A", d(0), False, d(0)), ("A", d(0), False, d(1)),
            ("A", d(2), False, d(3)), ("B", d(-60), False, d(1)), ("B", d(5), True, d(5))]
    df = spark.createDataFrame(rows, "Id string, LastModifiedDate timestamp, IsDeleted boolean, sync_time timestamp")
    got = {r.month: r for r in aggregate.feed_health(df).collect()}
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    assert (got[may].rows, got[may].copies, got[may].new_records) == (2, 1, 1)
    j = got[june]
    assert (j.rows, j.copies, j.new_records, j.edits, j.deletions, j.late) == (4, 1, 1, 2, 1, 1)
