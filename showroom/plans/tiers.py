"""Jobs of the bronze, silver and gold car tiers, and the reports built on them.

Every job takes a Spark session and the folder that holds the source tables,
and returns a DataFrame.  Streaming jobs run to completion in a fresh folder
under the session's shared checkpoint folder and return a batch read of their
result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showroom.operators import aggregate, relational
from showroom.sources import store, tables
from showroom.streaming import pipeline

CAR_CURRENT_COLUMNS = [
    "Id", "Name__c", "MSRP_c__c", "Current_Inventory_c__c", "Car_Type_c__c",
    "Primary_Competitor_c__c", "Color_c__c", "Seats_c__c", "Fuel_Type_c__c", "MPG_c__c",
    "Drive_Train_Type_c__c", "Towing_Capacity_c__c", "LastModifiedDate",
]
REVIEW_CURRENT_COLUMNS = [
    "Id", "Name", "Car_Name__c", "Rating__c", "Review__c", "CreatedDate", "LastModifiedDate",
]


def _paths(spark: SparkSession, job: str) -> pipeline.TierPaths:
    return pipeline.TierPaths(store.job_dir(spark, job))


# --- streaming tiers -------------------------------------------------------

def ingest_car_records(spark: SparkSession, source_root: str) -> DataFrame:
    """Bronze cars_raw: every delivered car row, unchanged, once."""
    return pipeline.ingest(spark, source_root, "car_records", _paths(spark, "bronze_cars"), "cars_raw")


def ingest_car_reviews(spark: SparkSession, source_root: str) -> DataFrame:
    """Bronze car_review_raw: every delivered review row, unchanged, once."""
    return pipeline.ingest(spark, source_root, "car_reviews", _paths(spark, "bronze_reviews"), "car_review_raw")


def _bronze(spark: SparkSession, source_root: str, job: str) -> pipeline.TierPaths:
    paths = _paths(spark, job)
    pipeline.ingest(spark, source_root, "car_records", paths, "cars_raw", register=False)
    pipeline.ingest(spark, source_root, "car_reviews", paths, "car_review_raw", register=False)
    return paths


def build_car_360(spark: SparkSession, source_root: str) -> DataFrame:
    """Silver car_360 through the streaming join of both bronze tables."""
    paths = _bronze(spark, source_root, "silver")
    return pipeline.build_silver(spark, paths)


def refresh_car_tiers(spark: SparkSession, source_root: str) -> DataFrame:
    """Bronze, silver and gold brought up to date in order; returns gold agg_cars."""
    return pipeline.refresh_tiers(spark, source_root, _paths(spark, "tiers"))


def refresh_agg_cars(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold agg_cars recomputed from silver and stored as a replaced view."""
    return refresh_car_tiers(spark, source_root)


def stream_rule_metrics(spark: SparkSession, source_root: str) -> DataFrame:
    """Running per-rule pass and fail counts observed on the streaming join."""
    paths = _bronze(spark, source_root, "rule_metrics")
    return pipeline.stream_rule_metrics(spark, paths)


def stream_reviews_join_car_snapshot(spark: SparkSession, source_root: str) -> DataFrame:
    """Stateless stream-static join of arriving reviews to the car table of that moment."""
    cars = tables.read_table(spark, source_root, "car_records")
    return pipeline.snapshot_join(spark, source_root, cars, _paths(spark, "snapshot_join"))


def incremental_agg_cars(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold maintained from new silver rows, updating only the car names they touch."""
    paths = _bronze(spark, source_root, "incremental_gold")
    pipeline.build_silver(spark, paths)
    return pipeline.incremental_gold(spark, paths)


# --- batch versions over the source tables ---------------------------------

def _sources(spark: SparkSession, source_root: str) -> tuple[DataFrame, DataFrame]:
    return (tables.read_table(spark, source_root, "car_records"),
            tables.read_table(spark, source_root, "car_reviews"))


def silver_batch(spark: SparkSession, source_root: str) -> DataFrame:
    """The silver rows computed in one batch over all delivered rows."""
    cars, reviews = _sources(spark, source_root)
    return relational.expect_or_drop(relational.join_reviews_to_cars(reviews, cars))


def join_cars_reviews_batch(spark: SparkSession, source_root: str) -> DataFrame:
    """Batch join of the source tables: 13 renamed columns, no rules, no review Id."""
    cars, reviews = _sources(spark, source_root)
    return relational.join_reviews_to_cars(reviews, cars, with_id=False)


def expectation_report_car_360(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows passing and failing each silver rule, before any is dropped."""
    cars, reviews = _sources(spark, source_root)
    return relational.expectation_report(relational.join_reviews_to_cars(reviews, cars))


def _named_reviews(reviews: DataFrame) -> DataFrame:
    return relational.project(reviews, [("car_name", "Car_Name__c"), *relational.CAR_360_FROM_REVIEW])


def _car_names(cars: DataFrame) -> DataFrame:
    return relational.project(cars, [("car_name", "Name__c")])


def summarize_sources(spark: SparkSession, source_root: str) -> DataFrame:
    """Mean rating and digest per car straight from the raw join, without rules."""
    cars, reviews = _sources(spark, source_root)
    return aggregate.summarize_matched(_named_reviews(reviews), _car_names(cars))


def review_digest_long_groups(spark: SparkSession, source_root: str) -> DataFrame:
    """Digest size of the ten car names with the most silver rows."""
    return aggregate.hottest_digests(silver_batch(spark, source_root), n=10)


def reviews_before_their_car(spark: SparkSession, source_root: str) -> DataFrame:
    """Per month: reviews delivered before the car they name, and the longest wait."""
    cars, reviews = _sources(spark, source_root)
    return aggregate.reviews_before_cars(reviews, cars)


# --- current state of the CRM feeds ------------------------------------------

def merge_feed(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Merge a batch of a CRM sync feed into the stored latest-version table at ``path``.

    The stored table keeps deletion markers, so replays and late versions are
    harmless.  Each merge writes a new version.
    """
    previous = store.read_version(spark, path) if store.latest_version(spark, path) else None
    return store.add_version(relational.merge_latest(previous, feed.drop("sync_time")), path)


def current_cars_from(latest: DataFrame) -> DataFrame:
    return relational.current_rows(latest, CAR_CURRENT_COLUMNS)


def current_reviews_from(latest: DataFrame) -> DataFrame:
    return relational.current_rows(latest, REVIEW_CURRENT_COLUMNS)


def current_car_records(spark: SparkSession, source_root: str) -> DataFrame:
    """Current-state car table: latest version per Id, deleted records removed."""
    feed = tables.read_table(spark, source_root, "car_records")
    latest = merge_feed(spark, feed, store.job_dir(spark, "current_cars"))
    return current_cars_from(latest)


def current_car_reviews(spark: SparkSession, source_root: str) -> DataFrame:
    """Current-state review table: latest version per Id, deleted reviews removed."""
    feed = tables.read_table(spark, source_root, "car_reviews")
    latest = merge_feed(spark, feed, store.job_dir(spark, "current_reviews"))
    return current_reviews_from(latest)


def current_views(spark: SparkSession, source_root: str, car_columns: list[str] | None = None,
                  review_columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Current cars and reviews computed in one pass over the feeds (not stored).

    Naming the columns a report needs keeps the scan and the version merge to
    those columns.
    """
    cars, reviews = _sources(spark, source_root)
    car_cols = car_columns or CAR_CURRENT_COLUMNS
    review_cols = review_columns or REVIEW_CURRENT_COLUMNS
    version_cols = ["Id", "LastModifiedDate", "IsDeleted"]
    cars = cars.select(*dict.fromkeys(version_cols + car_cols))
    reviews = reviews.select(*dict.fromkeys(version_cols + review_cols))
    return (relational.current_rows(relational.latest_versions(cars), car_cols),
            relational.current_rows(relational.latest_versions(reviews), review_cols))


def current_silver(spark: SparkSession, source_root: str) -> DataFrame:
    cars, reviews = current_views(spark, source_root)
    return relational.expect_or_drop(relational.join_reviews_to_cars(reviews, cars))


def current_car_360(spark: SparkSession, source_root: str) -> DataFrame:
    """Silver rows over the current state of both feeds."""
    return current_silver(spark, source_root)


def agg_cars_current(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold summary over the current state of both feeds."""
    cars, reviews = current_views(spark, source_root, ["Name__c"], ["Car_Name__c", "Rating__c", "Review__c"])
    return aggregate.summarize_matched(relational.expect_or_drop(_named_reviews(reviews)), _car_names(cars))


def unmatched_reviews_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Current reviews reaching no car, by reason."""
    cars, reviews = current_views(spark, source_root, ["Name__c"], ["Id", "Car_Name__c"])
    reasons = spark.createDataFrame([(r,) for r in aggregate.UNMATCHED_REASONS], "reason string")
    return aggregate.unmatched_reviews(reviews, cars, reasons)


def duplicate_car_names(spark: SparkSession, source_root: str) -> DataFrame:
    """Car names held by more than one current car record."""
    cars, _ = current_views(spark, source_root, ["Id", "Name__c"], ["Id"])
    return aggregate.duplicate_names(cars)


def rating_by_car_type(spark: SparkSession, source_root: str) -> DataFrame:
    """Review volume and mean rating per car type and fuel type."""
    return aggregate.rating_by_type(current_silver(spark, source_root))




# --- SQL that states the batch results, for tests against DuckDB ------------

_JOIN_COLUMNS_SQL = """
    c.Name__c AS car_name, c.MSRP_c__c AS car_MSRP, c.Current_Inventory_c__c AS car_current_inventory,
    c.Car_Type_c__c AS car_type, c.Primary_Competitor_c__c AS car_primary_competitor,
    c.Color_c__c AS car_color, c.Seats_c__c AS car_seats, c.Fuel_Type_c__c AS car_fuel_type,
    c.MPG_c__c AS car_MPG, c.Drive_Train_Type_c__c AS car_drive_train_type,
    c.Towing_Capacity_c__c AS car_towing_capacity, r.Rating__c AS car_rating, r.Review__c AS car_review
"""

# Raw join of reviews to cars on exact name, every version and copy kept.
RAW_JOIN_SQL = f"""
SELECT {_JOIN_COLUMNS_SQL}
FROM car_reviews r JOIN car_records c ON r.Car_Name__c = c.Name__c
"""

# Silver rows: the raw join with the review Id, rows without text or rating dropped.
SILVER_ROWS_SQL = f"""
SELECT r.Id AS Id, {_JOIN_COLUMNS_SQL}
FROM car_reviews r JOIN car_records c ON r.Car_Name__c = c.Name__c
WHERE r.Review__c IS NOT NULL AND r.Rating__c IS NOT NULL
"""

# Pass and fail counts per silver rule over the raw join.
RULE_REPORT_SQL = """
WITH j AS (SELECT r.Review__c, r.Rating__c FROM car_reviews r JOIN car_records c ON r.Car_Name__c = c.Name__c)
SELECT 'valid_review' AS rule, count(*) FILTER (WHERE Review__c IS NOT NULL) AS passed,
       count(*) FILTER (WHERE Review__c IS NULL) AS failed, count(*) AS total FROM j
UNION ALL
SELECT 'valid_rating', count(*) FILTER (WHERE Rating__c IS NOT NULL),
       count(*) FILTER (WHERE Rating__c IS NULL), count(*) FROM j
"""

_MEAN_SQL = """CASE WHEN count(car_rating) > 0 THEN
    sign(sum(car_rating)::BIGINT) * ((200 * abs(sum(car_rating)::BIGINT) + count(car_rating)) // (2 * count(car_rating))) / 100.0
  END"""

# Gold agg_cars over the silver rows: exact half-up mean and sorted distinct digest.
GOLD_SQL = f"""
SELECT car_name, {_MEAN_SQL} AS average_review_score,
       coalesce(string_agg(DISTINCT car_review, ', ' ORDER BY car_review), '') AS concat_reviews
FROM ({SILVER_ROWS_SQL}) s GROUP BY car_name
"""

# The same summary over the raw join, without the silver rules.
SOURCE_SUMMARY_SQL = f"""
SELECT car_name, {_MEAN_SQL} AS average_review_score,
       coalesce(string_agg(DISTINCT car_review, ', ' ORDER BY car_review), '') AS concat_reviews
FROM ({RAW_JOIN_SQL}) s GROUP BY car_name
"""

_CURRENT_SQL = """
cars AS (SELECT * FROM car_records
         QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC) = 1),
revs AS (SELECT * FROM car_reviews
         QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC) = 1),
silver AS (SELECT r.Id AS Id, """ + _JOIN_COLUMNS_SQL + """
           FROM (SELECT * FROM revs WHERE NOT IsDeleted) r
           JOIN (SELECT * FROM cars WHERE NOT IsDeleted) c ON r.Car_Name__c = c.Name__c
           WHERE r.Review__c IS NOT NULL AND r.Rating__c IS NOT NULL)
"""

# Silver rows over the latest live version of every car and review.
CURRENT_SILVER_SQL = "WITH " + _CURRENT_SQL + "SELECT * FROM silver"

# Gold summary over the current silver rows.
CURRENT_GOLD_SQL = "WITH " + _CURRENT_SQL + f"""
SELECT car_name, {_MEAN_SQL} AS average_review_score,
       coalesce(string_agg(DISTINCT car_review, ', ' ORDER BY car_review), '') AS concat_reviews
FROM silver GROUP BY car_name
"""

# Names held by two or more live car records.
DUPLICATE_NAMES_SQL = "WITH " + _CURRENT_SQL + """
SELECT Name__c AS car_name, count(*) AS records, list_sort(list(Id)) AS ids
FROM cars WHERE NOT IsDeleted GROUP BY Name__c HAVING count(*) > 1
"""

# Reviews, cars and exact mean rating per car type and fuel type over current silver.
RATING_BY_TYPE_SQL = "WITH " + _CURRENT_SQL + """
SELECT car_type, car_fuel_type, count(*) AS reviews, count(DISTINCT car_name) AS cars,
       """ + _MEAN_SQL.replace("car_rating", "car_rating") + """ AS average_rating
FROM silver GROUP BY car_type, car_fuel_type
"""

# Rows, distinct texts and digest length of the ten car names with most silver rows.
DIGEST_LONG_GROUPS_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
top AS (SELECT car_name, count(*) AS n FROM s GROUP BY car_name ORDER BY n DESC, car_name LIMIT 10)
SELECT t.car_name, t.n AS rows, count(DISTINCT s.car_review) AS distinct_reviews,
       length(string_agg(DISTINCT s.car_review, ', ' ORDER BY s.car_review)) AS digest_chars
FROM top t JOIN s USING (car_name) GROUP BY t.car_name, t.n
"""

# Monthly count of matched (review, car name) pairs delivered before their car.
REVIEWS_BEFORE_CARS_SQL = """
WITH pairs AS (SELECT Id, Car_Name__c, min(sync_time) AS first_review FROM car_reviews
               WHERE Car_Name__c IS NOT NULL GROUP BY Id, Car_Name__c),
firsts AS (SELECT Name__c, min(sync_time) AS first_car FROM car_records GROUP BY Name__c),
m AS (SELECT p.*, f.first_car FROM pairs p JOIN firsts f ON p.Car_Name__c = f.Name__c)
SELECT date_trunc('month', timezone('UTC', first_review))::DATE AS month, count(*) AS matched,
       count(*) FILTER (WHERE first_review < first_car) AS early,
       max((epoch_us(first_car) - epoch_us(first_review)) // 86400000000)
           FILTER (WHERE first_review < first_car)::INTEGER AS max_wait_days
FROM m GROUP BY 1
"""


def review_feed_health(spark: SparkSession, source_root: str) -> DataFrame:
    """Per month of delivery: rows, replayed copies, new reviews, edits, deletions and late versions."""
    reviews = tables.read_table(spark, source_root, "car_reviews")
    return aggregate.feed_health(reviews.select("Id", "LastModifiedDate", "IsDeleted", "sync_time"))


# Monthly health of the review sync feed: rows, copies, new records, edits, deletions, late versions.
REVIEW_FEED_HEALTH_SQL = """
WITH v AS (SELECT Id, LastModifiedDate, min(sync_time) AS f, max(IsDeleted::INTEGER) AS del
           FROM car_reviews GROUP BY Id, LastModifiedDate),
m AS (SELECT Id, min(LastModifiedDate) AS mv FROM car_reviews GROUP BY Id),
pv AS (SELECT date_trunc('month', timezone('UTC', f))::DATE AS month, count(*) AS versions,
              count(*) FILTER (WHERE v.LastModifiedDate = m.mv) AS new_records,
              count(*) FILTER (WHERE v.LastModifiedDate > m.mv) AS edits,
              count(*) FILTER (WHERE del = 1) AS deletions,
              count(*) FILTER (WHERE epoch_us(f) - epoch_us(v.LastModifiedDate) > 30 * 86400000000) AS late
       FROM v JOIN m USING (Id) GROUP BY 1),
r AS (SELECT date_trunc('month', timezone('UTC', sync_time))::DATE AS month, count(*) AS rows
      FROM car_reviews GROUP BY 1)
SELECT r.month, r.rows, r.rows - coalesce(pv.versions, 0) AS copies, coalesce(pv.new_records, 0) AS new_records,
       coalesce(pv.edits, 0) AS edits, coalesce(pv.deletions, 0) AS deletions, coalesce(pv.late, 0) AS late
FROM r LEFT JOIN pv USING (month)
"""


_FOLD_SQL = "lower(regexp_replace({c}, '^[\\s\\v\\x{{85}}\\p{{Z}}]+|[\\s\\v\\x{{85}}\\p{{Z}}]+$', '', 'g'))"

# Current reviews that reach no current car, by reason; every reason is listed.
UNMATCHED_REVIEWS_SQL = "WITH " + _CURRENT_SQL + """,
live_cars AS (SELECT DISTINCT Name__c FROM cars WHERE NOT IsDeleted),
folded AS (SELECT DISTINCT """ + _FOLD_SQL.format(c="Name__c") + """ AS f FROM live_cars),
unmatched AS (SELECT * FROM revs WHERE NOT IsDeleted
              AND (Car_Name__c IS NULL OR Car_Name__c NOT IN (SELECT Name__c FROM live_cars))),
tagged AS (SELECT CASE WHEN Car_Name__c IS NULL THEN 'null_car_name'
                       WHEN """ + _FOLD_SQL.format(c="Car_Name__c") + """ IN (SELECT f FROM folded) THEN 'case_or_blank'
                       ELSE 'unknown_car' END AS reason FROM unmatched),
reasons AS (SELECT unnest(['null_car_name', 'case_or_blank', 'unknown_car']) AS reason)
SELECT reasons.reason, count(tagged.reason) AS reviews
FROM reasons LEFT JOIN tagged ON reasons.reason = tagged.reason GROUP BY reasons.reason
"""

# Latest live version of every car record, timestamps as UTC wall-clock time.
CURRENT_CARS_SQL = "WITH " + _CURRENT_SQL + """
SELECT Id, Name__c, MSRP_c__c, Current_Inventory_c__c, Car_Type_c__c, Primary_Competitor_c__c, Color_c__c,
       Seats_c__c, Fuel_Type_c__c, MPG_c__c, Drive_Train_Type_c__c, Towing_Capacity_c__c,
       timezone('UTC', LastModifiedDate) AS LastModifiedDate
FROM cars WHERE NOT IsDeleted
"""

# Latest live version of every review, timestamps as UTC wall-clock time.
CURRENT_REVIEWS_SQL = "WITH " + _CURRENT_SQL + """
SELECT Id, Name, Car_Name__c, Rating__c, Review__c, timezone('UTC', CreatedDate) AS CreatedDate,
       timezone('UTC', LastModifiedDate) AS LastModifiedDate
FROM revs WHERE NOT IsDeleted
"""
