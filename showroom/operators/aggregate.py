"""Per-car summaries and data-quality reports over the silver and current tables.

Aggregations are written so that Spark's partial, map-side aggregation does the
heavy lifting: a car holding a large share of all reviews is reduced inside
each input task to one sum, one count and one set of distinct texts before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.functions.numeric import mean_half_up

DIGEST_SEP = ", "


def mean_by(value: str) -> list[Column]:
    """Exact sum and count of a rating column, for ``mean_half_up`` after grouping."""
    v = F.col(value).cast("long")
    return [F.sum(v).alias("_sum"), F.count(v).alias("_n")]


def digest(texts: Column, sep: str = DIGEST_SEP) -> Column:
    """Distinct texts sorted by code point and joined; '' for an empty set."""
    return F.array_join(F.array_sort(texts), sep)


def summarize(df: DataFrame, key: str = "car_name", rating: str = "car_rating",
              text: str = "car_review", places: int = 2) -> DataFrame:
    """Per key: mean rating rounded half up, and the sorted distinct-text digest.

    ``collect_set`` skips nulls and deduplicates map-side, so only distinct
    texts cross the shuffle.  A key's digest is one output value and so one
    task holds that key's distinct texts; no cap is put on it.
    """
    agg = df.groupBy(key).agg(*mean_by(rating), F.collect_set(text).alias("_texts"))
    return agg.select(
        F.col(key),
        mean_half_up(F.col("_sum"), F.col("_n"), places).alias("average_review_score"),
        digest(F.col("_texts")).alias("concat_reviews"),
    )


def unite_texts(texts: DataFrame) -> DataFrame:
    """One row per (car name, text) from several, with their rating sums and counts added up."""
    return texts.groupBy("car_name", "car_review").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))


def summarize_texts(texts: DataFrame) -> DataFrame:
    """``summarize`` from one or more rows per (car name, text) with rating sum ``_sum`` and count ``_n``."""
    agg = texts.groupBy("car_name").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.collect_set("car_review").alias("_texts"))
    return agg.select(
        "car_name",
        mean_half_up(F.col("_sum"), F.col("_n")).alias("average_review_score"),
        digest(F.col("_texts")).alias("concat_reviews"))


def summarize_matched(reviews: DataFrame, cars: DataFrame) -> DataFrame:
    """``summarize`` over reviews joined to cars by name, without joining every review.

    Reviews are reduced to one row per (car name, text) and cars to one per name before
    the join, so the reviews of a very popular car never meet in one task.  A review
    counts once for every car row of its name, as in the full join.
    """
    texts = reviews.groupBy("car_name", "car_review").agg(*mean_by("car_rating"))
    names = cars.groupBy("car_name").agg(F.count(F.lit(1)).alias("_cars"))
    joined = texts.join(names, "car_name")
    return summarize_texts(joined.select(
        "car_name", "car_review", (F.col("_sum") * F.col("_cars")).alias("_sum"),
        (F.col("_n") * F.col("_cars")).alias("_n")))


def hottest_digests(silver: DataFrame, n: int = 10, key: str = "car_name",
                    text: str = "car_review") -> DataFrame:
    """The ``n`` keys with most rows (ties by key), their distinct texts and digest length.

    The digest length is computed from per-text lengths, so the long digest
    string itself is never built: length = sum of distinct text lengths plus one
    separator between each pair.
    """
    rows = silver.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    top = rows.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(n)
    texts = (silver.filter(F.col(text).isNotNull()).select(key, text).distinct()
             .join(top.select(key), key, "left_semi")
             .groupBy(key)
             .agg(F.count(F.lit(1)).alias("distinct_reviews"),
                  F.sum(F.char_length(F.col(text))).alias("_chars")))
    return (top.join(texts, key, "left")
            .select(key, F.col("rows").cast("long").alias("rows"),
                    F.coalesce(F.col("distinct_reviews"), F.lit(0)).cast("long").alias("distinct_reviews"),
                    F.coalesce(F.col("_chars") + F.greatest(F.col("distinct_reviews") - 1, F.lit(0)) * len(DIGEST_SEP),
                               F.lit(0)).cast("long").alias("digest_chars")))


def rating_by_type(silver: DataFrame, keys: Sequence[str] = ("car_type", "car_fuel_type")) -> DataFrame:
    """Rows, distinct cars and mean rating per (car type, fuel type); nulls form groups."""
    agg = silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("car_name").alias("cars"),
        *mean_by("car_rating"))
    return agg.select(*keys, F.col("reviews").cast("long"), F.col("cars").cast("long"),
                      mean_half_up(F.col("_sum"), F.col("_n")).alias("average_rating"))


def duplicate_names(cars: DataFrame, name: str = "Name__c", key: str = "Id") -> DataFrame:
    """Names carried by two or more current car records, with their sorted Ids."""
    return (cars.groupBy(name)
            .agg(F.countDistinct(key).alias("records"), F.array_sort(F.collect_set(key)).alias("ids"))
            .filter(F.col("records") > 1)
            .select(F.col(name).alias("car_name"), F.col("records").cast("long"), "ids"))


UNMATCHED_REASONS = ("null_car_name", "case_or_blank", "unknown_car")


def _fold(c: Column) -> Column:
    """Trim surrounding Unicode white space and lower-case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def unmatched_reviews(reviews: DataFrame, cars: DataFrame, reasons: DataFrame) -> DataFrame:
    """Reviews reaching no car, counted by reason; every reason is present.

    ``reasons`` lists the reason names (one column ``reason``).  Car names are
    reduced to their distinct exact and folded forms before joining, so the
    review side is joined against small name sets.
    """
    exact = cars.select(F.col("Name__c").alias("_exact")).distinct()
    folded = cars.select(_fold(F.col("Name__c")).alias("_folded")).distinct()
    r = reviews.select("Id", "Car_Name__c")
    unmatched = r.join(exact, r["Car_Name__c"] == exact["_exact"], "left_anti")
    tagged = (unmatched
              .withColumn("_folded_review", _fold(F.col("Car_Name__c")))
              .join(folded, F.col("_folded_review") == folded["_folded"], "left")
              .select(F.when(F.col("Car_Name__c").isNull(), "null_car_name")
                      .when(F.col("_folded").isNotNull(), "case_or_blank")
                      .otherwise("unknown_car").alias("reason")))
    counts = tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("reviews"))
    return (reasons.join(counts, "reason", "left")
            .select("reason", F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews")))


def _utc_date(ts: Column) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    return F.trunc(_utc_date(ts), "month")


def later_sales(answers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per car and UTC month of the answer: how often it was found and recommended, and bought later.

    ``answers`` has ``account_id, answered_at, car_name, recommended``.  An account's
    latest purchase of a car tells whether any came after an answer, so several
    purchases never multiply the answers.
    """
    latest = (purchases.where("account_id is not null and car_name is not null")
              .groupBy("account_id", "car_name").agg(F.max("purchased_at").alias("last_bought")))
    bought = F.coalesce(F.col("last_bought") > F.col("answered_at"), F.lit(False))
    counts = (answers.join(latest, ["account_id", "car_name"], "left")
              .groupBy("car_name", utc_month(F.col("answered_at")).alias("month"))
              .agg(F.count(F.lit(1)).alias("retrieved"), F.count_if(bought).alias("retrieved_bought"),
                   F.count_if("recommended").alias("recommended"),
                   F.count_if(F.col("recommended") & bought).alias("recommended_bought")))
    return counts.withColumn("share", F.try_divide("recommended_bought", "recommended"))


def reviews_before_cars(reviews: DataFrame, cars: DataFrame) -> DataFrame:
    """Per month of first delivery: matched (review, car name) pairs, how many came
    before their car, and the longest wait in whole days."""
    first_car = cars.groupBy("Name__c").agg(F.min("sync_time").alias("first_car"))
    pairs = (reviews.filter(F.col("Car_Name__c").isNotNull())
             .groupBy("Id", "Car_Name__c").agg(F.min("sync_time").alias("first_review")))
    matched = pairs.join(first_car, pairs["Car_Name__c"] == first_car["Name__c"], "inner")
    wait_us = F.unix_micros("first_car") - F.unix_micros("first_review")
    early = F.col("first_review") < F.col("first_car")
    return (matched
            .groupBy(utc_month(F.col("first_review")).alias("month"))
            .agg(F.count(F.lit(1)).alias("matched"),
                 F.count_if(early).alias("early"),
                 F.max(F.when(early, F.floor(wait_us / F.lit(86_400_000_000)))).alias("max_wait_days"))
            .select("month", F.col("matched").cast("long"), F.col("early").cast("long"),
                    F.col("max_wait_days").cast("int")))


def request_waits(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel and UTC month of submission: requests, and how long they waited to reach
    the dealer (median, 95th percentile and longest, in minutes)."""
    wait_min = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(60_000_000.0)
    q = F.percentile_approx(wait_min, [0.5, 0.95], accuracy)
    return (requests.groupBy("channel", utc_month(F.col("submitted_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"), F.max(wait_min).alias("max_wait_minutes"))
            .select("channel", "month", F.col("requests").cast("long"),
                    F.col("_q")[0].alias("p50_wait_minutes"), F.col("_q")[1].alias("p95_wait_minutes"),
                    "max_wait_minutes"))


def feed_health(feed: DataFrame, key: str = "Id", version: str = "LastModifiedDate",
                deleted: str = "IsDeleted", delivered: str = "sync_time", late_days: int = 30) -> DataFrame:
    """Per UTC month of delivery, how a CRM sync feed behaves.

    rows: rows delivered; copies: rows repeating a (key, version) delivered before (or in
    the same delivery); new_records: first versions of keys; edits: later versions;
    deletions: versions that delete; late: versions first delivered more than
    ``late_days`` after they were made.  Everything is computed with aggregations that
    reduce map-side, so a key or a version replayed very many times stays cheap.
    """
    rows = feed.groupBy(utc_month(F.col(delivered)).alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    versions = feed.groupBy(key, version).agg(
        F.min(delivered).alias("_first"), F.max(F.col(deleted).cast("int")).alias("_deleted"))
    first_version = feed.groupBy(key).agg(F.min(version).alias("_min_version"))
    late_us = F.lit(late_days * 86_400_000_000)
    per_version = (versions.join(first_version, key)
                   .groupBy(utc_month(F.col("_first")).alias("month"))
                   .agg(F.count(F.lit(1)).alias("_versions"),
                        F.count_if(F.col(version) == F.col("_min_version")).alias("new_records"),
                        F.count_if(F.col(version) > F.col("_min_version")).alias("edits"),
                        F.count_if(F.col("_deleted") == 1).alias("deletions"),
                        F.count_if(F.unix_micros("_first") - F.unix_micros(version) > late_us).alias("late")))
    return (rows.join(per_version, "month", "left")
            .select("month", F.col("rows").cast("long"),
                    (F.col("rows") - F.coalesce(F.col("_versions"), F.lit(0))).cast("long").alias("copies"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("new_records", "edits", "deletions", "late")]))
