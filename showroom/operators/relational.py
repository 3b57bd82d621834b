"""Projection, row rules, joins and current-state merges of the car pipeline.

Every function takes and returns DataFrames (batch or streaming alike where the
operation allows) and leaves physical choices to Catalyst and adaptive
execution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Silver column names, each with the car or review column it copies.
CAR_360_FROM_CAR: tuple[tuple[str, str], ...] = (
    ("car_name", "Name__c"),
    ("car_MSRP", "MSRP_c__c"),
    ("car_current_inventory", "Current_Inventory_c__c"),
    ("car_type", "Car_Type_c__c"),
    ("car_primary_competitor", "Primary_Competitor_c__c"),
    ("car_color", "Color_c__c"),
    ("car_seats", "Seats_c__c"),
    ("car_fuel_type", "Fuel_Type_c__c"),
    ("car_MPG", "MPG_c__c"),
    ("car_drive_train_type", "Drive_Train_Type_c__c"),
    ("car_towing_capacity", "Towing_Capacity_c__c"),
)
CAR_360_FROM_REVIEW: tuple[tuple[str, str], ...] = (
    ("car_rating", "Rating__c"),
    ("car_review", "Review__c"),
)

# The silver row rules: name and the SQL predicate a row must satisfy to be kept.
SILVER_RULES: dict[str, str] = {
    "valid_review": "car_review IS NOT NULL",
    "valid_rating": "car_rating IS NOT NULL",
}

Rule = Column | str


def _predicate(rule: Rule) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


# The feature columns that the described table keeps, in order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "Id", "car_name", "car_MSRP", "car_type", "car_color", "car_seats", "car_fuel_type",
    "car_mpg", "car_drive_train_type", "car_towing_capacity", "car_review",
    "automated_description",
)


def project(df: DataFrame, mapping: Sequence[tuple[str, str | Column]] | Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: each (output name, source column) pair in order."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in items])


def join_reviews_to_cars(reviews: DataFrame, cars: DataFrame, with_id: bool = True,
                         condition: Column | None = None, salts: int = 1) -> DataFrame:
    """Inner join of reviews to cars on exact car name, renamed to silver columns.

    Null names match nothing; every row version and replayed copy joins again.
    Works on batch and streaming inputs alike.  With ``salts > 1`` each review
    gets a salt from the hash of its Id and each car row is copied once per
    salt, so one very popular name is joined (and, on streams, its join state
    kept) by ``salts`` tasks instead of one; the joined rows are the same.
    """
    if salts > 1:
        reviews = reviews.withColumn("_salt", F.pmod(F.xxhash64("Id"), F.lit(salts)).cast("int"))
        cars = cars.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    r, c = reviews.alias("r"), cars.alias("c")
    on = F.col("r.Car_Name__c") == F.col("c.Name__c")
    if salts > 1:
        on = on & (F.col("r._salt") == F.col("c._salt"))
    if condition is not None:
        on = on & condition
    cols = [F.col("r.Id").alias("Id")] if with_id else []
    cols += [F.col(f"c.{src}").alias(out) for out, src in CAR_360_FROM_CAR]
    cols += [F.col(f"r.{src}").alias(out) for out, src in CAR_360_FROM_REVIEW]
    return r.join(c, on, "inner").select(*cols)


def rule_predicate(rules: Mapping[str, Rule]) -> Column:
    """Conjunction of the rules; a rule that evaluates to null counts as failed."""
    pred = F.lit(True)
    for p in rules.values():
        pred = pred & F.coalesce(_predicate(p), F.lit(False))
    return pred


def expect_or_drop(df: DataFrame, rules: Mapping[str, Rule] = SILVER_RULES) -> DataFrame:
    """Keep the rows that satisfy every named rule."""
    return df.filter(rule_predicate(rules))


def rule_counts(df: DataFrame, rules: Mapping[str, Rule] = SILVER_RULES) -> list[Column]:
    """Aggregate expressions counting passing rows per rule, plus the total."""
    out = [F.count(F.lit(1)).alias("total")]
    out += [F.count_if(F.coalesce(_predicate(p), F.lit(False))).alias(f"passed__{name}")
            for name, p in rules.items()]
    return out


def unpivot_rule_counts(counts: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Turn one row of per-rule counts into one row per rule."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"passed__{name}").alias("passed")) for name in rules
    ])).alias("r")
    return (counts.select("total", stack)
            .select(F.col("r.rule").alias("rule"),
                    F.col("r.passed").cast("long").alias("passed"),
                    (F.col("total") - F.col("r.passed")).cast("long").alias("failed"),
                    F.col("total").cast("long").alias("total")))


def expectation_report(df: DataFrame, rules: Mapping[str, Rule] = SILVER_RULES) -> DataFrame:
    """Rows passing and failing each named rule, counted before any row is dropped."""
    counts = df.agg(*rule_counts(df, rules))
    return unpivot_rule_counts(counts, list(rules))


def latest_versions(feed: DataFrame, key: str = "Id", order: str = "LastModifiedDate") -> DataFrame:
    """Latest version of every key, deletion markers included.

    One aggregation with a partial, map-side step, so a key with very many
    versions collapses before the shuffle.  Rows tied on ``order`` are copies.
    """
    others = [c for c in feed.columns if c not in (key, order)]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("v")
    return feed.groupBy(key).agg(latest).select(key, *[F.col(f"v.{c}").alias(c) for c in [order] + others])


def merge_latest(state: DataFrame | None, batch: DataFrame, key: str = "Id",
                 order: str = "LastModifiedDate") -> DataFrame:
    """Merge a batch of versions into a stored latest-version table.

    The stored table keeps deletion markers, so a late, older version never
    brings a deleted key back.  Merging twice, or in any split, gives the same.
    """
    rows = batch if state is None else state.unionByName(batch.select(*state.columns))
    return latest_versions(rows, key, order)


def current_rows(latest: DataFrame, columns: Sequence[str], deleted: str = "IsDeleted") -> DataFrame:
    """Live rows of a latest-version table: deleted keys removed."""
    return latest.filter(~F.coalesce(F.col(deleted), F.lit(False))).select(*columns)


def find_accounts(accounts: DataFrame, first: str, last: str) -> DataFrame:
    """Accounts whose first and last names equal the given ones exactly."""
    return (accounts
            .filter((F.col("FirstName") == F.lit(first)) & (F.col("LastName") == F.lit(last)))
            .select("account_id", "FirstName", "LastName", "Preferences__c", "Previous_Buyer__c"))


def lookup_features(requests: DataFrame, features: DataFrame, key: str = "Id",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Feature columns for each request key; unknown keys keep their row with nulls."""
    cols = list(columns) if columns is not None else [c for c in features.columns if c != key]
    return requests.join(features.select(key, *cols), key, "left")
