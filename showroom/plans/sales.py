"""Reports on sales: what they were worth, what to reorder, and whom to call about a lower price."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators import history, rag
from showroom.operators.aggregate import utc_month
from showroom.plans import features, search, tiers
from showroom.plans.history import car_record_history
from showroom.sources import tables

PERIOD_END = datetime(2026, 7, 1, tzinfo=timezone.utc)
PERIOD_DAYS = 90


def sales_value(purchases: DataFrame, cars: DataFrame) -> DataFrame:
    """Per UTC month and car type: sales, those without a known price, and the list price of the others.

    ``cars`` has the intervals of car records.  If several records of a name held
    when it was sold, the one that began last counts, then the smallest Id.
    """
    records = cars.select(F.col("Name__c").alias("car_name"), "Id", "Car_Type_c__c", "MSRP_c__c", "valid_from", "valid_to")
    sold = purchases.select("purchase_id", "car_name", "purchased_at")
    if sold.isEmpty():
        sold = sold.limit(0)
        found = sold.join(records.limit(0).drop("car_name"), F.lit(True), "left")
    else:
        found = history.holding_at(sold, "purchased_at", "car_name", records, "valid_from")
    latest_first = F.struct(-F.unix_micros("valid_from"), F.col("Id"))
    record = F.min_by(F.struct("Car_Type_c__c", "MSRP_c__c"), F.when(F.col("Id").isNotNull(), latest_first)).alias("record")
    valued = found.groupBy("purchase_id", "purchased_at").agg(record)
    price = F.col("record.MSRP_c__c")
    return (valued.groupBy(utc_month(F.col("purchased_at")).alias("month"), F.col("record.Car_Type_c__c").alias("car_type"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count_if(price.isNull()).alias("unpriced"),
                 F.sum(price).cast("decimal(28,2)").alias("value")))


def sales_value_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly sales per car type at the list price that held when each car was sold."""
    return sales_value(tables.read_table(spark, source_root, "purchases"), car_record_history(spark, source_root))


def restock_plan(spark: SparkSession, source_root: str, end: datetime = PERIOD_END, days: int = PERIOD_DAYS) -> DataFrame:
    """Stock, sales and requests of every current car name in the ``days`` before ``end``, and how many to reorder."""
    def in_period(rows: DataFrame, at: str) -> DataFrame:
        return rows.where((F.col(at) >= F.lit(end - timedelta(days=days))) & (F.col(at) < F.lit(end)))

    cars, _ = tiers.current_views(spark, source_root, ["Name__c", "Current_Inventory_c__c"], ["Id"])
    stock = cars.groupBy(F.col("Name__c").alias("car_name")).agg(
        F.sum(F.greatest(F.coalesce("Current_Inventory_c__c", F.lit(0)), F.lit(0))).cast("long").alias("stock"))
    sold = (in_period(tables.read_table(spark, source_root, "purchases"), "purchased_at")
            .groupBy("car_name").agg(F.count(F.lit(1)).alias("sold")))
    requests = in_period(tables.read_table(spark, source_root, "buyer_requests"), "received_at")
    index = features.vector_index(spark, source_root, "restock")
    hits = rag.search_texts(rag.distinct_texts(requests, "request_text"), index, 2, ("car_name",))
    asked = (rag.hits_for(requests, "request_id", "request_text", hits.select(rag.TEXT_KEY, "car_name").distinct())
             .groupBy("car_name").agg(F.count(F.lit(1)).alias("asked")))
    counted = stock.join(sold, "car_name", "left").join(asked, "car_name", "left").fillna(0, ["sold", "asked"])
    return counted.select("car_name", "stock", "sold", "asked", F.greatest(F.col("sold") - F.col("stock"), F.lit(0)).alias("reorder"))


def cut_prices(cars: DataFrame, current: DataFrame) -> DataFrame:
    """``car_id, car_name, old_price, new_price, cut_at`` of current records whose last price change was downwards."""
    changes = history.last_changes(cars, "Id", "valid_from", "MSRP_c__c").where("after < before")
    return changes.join(current.select("Id", "Name__c"), "Id").select(
        F.col("Id").alias("car_id"), F.col("Name__c").alias("car_name"), F.col("before").alias("old_price"),
        F.col("after").alias("new_price"), F.col("changed_at").alias("cut_at"))


def price_cut_leads(spark: SparkSession, source_root: str) -> DataFrame:
    """Accounts for which a best-matching car, not bought yet, has become cheaper."""
    accounts = tables.read_table(spark, source_root, "crm_accounts")
    current, _ = tiers.current_views(spark, source_root, ["Id", "Name__c"], ["Id"])
    cuts = cut_prices(car_record_history(spark, source_root), current)
    index = features.vector_index(spark, source_root, "price_cuts")
    hits = rag.search_texts(rag.distinct_texts(accounts, "Preferences__c"), index, search.RECOMMEND_K, ("car_name",))
    matches = rag.hits_for(accounts, "account_id", "Preferences__c", hits.select(rag.TEXT_KEY, "car_name").distinct().join(cuts, "car_name"))
    bought = tables.read_table(spark, source_root, "purchases").select("account_id", "car_name").distinct()
    return (matches.join(bought, ["account_id", "car_name"], "left_anti")
            .select("account_id", "car_id", "car_name", "old_price", "new_price", "cut_at"))


# DuckDB SQL stating the value of sales by month and car type.
SALES_VALUE_SQL = """
WITH v AS (SELECT DISTINCT ON (Id, LastModifiedDate) * FROM car_records),
h AS (SELECT *, lead(LastModifiedDate) OVER (PARTITION BY Id ORDER BY LastModifiedDate) AS next FROM v),
s AS (SELECT DISTINCT ON (p.purchase_id) p.purchase_id, p.purchased_at, h.Car_Type_c__c AS car_type, h.MSRP_c__c AS price
      FROM purchases p LEFT JOIN h ON h.Name__c = p.car_name AND NOT h.IsDeleted AND h.LastModifiedDate <= p.purchased_at
                                  AND (h.next IS NULL OR h.next > p.purchased_at)
      ORDER BY p.purchase_id, h.LastModifiedDate DESC NULLS LAST, h.Id)
SELECT date_trunc('month', timezone('UTC', purchased_at))::DATE AS month, car_type, count(*) AS sales,
       count(*) FILTER (WHERE price IS NULL) AS unpriced, sum(price)::DECIMAL(28, 2) AS value
FROM s GROUP BY 1, 2
"""
