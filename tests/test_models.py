"""Learned reports: held-out accuracy, a backtest and planted anomalies.

The planted sale in the anomaly test is made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellarflow.plans import models
from cellarflow.sources.tables import SALES_SILVER, SALES_SOURCE, read_table


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), SALES_SOURCE)


def test_category_imputation_held_out_accuracy(sales):
    labeled = sales.where(F.col("category_name").isNotNull()).withColumn("__id", F.monotonically_increasing_id())
    held, kept = labeled.randomSplit([0.1, 0.9], seed=11)
    hidden = held.withColumn("truth", F.col("category_name")).withColumn("category_name", F.lit(None).cast("string"))
    train = kept.unionByName(hidden.drop("truth"))
    predicted = models.category_imputation(train.drop("__id"))
    truth = hidden.select("invoice_and_item_number", "truth").dropDuplicates(["invoice_and_item_number"])
    scored = predicted.join(truth, "invoice_and_item_number")
    total = scored.count()
    correct = scored.where(F.upper("predicted_category_name") == F.upper("truth")).count()
    assert total > 100
    assert correct / total >= 0.9


def test_description_words_decide_without_item_or_code(spark, sales):
    row = spark.createDataFrame(
        [("X-1", None, None, "NORGATE VODKA", None)],
        "invoice_and_item_number string, item_number string, category string, item_description string, category_name string",
    )
    cols = ["invoice_and_item_number", "item_number", "category", "item_description", "category_name"]
    result = models.category_imputation(sales.select(*cols).unionByName(row)).where("invoice_and_item_number = 'X-1'").collect()
    assert result[0]["method"] == "description_words"
    assert "VODKA" in result[0]["predicted_category_name"].upper()


def test_forecast_backtest_beats_flat_zero(spark, data_root):
    silver = read_table(spark, os.path.join(data_root, "sf0.01"), SALES_SILVER)
    last = silver.agg(F.max(F.col("year") * 12 + F.col("month") - 1)).first()[0]
    history = silver.where(F.col("year") * 12 + F.col("month") - 1 <= last - 3)
    forecast = models.county_sales_forecast(history)
    assert forecast.groupBy("county").count().where("count != 3").isEmpty()
    actual = silver.where(F.col("year") * 12 + F.col("month") - 1 > last - 3).groupBy(
        F.initcap("county").alias("county"), "year", "month"
    ).agg(F.sum("sale_dollars").alias("actual"))
    joined = forecast.join(actual, ["county", "year", "month"])
    err = joined.agg(F.sum(F.abs(F.col("forecast_dollars") - F.col("actual"))), F.sum(F.abs("actual"))).first()
    assert err[0] < err[1]


def test_store_clusters_cover_every_store(sales):
    clusters = models.store_category_clusters(sales, k=4)
    stores = sales.where(
        F.col("store_number").isNotNull() & F.col("category").isNotNull() & (F.col("sale_dollars") > 0)
    ).select("store_number").distinct()
    assert clusters.count() == stores.count()
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= set(range(4))


def test_planted_store_day_is_flagged(spark, sales):
    busiest = sales.groupBy("store_number").count().orderBy(F.desc("count")).first()["store_number"]
    day = dt.date(2024, 3, 6)
    planted = sales.where(F.col("store_number") == busiest).limit(1).withColumn("date", F.lit(day)).withColumn(
        "sale_dollars", F.lit(10_000_000.0)
    )
    flagged = models.store_sales_anomalies(sales.unionByName(planted))
    assert flagged.where((F.col("store_number") == busiest) & (F.col("date") == day)).count() == 1
