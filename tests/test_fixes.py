"""Cases where stops, sizes and odd input once changed a result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellarflow.plans import census_reports, entities, models, source_reports
from cellarflow.sources.census_json import with_readability


def test_text_after_a_census_body_makes_it_unreadable(spark):
    bodies = ['[{"a": 1}]', '[{"a": 1}] <html>cut', "[]", '{"a": 1}', "[1]", '[{"a": 1}],[{"a": 2}]', None]
    rows = spark.createDataFrame([(i, b, 200) for i, b in enumerate(bodies)], "id int, body string, http_status int")
    readable = {r.id for r in with_readability(rows).where("readable").collect()}
    assert readable == {0, 2}


def test_long_chain_of_links_is_one_component(spark):
    names = [f"{i:04d}" for i in range(300)]
    vertices = spark.createDataFrame([(n,) for n in names], "id string")
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    found = entities.connected_components(vertices, edges).collect()
    assert len(found) == 300 and {r.component for r in found} == {"0000"}


def test_sample_does_not_depend_on_partitions(spark):
    sales = spark.range(5000).select(
        F.lit(dt.date(2024, 1, 1)).alias("date"), F.lit("A").alias("county"), F.col("id").cast("double").alias("sale_dollars")
    )
    totals = [source_reports.sampled_sales_totals(sales.repartition(n), 0.1).collect() for n in (2, 7)]
    assert totals[0] == totals[1] and 400 < totals[0][0].sampled_rows < 600


def test_sample_draws_exact_repeats_of_a_stored_line_independently(spark, tmp_path):
    line = F.struct(F.lit(dt.date(2024, 1, 1)).alias("date"), F.lit("A").alias("county"), F.lit(2.0).alias("sale_dollars"))
    spark.range(5000).select(line.alias("l")).select("l.*").write.parquet(str(tmp_path / "sales"))
    sample = lambda seed: source_reports.sampled_sales_totals(
        spark.read.parquet(str(tmp_path / "sales")), 0.1, seed, source_reports.STORED_AT
    ).collect()
    (found,) = sample(1)
    assert 400 < found.sampled_rows < 600 and found.est_dollars == pytest.approx(20 * found.sampled_rows)
    assert sample(1) == [found]


def test_replayed_batch_sets_its_records_aside_once(spark, warehouse):
    rows = lambda *ids: spark.createDataFrame([(i, f"made-up record {i}") for i in ids], "feed_id long, record string")
    warehouse.append_batch("aside", rows(1, 2), "feed_id", 7)
    warehouse.append_batch("aside", rows(1, 2, 3), "feed_id", 7)  # replayed after a stop that left 3 unwritten
    warehouse.append_batch("aside", rows(2), "feed_id", 8)
    found = warehouse.read_appended("aside")
    assert sorted((r.batch_id, r.feed_id) for r in found.collect()) == [(7, 1), (7, 2), (7, 3), (8, 2)]


def test_forecast_ignores_months_after_today(spark):
    rows = [("A", y, m, 100.0) for y in (2024, 2025) for m in range(1, 13)] + [("A", 2029, 2, 5.0)]
    sales = spark.createDataFrame(rows, "county string, year int, month int, sale_dollars double")
    found = models.county_sales_forecast(sales, as_of=dt.date(2026, 1, 15)).orderBy("step").collect()
    assert [(r.year, r.month, r.forecast_dollars) for r in found] == [(2026, m, 100.0) for m in (1, 2, 3)]
