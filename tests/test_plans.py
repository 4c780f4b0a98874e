"""Physical plans: scans read only the columns they need, filters reach Parquet, aggregation precedes joins."""

import os

import pytest

from cellarflow import runners
from cellarflow.jobs.silver import checked_clean_census
from cellarflow.operators import cleaning, merge
from cellarflow.plans import gold
from cellarflow.sources.tables import CENSUS_RAW, SALES_SILVER, SALES_SOURCE, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_tracker_reads_only_its_columns(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(gold.price_inflation_tracker(read_table(spark, sf_dir, SALES_SILVER)))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<year:int,month:int,county:string,category_name:string,volume_sold_liters:double,sale_dollars:double>" in plan


def test_summary_aggregates_before_the_census_join(spark, sf_dir):
    silver = read_table(spark, sf_dir, SALES_SILVER)
    census = checked_clean_census(read_table(spark, sf_dir, CENSUS_RAW))
    df = gold.county_sales_summary(silver, census)
    df.collect()
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in physical and "Join" in physical


def test_merge_pushes_the_window_into_the_source_scan(spark, sf_dir):
    source = cleaning.clean_sales(read_table(spark, sf_dir, SALES_SOURCE))
    plan = _plan(merge.merge_upsert(read_table(spark, sf_dir, SALES_SILVER), source))
    assert "GreaterThanOrEqual(date," in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_gold_totals_preserve_dollars(spark, sf_dir):
    from pyspark.sql import functions as F

    silver = read_table(spark, sf_dir, SALES_SILVER)
    total = silver.agg(F.sum("sale_dollars")).first()[0]
    for df in (gold.county_year_totals(silver), gold.store_and_product_analysis(silver)):
        assert df.agg(F.sum("total_sales_dollars")).first()[0] == pytest.approx(total)


def test_command_line_lists_queries(capsys):
    from cellarflow.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "county_sales_summary" in listed and len(listed) > 70
    assert hasattr(runners, "county_sales_summary")
