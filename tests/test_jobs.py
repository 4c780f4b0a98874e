"""Pipeline stages over a fresh warehouse: upserts, failures, reruns, batches and the dimension split."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellarflow.jobs import dimensions, gated, gold as gold_job, silver
from cellarflow.jobs.settings import TableNames
from cellarflow.operators.merge import AmbiguousMergeError
from cellarflow.operators.quality import DuplicateRowsError
from cellarflow.sources.tables import CENSUS_RAW, SALES_SILVER, SALES_SOURCE, read_table, table_path
from tests.helpers import assert_same_rows, rows_of

AS_OF = dt.date(2026, 12, 31)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def census_raw(spark, data_root):
    """A census whose years all parse (the odd copy holds NULL years, which fail the refresh)."""
    return read_table(spark, os.path.join(data_root, "sf0.001"), CENSUS_RAW)


def test_odd_census_fails_before_writing(spark, warehouse, odd_dir):
    with pytest.raises(silver.UnreadableCensusYearError):
        silver.silver_census_refresh(warehouse, read_table(spark, odd_dir, CENSUS_RAW))
    assert not warehouse.exists(TableNames().census_silver)


def _source(spark, odd_dir):
    return read_table(spark, odd_dir, SALES_SOURCE)


def test_first_load_creates_table(spark, warehouse, odd_dir):
    source = _source(spark, odd_dir)
    published = silver.silver_sales_upsert(warehouse, source, as_of=AS_OF)
    expected = source.where(F.col("date") >= F.lit(dt.date(2024, 1, 1))).count()
    assert published.row_count == expected == warehouse.read(SALES_SILVER).count()


def test_ambiguous_second_run_keeps_table(spark, warehouse, odd_dir):
    source = _source(spark, odd_dir)
    warehouse.adopt(SALES_SILVER, table_path(odd_dir, SALES_SILVER))
    before = rows_of(warehouse.read(SALES_SILVER))
    try:
        silver.silver_sales_upsert(warehouse, source, as_of=AS_OF)
    except AmbiguousMergeError:
        assert_same_rows(rows_of(warehouse.read(SALES_SILVER)), before)
        source = source.dropDuplicates(["invoice_and_item_number"])
        silver.silver_sales_upsert(warehouse, source, as_of=AS_OF)
    after_first = rows_of(warehouse.read(SALES_SILVER))
    repeated = source.where(F.col("date") >= F.lit(dt.date(2024, 1, 1))).groupBy("invoice_and_item_number").count()
    if repeated.where("count > 1").isEmpty():
        silver.silver_sales_upsert(warehouse, source, as_of=AS_OF)
    else:
        with pytest.raises(AmbiguousMergeError):
            silver.silver_sales_upsert(warehouse, source, as_of=AS_OF)
    assert_same_rows(rows_of(warehouse.read(SALES_SILVER)), after_first)


def test_batched_merge_equals_single_merge(spark, warehouse, odd_dir):
    from cellarflow.config import run_folder
    from cellarflow.sources.warehouse import Warehouse

    source = _source(spark, odd_dir).dropDuplicates(["invoice_and_item_number"])
    warehouse.adopt(SALES_SILVER, table_path(odd_dir, SALES_SILVER))
    single = Warehouse(spark, run_folder(spark, "single"))
    single.adopt(SALES_SILVER, table_path(odd_dir, SALES_SILVER))
    silver.silver_sales_upsert(single, source, as_of=AS_OF)
    silver.silver_sales_upsert_in_batches(warehouse, source, 3, "r1", as_of=AS_OF)
    assert_same_rows(rows_of(warehouse.read(SALES_SILVER)), rows_of(single.read(SALES_SILVER)))


def test_batched_merge_restart_skips_finished_batches(spark, warehouse, odd_dir):
    source = _source(spark, odd_dir).dropDuplicates(["invoice_and_item_number"])
    warehouse.adopt(SALES_SILVER, table_path(odd_dir, SALES_SILVER))
    silver.silver_sales_upsert_in_batches(warehouse, source, 2, "r2", as_of=AS_OF)
    first = rows_of(warehouse.read(SALES_SILVER))
    stage = f"{SALES_SILVER}__r2__batch0000of0002"
    version = warehouse.current(stage)["version"]
    warehouse.adopt(SALES_SILVER, table_path(odd_dir, SALES_SILVER))
    silver.silver_sales_upsert_in_batches(warehouse, source, 2, "r2", as_of=AS_OF)
    assert warehouse.current(stage)["version"] == version
    assert_same_rows(rows_of(warehouse.read(SALES_SILVER)), first)


def test_batched_merge_restarted_with_other_batches_keeps_all_rows(spark, warehouse, odd_dir):
    source = _source(spark, odd_dir).dropDuplicates(["invoice_and_item_number"])
    results = []
    for n in (4, 2):
        warehouse.adopt(SALES_SILVER, table_path(odd_dir, SALES_SILVER))
        silver.silver_sales_upsert_in_batches(warehouse, source, n, "r3", as_of=AS_OF)
        results.append(rows_of(warehouse.read(SALES_SILVER)))
    assert_same_rows(results[1], results[0])


def test_silver_transform_failed_upsert_keeps_new_census(spark, warehouse, odd_dir, census_raw):
    source = _source(spark, odd_dir)
    dup = source.where(F.col("date") >= F.lit(dt.date(2024, 1, 1))).limit(1)
    warehouse.adopt(SALES_SILVER, table_path(odd_dir, SALES_SILVER))
    silver.silver_sales_upsert(warehouse, dup, as_of=AS_OF)
    before = rows_of(warehouse.read(SALES_SILVER))
    with pytest.raises(AmbiguousMergeError):
        silver.silver_transform(warehouse, census_raw, dup.unionByName(dup), as_of=AS_OF)
    assert warehouse.exists(TableNames().census_silver)
    assert_same_rows(rows_of(warehouse.read(SALES_SILVER)), before)


def test_missing_settings_fail_before_reading(spark, warehouse):
    with pytest.raises(ValueError, match="missing"):
        gold_job.gold_create(warehouse, None, None, TableNames(county_sales_summary=""))


def test_gold_rerun_gives_same_tables(spark, warehouse, odd_dir, census_raw):
    sales = read_table(spark, odd_dir, SALES_SILVER)
    census = silver.checked_clean_census(census_raw)
    first = [p.row_count for p in gold_job.gold_create(warehouse, sales, census)]
    tables = {n: rows_of(warehouse.read(n)) for n in ("county_sales_summary", "price_inflation_tracker")}
    second = [p.row_count for p in gold_job.gold_create(warehouse, sales, census)]
    assert first == second
    for name, rows in tables.items():
        assert_same_rows(rows_of(warehouse.read(name)), rows)


def test_quality_gate_stops_before_gold(spark, warehouse, odd_dir, census_raw):
    sales = read_table(spark, odd_dir, SALES_SILVER)
    census = silver.checked_clean_census(census_raw)
    with pytest.raises(DuplicateRowsError):
        gated.quality_gated_gold_create(warehouse, sales.unionByName(sales.limit(1)), census)
    assert not warehouse.exists("county_sales_summary")


def test_dimension_split_round_trips(spark, warehouse, odd_dir):
    sales = read_table(spark, odd_dir, SALES_SILVER)
    dims = dimensions.normalize_sales(warehouse, sales)
    assert dims.groupBy("dimension", "id").count().where("count > 1").isEmpty()
    assert_same_rows(rows_of(dimensions.denormalize_sales(warehouse)), rows_of(sales))
