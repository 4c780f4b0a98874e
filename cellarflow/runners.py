"""Runnable entry points: each takes a session and a data folder of Parquet tables.

Every function reads the input tables it needs from ``data_dir`` and returns the
result as a DataFrame. Jobs that write tables do so in a fresh warehouse folder
under the cluster's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back from the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
import uuid

from cellarflow.config import run_folder
from cellarflow.jobs import bronze, daily, dimensions, history, quality_profile, rollback, gold as gold_job, silver, withdrawn, yearly
from cellarflow.jobs import feed as feed_job
from cellarflow.jobs.settings import TableNames
from cellarflow.operators import cleaning, merge, quality
from cellarflow.plans import baskets, census_reports, entities, gold, models, month_revisions, neighbours, price_history, reconciliation, silver_reports, source_reports
from cellarflow.sources import feed
from cellarflow.sources.tables import (
    CENSUS_PAYLOADS,
    CENSUS_RAW,
    INPUT_TABLES,
    SALES_CORRECTIONS,
    SALES_FEED,
    SALES_SILVER,
    SALES_SOURCE,
    read_table,
    table_path,
)
from cellarflow.sources.warehouse import Warehouse

NAMES = TableNames()


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, label))


def _warehouse_with_silver_sales(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A run warehouse whose silver sales table is the data folder's, adopted in place."""
    wh = _warehouse(spark, label)
    wh.adopt(NAMES.sales_silver, table_path(data_dir, SALES_SILVER))
    return wh


def _clean_census(spark: SparkSession, data_dir: str, county_case: str = "sentence") -> DataFrame:
    return silver.checked_clean_census(read_table(spark, data_dir, CENSUS_RAW), county_case)


# --- gold tables -------------------------------------------------------------------


def county_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.county_year_totals(read_table(spark, data_dir, SALES_SILVER))


def county_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship gold table, written to the warehouse and read back."""
    wh = _warehouse(spark, "county_sales_summary")
    df = gold.county_sales_summary(read_table(spark, data_dir, SALES_SILVER), _clean_census(spark, data_dir))
    wh.publish(NAMES.county_sales_summary, df)
    return wh.read(NAMES.county_sales_summary)


def county_sales_summary_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.county_sales_summary(read_table(spark, data_dir, SALES_SILVER), _clean_census(spark, data_dir, "title"))


def store_and_product_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "store_and_product_analysis")
    wh.publish(NAMES.store_and_product_analysis, gold.store_and_product_analysis(read_table(spark, data_dir, SALES_SILVER)))
    return wh.read(NAMES.store_and_product_analysis)


def price_inflation_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "price_inflation_tracker")
    wh.publish(NAMES.price_inflation_tracker, gold.price_inflation_tracker(read_table(spark, data_dir, SALES_SILVER)))
    return wh.read(NAMES.price_inflation_tracker)


def _report(spark: SparkSession, published) -> DataFrame:
    return spark.createDataFrame([(p.table_name, p.row_count) for p in published], "table_name string, row_count bigint")


def gold_create(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "gold_create")
    published = gold_job.gold_create(wh, read_table(spark, data_dir, SALES_SILVER), _clean_census(spark, data_dir))
    return _report(spark, published)


def gold_create_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first gold table, stop, then run the whole build again in the same warehouse."""
    wh = _warehouse(spark, "gold_create_rerun")
    silver_sales = read_table(spark, data_dir, SALES_SILVER)
    census = _clean_census(spark, data_dir)
    wh.publish(NAMES.county_sales_summary, gold.county_sales_summary(silver_sales, census))
    return _report(spark, gold_job.gold_create(wh, silver_sales, census))


# --- silver ------------------------------------------------------------------------


def silver_census_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "silver_census_refresh")
    silver.silver_census_refresh(wh, read_table(spark, data_dir, CENSUS_RAW))
    return wh.read(NAMES.census_silver)


def silver_sales_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "silver_sales_initial_load")
    silver.silver_sales_upsert(wh, read_table(spark, data_dir, SALES_SOURCE))
    return wh.read(NAMES.sales_silver)


def silver_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse_with_silver_sales(spark, data_dir, "silver_sales_upsert")
    silver.silver_sales_upsert(wh, read_table(spark, data_dir, SALES_SOURCE))
    return wh.read(NAMES.sales_silver)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse_with_silver_sales(spark, data_dir, "silver_transform")
    silver.silver_transform(wh, read_table(spark, data_dir, CENSUS_RAW), read_table(spark, data_dir, SALES_SOURCE))
    return wh.read(NAMES.sales_silver)


# --- bronze ------------------------------------------------------------------------


def bronze_census_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "bronze_census_extract")
    bronze.bronze_census_extract(wh, read_table(spark, data_dir, CENSUS_PAYLOADS))
    return wh.read(NAMES.census_bronze)


# --- quality -----------------------------------------------------------------------


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_null_counts(read_table(spark, data_dir, SALES_SOURCE))


def dq_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_negative_counts(read_table(spark, data_dir, SALES_SOURCE))


def dq_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_duplicate_rows(read_table(spark, data_dir, SALES_SOURCE), SALES_SOURCE)


def dq_empty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_empty_table(read_table(spark, data_dir, SALES_SOURCE), SALES_SOURCE)


# --- source sales ------------------------------------------------------------------


def recent_sales_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recent_window(read_table(spark, data_dir, SALES_SOURCE))


def sales_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.newest_first(cleaning.clean_sales(read_table(spark, data_dir, SALES_SOURCE)))


def silver_sales_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales upsert twice with the same inputs; an ambiguous second run leaves the first result."""
    wh = _warehouse_with_silver_sales(spark, data_dir, "silver_sales_rerun")
    source = read_table(spark, data_dir, SALES_SOURCE)
    silver.silver_sales_upsert(wh, source)
    try:
        silver.silver_sales_upsert(wh, source)
    except merge.AmbiguousMergeError:
        pass
    return wh.read(NAMES.sales_silver)


def sales_merge_since_date(spark: SparkSession, data_dir: str, since: dt.date | None = None) -> DataFrame:
    """Upsert source rows dated on or after ``since`` (default: 1 January of last year)."""
    if since is None:
        since = dt.date(dt.date.today().year - 1, 1, 1)
    wh = _warehouse_with_silver_sales(spark, data_dir, "sales_merge_since_date")
    silver.silver_sales_merge_since(wh, read_table(spark, data_dir, SALES_SOURCE), since)
    return wh.read(NAMES.sales_silver)


def sales_merge_key_buckets(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    wh = _warehouse_with_silver_sales(spark, data_dir, "sales_merge_key_buckets")
    silver.silver_sales_upsert_in_batches(wh, read_table(spark, data_dir, SALES_SOURCE), n, uuid.uuid4().hex[:8])
    return wh.read(NAMES.sales_silver)


def daily_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse_with_silver_sales(spark, data_dir, "daily_medallion_run")
    published = daily.daily_medallion_run(
        wh, read_table(spark, data_dir, CENSUS_PAYLOADS), read_table(spark, data_dir, SALES_SOURCE)
    )
    return _report(spark, published)


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table, one aggregation per table, unioned."""
    counts = [
        read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in INPUT_TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def sales_normalize_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "sales_normalize_dimensions")
    return dimensions.normalize_sales(wh, read_table(spark, data_dir, SALES_SILVER))


# --- silver sales reports -----------------------------------------------------------


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_SILVER)


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_SOURCE)


def price_change_month_over_month(spark, data_dir):
    return silver_reports.price_change_month_over_month(_silver(spark, data_dir))


def price_change_year_over_year(spark, data_dir):
    return silver_reports.price_change_year_over_year(_silver(spark, data_dir))


def sales_per_capita_ranking(spark, data_dir):
    summary = gold.county_sales_summary(_silver(spark, data_dir), _clean_census(spark, data_dir))
    return silver_reports.sales_per_capita_ranking(summary)


def top_stores_by_year(spark, data_dir):
    return silver_reports.top_stores_by_year(_silver(spark, data_dir))


def top_categories_by_county(spark, data_dir):
    return silver_reports.top_categories_by_county(_silver(spark, data_dir))


def category_share_by_county(spark, data_dir):
    return silver_reports.category_share_by_county(_silver(spark, data_dir))


def store_month_rollup(spark, data_dir):
    return silver_reports.store_month_rollup(_silver(spark, data_dir))


def county_category_cube(spark, data_dir):
    return silver_reports.county_category_cube(_silver(spark, data_dir))


def store_running_totals(spark, data_dir):
    return silver_reports.store_running_totals(_silver(spark, data_dir))


def daily_county_sales(spark, data_dir):
    return silver_reports.daily_county_sales(_silver(spark, data_dir))


def category_price_index_chain(spark, data_dir):
    return silver_reports.category_price_index_chain(_silver(spark, data_dir))


# --- source sales reports -----------------------------------------------------------


def weekday_sales_profile(spark, data_dir):
    return source_reports.weekday_sales_profile(_source(spark, data_dir))


def bottle_size_mix(spark, data_dir):
    return source_reports.bottle_size_mix(_source(spark, data_dir))


def vendor_share_by_category(spark, data_dir):
    return source_reports.vendor_share_by_category(_source(spark, data_dir))


def item_latest_price(spark, data_dir):
    return source_reports.item_latest_price(_source(spark, data_dir))


def item_price_changes(spark, data_dir):
    return source_reports.item_price_changes(_source(spark, data_dir))


def store_activity_span(spark, data_dir):
    return source_reports.store_activity_span(_source(spark, data_dir))


def store_churn_by_year(spark, data_dir):
    return source_reports.store_churn_by_year(_source(spark, data_dir))


def price_outlier_lines(spark, data_dir):
    return source_reports.price_outlier_lines(_source(spark, data_dir))


def volume_unit_consistency(spark, data_dir):
    return source_reports.volume_unit_consistency(_source(spark, data_dir))


def sale_amount_consistency(spark, data_dir):
    return source_reports.sale_amount_consistency(_source(spark, data_dir))


def store_name_collisions(spark, data_dir):
    return source_reports.store_name_collisions(_source(spark, data_dir))


def sales_exact_dedup(spark, data_dir):
    return source_reports.sales_exact_dedup(_source(spark, data_dir))


def county_store_density(spark, data_dir):
    return source_reports.county_store_density(_source(spark, data_dir), _clean_census(spark, data_dir, "title"))


def category_name_backfill(spark, data_dir):
    return source_reports.category_name_backfill(_source(spark, data_dir))


def approx_distinct_items_by_county(spark, data_dir):
    return source_reports.approx_distinct_items_by_county(_source(spark, data_dir))


def approx_price_quantiles(spark, data_dir):
    return source_reports.approx_price_quantiles(_source(spark, data_dir))


def approx_top_items(spark, data_dir):
    return source_reports.approx_top_items(_source(spark, data_dir))


def sampled_sales_totals(spark, data_dir, seed: int = 42):
    return source_reports.sampled_sales_totals(_source(spark, data_dir), seed=seed, row_id=source_reports.STORED_AT)


def store_entity_resolution(spark, data_dir):
    return entities.store_entity_resolution(_source(spark, data_dir))


# --- census reports -----------------------------------------------------------------


def census_key_collisions(spark, data_dir):
    return census_reports.census_key_collisions(_clean_census(spark, data_dir))


def census_population_growth(spark, data_dir):
    return census_reports.census_population_growth(_clean_census(spark, data_dir))


def census_gap_interpolation(spark, data_dir):
    return census_reports.census_gap_interpolation(_clean_census(spark, data_dir))


def census_revisions(spark, data_dir):
    new_raw = bronze.bronze_snapshot(read_table(spark, data_dir, CENSUS_PAYLOADS))
    return census_reports.census_revisions(_clean_census(spark, data_dir), silver.checked_clean_census(new_raw))


def county_name_mismatches(spark, data_dir):
    raw = read_table(spark, data_dir, CENSUS_RAW)
    return census_reports.county_name_mismatches(_silver(spark, data_dir), raw, silver.checked_clean_census(raw))


def sales_without_census(spark, data_dir):
    return census_reports.sales_without_census(_silver(spark, data_dir), _clean_census(spark, data_dir))


def census_payload_records(spark, data_dir):
    """Rows of every readable response tagged with payload_id; unreadable responses go to a side table."""
    from cellarflow.sources import census_json

    payloads = read_table(spark, data_dir, CENSUS_PAYLOADS)
    wh = _warehouse(spark, "census_payload_records")
    wh.publish("census_unreadable_responses", census_json.unreadable_responses(payloads))
    return census_json.census_records(payloads, keep=("payload_id",))


# --- merge reconciliation -----------------------------------------------------------


def invoice_key_conflicts(spark, data_dir):
    return reconciliation.invoice_key_conflicts(cleaning.clean_sales(_source(spark, data_dir)), _silver(spark, data_dir))


def merge_change_summary(spark, data_dir):
    return merge.merge_actions(_silver(spark, data_dir), cleaning.clean_sales(_source(spark, data_dir)))


def silver_source_reconciliation(spark, data_dir):
    return reconciliation.silver_source_reconciliation(cleaning.clean_sales(_source(spark, data_dir)), _silver(spark, data_dir))


# --- sales feed ---------------------------------------------------------------------


def _feed(spark, data_dir):
    return feed.parsed_feed(read_table(spark, data_dir, SALES_FEED))


def sales_feed_landing(spark, data_dir):
    wh = _warehouse(spark, "sales_feed_landing")
    feed_job.land_feed(wh, read_table(spark, data_dir, SALES_FEED))
    return feed_job.landed_lines(wh)


def feed_quarantine_report(spark, data_dir):
    return feed.quarantine_report(_feed(spark, data_dir))


def feed_latest_version(spark, data_dir):
    return feed.latest_versions(feed.valid_lines(_feed(spark, data_dir)))


def feed_late_arrivals(spark, data_dir):
    return feed.late_arrivals(feed.valid_lines(_feed(spark, data_dir)))


def feed_duplicate_deliveries(spark, data_dir):
    return feed.duplicate_deliveries(read_table(spark, data_dir, SALES_FEED))


def sales_feed_upsert(spark, data_dir):
    wh = _warehouse_with_silver_sales(spark, data_dir, "sales_feed_upsert")
    feed_job.apply_feed(wh, read_table(spark, data_dir, SALES_FEED))
    return wh.read(NAMES.sales_silver)


def feed_file_rollback(spark, data_dir):
    """Silver sales after the whole feed was applied and its files of August 2026 were taken back."""
    wh = _warehouse_with_silver_sales(spark, data_dir, "feed_file_rollback")
    records = read_table(spark, data_dir, SALES_FEED)
    feed_job.apply_feed(wh, records)
    rollback.roll_back_records(wh, records.where(F.contains("file_name", F.lit("/2026/08/"))))
    return wh.read(NAMES.sales_silver)


def incremental_gold_refresh(spark, data_dir):
    wh = _warehouse_with_silver_sales(spark, data_dir, "incremental_gold_refresh")
    feed_job.refresh_store_and_product(wh, read_table(spark, data_dir, SALES_FEED))
    return wh.read(NAMES.store_and_product_analysis)


def sales_month_revisions(spark, data_dir):
    """How each sale month's fed total changed in the months after it."""
    return month_revisions.sales_month_revisions(feed.valid_lines(_feed(spark, data_dir)))


def silver_sales_partitioned_by_year(spark, data_dir):
    """Silver sales stored by year, after corrections that move lines between years."""
    table = yearly.YearlyTable(_warehouse(spark, "silver_sales_by_year"), NAMES.sales_silver)
    table.write(_silver(spark, data_dir))
    yearly.merge_by_year(table, yearly.latest_corrections(read_table(spark, data_dir, SALES_CORRECTIONS)))
    return table.read()


def withdrawn_sales_removal(spark, data_dir):
    """Silver sales without the lines that the source has withdrawn, which are archived."""
    wh = _warehouse_with_silver_sales(spark, data_dir, "withdrawn_sales_removal")
    withdrawn.remove_withdrawn(wh, _source(spark, data_dir))
    return wh.read(NAMES.sales_silver)


def items_ordered_together(spark, data_dir):
    """Pairs of products that share invoices, with their lift."""
    return baskets.items_ordered_together(_source(spark, data_dir))


def store_nearby_competition(spark, data_dir):
    """Neighbouring stores of each store and its share of their sales."""
    return neighbours.store_nearby_competition(_source(spark, data_dir))


def price_as_of_sale(spark, data_dir):
    """Each sale with its item's latest price change."""
    return price_history.price_as_of_sale(_source(spark, data_dir))


def price_quantiles_over_time(spark, data_dir):
    """Rolling price quantiles of each category from stored monthly sketches."""
    return price_history.price_quantiles_over_time(_warehouse(spark, "price_quantiles"), _source(spark, data_dir))


def sales_change_drivers(spark, data_dir):
    """Each category's yearly change in sales by price, quantity and assortment."""
    return price_history.sales_change_drivers(_source(spark, data_dir))


def feed_lost_lines(spark, data_dir):
    """Sales lines that only unreadable feed records name."""
    return feed.lost_lines(_feed(spark, data_dir), _silver(spark, data_dir))


def silver_sales_history(spark, data_dir):
    """Every version of each silver line through the feed and then the corrections."""
    wh = _warehouse(spark, "silver_sales_history")
    history.start_history(wh, _silver(spark, data_dir))
    history.extend_history(wh, history.feed_changes(feed.valid_lines(_feed(spark, data_dir))))
    history.extend_history(wh, history.correction_changes(read_table(spark, data_dir, SALES_CORRECTIONS)))
    return history.history_table(wh).read()


def dq_profile_incremental(spark, data_dir):
    """Quality counts of silver sales per year after a feed load that counts only changed years."""
    profiled = quality_profile.ProfiledSales(_warehouse(spark, "dq_profile_incremental"))
    profiled.start(_silver(spark, data_dir))
    changed = profiled.load(feed.feed_source_rows(feed.valid_lines(_feed(spark, data_dir))))
    return profiled.profile().withColumn("recounted", F.coalesce("year", F.lit(0)).isin(*changed))


# --- learned reports ----------------------------------------------------------------


def category_imputation(spark, data_dir):
    return models.category_imputation(_source(spark, data_dir))


def county_sales_forecast(spark, data_dir):
    return models.county_sales_forecast(_silver(spark, data_dir))


def store_category_clusters(spark, data_dir):
    return models.store_category_clusters(_source(spark, data_dir))


def store_sales_anomalies(spark, data_dir):
    return models.store_sales_anomalies(_source(spark, data_dir))


# Reference SQL (DuckDB dialect) for the input row counts, used by the tests.
TABLE_ROW_COUNT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in INPUT_TABLES)
