"""Reference SQL for the queries whose result plain SQL can state, keyed by query name.

The SQL is DuckDB's dialect over the input tables registered under their own names;
the tests run it beside the Spark plans and compare the results.
"""

from cellarflow import runners
from cellarflow.jobs import daily
from cellarflow.jobs import gold as gold_job
from cellarflow.jobs import rollback, silver, withdrawn, yearly
from cellarflow.operators import cleaning, quality
from cellarflow.plans import baskets, census_reports, gold, month_revisions, neighbours, price_history, reconciliation, silver_reports, source_reports
from cellarflow.sources import census_json

REFERENCE_SQL = {
    "county_year_totals": gold.COUNTY_YEAR_TOTALS_SQL,
    "county_sales_summary": gold.COUNTY_SALES_SUMMARY_SQL,
    "county_sales_summary_title_case": gold.COUNTY_SALES_SUMMARY_TITLE_CASE_SQL,
    "store_and_product_analysis": gold.STORE_AND_PRODUCT_ANALYSIS_SQL,
    "price_inflation_tracker": gold.PRICE_INFLATION_TRACKER_SQL,
    "silver_census_refresh": gold.CLEAN_CENSUS_SQL,
    "recent_sales_window": cleaning.RECENT_SALES_WINDOW_SQL,
    "silver_sales_initial_load": cleaning.SILVER_SALES_INITIAL_LOAD_SQL,
    "price_change_month_over_month": silver_reports.PRICE_CHANGE_MONTH_OVER_MONTH_SQL,
    "price_change_year_over_year": silver_reports.PRICE_CHANGE_YEAR_OVER_YEAR_SQL,
    "top_stores_by_year": silver_reports.TOP_STORES_BY_YEAR_SQL,
    "top_categories_by_county": silver_reports.TOP_CATEGORIES_BY_COUNTY_SQL,
    "category_share_by_county": silver_reports.CATEGORY_SHARE_BY_COUNTY_SQL,
    "store_month_rollup": silver_reports.STORE_MONTH_ROLLUP_SQL,
    "county_category_cube": silver_reports.COUNTY_CATEGORY_CUBE_SQL,
    "store_running_totals": silver_reports.STORE_RUNNING_TOTALS_SQL,
    "daily_county_sales": silver_reports.DAILY_COUNTY_SALES_SQL,
    "weekday_sales_profile": source_reports.WEEKDAY_SALES_PROFILE_SQL,
    "bottle_size_mix": source_reports.BOTTLE_SIZE_MIX_SQL,
    "vendor_share_by_category": source_reports.VENDOR_SHARE_BY_CATEGORY_SQL,
    "store_activity_span": source_reports.STORE_ACTIVITY_SPAN_SQL,
    "volume_unit_consistency": source_reports.VOLUME_UNIT_CONSISTENCY_SQL,
    "sale_amount_consistency": source_reports.SALE_AMOUNT_CONSISTENCY_SQL,
    "store_churn_by_year": source_reports.STORE_CHURN_BY_YEAR_SQL,
    "item_latest_price": source_reports.ITEM_LATEST_PRICE_SQL,
    "item_price_changes": source_reports.ITEM_PRICE_CHANGES_SQL,
    "census_key_collisions": census_reports.CENSUS_KEY_COLLISIONS_SQL,
    "census_population_growth": census_reports.CENSUS_POPULATION_GROWTH_SQL,
    "sales_without_census": census_reports.SALES_WITHOUT_CENSUS_SQL,
    "dq_duplicate_rows": quality.DQ_DUPLICATE_ROWS_SQL,
    "dq_empty_table": quality.DQ_EMPTY_TABLE_SQL,
    "dq_null_counts": quality.DQ_NULL_COUNTS_SQL,
    "dq_negative_counts": quality.DQ_NEGATIVE_COUNTS_SQL,
    "table_row_count": runners.TABLE_ROW_COUNT_SQL,
    "gold_create": gold_job.GOLD_CREATE_SQL,
    "gold_create_rerun": gold_job.GOLD_CREATE_SQL,
    "silver_sales_upsert": silver.SILVER_SALES_UPSERT_SQL,
    "silver_transform": silver.SILVER_SALES_UPSERT_SQL,
    "silver_sales_rerun": silver.SILVER_SALES_UPSERT_SQL,
    "sales_merge_key_buckets": silver.SILVER_SALES_UPSERT_SQL,
    "sales_merge_since_date": silver.SALES_MERGE_SINCE_LAST_YEAR_SQL,
    "sales_newest_first": cleaning.SILVER_SALES_INITIAL_LOAD_SQL,
    "sales_per_capita_ranking": silver_reports.SALES_PER_CAPITA_RANKING_SQL,
    "category_price_index_chain": silver_reports.CATEGORY_PRICE_INDEX_CHAIN_SQL,
    "store_name_collisions": source_reports.STORE_NAME_COLLISIONS_SQL,
    "sales_exact_dedup": source_reports.SALES_EXACT_DEDUP_SQL,
    "county_store_density": source_reports.COUNTY_STORE_DENSITY_SQL,
    "approx_top_items": source_reports.APPROX_TOP_ITEMS_SQL,
    "county_name_mismatches": census_reports.COUNTY_NAME_MISMATCHES_SQL,
    "invoice_key_conflicts": reconciliation.INVOICE_KEY_CONFLICTS_SQL,
    "merge_change_summary": reconciliation.MERGE_CHANGE_SUMMARY_SQL,
    "silver_source_reconciliation": reconciliation.SILVER_SOURCE_RECONCILIATION_SQL,
    "price_outlier_lines": source_reports.PRICE_OUTLIER_LINES_SQL,
    "category_name_backfill": source_reports.CATEGORY_NAME_BACKFILL_SQL,
    "census_gap_interpolation": census_reports.CENSUS_GAP_INTERPOLATION_SQL,
    "feed_file_rollback": rollback.FEED_FILE_ROLLBACK_SQL,
    "sales_month_revisions": month_revisions.SALES_MONTH_REVISIONS_SQL,
    "silver_sales_partitioned_by_year": yearly.CORRECTED_SILVER_SALES_SQL,
    "withdrawn_sales_removal": withdrawn.WITHDRAWN_SALES_REMOVAL_SQL,
    "store_nearby_competition": neighbours.STORE_NEARBY_COMPETITION_SQL,
    "price_as_of_sale": price_history.PRICE_AS_OF_SALE_SQL,
    "sales_change_drivers": price_history.SALES_CHANGE_DRIVERS_SQL,
    "items_ordered_together": baskets.ITEMS_ORDERED_TOGETHER_SQL,
    "census_payload_records": census_json.CENSUS_PAYLOAD_RECORDS_SQL,
    "bronze_census_extract": census_json.BRONZE_CENSUS_EXTRACT_SQL,
    "census_revisions": census_reports.census_revisions_sql(census_json.BRONZE_CENSUS_EXTRACT_SQL),
    "daily_medallion_run": daily.daily_run_sql(
        census_json.BRONZE_CENSUS_EXTRACT_SQL, silver.SILVER_SALES_UPSERT_SQL, gold_job.GOLD_CREATE_SQL
    ),
}
