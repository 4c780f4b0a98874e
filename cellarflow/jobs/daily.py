"""The whole daily flow: land the census, build silver census and sales, rebuild gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from cellarflow.jobs import bronze, gold as gold_job, silver
from cellarflow.jobs.settings import TableNames, require
from cellarflow.sources.warehouse import Published, Warehouse


def daily_medallion_run(
    warehouse: Warehouse,
    census_payloads: DataFrame,
    source_sales: DataFrame,
    as_of: dt.date | None = None,
    years: int = 3,
    names: TableNames = TableNames(),
) -> list[Published]:
    """Bronze, silver, gold in order; a failing stage stops the later ones and earlier writes remain.

    Silver reads the census snapshot just landed; gold reads the new silver tables.
    """
    require(warehouse=warehouse.root)
    names.check()
    landed = bronze.bronze_census_extract(warehouse, census_payloads, names)
    census_raw = warehouse.read(names.census_bronze)
    silver_published = silver.silver_transform(warehouse, census_raw, source_sales, as_of, years, names)
    gold_published = gold_job.gold_create(
        warehouse, warehouse.read(names.sales_silver), warehouse.read(names.census_silver), names
    )
    return [landed, *silver_published, *gold_published]


def daily_run_sql(bronze_sql: str, upsert_sql: str, gold_sql: str) -> str:
    """Reference SQL for the table sizes of a daily run, composed from the stages' own SQL."""
    gold_on_new = gold_sql.replace("liquor_sales_data", "silver_new").replace("census_raw", "census_new")
    return f"""
WITH census_new AS ({bronze_sql}), silver_new AS ({upsert_sql})
SELECT 'census_bronze' AS table_name, count(*) AS row_count FROM census_new
UNION ALL SELECT 'census_data', count(*) FROM census_new
UNION ALL SELECT 'liquor_sales_data', count(*) FROM silver_new
UNION ALL {gold_on_new}
"""
