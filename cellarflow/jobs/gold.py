"""Gold: rebuild the three analytical tables from the silver tables, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellarflow.jobs.settings import TableNames, require
from cellarflow.plans import gold
from cellarflow.sources.warehouse import Published, Warehouse

# Silver sales summed to the finest gold grain, the one input the gold tables read.
GOLD_BASE = "gold_base"


def gold_create(
    warehouse: Warehouse, silver_sales: DataFrame, census: DataFrame, names: TableNames = TableNames()
) -> list[Published]:
    """Replace county_sales_summary, store_and_product_analysis and price_inflation_tracker in turn.

    Silver sales are scanned once, into a summary at the finest gold grain written to
    the warehouse; the three tables are built from it. Each replacement is atomic; a
    failure stops the job, leaving earlier tables new and later ones old. Rerunning on
    the same inputs gives the same tables.
    """
    require(
        warehouse=warehouse.root,
        county_sales_summary=names.county_sales_summary,
        store_and_product_analysis=names.store_and_product_analysis,
        price_inflation_tracker=names.price_inflation_tracker,
    )
    warehouse.publish(GOLD_BASE, gold.gold_base(silver_sales))
    base = warehouse.read(GOLD_BASE)
    return [
        warehouse.publish(names.county_sales_summary, gold.county_sales_summary(base, census)),
        warehouse.publish(names.store_and_product_analysis, gold.store_and_product_analysis(base)),
        warehouse.publish(names.price_inflation_tracker, gold.price_inflation_tracker(base)),
    ]


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"


# Reference SQL (DuckDB dialect) for the sizes the gold build reports, used by the tests.
GOLD_CREATE_SQL = " UNION ALL ".join(
    [
        _count_sql("county_sales_summary", gold.COUNTY_SALES_SUMMARY_SQL),
        _count_sql("store_and_product_analysis", gold.STORE_AND_PRODUCT_ANALYSIS_SQL),
        _count_sql("price_inflation_tracker", gold.PRICE_INFLATION_TRACKER_SQL),
    ]
)
