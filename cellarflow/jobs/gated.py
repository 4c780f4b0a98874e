"""Loads guarded by the quality report: duplicates stop them before anything is written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from cellarflow.jobs import gold as gold_job
from cellarflow.jobs.settings import TableNames, require
from cellarflow.jobs.silver import upsert_silver_sales
from cellarflow.operators.cleaning import clean_sales
from cellarflow.operators.quality import quality_report
from cellarflow.sources.warehouse import Warehouse


def quality_gated_silver_load(
    warehouse: Warehouse,
    source_sales: DataFrame,
    as_of: dt.date | None = None,
    years: int = 3,
    table_name: str = "liquor_sales",
    names: TableNames = TableNames(),
) -> dict:
    """Validate the cleaned recent source, then upsert it; duplicate rows fail the job with silver unchanged."""
    require(warehouse=warehouse.root, sales_silver=names.sales_silver)
    source = clean_sales(source_sales, as_of, years)
    report = quality_report(source, table_name)
    upsert_silver_sales(warehouse, names.sales_silver, source)
    return report


def quality_gated_gold_create(
    warehouse: Warehouse, silver_sales: DataFrame, census: DataFrame, names: TableNames = TableNames()
) -> list[dict]:
    """Validate silver sales and the clean census, then rebuild gold; duplicates in either stop it first."""
    require(warehouse=warehouse.root)
    reports = [quality_report(silver_sales, names.sales_silver), quality_report(census, names.census_silver)]
    gold_job.gold_create(warehouse, silver_sales, census, names)
    return reports
