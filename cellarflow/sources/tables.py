"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables the library reads: raw and silver sales, the sales feed and the census.
SALES_SOURCE = "liquor_sales"
SALES_SILVER = "liquor_sales_data"
SALES_FEED = "sales_feed"
SALES_CORRECTIONS = "sales_corrections"
CENSUS_RAW = "census_raw"
CENSUS_PAYLOADS = "census_payloads"

INPUT_TABLES = (SALES_SOURCE, SALES_SILVER, SALES_FEED, CENSUS_RAW, CENSUS_PAYLOADS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table; column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
