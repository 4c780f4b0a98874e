"""Split silver sales into store, category and county dimensions and a keyed fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.jobs.settings import require
from cellarflow.sources.warehouse import Warehouse

# Dimension name, the silver column it takes its values from, and the id column in the fact table.
DIMENSIONS = (("store", "store_name", "store_id"), ("category", "category_name", "category_id"), ("county", "county", "county_id"))
MEASURES = ("volume_sold_liters", "volume_sold_gallons", "sale_dollars", "bottles_sold")
FACT_TABLE = "sales_fact"


def dimension_values(silver_sales: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` (NULL counted as one value) with a unique whole-number id.

    Ids come from ``monotonically_increasing_id``, unique without a global sort; the
    dimension is written before facts are keyed, so every reader sees the same ids.
    """
    return silver_sales.select(F.col(column).alias("value")).distinct().withColumn("id", F.monotonically_increasing_id())


def normalize_sales(warehouse: Warehouse, silver_sales: DataFrame) -> DataFrame:
    """Write the three dimension tables and the fact table; return all dimension rows.

    Joining facts back to the dimensions by id reproduces the silver table exactly.
    """
    require(warehouse=warehouse.root)
    facts = silver_sales
    dims = []
    for name, column, id_column in DIMENSIONS:
        table = f"dim_{name}"
        warehouse.publish(table, dimension_values(silver_sales, column))
        dim = warehouse.read(table)
        dims.append(dim.select(F.lit(name).alias("dimension"), "value", "id"))
        facts = facts.join(dim, facts[column].eqNullSafe(dim["value"]), "left").drop("value").withColumnRenamed("id", id_column)
    fact_columns = ["invoice_and_item_number", "date", "year", "month", *[d[2] for d in DIMENSIONS], *MEASURES]
    warehouse.publish(FACT_TABLE, facts.select(*fact_columns))
    result = dims[0]
    for d in dims[1:]:
        result = result.unionByName(d)
    return result


def denormalize_sales(warehouse: Warehouse) -> DataFrame:
    """The silver sales rows rebuilt from the fact table and its dimensions."""
    facts = warehouse.read(FACT_TABLE)
    for name, column, id_column in DIMENSIONS:
        dim = warehouse.read(f"dim_{name}").withColumnRenamed("value", column).withColumnRenamed("id", id_column)
        facts = facts.join(dim, id_column, "left")
    return facts.select(
        "invoice_and_item_number", "date", "year", "month", "county", "store_name", "category_name", *MEASURES
    )
