"""Take lines that the source has withdrawn out of silver sales and keep them in an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.jobs.settings import TableNames, require
from cellarflow.operators.cleaning import SALES_KEY
from cellarflow.sources.warehouse import Warehouse

WITHDRAWN, _FOUND = "withdrawn_sales", "withdrawn_sales_found"


def remove_withdrawn(warehouse: Warehouse, source_sales: DataFrame, names: TableNames = TableNames()) -> int:
    """Move silver rows whose key no source row has into the archive; returns how many.

    A row without a key matches no source row and is moved too. If there are any, they are archived
    first, and the archive is tagged with the silver version that still has them. A run that finds
    silver at that version finishes the removal and archives nothing again.
    """
    require(warehouse=warehouse.root, sales_silver=names.sales_silver)
    version = warehouse.current(names.sales_silver)["version"]
    silver = warehouse.read(names.sales_silver)
    archive = warehouse.current(WITHDRAWN)
    if archive is None or archive["tag"] != version:
        rows = silver.join(source_sales.select(SALES_KEY), SALES_KEY, "left_anti").select(silver.columns)
        if not warehouse.publish(_FOUND, rows).row_count:
            return 0
        found = warehouse.read(_FOUND)
        warehouse.publish(WITHDRAWN, warehouse.read(WITHDRAWN).unionByName(found) if archive else found, tag=version)
    found = warehouse.read(_FOUND)
    kept = silver.where(F.col(SALES_KEY).isNotNull()).join(found.select(SALES_KEY).distinct(), SALES_KEY, "left_anti")
    warehouse.publish(names.sales_silver, kept.select(silver.columns))
    return found.count()


def withdrawn_sales(warehouse: Warehouse) -> DataFrame:
    """All archived rows."""
    return warehouse.read(WITHDRAWN)


# Reference SQL (DuckDB dialect) for silver sales without withdrawn lines, used by the tests.
WITHDRAWN_SALES_REMOVAL_SQL = """
SELECT * FROM liquor_sales_data t
WHERE EXISTS (SELECT 1 FROM liquor_sales s WHERE s.invoice_and_item_number = t.invoice_and_item_number)
"""
