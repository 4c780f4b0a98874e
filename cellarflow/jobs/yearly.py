"""Silver sales stored by year, so a merge rewrites only the years it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.jobs.silver import UPSERT_SQL_TEMPLATE
from cellarflow.operators.cleaning import SALES_KEY, to_silver_sales
from cellarflow.operators.merge import merge_upsert
from cellarflow.sources.sliced import BY_YEAR, SlicedTable
from cellarflow.sources.warehouse import Warehouse


def _folder_year(year: str):
    return F.coalesce(F.col(year), F.lit(0)).cast("int")


class YearlyTable(SlicedTable):
    """A table with a ``year`` column, stored in a folder for each year; rows without one are in folder 0."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name, BY_YEAR)


def merge_by_year(table: YearlyTable, source: DataFrame, key: str = SALES_KEY) -> set[int]:
    """Upsert ``source``, one row per key, and return the years that were rewritten.

    A row that changes its year leaves the old year's folder and enters the new one in the
    same publication. Source rows equal to what the table holds rewrite nothing.
    """
    target = table.read()
    source = source.select(*target.columns)
    packed = lambda rows, name: rows.select(F.col(key), F.struct(*[c for c in rows.columns if c != key]).alias(name))
    changes = (
        packed(target, "old")
        .join(packed(source, "new"), key, "right")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(key, F.when(F.col("old").isNotNull(), _folder_year("old.year")).alias("old_year"), _folder_year("new.year").alias("new_year"))
    )
    log = f"{table.name}_changes"
    table.warehouse.publish(log, changes)
    changes = table.warehouse.read(log)
    years = {r.year for r in changes.select(F.explode(F.array("old_year", "new_year")).alias("year")).distinct().collect()} - {None}
    if not years:
        return years
    changed = changes.select(F.col(key).alias("changed_key")).distinct()
    effective = source.join(changed, F.col(key).eqNullSafe(F.col("changed_key")), "left_semi")
    table.replace(years, merge_upsert(table.read(years), effective, key, guard=True))
    return years


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The last issued correction of each line that has a date, in the silver sales shape."""
    dated = corrections.where(F.col("date").isNotNull())
    latest = dated.groupBy(SALES_KEY).agg(F.max_by(F.struct(*[c for c in dated.columns if c != SALES_KEY]), "correction_id").alias("last"))
    return to_silver_sales(latest.select(SALES_KEY, "last.*"))


# Reference SQL (DuckDB dialect) for silver sales after the corrections, used by the tests.
CORRECTED_SILVER_SALES_SQL = UPSERT_SQL_TEMPLATE.format(
    source="""
SELECT invoice_and_item_number, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       coalesce(county, 'NO DATA') AS county, store_name, category_name, volume_sold_liters,
       volume_sold_gallons, sale_dollars, bottles_sold, 1 AS __s
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_and_item_number ORDER BY correction_id DESC) AS rn
      FROM sales_corrections WHERE date IS NOT NULL) WHERE rn = 1"""
)
