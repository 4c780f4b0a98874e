"""Silver: replace the clean census table and upsert recent source sales into silver sales."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.jobs.settings import TableNames, require
from cellarflow.operators.cleaning import SALES_KEY, clean_census, clean_sales, sales_since, unreadable_census_years
from cellarflow.operators.merge import AMBIGUOUS_MARK, AmbiguousMergeError, merge_upsert
from cellarflow.sources.warehouse import Published, Warehouse


class UnreadableCensusYearError(ValueError):
    """A census year is NULL or not an accepted date form."""


def checked_clean_census(census_raw: DataFrame, county_case: str = "sentence") -> DataFrame:
    """The clean census, after making sure every year parses (one pruned scan of the year column)."""
    bad = unreadable_census_years(census_raw.select("calendar_year")).limit(3).collect()
    if bad:
        raise UnreadableCensusYearError(f"unreadable census years: {[r['calendar_year'] for r in bad]}")
    return clean_census(census_raw, county_case)


def silver_census_refresh(warehouse: Warehouse, census_raw: DataFrame, names: TableNames = TableNames()) -> Published:
    """Replace the silver census table with the cleaned census; fails before writing on a bad year."""
    require(warehouse=warehouse.root, census_silver=names.census_silver)
    return warehouse.publish(names.census_silver, checked_clean_census(census_raw))


def publish_merge(warehouse: Warehouse, table: str, target: DataFrame, source: DataFrame) -> Published:
    """Write ``target`` upserted with ``source`` as the next version of ``table``.

    The merge carries its own ambiguity guard, so source and target are read once; a
    target row matching several source rows aborts the write before the new version
    is committed, and the current version stays whole.
    """
    # Sorting each output file by date keeps its row groups' date ranges narrow, so date
    # filters on the silver table skip most of them.
    merged = merge_upsert(target, source, guard=True).sortWithinPartitions("date")
    try:
        return warehouse.publish(table, merged)
    except Exception as err:
        text = str(err)
        if AMBIGUOUS_MARK in text:
            key = re.split(r"[\s'\"]", text.split(AMBIGUOUS_MARK, 1)[1], maxsplit=1)[0]
            raise AmbiguousMergeError(
                f"merge into {table} is ambiguous: target rows match several source rows for key {key!r}"
            ) from None
        raise


def upsert_silver_sales(warehouse: Warehouse, table: str, source: DataFrame) -> Published:
    """Create ``table`` from cleaned source rows when missing, else merge them in by invoice key.

    A target row matching several source rows fails the job and leaves the table unchanged.
    """
    if not warehouse.exists(table):
        return warehouse.publish(table, source)
    return publish_merge(warehouse, table, warehouse.read(table), source)


def silver_sales_upsert(
    warehouse: Warehouse,
    source_sales: DataFrame,
    as_of: dt.date | None = None,
    years: int = 3,
    names: TableNames = TableNames(),
) -> Published:
    """Upsert the source's recent calendar years into the silver sales table."""
    require(warehouse=warehouse.root, sales_silver=names.sales_silver, years=years)
    return upsert_silver_sales(warehouse, names.sales_silver, clean_sales(source_sales, as_of, years))


def silver_transform(
    warehouse: Warehouse,
    census_raw: DataFrame,
    source_sales: DataFrame,
    as_of: dt.date | None = None,
    years: int = 3,
    names: TableNames = TableNames(),
) -> list[Published]:
    """Census first, then sales. No transaction spans the two: a failed upsert leaves the new census."""
    require(warehouse=warehouse.root, census_silver=names.census_silver, sales_silver=names.sales_silver, years=years)
    census = silver_census_refresh(warehouse, census_raw, names)
    sales = silver_sales_upsert(warehouse, source_sales, as_of, years, names)
    return [census, sales]


def silver_sales_merge_since(
    warehouse: Warehouse, source_sales: DataFrame, since: dt.date, names: TableNames = TableNames()
) -> Published:
    """Upsert only source rows dated on or after ``since``; older corrections are not applied."""
    require(warehouse=warehouse.root, sales_silver=names.sales_silver, since=since)
    return upsert_silver_sales(warehouse, names.sales_silver, sales_since(source_sales, since))


def key_bucket(key_col: str, n: int):
    """Batch number of a key: a stable hash modulo ``n``; every NULL key lands in the same batch."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(n))


def silver_sales_upsert_in_batches(
    warehouse: Warehouse,
    source_sales: DataFrame,
    n: int,
    run_id: str,
    as_of: dt.date | None = None,
    years: int = 3,
    names: TableNames = TableNames(),
) -> Published:
    """Upsert recent source sales in ``n`` key batches, publishing the result only when all succeed.

    Source and target are first staged once, partitioned by batch number, so each batch
    reads only its own partition. Each batch's merged rows are staged under ``run_id``;
    a batch whose merge is ambiguous fails the job before the silver table changes. A
    restart with the same run id and ``n`` skips staged batches, another ``n`` stages anew, and the silver table switches
    once, to the union of all batches.
    """
    require(warehouse=warehouse.root, sales_silver=names.sales_silver, run_id=run_id)
    if n < 1:
        raise ValueError("n must be at least 1")
    prefix = f"{names.sales_silver}__{run_id}"
    exists = warehouse.exists(names.sales_silver)
    if not warehouse.exists(f"{prefix}__source_of{n:04d}"):
        source = clean_sales(source_sales, as_of, years)
        if exists:
            warehouse.publish(
                f"{prefix}__target_of{n:04d}",
                warehouse.read(names.sales_silver).withColumn("__batch", key_bucket(SALES_KEY, n)),
                partition_by=["__batch"],
            )
        warehouse.publish(f"{prefix}__source_of{n:04d}", source.withColumn("__batch", key_bucket(SALES_KEY, n)), partition_by=["__batch"])
    staged_source = warehouse.read(f"{prefix}__source_of{n:04d}")
    staged_target = warehouse.read(f"{prefix}__target_of{n:04d}") if warehouse.exists(f"{prefix}__target_of{n:04d}") else None
    columns = [c for c in staged_source.columns if c != "__batch"]
    staged = []
    for batch in range(n):
        stage = f"{prefix}__batch{batch:04d}of{n:04d}"
        if not warehouse.exists(stage):
            part_source = staged_source.where(F.col("__batch") == batch).select(*columns)
            if staged_target is not None:
                part_target = staged_target.where(F.col("__batch") == batch).select(*columns)
                publish_merge(warehouse, stage, part_target, part_source)
            else:
                warehouse.publish(stage, part_source)
        staged.append(warehouse.read(stage).select(*columns))
    result = staged[0]
    for part in staged[1:]:
        result = result.unionByName(part)
    return warehouse.publish(names.sales_silver, result)


# Reference SQL (DuckDB dialect) for the upsert into the given silver table, used by the tests.
_CLEAN_SOURCE_SQL = """
SELECT invoice_and_item_number, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       coalesce(county, 'NO DATA') AS county, store_name, category_name, volume_sold_liters,
       volume_sold_gallons, sale_dollars, bottles_sold, 1 AS __s
FROM liquor_sales WHERE date >= {cutoff}
"""
UPSERT_SQL_TEMPLATE = """
WITH s AS ({source})
SELECT CASE WHEN s.__s = 1 THEN s.invoice_and_item_number ELSE t.invoice_and_item_number END AS invoice_and_item_number,
""" + ",\n".join(
    f"       CASE WHEN s.__s = 1 THEN s.{c} ELSE t.{c} END AS {c}"
    for c in ("date", "year", "month", "county", "store_name", "category_name", "volume_sold_liters",
              "volume_sold_gallons", "sale_dollars", "bottles_sold")
) + """
FROM liquor_sales_data t FULL OUTER JOIN s ON t.invoice_and_item_number = s.invoice_and_item_number
"""
SILVER_SALES_UPSERT_SQL = UPSERT_SQL_TEMPLATE.format(
    source=_CLEAN_SOURCE_SQL.format(cutoff="make_date(CAST(year(current_date) AS INTEGER) - 2, 1, 1)")
)
SALES_MERGE_SINCE_LAST_YEAR_SQL = UPSERT_SQL_TEMPLATE.format(
    source=_CLEAN_SOURCE_SQL.format(cutoff="make_date(CAST(year(current_date) AS INTEGER) - 1, 1, 1)")
)
