"""Take feed records back out of silver sales, as if their files had never been delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.config import shared_dir
from cellarflow.jobs.feed import SALES_FEED_UPSERT_SQL, landed_lines, standing_lines, take_back
from cellarflow.jobs.settings import TableNames, require
from cellarflow.operators.cleaning import SALES_KEY, recent_window, to_silver_sales
from cellarflow.operators.merge import merge_upsert
from cellarflow.sources.feed import latest_versions
from cellarflow.sources.warehouse import Published, Warehouse


def roll_back_records(
    warehouse: Warehouse,
    faulty: DataFrame,
    before_feed: int = 0,
    as_of: dt.date | None = None,
    years: int = 3,
    names: TableNames = TableNames(),
) -> Published:
    """Publish silver sales without what the ``faulty`` records (by feed_id) changed.

    Only keys whose newest record is faulty change. Each gets the rows it had in version
    ``before_feed`` of the silver table, the last one without fed lines, updated with its newest
    other record. A key known only from faulty records disappears.

    The records are first noted as taken back, so later feed runs leave them out as well. A run
    that stops leaves the silver table as it was, and repeating it, also after it succeeded, ends
    in the same table.
    """
    require(warehouse=warehouse.root, sales_silver=names.sales_silver)
    take_back(warehouse, faulty)
    shared_dir(warehouse.spark)
    last_faulty = landed_lines(warehouse).join(faulty.select("feed_id"), "feed_id", "left_semi").groupBy(SALES_KEY).agg(F.max("feed_id").alias("last_faulty"))
    others = latest_versions(standing_lines(warehouse).join(last_faulty, SALES_KEY, "left_semi"))
    changed = last_faulty.join(others, SALES_KEY, "left").where("feed_id is null or feed_id < last_faulty").checkpoint()

    keys = changed.select(SALES_KEY)
    source = to_silver_sales(recent_window(changed.where("feed_id is not null"), as_of, years))
    first = next(v for v in warehouse.versions(names.sales_silver) if v["version"] == before_feed)
    original = warehouse.spark.read.parquet(first["path"]).join(keys, SALES_KEY, "left_semi")
    silver = warehouse.read(names.sales_silver)
    untouched = silver.join(keys, SALES_KEY, "left_anti").select(silver.columns)
    restored = merge_upsert(original.select(silver.columns), source)
    return warehouse.publish(names.sales_silver, untouched.unionByName(restored).sortWithinPartitions("date"))


# Reference SQL (DuckDB dialect) for silver sales after the files of August 2026 are taken back, used by the tests.
FEED_FILE_ROLLBACK_SQL = SALES_FEED_UPSERT_SQL.replace("FROM sales_feed)", "FROM sales_feed WHERE NOT contains(file_name, '/2026/08/'))")
