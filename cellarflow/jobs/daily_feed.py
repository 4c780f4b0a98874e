"""The daily feed flow: land new files, merge their lines into silver sales, refresh the changed gold months.

Silver and gold are stored by month. Every silver line keeps the feed_id that it came from, so an
older version that lands later is told apart without looking at what was landed before. All
tables are tagged with the run they reflect: a run that stopped is finished by the next call
before new files are landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.jobs import landing
from cellarflow.jobs.settings import TableNames, require
from cellarflow.operators.cleaning import SALES_KEY, recent_window, to_silver_sales
from cellarflow.plans.gold import store_and_product_analysis
from cellarflow.sources.sliced import BY_MONTH, SlicedTable
from cellarflow.sources.warehouse import Warehouse

RUN_LOG = "daily_feed_runs"
_NEW_LINES, _MATCHED, _CHANGES = "daily_feed_new_lines", "daily_feed_matched", "daily_feed_changes"


def silver_table(warehouse: Warehouse, names: TableNames = TableNames()) -> SlicedTable:
    """Silver sales by month, with a ``feed_id`` for lines that came from the feed."""
    return SlicedTable(warehouse, f"{names.sales_silver}_by_month", BY_MONTH)


def gold_table(warehouse: Warehouse, names: TableNames = TableNames()) -> SlicedTable:
    """Monthly totals by store and category, stored by month."""
    return SlicedTable(warehouse, f"{names.store_and_product_analysis}_by_month", BY_MONTH)


def start(warehouse: Warehouse, silver_sales: DataFrame, names: TableNames = TableNames()) -> None:
    """Take silver sales over from an earlier load, before the first run."""
    silver_table(warehouse, names).write(silver_sales.withColumn("feed_id", F.lit(None).cast("bigint")), tag=0)


def _month(row: str):
    return F.expr(f"int(coalesce(100 * {row}.year + {row}.month, 0))")


def merge_run(warehouse: Warehouse, run: int, as_of: dt.date | None, years: int, names: TableNames = TableNames()) -> None:
    """Merge the lines that ``run`` landed into silver sales, newest version of each key, and note what changed.

    Only months with a row to change are read again and written.
    """
    silver = silver_table(warehouse, names)
    counting = recent_window(landing.landed_lines(warehouse, run), as_of, years)
    latest = counting.groupBy(SALES_KEY).agg(F.max_by(F.struct(*counting.columns), "feed_id").alias("line")).select("line.*")
    # Written first, so that Spark knows its size and sends it to the silver files if it is small.
    warehouse.publish(_NEW_LINES, to_silver_sales(latest, keep=("feed_id",)), tag=run)
    new_lines = warehouse.read(_NEW_LINES)
    whole = F.struct(*new_lines.columns)
    new = new_lines.select(SALES_KEY, whole.alias("new"))
    old = silver.read().select(SALES_KEY, whole.alias("old"))
    warehouse.publish(_MATCHED, old.join(new, SALES_KEY), tag=run)
    matched = warehouse.read(_MATCHED)
    newer = matched.where("old.feed_id is null or old.feed_id < new.feed_id")
    added = new.join(matched.select(SALES_KEY), SALES_KEY, "left_anti")
    values = lambda row: F.struct(*[F.col(f"{row}.{c}") for c in new_lines.columns if c != "feed_id"])
    changes = newer.select("new", _month("old").alias("old_month"), (~values("old").eqNullSafe(values("new"))).alias("differs")).unionByName(
        added.select("new", F.lit(None).cast("int").alias("old_month"), F.lit(True).alias("differs"))
    )
    warehouse.publish(_CHANGES, changes.withColumn("new_month", _month("new")), tag=run)
    changes = warehouse.read(_CHANGES)
    months = _months(changes)
    if months:
        taken_out = changes.where("old_month is not null").select(F.col(f"new.{SALES_KEY}").alias(SALES_KEY))
        kept = silver.read(months).join(taken_out, SALES_KEY, "left_anti")
        silver.replace(months, kept.unionByName(changes.select("new.*")), tag=run)


def _months(changes: DataFrame) -> set[int]:
    """The months that changes take rows from or bring rows to."""
    found = changes.select(F.explode(F.array("old_month", "new_month")).alias("month")).distinct().collect()
    return {r.month for r in found} - {None}


def refresh_gold(warehouse: Warehouse, run: int, names: TableNames = TableNames()) -> None:
    """Compute the gold months again whose silver rows ``run`` changed; all others keep their files."""
    silver, gold = silver_table(warehouse, names), gold_table(warehouse, names)
    if not gold.exists():
        gold.write(store_and_product_analysis(silver.read()), tag=run)
        return
    months = _months(warehouse.read(_CHANGES).where("differs"))
    if months:
        gold.replace(months, store_and_product_analysis(silver.read(months)), tag=run)


def daily_feed_run(
    warehouse: Warehouse, folder: str, as_of: dt.date | None = None, years: int = 3, names: TableNames = TableNames()
) -> DataFrame:
    """One daily run over the landing folder; returns the log with a row for each run so far.

    Lines dated before the recent calendar years don't count. Silver then holds, for each key, the
    counting line with the greatest feed_id landed so far, and gold equals its monthly totals.
    """
    require(warehouse=warehouse.root, folder=folder, sales_silver=names.sales_silver)
    logged = warehouse.current(RUN_LOG)
    run = landing.last_run(warehouse)
    if run == (logged["tag"] if logged else 0):
        run = landing.land_new_files(warehouse, folder)
    silver, gold = silver_table(warehouse, names), gold_table(warehouse, names)
    if silver.tag < run:
        merge_run(warehouse, run, as_of, years, names)
    if not gold.exists() or gold.tag < run:
        refresh_gold(warehouse, run, names)

    counted = {t: warehouse.current(t)["row_count"] for t in (landing.LANDED_FILES, landing.LANDED_LINES, landing.LANDED_INVALID)}
    # Silver rows are counted from the files' footers, and its dollars are those of the gold table.
    totals = gold.read().agg(F.sum("total_sales_dollars").alias("silver_dollars"), F.count(F.lit(1)).alias("gold_rows"))
    row = totals.select(
        F.lit(run).alias("run"),
        F.lit(counted[landing.LANDED_FILES]).cast("bigint").alias("new_files"),
        F.lit(counted[landing.LANDED_LINES]).cast("bigint").alias("landed_records"),
        F.lit(counted[landing.LANDED_INVALID]).cast("bigint").alias("quarantined_records"),
        F.lit(silver.read().count()).cast("bigint").alias("silver_rows"),
        "silver_dollars",
        "gold_rows",
    )
    warehouse.publish(RUN_LOG, (warehouse.read(RUN_LOG).unionByName(row) if logged else row).coalesce(1), tag=run)
    return warehouse.read(RUN_LOG)
