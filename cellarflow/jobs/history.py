"""Every version of each silver sales line, with the change that started it and the one that ended it.

Changes are numbered feed records and corrections. The history is stored by month, so an
extension rewrites only the months of versions that end or start. The highest numbers applied are
kept with it, so applying the same changes again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.jobs.settings import require
from cellarflow.operators.cleaning import SALES_KEY, recent_window, to_silver_sales
from cellarflow.sources.sliced import BY_MONTH, SlicedTable
from cellarflow.sources.warehouse import Warehouse

_MARKS, _STARTS = "sales_history_marks", "sales_history_starts"
_NUMBERS = ("feed_id", "correction_id")


def history_table(warehouse: Warehouse) -> SlicedTable:
    return SlicedTable(warehouse, "sales_history", BY_MONTH)


def feed_changes(lines: DataFrame, as_of=None, years: int = 3) -> DataFrame:
    """Valid feed lines of the recent calendar years as numbered changes."""
    recent = recent_window(lines, as_of, years).withColumn("correction_id", F.lit(None).cast("bigint"))
    return to_silver_sales(recent, keep=_NUMBERS)


def correction_changes(corrections: DataFrame) -> DataFrame:
    """Corrections that have a date as numbered changes."""
    dated = corrections.where(F.col("date").isNotNull()).withColumn("feed_id", F.lit(None).cast("bigint"))
    return to_silver_sales(dated, keep=_NUMBERS)


def start_history(warehouse: Warehouse, silver_sales: DataFrame) -> None:
    """Begin a history with each distinct silver row as a first version."""
    require(warehouse=warehouse.root)
    none = {f"{side}_{n}": F.lit(None).cast("bigint") for side in ("from", "to") for n in _NUMBERS}
    history_table(warehouse).write(silver_sales.distinct().withColumns(none), tag=0)


def _applied(warehouse: Warehouse, extension: int) -> dict[str, int]:
    """The highest feed_id and correction_id in the history as it is after so many extensions."""
    kept = [v for v in warehouse.versions(_MARKS) if v["tag"] <= extension]
    if not kept:
        return dict.fromkeys(_NUMBERS, -1)
    return warehouse.spark.read.parquet(max(kept, key=lambda v: (v["tag"], v["version"]))["path"]).first().asDict()


def extend_history(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply numbered changes in order: feed records by feed_id, then corrections by correction_id.

    A change ends all current versions of its key and starts a new one, unless the key has exactly
    one current version with the same values. Changes up to the highest numbers applied before are
    skipped.
    """
    table = history_table(warehouse)
    extension = table.tag
    marks = _applied(warehouse, extension)
    new = changes.where((F.coalesce("feed_id", F.lit(-1)) > marks["feed_id"]) | (F.coalesce("correction_id", F.lit(-1)) > marks["correction_id"]))
    values = [c for c in changes.columns if c not in (SALES_KEY, *_NUMBERS)]
    number = F.struct(F.col("correction_id").isNotNull().alias("late"), F.coalesce("correction_id", "feed_id").alias("number"))
    by_key = Window.partitionBy(SALES_KEY).orderBy(number)
    ordered = new.withColumn("state", F.struct(*values)).withColumn("before", F.lag("state").over(by_key)).withColumn("first", F.row_number().over(by_key) == 1)

    # What each key was before its first change: one version's values, or several versions.
    current = table.read().where("to_feed_id is null and to_correction_id is null")
    touched = new.select(SALES_KEY).distinct()
    states = current.join(touched, SALES_KEY, "left_semi").groupBy(SALES_KEY).agg(F.count(F.lit(1)).alias("versions"), F.first(F.struct(*values)).alias("known"))
    known = F.when(F.col("first"), F.when(F.col("versions") == 1, F.col("known"))).otherwise(F.col("before"))
    starts = ordered.join(states, SALES_KEY, "left").where(~F.col("state").eqNullSafe(known))
    ends = {f"to_{n}": F.lead(n).over(by_key) for n in _NUMBERS}
    versions = starts.withColumns(ends).withColumn("first_start", F.row_number().over(by_key) == 1)
    kept = [SALES_KEY, *values, *[F.col(n).alias(f"from_{n}") for n in _NUMBERS], *ends, "first_start"]
    warehouse.publish(_STARTS, versions.select(*kept), tag=extension + 1)
    versions = warehouse.read(_STARTS)
    if versions.isEmpty():
        return

    ending = versions.where("first_start").select(SALES_KEY, *[F.col(f"from_{n}").alias(f"_{n}") for n in _NUMBERS])
    month = F.expr(BY_MONTH).alias("month")
    months = {r.month for r in current.join(ending, SALES_KEY, "left_semi").select(month).union(versions.select(month)).distinct().collect()}
    is_open = F.col("to_feed_id").isNull() & F.col("to_correction_id").isNull()
    old = table.read(months)
    ended = old.join(ending, SALES_KEY, "left").withColumns({f"to_{n}": F.when(is_open, F.col(f"_{n}")).otherwise(F.col(f"to_{n}")) for n in _NUMBERS})

    highest = new.agg(*[F.greatest(F.coalesce(F.max(n), F.lit(-1)), F.lit(marks[n])).alias(n) for n in _NUMBERS])
    # Counts only once the history has this extension.
    warehouse.publish(_MARKS, highest.coalesce(1), tag=extension + 1)
    table.replace(months, ended.select(old.columns).unionByName(versions.select(old.columns)), tag=extension + 1)


def current_after(history: DataFrame, feed_id: int | None = None, correction_id: int | None = None) -> DataFrame:
    """The silver rows as they stood after a feed record, or after a correction and all feed records."""
    past = lambda side: (F.coalesce(f"{side}_feed_id", F.lit(-1)) <= (F.lit(2**62) if feed_id is None else F.lit(feed_id))) & (
        F.coalesce(f"{side}_correction_id", F.lit(-1)) <= F.lit(-1 if correction_id is None else correction_id)
    )
    ended = (F.col("to_feed_id").isNotNull() | F.col("to_correction_id").isNotNull()) & past("to")
    return history.where(past("from") & ~ended).drop(*[f"{side}_{n}" for side in ("from", "to") for n in _NUMBERS])
