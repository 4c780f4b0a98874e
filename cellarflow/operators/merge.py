"""Key-based upsert of sales rows: update matched rows, insert the rest, never delete.

The merge is one full outer join on the key, so both sides shuffle once on the key
(or not at all when they are already bucketed on it). NULL keys never match and
bypass the join, so they cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.operators.cleaning import SALES_KEY

_SOURCE_MARK = "__source_row"


class AmbiguousMergeError(ValueError):
    """A target row matches two or more source rows."""


def ambiguous_keys(target: DataFrame, source: DataFrame, key: str = SALES_KEY) -> DataFrame:
    """Keys repeated in the source that also occur in the target (each would update one row twice)."""
    repeated = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    return repeated.join(target.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def check_unambiguous(target: DataFrame, source: DataFrame, key: str = SALES_KEY) -> None:
    """Raise :class:`AmbiguousMergeError` before anything is written when the merge is ambiguous."""
    hits = ambiguous_keys(target, source, key).limit(5).collect()
    if hits:
        sample = ", ".join(repr(r[key]) for r in hits)
        raise AmbiguousMergeError(f"merge is ambiguous: target rows match several source rows for keys {sample}")


AMBIGUOUS_MARK = "ambiguous merge: a target row matches several source rows for key "


def merge_upsert(target: DataFrame, source: DataFrame, key: str = SALES_KEY, guard: bool = False) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key`` (lazy).

    A matched target row takes every other column from its source row, each repeated
    target row included; unmatched target rows stay; unmatched source rows are all
    inserted, repeats included. The result has the target's columns.

    Call :func:`check_unambiguous` first, or pass ``guard=True``: the source rows per
    key are then counted in a window that shares the join's shuffle, and evaluating
    the result fails (naming :data:`AMBIGUOUS_MARK`) when a matched key has several
    source rows, so no separate pass over source and target is needed.
    """
    columns = target.columns
    source = source.select(*columns)
    marked = source.where(F.col(key).isNotNull()).withColumn(_SOURCE_MARK, F.lit(True))
    if guard:
        marked = marked.withColumn("__source_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    t = target.where(F.col(key).isNotNull()).withColumn("__target_row", F.lit(True)).alias("t")
    s = marked.alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    from_source = F.col(f"s.{_SOURCE_MARK}").isNotNull()
    values = [F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    if guard:
        ambiguous = from_source & F.col("t.__target_row").isNotNull() & (F.col("s.__source_rows") > 1)
        first = F.when(ambiguous, F.raise_error(F.concat(F.lit(AMBIGUOUS_MARK), F.col(f"s.{key}"))))
        values[0] = F.coalesce(first.cast(target.schema[columns[0]].dataType), values[0]).alias(columns[0])
    merged = joined.select(*values)
    null_keys = target.where(F.col(key).isNull()).unionByName(source.where(F.col(key).isNull()))
    return merged.unionByName(null_keys)


def merge_actions(target: DataFrame, source: DataFrame, key: str = SALES_KEY) -> DataFrame:
    """What a merge would do, one row per action: changed, same, kept, inserted (0 when none).

    Raises :class:`AmbiguousMergeError` when a target row matches several source rows.
    """
    check_unambiguous(target, source, key)
    others = [c for c in target.columns if c != key]
    t = target.select(key, F.struct(*others).alias("t_val"))
    s = (
        source.select(key, F.struct(*others).alias("s_val"))
        .where(F.col(key).isNotNull())
        .withColumn(_SOURCE_MARK, F.lit(True))
    )
    joined = t.alias("t").join(s.alias("s"), F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    action = (
        F.when(F.col(_SOURCE_MARK).isNull(), F.lit("kept"))
        .when(F.col("t_val").isNull(), F.lit("inserted"))
        .when(F.col("t_val").eqNullSafe(F.col("s_val")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    counted = joined.groupBy(action.alias("action")).agg(F.count(F.lit(1)).alias("row_count"))
    null_source = source.where(F.col(key).isNull()).select(F.lit("inserted").alias("action"), F.lit(1).alias("n"))
    counted = counted.unionByName(
        null_source.groupBy("action").agg(F.count(F.lit(1)).alias("row_count"))
    )
    spark = target.sparkSession
    actions = spark.createDataFrame([(a,) for a in ("changed", "same", "kept", "inserted")], "action string")
    totals = counted.groupBy("action").agg(F.sum("row_count").alias("row_count"))
    return actions.join(totals, "action", "left").select(
        "action", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
