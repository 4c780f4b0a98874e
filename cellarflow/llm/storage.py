"""Intermediate tables and small Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    The written table cuts the lineage, survives lost executors and is read column by
    column afterwards.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def in_blocks(bounds: Sequence[int]) -> list[list[int]]:
    """Ascending bounds in blocks of about the square root of their number, for ``count_at_most``."""
    step = max(1, round(len(bounds) ** 0.5))
    return [[int(b) for b in bounds[i : i + step]] for i in range(0, len(bounds), step)]


def as_literal(blocks: Sequence[Sequence[int]]) -> Column:
    return F.array(*[F.array(*[F.lit(b) for b in block]) for block in blocks])


def count_at_most(blocks: Column, key: Column) -> Column:
    """How many bounds, given by ``in_blocks``, are at most ``key``, without looking at all of them."""

    def within(full: Column) -> Column:
        last = F.size(F.filter(F.get(blocks, full - 1), lambda b: b <= key))
        return F.when(full == 0, 0).otherwise((full - 1) * F.size(blocks[0]) + last)

    return let(F.size(F.filter(blocks, lambda block: block[0] <= key)), within)


def broadcast_if_small(table: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if it has at most ``rows``; else joins shuffle."""
    return F.broadcast(table) if table.count() <= rows else table
