"""Ranking helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, partition_by: list[str], order_by: Column, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose RANK() within their partition is at most ``k``; every row tied at the cut-off stays.

    The rank filter lets Spark insert a partial per-task group limit before the
    shuffle, so only candidate rows cross the network.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
