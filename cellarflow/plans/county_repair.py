"""Misspelt counties matched with the census county they most resemble, without comparing all pairs.

Two names at most ``d`` single-character edits apart have a common remainder after deleting up to
``d`` characters of each. Names are joined on those remainders, and only names that share one are
measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.sources.warehouse import Published, Warehouse

REPAIRED_SALES = "liquor_sales_repaired"


def remainders(text: Column, deletions: int) -> Column:
    """All texts left after deleting up to so many characters, each once."""
    found = F.array(text)
    for _ in range(deletions):
        shorter = F.flatten(F.transform(found, lambda t: F.when(F.length(t) > 0, F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))).otherwise(F.array(t))))
        found = F.array_distinct(F.concat(found, shorter))
    return found


def county_repairs(sales: DataFrame, census: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each county of the sales in lower case: its lines, the closest census county and how close it is.

    ``candidates`` counts the census counties at the smallest distance; with more than one, or none
    within ``max_distance``, there is no repair.
    """
    spelt = sales.where(F.col("county").isNotNull()).groupBy(F.lower("county").alias("county")).agg(F.count(F.lit(1)).alias("lines"))
    names = census.where(F.col("county").isNotNull()).select(F.col("county").alias("name")).distinct()
    places = names.select("name", F.explode(remainders(F.lower("name"), max_distance)).alias("rest"))
    near = spelt.select("county", F.explode(remainders(F.col("county"), max_distance)).alias("rest")).join(places, "rest").select("county", "name").distinct()
    near = near.withColumn("distance", F.levenshtein("county", F.lower("name"))).where(F.col("distance") <= max_distance)
    at = near.groupBy("county", "distance").agg(F.count(F.lit(1)).alias("candidates"), F.min("name").alias("name"))
    best = at.groupBy("county").agg(F.min(F.struct("distance", "candidates", "name")).alias("best"))
    return spelt.join(best, "county", "left").select(
        "county",
        "lines",
        F.col("best.distance").cast("int").alias("distance"),
        F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.name")).alias("repaired_county"),
    )


def repair_counties(warehouse: Warehouse, sales: DataFrame, repairs: DataFrame) -> Published:
    """Write the sales with the repaired county wherever there is one."""
    found = repairs.where(F.col("repaired_county").isNotNull()).select(F.col("county").alias("_spelt"), F.col("repaired_county").alias("_repaired"))
    joined = sales.join(found, F.lower("county") == F.col("_spelt"), "left").withColumn("county", F.coalesce("_repaired", "county"))
    return warehouse.publish(REPAIRED_SALES, joined.select(sales.columns))
