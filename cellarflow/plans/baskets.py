"""Products that stores order together on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.config import shared_dir


def items_ordered_together(sales: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of items that at least one in ``one_in`` invoices holds, with their lift.

    An invoice is the line key without its two-digit line number, so it has a hundred lines
    at most. Items that are too rare on their own are left out before pairs are made, which
    loses no pair.
    """
    shared_dir(sales.sparkSession)
    key = F.col("invoice_and_item_number")
    invoice = F.left(key, F.length(key) - 2).alias("invoice")
    lines = sales.where(key.isNotNull() & F.col("item_number").isNotNull()).select(invoice, F.col("item_number").alias("item")).distinct().checkpoint()
    invoices = lines.select("invoice").distinct().count()
    often = F.col("n") * one_in >= invoices
    items = lines.groupBy("item").agg(F.count("*").alias("n")).where(often)
    common = lines.join(items.select("item"), "item", "left_semi")
    side = lambda name: common.select("invoice", F.col("item").alias(name))
    pairs = side("item_a").join(side("item_b"), "invoice").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("n")).where(often)
    size = lambda name: items.select(F.col("item").alias(name), F.col("n").cast("double").alias(f"{name}_invoices"))
    lift = F.col("n").cast("double") * invoices / (F.col("item_a_invoices") * F.col("item_b_invoices"))
    return (
        pairs.join(size("item_a"), "item_a")
        .join(size("item_b"), "item_b")
        .select("item_a", "item_b", F.col("n").alias("invoices_together"), lift.alias("lift"))
    )


# Reference SQL (DuckDB dialect), used by the tests.
ITEMS_ORDERED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT left(invoice_and_item_number, length(invoice_and_item_number) - 2) AS invoice, item_number AS item
           FROM liquor_sales WHERE item_number IS NOT NULL AND invoice_and_item_number IS NOT NULL),
     t AS (SELECT count(DISTINCT invoice) AS invoices FROM l),
     i AS (SELECT item, count(*) AS n FROM l GROUP BY item),
     p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
           FROM l a JOIN l b ON a.invoice = b.invoice AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, p.n AS invoices_together, CAST(p.n AS DOUBLE) * invoices / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN i x ON x.item = item_a JOIN i y ON y.item = item_b, t WHERE p.n * 1000 >= invoices
"""
