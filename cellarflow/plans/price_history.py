"""Prices over time: each sale with the price change before it, and rolling quantiles from monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.sources.warehouse import Warehouse

PRICE_SKETCHES = "monthly_price_sketches"
# Size of a sketch; gives quantiles within about a third of a percent by rank.
SKETCH_SIZE = 1000


def price_as_of_sale(sales: DataFrame) -> DataFrame:
    """Every dated line of an item with the item's latest price change on or before that date.

    A price change is a date whose highest shelf price differs from that of the item's closest
    earlier priced date. Changes are found per item and date and joined back on both, so the
    lines of a popular item are spread over their dates.
    """
    lines = sales.where(F.col("item_number").isNotNull() & F.col("date").isNotNull())
    days = lines.groupBy("item_number", "date").agg(F.max("state_bottle_retail").cast("double").alias("price"))
    so_far = Window.partitionBy("item_number").orderBy("date")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("previous", F.last("price", ignorenulls=True).over(before))
    change = F.when(
        F.col("price") != F.col("previous"),
        F.struct(F.col("date").alias("change_date"), F.col("previous").alias("previous_price"), F.col("price").alias("new_price")),
    )
    latest = F.last(change, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    known = days.select("item_number", "date", latest.alias("change"))
    return lines.select("invoice_and_item_number", "item_number", "date", "bottles_sold").join(known, ["item_number", "date"]).select(
        "invoice_and_item_number", "item_number", "date", "bottles_sold", "change.*", F.datediff("date", "change.change_date").alias("days_since_change")
    )


def _month_number(date: str):
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def price_sketches(sales: DataFrame) -> DataFrame:
    """(category, month, rows, sketch): a mergeable summary of the prices per litre of each category and month."""
    sold = sales.where("date is not null and category is not null and sale_dollars > 0 and volume_sold_liters > 0")
    price = F.col("sale_dollars").cast("double") / F.col("volume_sold_liters")
    return sold.groupBy("category", _month_number("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double(price, F.lit(SKETCH_SIZE)).alias("sketch")
    )


def rolling_price_quantiles(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Median and 90th percentile of the price per litre over ``months`` months up to each month that has a sketch."""
    ends = sketches.select("category", F.col("month").alias("end"))
    reached = sketches.withColumn("end", F.explode(F.sequence(F.col("month"), F.col("month") + months - 1)))
    merged = reached.join(ends, ["category", "end"]).groupBy("category", "end").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    year = F.floor(F.col("end") / 12).cast("int")
    return merged.select(
        "category", year.alias("year"), (F.pmod("end", F.lit(12)) + 1).cast("int").alias("month"), "rows", quantile(0.5).alias("p50"), quantile(0.9).alias("p90")
    )


def price_quantiles_over_time(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Store the monthly sketches and answer all spans from them."""
    warehouse.publish(PRICE_SKETCHES, price_sketches(sales))
    return rolling_price_quantiles(warehouse.read(PRICE_SKETCHES))


def sales_change_drivers(sales: DataFrame) -> DataFrame:
    """Each category's change in dollars against the year before, split into price, quantity and assortment.

    Every yearly item total counts once for its own year and once as the year before the next, so
    both years meet in one aggregation.
    """
    kept = sales.where("date is not null and category is not null and item_number is not null and bottles_sold is not null and sale_dollars is not null")
    totals = kept.groupBy("category", "item_number", F.year("date").alias("of")).agg(F.sum("bottles_sold").alias("q"), F.sum("sale_dollars").cast("double").alias("d"))
    both = totals.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).groupBy("category", "item_number", (F.col("of") + F.col("later")).alias("year"))
    side = lambda value, later: F.sum(F.when(F.col("later") == later, F.col(value)))
    items = both.agg(side("q", 0).alias("q1"), side("d", 0).alias("d1"), side("q", 1).alias("q0"), side("d", 1).alias("d0"))
    alike = (F.coalesce("q0", F.lit(0)) > 0) & (F.coalesce("q1", F.lit(0)) > 0)
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    before = F.col("d0") / F.when(alike, F.col("q0"))
    return (
        items.groupBy("category", "year")
        .agg(
            F.count("d1").alias("now"),
            F.count("d0").alias("then"),
            (total("d1") - total("d0")).alias("change"),
            total(F.when(alike, F.col("d1") - before * F.col("q1"))).alias("price_effect"),
            total(F.when(alike, (F.col("q1") - F.col("q0")) * before)).alias("quantity_effect"),
            total(F.when(~alike, F.col("d1"))).alias("added_items"),
            (-total(F.when(~alike, F.col("d0")))).alias("dropped_items"),
        )
        .where("now > 0 and then > 0")
        .drop("now", "then")
    )


# Reference SQL (DuckDB dialect), used by the tests.
PRICE_AS_OF_SALE_SQL = """
WITH daily AS (SELECT item_number, date, max(state_bottle_retail) AS price FROM liquor_sales
               WHERE item_number IS NOT NULL AND date IS NOT NULL AND state_bottle_retail IS NOT NULL GROUP BY 1, 2),
changes AS (SELECT * FROM (SELECT item_number, date, price, lag(price) OVER (PARTITION BY item_number ORDER BY date) AS previous FROM daily)
            WHERE price <> previous)
SELECT l.invoice_and_item_number, l.item_number, l.date, l.bottles_sold, c.date AS change_date, c.previous AS previous_price,
       c.price AS new_price, CAST(l.date - c.date AS INTEGER) AS days_since_change
FROM (SELECT * FROM liquor_sales WHERE item_number IS NOT NULL AND date IS NOT NULL) l
ASOF LEFT JOIN changes c ON l.item_number = c.item_number AND l.date >= c.date
"""
SALES_CHANGE_DRIVERS_SQL = """
WITH t AS (SELECT category, item_number, year(date) AS y, sum(bottles_sold) AS q, sum(sale_dollars) AS d FROM liquor_sales
           WHERE date IS NOT NULL AND category IS NOT NULL AND item_number IS NOT NULL AND bottles_sold IS NOT NULL AND sale_dollars IS NOT NULL
           GROUP BY 1, 2, 3),
years AS (SELECT DISTINCT a.category, a.y FROM t a JOIN t b ON a.category = b.category AND a.y = b.y + 1),
pairs AS (SELECT coalesce(n.category, p.category) AS category, coalesce(n.y, p.y + 1) AS y, n.q AS q1, n.d AS d1, p.q AS q0, p.d AS d0,
                 coalesce(n.q > 0 AND p.q > 0, false) AS alike
          FROM t n FULL OUTER JOIN t p ON n.category = p.category AND n.item_number = p.item_number AND n.y = p.y + 1)
SELECT category, CAST(y AS INTEGER) AS year, coalesce(sum(d1), 0) - coalesce(sum(d0), 0) AS change,
       coalesce(sum((d1 / q1 - d0 / q0) * q1) FILTER (WHERE alike), 0) AS price_effect,
       coalesce(sum((q1 - q0) * d0 / q0) FILTER (WHERE alike), 0) AS quantity_effect,
       coalesce(sum(d1) FILTER (WHERE NOT alike), 0) AS added_items, -coalesce(sum(d0) FILTER (WHERE NOT alike), 0) AS dropped_items
FROM pairs JOIN years USING (category, y) GROUP BY category, y
"""
