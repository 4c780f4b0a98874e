"""Reports over the silver sales table: price changes, rankings, shares, rollups and running totals.

All start with an aggregation (partial, map-side) and apply windows or self-joins
only to the aggregated rows, whose number is bounded by the calendar and the
store, county and category domains rather than by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.functions.numeric import null_safe_ratio
from cellarflow.operators.ranking import top_k_with_ties
from cellarflow.plans.gold import price_inflation_tracker


def _pct_change(current, previous):
    return F.when((previous != 0), (current - previous) / previous * 100.0)


def _price_change(tracker: DataFrame, months_back: int) -> DataFrame:
    """Tracker rows with the price of the same county and category ``months_back`` months earlier."""
    period = F.col("year") * 12 + F.col("month") - 1
    current = tracker.withColumn("__period", period)
    earlier = tracker.select(
        (period + months_back).alias("__p_period"),
        F.col("county").alias("__p_county"),
        F.col("category_name").alias("__p_category"),
        F.col("average_price_per_liter").alias("previous_price"),
    )
    joined = current.join(
        earlier,
        (current["__period"] == earlier["__p_period"])
        & current["county"].eqNullSafe(earlier["__p_county"])
        & current["category_name"].eqNullSafe(earlier["__p_category"]),
        "left",
    )
    return joined.select(
        "year",
        "month",
        "county",
        "category_name",
        "average_price_per_liter",
        "previous_price",
        _pct_change(F.col("average_price_per_liter"), F.col("previous_price")).alias("pct_change"),
    )


def price_change_month_over_month(silver_sales: DataFrame) -> DataFrame:
    """Average price per litre against the previous calendar month, per county and category."""
    return _price_change(price_inflation_tracker(silver_sales), 1)


def price_change_year_over_year(silver_sales: DataFrame) -> DataFrame:
    """Average price per litre against the same month a year earlier, per county and category."""
    return _price_change(price_inflation_tracker(silver_sales), 12)


def sales_per_capita_ranking(county_summary: DataFrame, k: int = 10) -> DataFrame:
    """Counties ranked by sales per capita within each year; the top ``k`` with ties."""
    ranked = county_summary.where(F.col("sales_per_capita").isNotNull() & (F.col("population") != 0))
    ranked = top_k_with_ties(ranked, ["year"], F.col("sales_per_capita").desc(), k)
    return ranked.select("year", "county", "population", "sales_per_capita", F.col("rank").cast("int"))


def top_stores_by_year(silver_sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` store names with the highest yearly dollar sales, with ties."""
    totals = (
        silver_sales.where(F.col("store_name").isNotNull())
        .groupBy("year", "store_name")
        .agg(F.sum("sale_dollars").cast("double").alias("total_sales_dollars"))
        .where(F.col("total_sales_dollars").isNotNull())
    )
    ranked = top_k_with_ties(totals, ["year"], F.col("total_sales_dollars").desc(), k)
    return ranked.select("year", "store_name", "total_sales_dollars", F.col("rank").cast("int"))


def top_categories_by_county(silver_sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling categories by dollars per county (as stored) and year, with ties."""
    totals = (
        silver_sales.where(F.col("category_name").isNotNull())
        .groupBy("year", "county", "category_name")
        .agg(F.sum("sale_dollars").cast("double").alias("total_sales_dollars"))
        .where(F.col("total_sales_dollars").isNotNull())
    )
    ranked = top_k_with_ties(totals, ["year", "county"], F.col("total_sales_dollars").desc(), k)
    return ranked.select("year", "county", "category_name", "total_sales_dollars", F.col("rank").cast("int"))


def category_share_by_county(silver_sales: DataFrame) -> DataFrame:
    """Each category's share of its county's yearly dollars."""
    by_category = silver_sales.groupBy("year", "county", "category_name").agg(
        F.sum("sale_dollars").cast("double").alias("category_dollars")
    )
    county_total = F.sum("category_dollars").over(Window.partitionBy("year", "county"))
    return by_category.withColumn("county_dollars", county_total).withColumn(
        "share", null_safe_ratio(F.col("category_dollars"), F.col("county_dollars"))
    )


def store_month_rollup(silver_sales: DataFrame) -> DataFrame:
    """Dollars and bottles per store and month, with month, year and overall subtotals (one ROLLUP)."""
    rolled = silver_sales.rollup("year", "month", "store_name").agg(
        F.grouping_id().alias("__gid"),
        F.sum("sale_dollars").cast("double").alias("total_sales_dollars"),
        F.sum("bottles_sold").cast("bigint").alias("total_bottles_sold"),
    )
    level = (
        F.when(F.col("__gid") == 0, "store")
        .when(F.col("__gid") == 1, "month")
        .when(F.col("__gid") == 3, "year")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"), "year", "month", "store_name", "total_sales_dollars", "total_bottles_sold"
    )


def county_category_cube(silver_sales: DataFrame) -> DataFrame:
    """Dollars for every combination of year, county and category with all subtotals (one CUBE)."""
    cubed = silver_sales.cube("year", "county", "category_name").agg(
        F.grouping("year").alias("__gy"),
        F.grouping("county").alias("__gc"),
        F.grouping("category_name").alias("__gk"),
        F.sum("sale_dollars").cast("double").alias("total_sales_dollars"),
    )
    return cubed.select(
        (F.col("__gy") == 0).alias("by_year"),
        (F.col("__gc") == 0).alias("by_county"),
        (F.col("__gk") == 0).alias("by_category"),
        "year",
        "county",
        "category_name",
        "total_sales_dollars",
    )


def store_running_totals(silver_sales: DataFrame) -> DataFrame:
    """Monthly dollars per store name with the year-to-date running total."""
    monthly = silver_sales.groupBy("year", "month", "store_name").agg(
        F.coalesce(F.sum("sale_dollars"), F.lit(0.0)).cast("double").alias("month_dollars")
    )
    w = Window.partitionBy("store_name", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_dollars", F.sum("month_dollars").over(w))


def daily_county_sales(silver_sales: DataFrame) -> DataFrame:
    """Lines, dollars and bottles per date and county as stored."""
    return silver_sales.groupBy("date", "county").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sale_dollars").cast("double").alias("total_sales_dollars"),
        F.sum("bottles_sold").cast("bigint").alias("total_bottles_sold"),
    )


def category_price_index_chain(silver_sales: DataFrame) -> DataFrame:
    """A chained monthly price-per-litre index per category, 100 in its first month with a positive price.

    Each later month with rows multiplies the index by price / previous price when
    both are positive and keeps it otherwise; the product is a running sum of logs.
    """
    monthly = (
        silver_sales.where(F.col("category_name").isNotNull())
        .groupBy("category_name", "year", "month")
        .agg(F.sum("sale_dollars").alias("d"), F.sum("volume_sold_liters").alias("l"))
        .withColumn("price", F.when((F.col("l") != 0) & F.col("d").isNotNull(), F.col("d") / F.col("l")).cast("double"))
    )
    ordered = Window.partitionBy("category_name").orderBy("year", "month")
    whole = Window.partitionBy("category_name")
    period = F.col("year") * 12 + F.col("month")
    previous = F.lag("price").over(ordered)
    step = F.when((F.col("price") > 0) & (F.col("__prev") > 0), F.log(F.col("price") / F.col("__prev"))).otherwise(0.0)
    chained = (
        monthly.withColumn("__prev", previous)
        .withColumn("__first", F.min(F.when(F.col("price") > 0, period)).over(whole))
        .where(period >= F.col("__first"))
        .withColumn("__step", step)
        .withColumn("index", 100.0 * F.exp(F.sum("__step").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    )
    return chained.select("category_name", "year", "month", "price", "index")


# Reference SQL (DuckDB dialect, over tables registered under their own names), used by the tests.
_TRACKER_SQL = """
SELECT year, month, county, category_name,
       CASE WHEN sum(volume_sold_liters) = 0 OR sum(volume_sold_liters) IS NULL THEN 0.0
            ELSE sum(sale_dollars) / sum(volume_sold_liters) END AS average_price_per_liter
FROM liquor_sales_data GROUP BY 1, 2, 3, 4
"""
_PRICE_CHANGE_SQL = """
WITH t AS ({tracker})
SELECT c.year, c.month, c.county, c.category_name, c.average_price_per_liter, p.average_price_per_liter AS previous_price,
       CASE WHEN p.average_price_per_liter <> 0
            THEN (c.average_price_per_liter - p.average_price_per_liter) / p.average_price_per_liter * 100 END AS pct_change
FROM t c LEFT JOIN t p
  ON c.county IS NOT DISTINCT FROM p.county AND c.category_name IS NOT DISTINCT FROM p.category_name
 AND c.year * 12 + c.month - {back} = p.year * 12 + p.month
"""
PRICE_CHANGE_MONTH_OVER_MONTH_SQL = _PRICE_CHANGE_SQL.format(tracker=_TRACKER_SQL, back=1)
PRICE_CHANGE_YEAR_OVER_YEAR_SQL = _PRICE_CHANGE_SQL.format(tracker=_TRACKER_SQL, back=12)
TOP_STORES_BY_YEAR_SQL = """
SELECT * FROM (
  SELECT year, store_name, total_sales_dollars,
         CAST(rank() OVER (PARTITION BY year ORDER BY total_sales_dollars DESC) AS INTEGER) AS rank
  FROM (SELECT year, store_name, sum(sale_dollars) AS total_sales_dollars FROM liquor_sales_data
        WHERE store_name IS NOT NULL GROUP BY 1, 2) WHERE total_sales_dollars IS NOT NULL)
WHERE rank <= 10
"""
TOP_CATEGORIES_BY_COUNTY_SQL = """
SELECT * FROM (
  SELECT year, county, category_name, total_sales_dollars,
         CAST(rank() OVER (PARTITION BY year, county ORDER BY total_sales_dollars DESC) AS INTEGER) AS rank
  FROM (SELECT year, county, category_name, sum(sale_dollars) AS total_sales_dollars FROM liquor_sales_data
        WHERE category_name IS NOT NULL GROUP BY 1, 2, 3) WHERE total_sales_dollars IS NOT NULL)
WHERE rank <= 3
"""
CATEGORY_SHARE_BY_COUNTY_SQL = """
SELECT year, county, category_name, category_dollars, county_dollars,
       CASE WHEN county_dollars <> 0 THEN category_dollars / county_dollars END AS share
FROM (SELECT *, sum(category_dollars) OVER (PARTITION BY year, county) AS county_dollars
      FROM (SELECT year, county, category_name, sum(sale_dollars) AS category_dollars
            FROM liquor_sales_data GROUP BY 1, 2, 3))
"""
STORE_MONTH_ROLLUP_SQL = """
SELECT CASE grouping(year, month, store_name) WHEN 0 THEN 'store' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, month, store_name, sum(sale_dollars) AS total_sales_dollars, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold
FROM liquor_sales_data GROUP BY ROLLUP (year, month, store_name)
"""
COUNTY_CATEGORY_CUBE_SQL = """
SELECT grouping(year) = 0 AS by_year, grouping(county) = 0 AS by_county, grouping(category_name) = 0 AS by_category,
       year, county, category_name, sum(sale_dollars) AS total_sales_dollars
FROM liquor_sales_data GROUP BY CUBE (year, county, category_name)
"""
STORE_RUNNING_TOTALS_SQL = """
SELECT year, month, store_name, month_dollars,
       sum(month_dollars) OVER (PARTITION BY store_name, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_dollars
FROM (SELECT year, month, store_name, coalesce(sum(sale_dollars), 0.0) AS month_dollars FROM liquor_sales_data GROUP BY 1, 2, 3)
"""
DAILY_COUNTY_SALES_SQL = """
SELECT date, county, count(*) AS lines, sum(sale_dollars) AS total_sales_dollars, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold
FROM liquor_sales_data GROUP BY 1, 2
"""
SALES_PER_CAPITA_RANKING_SQL = """
WITH totals AS (
  SELECT year, array_to_string(list_transform(string_split(county, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS county,
         sum(sale_dollars) AS total_sales_dollars
  FROM liquor_sales_data GROUP BY 1, 2),
census AS (
  SELECT CAST(left(calendar_year, 4) AS INTEGER) AS year,
         upper(left(replace(geographic_name, ' County', ''), 1)) || lower(substr(replace(geographic_name, ' County', ''), 2)) AS county,
         population FROM census_raw),
summary AS (
  SELECT t.year, t.county, coalesce(c.population, 0) AS population,
         CASE WHEN coalesce(c.population, 0) = 0 THEN 0.0 ELSE t.total_sales_dollars / c.population END AS sales_per_capita
  FROM totals t LEFT JOIN census c ON t.year = c.year AND t.county = c.county)
SELECT * FROM (
  SELECT year, county, population, sales_per_capita,
         CAST(rank() OVER (PARTITION BY year ORDER BY sales_per_capita DESC) AS INTEGER) AS rank
  FROM summary WHERE sales_per_capita IS NOT NULL AND population <> 0)
WHERE rank <= 10
"""
CATEGORY_PRICE_INDEX_CHAIN_SQL = """
WITH m AS (
  SELECT category_name, year, month,
         CASE WHEN sum(volume_sold_liters) <> 0 AND sum(sale_dollars) IS NOT NULL
              THEN sum(sale_dollars) / sum(volume_sold_liters) END AS price
  FROM liquor_sales_data WHERE category_name IS NOT NULL GROUP BY 1, 2, 3),
w AS (
  SELECT *, lag(price) OVER (PARTITION BY category_name ORDER BY year, month) AS prev,
         min(CASE WHEN price > 0 THEN year * 12 + month END) OVER (PARTITION BY category_name) AS first_period
  FROM m)
SELECT category_name, year, month, price,
       100 * exp(sum(CASE WHEN price > 0 AND prev > 0 THEN ln(price / prev) ELSE 0 END)
                 OVER (PARTITION BY category_name ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS index
FROM w WHERE year * 12 + month >= first_period
"""
