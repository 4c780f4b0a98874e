"""The three gold tables.

Each is one aggregation with map-side partial aggregation, so a county or store
holding a large share of the rows only adds to a per-task partial sum and never
lands in one task. The census join happens after aggregation, on the small
county-year totals; Spark broadcasts the census only when its measured size is
under the broadcast threshold and sort-merge joins it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.functions.numeric import guarded_ratio, zero_if_null
from cellarflow.functions.text import title_case

COUNTY_SALES_SUMMARY = "county_sales_summary"
STORE_AND_PRODUCT_ANALYSIS = "store_and_product_analysis"
PRICE_INFLATION_TRACKER = "price_inflation_tracker"
GOLD_TABLES = (COUNTY_SALES_SUMMARY, STORE_AND_PRODUCT_ANALYSIS, PRICE_INFLATION_TRACKER)


# The finest grain any gold table groups by, and the measures the gold tables sum.
GOLD_GRAIN = ("year", "month", "county", "store_name", "category_name")
GOLD_MEASURES = ("volume_sold_gallons", "sale_dollars", "volume_sold_liters", "bottles_sold")


def gold_base(silver_sales: DataFrame) -> DataFrame:
    """Silver sales summed to the finest gold grain, keeping the measure column names.

    A sum of partial sums is the sum (NULL only when every value is NULL), so each
    gold table computed from this base equals the one computed from silver sales. The
    grain is bounded by stores, categories and months rather than by the number of
    sales, so building all gold tables from it needs one scan of silver instead of three.
    """
    return silver_sales.groupBy(*GOLD_GRAIN).agg(*[F.sum(m).alias(m) for m in GOLD_MEASURES])


def county_year_totals(silver_sales: DataFrame) -> DataFrame:
    """Gallons and dollars per year and title-cased county ('RED OAK' and 'Red Oak' are one group)."""
    return silver_sales.groupBy(F.col("year"), title_case(F.col("county")).alias("county")).agg(
        F.sum("volume_sold_gallons").cast("double").alias("total_Gallons_told"),
        F.sum("sale_dollars").cast("double").alias("total_sales_dollars"),
    )


def county_sales_summary(silver_sales: DataFrame, census: DataFrame) -> DataFrame:
    """County-year totals left-joined to the census on year and exact county text.

    A census county-year that occurs k times gives k rows; no match gives population 0
    and sales per capita 0. The census county must already carry the casing the join
    should use (sentence case in the silver census table).
    """
    totals = county_year_totals(silver_sales)
    people = census.select(F.col("year").alias("c_year"), F.col("county").alias("c_county"), "population")
    joined = totals.join(
        people, (totals["year"] == people["c_year"]) & (totals["county"] == people["c_county"]), "left"
    )
    population = zero_if_null(F.col("population")).cast("bigint")
    return joined.select(
        "year",
        "county",
        "total_Gallons_told",
        "total_sales_dollars",
        population.alias("population"),
        guarded_ratio(F.col("total_sales_dollars"), population).alias("sales_per_capita"),
    )


def store_and_product_analysis(silver_sales: DataFrame) -> DataFrame:
    """Dollars and bottles per year, month, store name and category (stores sharing a name are one group)."""
    return silver_sales.groupBy("year", "month", "store_name", "category_name").agg(
        F.sum("sale_dollars").cast("double").alias("total_sales_dollars"),
        F.sum("bottles_sold").cast("bigint").alias("total_bottles_sold"),
    )


def price_inflation_tracker(silver_sales: DataFrame) -> DataFrame:
    """Summed dollars over summed litres per year, month, county as stored and category; 0 without litres."""
    grouped = silver_sales.groupBy("year", "month", "county", "category_name").agg(
        F.sum("sale_dollars").cast("double").alias("dollars"),
        F.sum("volume_sold_liters").cast("double").alias("liters"),
    )
    return grouped.select(
        "year",
        "month",
        "county",
        "category_name",
        guarded_ratio(F.col("dollars"), F.col("liters")).alias("average_price_per_liter"),
    )


# Reference SQL (DuckDB dialect, over tables registered under their own names), used by the tests.
# Title case is spelled out because DuckDB has no INITCAP; the census year is its first four digits.
_TITLE_CASE_SQL = "array_to_string(list_transform(string_split({c}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"
CLEAN_CENSUS_SQL = """
SELECT CAST(left(calendar_year, 4) AS INTEGER) AS year,
       upper(left(replace(geographic_name, ' County', ''), 1))
         || lower(substr(replace(geographic_name, ' County', ''), 2)) AS county,
       population, fips, primary_point
FROM census_raw
"""
COUNTY_YEAR_TOTALS_SQL = f"""
SELECT year, {_TITLE_CASE_SQL.format(c='county')} AS county,
       sum(volume_sold_gallons) AS total_Gallons_told, sum(sale_dollars) AS total_sales_dollars
FROM liquor_sales_data GROUP BY 1, 2
"""
COUNTY_SALES_SUMMARY_SQL = f"""
WITH totals AS ({COUNTY_YEAR_TOTALS_SQL}), census AS ({CLEAN_CENSUS_SQL})
SELECT t.year, t.county, t.total_Gallons_told, t.total_sales_dollars,
       coalesce(c.population, 0) AS population,
       CASE WHEN coalesce(c.population, 0) = 0 THEN 0.0 ELSE t.total_sales_dollars / c.population END AS sales_per_capita
FROM totals t LEFT JOIN census c ON t.year = c.year AND t.county = c.county
"""
COUNTY_SALES_SUMMARY_TITLE_CASE_SQL = f"""
WITH totals AS ({COUNTY_YEAR_TOTALS_SQL}),
census AS (
  SELECT CAST(left(calendar_year, 4) AS INTEGER) AS year,
         {_TITLE_CASE_SQL.format(c="replace(geographic_name, ' County', '')")} AS county, population
  FROM census_raw)
SELECT t.year, t.county, t.total_Gallons_told, t.total_sales_dollars,
       coalesce(c.population, 0) AS population,
       CASE WHEN coalesce(c.population, 0) = 0 THEN 0.0 ELSE t.total_sales_dollars / c.population END AS sales_per_capita
FROM totals t LEFT JOIN census c ON t.year = c.year AND t.county = c.county
"""
STORE_AND_PRODUCT_ANALYSIS_SQL = """
SELECT year, month, store_name, category_name,
       sum(sale_dollars) AS total_sales_dollars, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold
FROM liquor_sales_data GROUP BY 1, 2, 3, 4
"""
PRICE_INFLATION_TRACKER_SQL = """
SELECT year, month, county, category_name,
       CASE WHEN sum(volume_sold_liters) = 0 OR sum(volume_sold_liters) IS NULL THEN 0.0
            ELSE sum(sale_dollars) / sum(volume_sold_liters) END AS average_price_per_liter
FROM liquor_sales_data GROUP BY 1, 2, 3, 4
"""
