"""Reports over the clean census and its join with silver sales.

The census has one row per county and year, so it is small next to the sales; the
joins below still leave the broadcast decision to Spark's measured-size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.functions.text import remove_county_suffix, title_case
from cellarflow.plans.gold import county_year_totals
from cellarflow.plans.source_reports import single_population


def census_key_collisions(census: DataFrame) -> DataFrame:
    """County-years occurring more than once in the clean census, with their population spread."""
    grouped = census.groupBy("year", "county").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("population").alias("distinct_populations"),
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
    )
    return grouped.where(F.col("row_count") >= 2)


def census_population_growth(census: DataFrame) -> DataFrame:
    """Year-over-year population change per county (unambiguous county-years only carry a value)."""
    known = census.where(F.col("population").isNotNull())
    current = single_population(known)
    earlier = current.select(
        (F.col("year") + 1).alias("year"), "county", F.col("population").alias("previous_population")
    )
    joined = current.join(earlier, ["year", "county"], "left")
    change = F.col("population") - F.col("previous_population")
    return joined.select(
        "year",
        "county",
        "population",
        "previous_population",
        F.when(F.col("previous_population") != 0, change).cast("bigint").alias("change"),
        F.when(F.col("previous_population") != 0, change / F.col("previous_population") * 100.0).alias("pct_change"),
    )


def census_gap_interpolation(census: DataFrame) -> DataFrame:
    """Every year between a county's first and last known year, gaps filled by straight-line interpolation."""
    known = single_population(census.where(F.col("county").isNotNull())).where(F.col("population").isNotNull())
    spans = known.groupBy("county").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    years = spans.select("county", F.explode(F.sequence("y0", "y1")).alias("year"))
    filled = years.join(known, ["county", "year"], "left")
    by_year = Window.partitionBy("county").orderBy("year")
    before = by_year.rowsBetween(Window.unboundedPreceding, 0)
    after = by_year.rowsBetween(0, Window.unboundedFollowing)
    filled = (
        filled.withColumn("__y_before", F.last(F.when(F.col("population").isNotNull(), F.col("year")), True).over(before))
        .withColumn("__p_before", F.last("population", True).over(before))
        .withColumn("__y_after", F.first(F.when(F.col("population").isNotNull(), F.col("year")), True).over(after))
        .withColumn("__p_after", F.first("population", True).over(after))
    )
    # Whole numbers up to the one division, so that halves are exact before rounding.
    since, until = F.col("year") - F.col("__y_before"), F.col("__y_after") - F.col("year")
    line = (F.col("__p_before") * until + F.col("__p_after") * since) / (since + until)
    interpolated = F.col("population").isNull()
    return filled.select(
        "county",
        F.col("year").cast("int"),
        F.when(interpolated, F.round(line, 0)).otherwise(F.col("population")).cast("bigint").alias("population"),
        interpolated.alias("interpolated"),
    )


def census_revisions(old_census: DataFrame, new_census: DataFrame) -> DataFrame:
    """County-years whose population differs between two clean censuses: added, removed or revised."""
    old = single_population(old_census).select(
        "year", "county", F.col("population").alias("old_population"), F.lit(True).alias("__old")
    )
    new = single_population(new_census).select(
        F.col("year").alias("__n_year"),
        F.col("county").alias("__n_county"),
        F.col("population").alias("new_population"),
        F.lit(True).alias("__new"),
    )
    joined = old.join(
        new, (old["year"] == new["__n_year"]) & old["county"].eqNullSafe(new["__n_county"]), "full_outer"
    )
    status = F.when(F.col("__old").isNull(), "added").when(F.col("__new").isNull(), "removed").otherwise("revised")
    return joined.where(~F.col("old_population").eqNullSafe(F.col("new_population"))).select(
        F.coalesce("year", "__n_year").alias("year"),
        F.when(F.col("__old").isNotNull(), F.col("county")).otherwise(F.col("__n_county")).alias("county"),
        "old_population",
        "new_population",
        status.alias("status"),
    )


def county_name_mismatches(silver_sales: DataFrame, census_raw: DataFrame, clean_census: DataFrame) -> DataFrame:
    """Title-cased sales counties, whether the sentence-cased census has them, and whether a title-cased one would."""
    counties = silver_sales.where(F.col("county").isNotNull()).select(title_case(F.col("county")).alias("county")).distinct()
    sentence = clean_census.where(F.col("county").isNotNull()).select(F.col("county").alias("__s")).distinct()
    title = (
        census_raw.where(F.col("geographic_name").isNotNull())
        .select(title_case(remove_county_suffix(F.col("geographic_name"))).alias("__t"))
        .distinct()
    )
    joined = counties.join(sentence, counties["county"] == sentence["__s"], "left").join(
        title, counties["county"] == title["__t"], "left"
    )
    return joined.select(
        "county", F.col("__s").isNotNull().alias("matches_census"), F.col("__t").isNotNull().alias("matches_title_case")
    )


def sales_without_census(silver_sales: DataFrame, clean_census: DataFrame) -> DataFrame:
    """County-years with silver sales but no census row of equal year and county text."""
    totals = county_year_totals(silver_sales)
    keys = clean_census.select("year", "county")
    return totals.join(keys, ["year", "county"], "left_anti").select("year", "county", "total_sales_dollars")


# Reference SQL (DuckDB dialect, over tables registered under their own names), used by the tests.
_CLEAN_CENSUS_SQL = """
SELECT CAST(left(calendar_year, 4) AS INTEGER) AS year,
       upper(left(replace(geographic_name, ' County', ''), 1))
         || lower(substr(replace(geographic_name, ' County', ''), 2)) AS county, population
FROM census_raw
"""
CENSUS_KEY_COLLISIONS_SQL = f"""
SELECT year, county, count(*) AS row_count, count(DISTINCT population) AS distinct_populations,
       min(population) AS min_population, max(population) AS max_population
FROM ({_CLEAN_CENSUS_SQL}) GROUP BY 1, 2 HAVING count(*) >= 2
"""
CENSUS_POPULATION_GROWTH_SQL = f"""
WITH p AS (SELECT year, county, CASE WHEN count(DISTINCT population) = 1 THEN max(population) END AS population
           FROM ({_CLEAN_CENSUS_SQL}) WHERE population IS NOT NULL GROUP BY 1, 2)
SELECT c.year, c.county, c.population, p.population AS previous_population,
       CASE WHEN p.population <> 0 THEN c.population - p.population END AS change,
       CASE WHEN p.population <> 0 THEN (c.population - p.population) / p.population * 100 END AS pct_change
FROM p c LEFT JOIN p ON p.county = c.county AND p.year = c.year - 1
"""
SALES_WITHOUT_CENSUS_SQL = f"""
SELECT year, county, total_sales_dollars FROM (
  SELECT year, array_to_string(list_transform(string_split(county, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS county,
         sum(sale_dollars) AS total_sales_dollars
  FROM liquor_sales_data GROUP BY 1, 2) t
WHERE NOT EXISTS (SELECT 1 FROM ({_CLEAN_CENSUS_SQL}) c WHERE c.year = t.year AND c.county = t.county)
"""
COUNTY_NAME_MISMATCHES_SQL = f"""
WITH s AS (
  SELECT DISTINCT array_to_string(list_transform(string_split(county, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS county
  FROM liquor_sales_data WHERE county IS NOT NULL),
c AS (SELECT DISTINCT county FROM ({_CLEAN_CENSUS_SQL}) WHERE county IS NOT NULL),
t AS (SELECT DISTINCT array_to_string(list_transform(string_split(replace(geographic_name, ' County', ''), ' '),
                                                     lambda w: upper(w[1]) || lower(w[2:])), ' ') AS county
      FROM census_raw WHERE geographic_name IS NOT NULL)
SELECT s.county, s.county IN (SELECT county FROM c) AS matches_census, s.county IN (SELECT county FROM t) AS matches_title_case
FROM s
"""
_BEFORE = "PARTITION BY county ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_AFTER = "PARTITION BY county ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
CENSUS_GAP_INTERPOLATION_SQL = f"""
WITH k AS (SELECT county, year, max(population) AS population FROM ({_CLEAN_CENSUS_SQL})
           WHERE county IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT population) = 1),
s AS (SELECT county, min(year) AS y0, max(year) AS y1 FROM k GROUP BY 1),
y AS (SELECT county, unnest(range(y0, y1 + 1)) AS year FROM s),
f AS (SELECT y.county, y.year, k.population FROM y LEFT JOIN k USING (county, year)),
w AS (SELECT *,
        last_value(CASE WHEN population IS NOT NULL THEN year END IGNORE NULLS) OVER ({_BEFORE}) AS yb,
        last_value(population IGNORE NULLS) OVER ({_BEFORE}) AS pb,
        first_value(CASE WHEN population IS NOT NULL THEN year END IGNORE NULLS) OVER ({_AFTER}) AS ya,
        first_value(population IGNORE NULLS) OVER ({_AFTER}) AS pa
      FROM f)
SELECT county, CAST(year AS INTEGER) AS year,
       CASE WHEN population IS NULL
            THEN CAST(round(pb + (CAST(pa - pb AS DOUBLE) / (ya - yb)) * (year - yb)) AS BIGINT)
            ELSE population END AS population,
       population IS NULL AS interpolated
FROM w
"""


def _sentence_census(table: str) -> str:
    return _CLEAN_CENSUS_SQL.replace("FROM census_raw", f"FROM {table}")


def _single_population_sql(table: str) -> str:
    return f"""SELECT year, county, CASE WHEN count(DISTINCT population) = 1 THEN max(population) END AS population
               FROM ({_sentence_census(table)}) GROUP BY 1, 2"""


def census_revisions_sql(new_census_sql: str) -> str:
    """Reference SQL comparing the census landed from ``new_census_sql`` with census_raw."""
    return f"""
WITH census_new AS ({new_census_sql}),
po AS ({_single_population_sql('census_raw')}),
pn AS ({_single_population_sql('census_new')})
SELECT coalesce(po.year, pn.year) AS year,
       CASE WHEN po.year IS NOT NULL THEN po.county ELSE pn.county END AS county,
       po.population AS old_population, pn.population AS new_population,
       CASE WHEN po.year IS NULL THEN 'added' WHEN pn.year IS NULL THEN 'removed' ELSE 'revised' END AS status
FROM po FULL OUTER JOIN pn ON po.year = pn.year AND po.county IS NOT DISTINCT FROM pn.county
WHERE po.population IS DISTINCT FROM pn.population
"""
