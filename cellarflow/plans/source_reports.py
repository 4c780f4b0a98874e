"""Reports over the source sales table (one row per invoice line).

Every report aggregates first; windows and joins run on aggregated rows (per item
and day, per store and year, per category and year), so a store or county that
holds a large share of the lines only enlarges partial aggregates, never one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarflow.functions.numeric import null_safe_ratio
from cellarflow.functions.text import title_case
from cellarflow.operators.quality import split_by_repeats

# One US gallon in litres.
LITRES_PER_GALLON = 3.785411784


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("date").isNotNull())


def _year():
    return F.year("date").cast("int").alias("year")


def weekday_sales_profile(sales: DataFrame) -> DataFrame:
    """Lines and dollars per year and ISO weekday (1 Monday to 7 Sunday), with the weekday's share of the year."""
    by_day = _dated(sales).groupBy(_year(), (F.weekday("date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sale_dollars").cast("double").alias("dollars")
    )
    year_total = F.sum("dollars").over(Window.partitionBy("year"))
    return by_day.withColumn("share", null_safe_ratio(F.col("dollars"), year_total))


def bottle_size_mix(sales: DataFrame) -> DataFrame:
    """Bottles, litres and dollars per year and bottle size."""
    return _dated(sales).groupBy(_year(), "bottle_volume_ml").agg(
        F.sum("bottles_sold").cast("bigint").alias("bottles"),
        F.sum("volume_sold_liters").cast("double").alias("liters"),
        F.sum("sale_dollars").cast("double").alias("dollars"),
    )


def vendor_share_by_category(sales: DataFrame) -> DataFrame:
    """Each vendor's share of a category's yearly dollars (category code and vendor number)."""
    by_vendor = _dated(sales).groupBy(_year(), "category", "vendor_number").agg(
        F.sum("sale_dollars").cast("double").alias("vendor_dollars")
    )
    category_total = F.sum("vendor_dollars").over(Window.partitionBy("year", "category"))
    return by_vendor.withColumn("category_dollars", category_total).withColumn(
        "share", null_safe_ratio(F.col("vendor_dollars"), F.col("category_dollars"))
    )


def _priced(sales: DataFrame) -> DataFrame:
    return sales.where(
        F.col("item_number").isNotNull() & F.col("date").isNotNull() & F.col("state_bottle_retail").isNotNull()
    )


def item_latest_price(sales: DataFrame) -> DataFrame:
    """Per item: its latest sale date, the highest retail price that day and how many prices it had."""
    daily = _priced(sales).groupBy("item_number", "date").agg(
        F.max("state_bottle_retail").alias("retail"),
        F.count_distinct("state_bottle_retail").alias("prices"),
    )
    latest = daily.groupBy("item_number").agg(F.max_by(F.struct("date", "retail", "prices"), F.col("date")).alias("l"))
    return latest.select(
        "item_number",
        F.col("l.date").alias("latest_date"),
        F.col("l.retail").cast("double").alias("latest_retail"),
        F.col("l.prices").cast("bigint").alias("prices_on_latest_date"),
    )


def item_price_changes(sales: DataFrame) -> DataFrame:
    """Every item and date whose daily price (highest retail) differs from the item's previous sale date."""
    daily = _priced(sales).groupBy("item_number", "date").agg(F.max("state_bottle_retail").alias("new_price"))
    w = Window.partitionBy("item_number").orderBy("date")
    with_prev = daily.withColumn("previous_date", F.lag("date").over(w)).withColumn(
        "previous_price", F.lag("new_price").over(w)
    )
    return with_prev.where(F.col("previous_date").isNotNull() & (F.col("new_price") != F.col("previous_price"))).select(
        "item_number", "date", "previous_date", F.col("previous_price").cast("double"), F.col("new_price").cast("double")
    )


def store_activity_span(sales: DataFrame) -> DataFrame:
    """First and last sale date, active days, lines and distinct names of each store number."""
    return (
        _dated(sales)
        .where(F.col("store_number").isNotNull())
        .groupBy("store_number")
        .agg(
            F.min("date").alias("first_sale_date"),
            F.max("date").alias("last_sale_date"),
            F.count_distinct("date").alias("active_days"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("store_name").alias("store_names"),
        )
    )


def store_churn_by_year(sales: DataFrame) -> DataFrame:
    """Stores active, newly active and lost (active the year before, not this year) per year."""
    dated = _dated(sales)
    years = dated.select(_year()).distinct()
    store_years = dated.where(F.col("store_number").isNotNull()).select("store_number", _year()).distinct()
    first = store_years.groupBy("store_number").agg(F.min("year").alias("first_year"))
    active = store_years.join(first, "store_number").groupBy("year").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("year") == F.col("first_year")).alias("new")
    )
    following = store_years.select("store_number", (F.col("year") + 1).alias("year"))
    lost = following.join(store_years, ["store_number", "year"], "left_anti").groupBy("year").agg(
        F.count(F.lit(1)).alias("lost")
    )
    return (
        years.join(active, "year", "left")
        .join(lost, "year", "left")
        .select(
            "year",
            F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
            F.coalesce("new", F.lit(0)).cast("bigint").alias("new"),
            F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"),
        )
    )


def _price_lines(sales: DataFrame) -> DataFrame:
    return sales.where(
        F.col("date").isNotNull()
        & F.col("category").isNotNull()
        & (F.col("sale_dollars") > 0)
        & (F.col("volume_sold_liters") > 0)
    ).withColumn("price_per_liter", (F.col("sale_dollars") / F.col("volume_sold_liters")).cast("double"))


def exact_group_median(values: DataFrame, keys: list[str], value: str, buckets: int = 200) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    No group is ever sorted whole in one task, so a group holding a large share of the
    rows stays cheap: values are counted per distinct value, approximate quantiles cut
    each group into ``buckets`` ranges, per-range counts locate the ranges holding the
    two middle ranks, and only the distinct values of those ranges are ranked exactly.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    cuts = [i / buckets for i in range(1, buckets)]
    cut_points = F.percentile_approx(value, cuts, 10 * buckets) if cuts else F.array().cast("array<double>")
    edges = values.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        cut_points.alias("__edges"), F.count(F.lit(1)).alias("__total")
    )
    bucket = F.size(F.filter(F.col("__edges"), lambda e: e < F.col(value)))
    placed = counted.join(edges, keys).withColumn("__bucket", bucket)
    lower_rank = F.floor((F.col("__total") + 1) / 2)
    upper_rank = F.floor(F.col("__total") / 2) + 1

    per_bucket = placed.groupBy(*keys, "__bucket", "__total").agg(F.sum("__n").alias("__bn"))
    by_bucket = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("__bupto", F.sum("__bn").over(by_bucket))

    def holds(rank):
        return (F.col("__bupto") - F.col("__bn") < rank) & (F.col("__bupto") >= rank)

    wanted = per_bucket.where(holds(lower_rank) | holds(upper_rank)).select(
        *keys, "__bucket", (F.col("__bupto") - F.col("__bn")).alias("__before")
    )

    candidates = placed.join(wanted, [*keys, "__bucket"])
    within = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = candidates.withColumn("__upto", F.col("__before") + F.sum("__n").over(within))
    start = F.col("__upto") - F.col("__n") + 1
    hits = ranked.select(
        *keys,
        F.when((start <= lower_rank) & (F.col("__upto") >= lower_rank), F.col(value)).alias("__lo"),
        F.when((start <= upper_rank) & (F.col("__upto") >= upper_rank), F.col(value)).alias("__hi"),
    )
    return hits.groupBy(*keys).agg(((F.max("__lo") + F.max("__hi")) / 2.0).alias("median"))


def price_outlier_lines(sales: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines whose price per litre is above ``factor`` times, or below 1/``factor`` of, their category-year median."""
    lines = _price_lines(sales).withColumn("year", F.year("date").cast("int"))
    medians = exact_group_median(lines.select("category", "year", "price_per_liter"), ["category", "year"], "price_per_liter")
    joined = lines.join(medians.withColumnRenamed("median", "median_price"), ["category", "year"])
    far = (F.col("price_per_liter") > factor * F.col("median_price")) | (F.col("price_per_liter") < F.col("median_price") / factor)
    return joined.where(far).select("invoice_and_item_number", "year", "category", "price_per_liter", "median_price")


def volume_unit_consistency(sales: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per year: lines with both volumes, those whose gallons disagree with litres, and the largest difference."""
    checked = sales.where(
        F.col("date").isNotNull() & F.col("volume_sold_liters").isNotNull() & F.col("volume_sold_gallons").isNotNull()
    )
    diff = F.abs(F.col("volume_sold_gallons") - F.col("volume_sold_liters") / LITRES_PER_GALLON)
    return checked.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(diff > tolerance).alias("inconsistent_rows"),
        F.max(diff).cast("double").alias("max_abs_diff"),
    )


def sale_amount_consistency(sales: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per year: lines whose amount differs from bottles times retail price by more than the tolerance."""
    checked = sales.where(
        F.col("date").isNotNull()
        & F.col("sale_dollars").isNotNull()
        & F.col("bottles_sold").isNotNull()
        & F.col("state_bottle_retail").isNotNull()
    )
    diff = F.col("sale_dollars") - F.col("bottles_sold") * F.col("state_bottle_retail")
    bad = F.abs(diff) > tolerance
    return checked.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(bad).alias("inconsistent_rows"),
        F.coalesce(F.sum(F.when(bad, diff)), F.lit(0.0)).cast("double").alias("inconsistent_dollars"),
    )


def store_name_collisions(sales: DataFrame) -> DataFrame:
    """Store names used by two or more store numbers, with those numbers sorted and the name's line count."""
    named = sales.where(F.col("store_name").isNotNull())
    grouped = named.groupBy("store_name").agg(
        F.array_sort(F.collect_set("store_number")).alias("store_numbers"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return grouped.where(F.size("store_numbers") >= 2)


def sales_exact_dedup(sales: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL; text compares exactly)."""
    single, others = split_by_repeats(sales)
    return single.unionAll(others.dropDuplicates())


def county_store_density(sales: DataFrame, census_title_case: DataFrame) -> DataFrame:
    """Active store numbers per 10,000 residents by year and title-cased county."""
    active = (
        _dated(sales)
        .where(F.col("county").isNotNull())
        .groupBy(_year(), title_case(F.col("county")).alias("county"))
        .agg(F.count_distinct("store_number").alias("active_stores"))
    )
    population = single_population(census_title_case)
    joined = active.join(population, ["year", "county"], "left")
    per_10k = F.when(F.col("population") != 0, F.col("active_stores") * 10000.0 / F.col("population"))
    return joined.select("year", "county", "active_stores", "population", per_10k.alias("stores_per_10k"))


def single_population(census: DataFrame) -> DataFrame:
    """Per county-year: the population when its rows carry exactly one distinct non-NULL value, else NULL."""
    grouped = census.groupBy("year", "county").agg(
        F.count_distinct("population").alias("__values"), F.max("population").alias("__pop")
    )
    return grouped.select("year", "county", F.when(F.col("__values") == 1, F.col("__pop")).cast("bigint").alias("population"))


def category_name_backfill(sales: DataFrame) -> DataFrame:
    """Fill a missing category name from the most frequent name of the same category code (ties: smallest name)."""
    counts = (
        sales.where(F.col("category").isNotNull() & F.col("category_name").isNotNull())
        .groupBy("category", "category_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("category").agg(
        F.min_by("category_name", F.struct((-F.col("n")).alias("neg_n"), F.col("category_name"))).alias("filled_name")
    )
    missing = sales.where(F.col("category_name").isNull() & F.col("category").isNotNull()).select(
        "invoice_and_item_number", "category"
    )
    return missing.join(best, "category", "left").select("invoice_and_item_number", "category", "filled_name")


def approx_distinct_items_by_county(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct items per year and county, from mergeable HLL sketches (about 0.8% error)."""
    rows = sales.where(F.col("date").isNotNull() & F.col("item_number").isNotNull())
    return rows.groupBy(_year(), "county").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_number", lg_config_k)).cast("bigint").alias("approx_items")
    )


def approx_price_quantiles(sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate median and 90th percentile of price per litre per category code and year."""
    lines = _price_lines(sales)
    grouped = lines.groupBy("category", _year()).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price_per_liter", [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select("category", "year", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_items(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the most bottles per year.

    Totals are exact per item and year; memory per task stays bounded because the
    aggregation spills and the row-number filter keeps only ``k`` rows per year.
    """
    totals = (
        sales.where(F.col("date").isNotNull() & F.col("item_number").isNotNull())
        .groupBy(_year(), "item_number")
        .agg(F.sum("bottles_sold").alias("approx_bottles"))
        .where(F.col("approx_bottles").isNotNull())
    )
    w = Window.partitionBy("year").orderBy(F.col("approx_bottles").desc(), F.col("item_number"))
    return (
        totals.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= k)
        .select("year", "item_number", F.col("approx_bottles").cast("bigint"))
    )


# File and place of a stored row, which tell exact repeats apart. Reading them costs no column.
STORED_AT = ("_metadata.file_name", "_metadata.row_index")


def sampled_sales_totals(
    sales: DataFrame, fraction: float = 0.01, seed: int = 42, row_id: Sequence[str] | None = None
) -> DataFrame:
    """Yearly dollars per county estimated from a random sample of dated lines.

    A hash of the seed and the columns ``row_id`` decides on each line, so a seed keeps the same
    lines however Spark splits the table. For tables read from Parquet files, ``STORED_AT`` draws
    every row independently. By default the whole line is hashed, which reads all columns and
    keeps or leaves out exact repeats together.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    identity = [F.col(c) for c in row_id or [f"`{c}`" for c in sales.columns]]
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(2**53))
    sample = _dated(sales).where(drawn < fraction)
    return sample.groupBy(_year(), "county").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("sale_dollars"), F.lit(0.0)) / fraction).cast("double").alias("est_dollars"),
    )


# Reference SQL (DuckDB dialect, over tables registered under their own names), used by the tests.
WEEKDAY_SALES_PROFILE_SQL = """
SELECT year, weekday, lines, dollars,
       CASE WHEN sum(dollars) OVER (PARTITION BY year) <> 0 THEN dollars / sum(dollars) OVER (PARTITION BY year) END AS share
FROM (SELECT CAST(year(date) AS INTEGER) AS year, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS lines,
             sum(sale_dollars) AS dollars FROM liquor_sales WHERE date IS NOT NULL GROUP BY 1, 2)
"""
BOTTLE_SIZE_MIX_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, bottle_volume_ml, CAST(sum(bottles_sold) AS BIGINT) AS bottles,
       sum(volume_sold_liters) AS liters, sum(sale_dollars) AS dollars
FROM liquor_sales WHERE date IS NOT NULL GROUP BY 1, 2
"""
VENDOR_SHARE_BY_CATEGORY_SQL = """
SELECT year, category, vendor_number, vendor_dollars, category_dollars,
       CASE WHEN category_dollars <> 0 THEN vendor_dollars / category_dollars END AS share
FROM (SELECT *, sum(vendor_dollars) OVER (PARTITION BY year, category) AS category_dollars
      FROM (SELECT CAST(year(date) AS INTEGER) AS year, category, vendor_number, sum(sale_dollars) AS vendor_dollars
            FROM liquor_sales WHERE date IS NOT NULL GROUP BY 1, 2, 3))
"""
STORE_ACTIVITY_SPAN_SQL = """
SELECT store_number, min(date) AS first_sale_date, max(date) AS last_sale_date, count(DISTINCT date) AS active_days,
       count(*) AS lines, count(DISTINCT store_name) AS store_names
FROM liquor_sales WHERE date IS NOT NULL AND store_number IS NOT NULL GROUP BY 1
"""
VOLUME_UNIT_CONSISTENCY_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS checked_rows,
       count(*) FILTER (WHERE abs(volume_sold_gallons - volume_sold_liters / 3.785411784) > 0.01) AS inconsistent_rows,
       max(abs(volume_sold_gallons - volume_sold_liters / 3.785411784)) AS max_abs_diff
FROM liquor_sales WHERE date IS NOT NULL AND volume_sold_liters IS NOT NULL AND volume_sold_gallons IS NOT NULL GROUP BY 1
"""
SALE_AMOUNT_CONSISTENCY_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS checked_rows,
       count(*) FILTER (WHERE abs(sale_dollars - bottles_sold * state_bottle_retail) > 0.01) AS inconsistent_rows,
       coalesce(sum(sale_dollars - bottles_sold * state_bottle_retail)
                FILTER (WHERE abs(sale_dollars - bottles_sold * state_bottle_retail) > 0.01), 0.0) AS inconsistent_dollars
FROM liquor_sales
WHERE date IS NOT NULL AND sale_dollars IS NOT NULL AND bottles_sold IS NOT NULL AND state_bottle_retail IS NOT NULL
GROUP BY 1
"""
STORE_CHURN_BY_YEAR_SQL = """
WITH sy AS (SELECT DISTINCT store_number, CAST(year(date) AS INTEGER) AS year FROM liquor_sales
            WHERE date IS NOT NULL AND store_number IS NOT NULL),
     first AS (SELECT store_number, min(year) AS first_year FROM sy GROUP BY 1),
     years AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM liquor_sales WHERE date IS NOT NULL)
SELECT y.year,
       (SELECT count(*) FROM sy WHERE sy.year = y.year) AS active,
       (SELECT count(*) FROM first f WHERE f.first_year = y.year) AS new,
       (SELECT count(*) FROM sy p WHERE p.year = y.year - 1
          AND NOT EXISTS (SELECT 1 FROM sy c WHERE c.store_number = p.store_number AND c.year = y.year)) AS lost
FROM years y
"""
ITEM_LATEST_PRICE_SQL = """
WITH daily AS (SELECT item_number, date, max(state_bottle_retail) AS retail, count(DISTINCT state_bottle_retail) AS prices
               FROM liquor_sales WHERE item_number IS NOT NULL AND date IS NOT NULL AND state_bottle_retail IS NOT NULL
               GROUP BY 1, 2)
SELECT item_number, date AS latest_date, retail AS latest_retail, prices AS prices_on_latest_date
FROM (SELECT *, row_number() OVER (PARTITION BY item_number ORDER BY date DESC) AS rn FROM daily) WHERE rn = 1
"""
ITEM_PRICE_CHANGES_SQL = """
WITH daily AS (SELECT item_number, date, max(state_bottle_retail) AS new_price
               FROM liquor_sales WHERE item_number IS NOT NULL AND date IS NOT NULL AND state_bottle_retail IS NOT NULL
               GROUP BY 1, 2),
     w AS (SELECT *, lag(date) OVER (PARTITION BY item_number ORDER BY date) AS previous_date,
                  lag(new_price) OVER (PARTITION BY item_number ORDER BY date) AS previous_price FROM daily)
SELECT item_number, date, previous_date, previous_price, new_price FROM w
WHERE previous_date IS NOT NULL AND new_price <> previous_price
"""
STORE_NAME_COLLISIONS_SQL = """
SELECT * FROM (
  SELECT store_name, list_sort(list(DISTINCT store_number) FILTER (WHERE store_number IS NOT NULL)) AS store_numbers,
         count(*) AS row_count
  FROM liquor_sales WHERE store_name IS NOT NULL GROUP BY store_name)
WHERE len(store_numbers) >= 2
"""
SALES_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM liquor_sales"
COUNTY_STORE_DENSITY_SQL = """
WITH active AS (
  SELECT CAST(year(date) AS INTEGER) AS year,
         array_to_string(list_transform(string_split(county, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS county,
         count(DISTINCT store_number) AS active_stores
  FROM liquor_sales WHERE date IS NOT NULL AND county IS NOT NULL GROUP BY 1, 2),
census AS (
  SELECT CAST(left(calendar_year, 4) AS INTEGER) AS year,
         array_to_string(list_transform(string_split(replace(geographic_name, ' County', ''), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS county,
         CASE WHEN count(DISTINCT population) = 1 THEN max(population) END AS population
  FROM census_raw GROUP BY 1, 2)
SELECT a.year, a.county, a.active_stores, c.population,
       CASE WHEN c.population <> 0 THEN a.active_stores * 10000.0 / c.population END AS stores_per_10k
FROM active a LEFT JOIN census c ON a.year = c.year AND a.county = c.county
"""
APPROX_TOP_ITEMS_SQL = """
SELECT year, item_number, approx_bottles FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY approx_bottles DESC, item_number) AS rn FROM (
    SELECT CAST(year(date) AS INTEGER) AS year, item_number, CAST(sum(bottles_sold) AS BIGINT) AS approx_bottles
    FROM liquor_sales WHERE date IS NOT NULL AND item_number IS NOT NULL GROUP BY 1, 2)
  WHERE approx_bottles IS NOT NULL)
WHERE rn <= 20
"""
PRICE_OUTLIER_LINES_SQL = """
WITH l AS (
  SELECT invoice_and_item_number, CAST(year(date) AS INTEGER) AS year, category,
         sale_dollars / volume_sold_liters AS price_per_liter
  FROM liquor_sales
  WHERE date IS NOT NULL AND category IS NOT NULL AND sale_dollars > 0 AND volume_sold_liters > 0),
m AS (SELECT category, year, median(price_per_liter) AS median_price FROM l GROUP BY 1, 2)
SELECT l.invoice_and_item_number, l.year, l.category, l.price_per_liter, m.median_price
FROM l JOIN m USING (category, year)
WHERE l.price_per_liter > 3 * m.median_price OR l.price_per_liter < m.median_price / 3
"""
CATEGORY_NAME_BACKFILL_SQL = """
WITH c AS (SELECT category, category_name, count(*) AS n FROM liquor_sales
           WHERE category IS NOT NULL AND category_name IS NOT NULL GROUP BY 1, 2),
b AS (SELECT category, category_name AS filled_name FROM (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, category_name) AS rn FROM c) WHERE rn = 1)
SELECT s.invoice_and_item_number, s.category, b.filled_name
FROM liquor_sales s LEFT JOIN b USING (category)
WHERE s.category_name IS NULL AND s.category IS NOT NULL
"""
