"""Cleaning of the raw census and of the source sales into their silver shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.functions.dates import census_year_date, parse_year, year_start_cutoff
from cellarflow.functions.numeric import fill_missing_label
from cellarflow.functions.text import remove_county_suffix, sentence_case, title_case

CENSUS_RENAMES = {"calendar_year": "year", "geographic_name": "county"}

# Columns of the silver sales table, in order.
SILVER_SALES_COLUMNS = (
    "invoice_and_item_number",
    "date",
    "year",
    "month",
    "county",
    "store_name",
    "category_name",
    "volume_sold_liters",
    "volume_sold_gallons",
    "sale_dollars",
    "bottles_sold",
)
SALES_KEY = "invoice_and_item_number"


def census_county(geographic_name, county_case: str = "sentence"):
    """County name as the census side of the county join uses it.

    ``"sentence"`` gives 'Red oak' (the silver census table); ``"title"`` gives
    'Red Oak', which matches the title-cased sales county.
    """
    stripped = remove_county_suffix(geographic_name)
    if county_case == "sentence":
        return sentence_case(stripped)
    if county_case == "title":
        return title_case(stripped)
    raise ValueError(f"unknown county_case {county_case!r}")


def clean_census(raw: DataFrame, county_case: str = "sentence") -> DataFrame:
    """Rename, recase the county and parse the year; no row is dropped and other columns pass through."""
    df = raw.withColumnsRenamed(CENSUS_RENAMES)
    return df.withColumns({"county": census_county(F.col("county"), county_case), "year": parse_year(F.col("year"))})


def unreadable_census_years(raw: DataFrame) -> DataFrame:
    """Raw census rows whose year is NULL or not an accepted form."""
    return raw.where(census_year_date(F.col("calendar_year")).isNull())


def is_recent(as_of: dt.date | str | None = None, years: int = 3) -> Column:
    """Whether ``date`` is on or after 1 January of year(as_of) - years + 1."""
    return F.col("date") >= year_start_cutoff(as_of, years)


def recent_window(sales: DataFrame, as_of: dt.date | str | None = None, years: int = 3) -> DataFrame:
    """Rows dated on or after 1 January of year(as_of) - years + 1; no upper bound, NULL dates drop."""
    return sales.where(is_recent(as_of, years))


def to_silver_sales(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project sale lines onto the silver sales columns: date parts and a labelled missing county; ``keep`` follow them."""
    return sales.select(
        SALES_KEY,
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        fill_missing_label(F.col("county")).alias("county"),
        "store_name",
        "category_name",
        F.col("volume_sold_liters").cast("double").alias("volume_sold_liters"),
        F.col("volume_sold_gallons").cast("double").alias("volume_sold_gallons"),
        F.col("sale_dollars").cast("double").alias("sale_dollars"),
        F.col("bottles_sold").cast("bigint").alias("bottles_sold"),
        *keep,
    )


def clean_sales(sales: DataFrame, as_of: dt.date | str | None = None, years: int = 3) -> DataFrame:
    """The kept, cleaned recent source rows: the source of every silver sales load."""
    return to_silver_sales(recent_window(sales, as_of, years))


def sales_since(sales: DataFrame, since: dt.date | str) -> DataFrame:
    """Cleaned source rows dated on or after ``since`` (no calendar-year window)."""
    day = since if isinstance(since, dt.date) else dt.date.fromisoformat(str(since))
    return to_silver_sales(sales.where(F.col("date") >= F.lit(day)))


def newest_first(sales: DataFrame) -> DataFrame:
    """Order by date, then invoice key, both descending (a global range-partitioned sort)."""
    return sales.orderBy(F.col("date").desc(), F.col(SALES_KEY).desc())


# Reference SQL (DuckDB dialect) for the recent window and the cleaned silver rows, used by the tests.
RECENT_SALES_WINDOW_SQL = """
SELECT * FROM liquor_sales WHERE date >= make_date(CAST(year(current_date) AS INTEGER) - 2, 1, 1)
"""
SILVER_SALES_INITIAL_LOAD_SQL = """
SELECT invoice_and_item_number, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       coalesce(county, 'NO DATA') AS county, store_name, category_name, volume_sold_liters,
       volume_sold_gallons, sale_dollars, bottles_sold
FROM liquor_sales WHERE date >= make_date(CAST(year(current_date) AS INTEGER) - 2, 1, 1)
"""
