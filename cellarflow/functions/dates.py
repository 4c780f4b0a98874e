"""Date expressions: census year parsing and the recent-years window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted census year forms: YYYY, YYYY-MM-DD and YYYY-MM-DDThh:mm:ss[.fff].
CENSUS_YEAR_PATTERN = r"^\d{4}(-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?)?$"


def census_year_date(col: Column) -> Column:
    """The date a census year value names, NULL when it is missing or not an accepted form."""
    text = col.cast("string")
    return F.when(text.rlike(CENSUS_YEAR_PATTERN), text.try_cast("date"))


def parse_year(col: Column) -> Column:
    """Calendar year of a date-like value as a 32-bit integer, without any zone shift.

    A NULL or unreadable value raises at run time; callers that must fail before
    writing check :func:`census_year_date` first.
    """
    parsed = census_year_date(col)
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable census year: "), F.coalesce(col.cast("string"), F.lit("NULL")))),
    ).otherwise(F.year(parsed)).cast("int")


def year_start_cutoff(as_of: dt.date | str | None, years: int) -> Column:
    """1 January of year(as_of) - years + 1; ``as_of`` defaults to the run date.

    The result folds to a literal, so a ``date >= cutoff`` filter reaches the Parquet scan.
    """
    if years < 1:
        raise ValueError("years must be at least 1")
    if as_of is None:
        base = F.current_date()
    else:
        base = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))
    return F.make_date(F.year(base) - F.lit(years - 1), F.lit(1), F.lit(1))


def date_parts(col: Column) -> tuple[Column, Column]:
    """Year and month of a date."""
    return F.year(col).cast("int"), F.month(col).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to the whole UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_midnight(day: Column) -> Column:
    """The instant a calendar date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
