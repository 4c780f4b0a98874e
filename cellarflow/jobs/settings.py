"""Names and parameters a pipeline stage needs, checked before any read."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from cellarflow.plans.gold import COUNTY_SALES_SUMMARY, PRICE_INFLATION_TRACKER, STORE_AND_PRODUCT_ANALYSIS


@dataclass(frozen=True)
class TableNames:
    """Warehouse table names used by the stages."""

    census_bronze: str = "census_bronze"
    census_silver: str = "census_data"
    sales_silver: str = "liquor_sales_data"
    county_sales_summary: str = COUNTY_SALES_SUMMARY
    store_and_product_analysis: str = STORE_AND_PRODUCT_ANALYSIS
    price_inflation_tracker: str = PRICE_INFLATION_TRACKER

    def check(self) -> None:
        missing = [f.name for f in fields(self) if not getattr(self, f.name)]
        if missing:
            raise ValueError(f"missing table settings: {', '.join(missing)}")


@dataclass(frozen=True)
class Window:
    """The recent calendar-years window of the silver sales load."""

    as_of: dt.date | None = None
    years: int = 3

    def check(self) -> None:
        if self.years is None or self.years < 1:
            raise ValueError("years must be a whole number of at least 1")


def require(**settings) -> None:
    """Raise when any named setting is missing or empty."""
    missing = [name for name, value in settings.items() if value in (None, "")]
    if missing:
        raise ValueError(f"missing settings: {', '.join(sorted(missing))}")
