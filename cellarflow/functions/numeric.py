"""Null-aware numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label a missing sales county takes in the silver table.
MISSING_COUNTY = "NO DATA"


def fill_missing_label(col: Column, label: str = MISSING_COUNTY) -> Column:
    """Replace NULL by ``label``; empty text is left alone."""
    return F.coalesce(col, F.lit(label))


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """0 when the denominator is NULL or 0, else numerator / denominator (NULL numerator gives NULL)."""
    return F.when(F.coalesce(denominator, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )


def null_safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
