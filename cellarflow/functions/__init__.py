"""Column expressions shared by the cleaning, merge and analytics code."""

from cellarflow.functions.text import strip_literal, sentence_case, title_case, remove_county_suffix
from cellarflow.functions.dates import parse_year, year_start_cutoff, date_parts
from cellarflow.functions.numeric import zero_if_null, guarded_ratio, null_safe_ratio, fill_missing_label

__all__ = [
    "strip_literal",
    "sentence_case",
    "title_case",
    "remove_county_suffix",
    "parse_year",
    "year_start_cutoff",
    "date_parts",
    "zero_if_null",
    "guarded_ratio",
    "null_safe_ratio",
    "fill_missing_label",
]
