"""Text expressions for county names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal the census appends to every county name ("Red Oak County").
COUNTY_SUFFIX = " County"


def strip_literal(col: Column, literal: str) -> Column:
    """Remove every case-sensitive occurrence of ``literal``, wherever it occurs."""
    return F.replace(col, F.lit(literal), F.lit(""))


def remove_county_suffix(col: Column) -> Column:
    return strip_literal(col, COUNTY_SUFFIX)


def sentence_case(col: Column) -> Column:
    """First character upper case, every other character lower case; NULL stays NULL."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substr(col, F.lit(2))))


def title_case(col: Column) -> Column:
    """Capitalise each space-separated word; hyphens and apostrophes do not split words."""
    return F.initcap(col)
