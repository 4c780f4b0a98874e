"""cellarflow: a PySpark library for a retail liquor sales and county census warehouse.

The library lands raw census and sales feeds (bronze), cleans and upserts them into
silver tables, and builds gold analytical tables, plus data-quality checks and a
set of analytical reports over the same tables. Every transformation is a function
from DataFrames to DataFrames built on the DataFrame API, so Catalyst plans it and
the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
