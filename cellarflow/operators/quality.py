"""Data-quality checks that accept any table.

Missing values, negatives and the row count come from one aggregation pass with
map-side partial aggregation. For duplicate rows, only a hash of each row is shuffled; rows
whose hash occurs more than once are then compared by all their columns.
Only the small per-column results ever reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarflow.config import shared_dir

FLOAT_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Repeated rows are marked by the bits of so many words, which are broadcast.
MOST_BROADCAST = 2_000_000
# One task counts about so many hashes. Nearly all differ, so its memory grows with their number.
HASHES_EACH = 250_000

# Check names, in the order the report lists them.
NULL_VALUES = "NULL_VALUES"
NEGATIVE_VALUES = "NEGATIVE_VALUES"
DUPLICATES = "DUPLICATES"
EMPTY_TABLE = "EMPTY_TABLE"


class DuplicateRowsError(ValueError):
    """The table holds whole-row duplicates."""


def missing_count(field: T.StructField) -> Column:
    """Rows without a value; counting those with one is cheaper than testing each."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, FLOAT_TYPES):
        c = F.nanvl(c, F.lit(None).cast(field.dataType))
    return F.count(F.lit(1)) - F.count(c)


def _comparable(field: T.StructField) -> Column:
    """A column value where NaN equals NULL, -0.0 equals 0.0, and maps compare by their sorted entries."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, FLOAT_TYPES):
        zeroed = F.when(c == 0, F.lit(0.0).cast(field.dataType)).otherwise(c)
        return F.nanvl(zeroed, F.lit(None).cast(field.dataType)).alias(field.name)
    if isinstance(field.dataType, T.MapType):
        return F.array_sort(F.map_entries(c)).alias(field.name)
    return c.alias(field.name)


def numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _column_counts(df: DataFrame, exprs: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregation pass, unpivoted to (column_name, value) rows with value above 0."""
    if not exprs:
        return df.sparkSession.createDataFrame([], f"column_name string, {value_name} bigint")
    names = list(exprs)
    aliases = [f"c{i}" for i in range(len(names))]
    wide = df.agg(*[exprs[n].alias(a) for n, a in zip(names, aliases)])
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(a).alias(value_name)) for n, a in zip(names, aliases)])
        ).alias("s")
    ).select("s.*")
    return stacked.where(F.col(value_name) > 0)


def dq_null_counts(df: DataFrame) -> DataFrame:
    """One row per column with missing values (NULL, or NaN in floating point): column_name, missing_count."""
    exprs = {f.name: missing_count(f) for f in df.schema.fields}
    return _column_counts(df, exprs, "missing_count")


def dq_negative_counts(df: DataFrame) -> DataFrame:
    """One row per numeric column with values below zero: column_name, negative_count."""
    exprs = {f.name: F.count_if(F.col(f"`{f.name}`") < 0) for f in numeric_fields(df)}
    return _column_counts(df, exprs, "negative_count")


def _hashable(kind: T.DataType) -> bool:
    if isinstance(kind, T.ArrayType):
        return _hashable(kind.elementType)
    if isinstance(kind, T.StructType):
        return all(_hashable(f.dataType) for f in kind.fields)
    return not isinstance(kind, (T.MapType, T.VariantType))


def split_by_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: those unlike all others, and those that may have an equal.

    Equal rows have equal hashes, so a row whose hash occurs once is unlike all others, and wide
    rows need no shuffle to find that out. Repeated hashes are marked in a table of 64 bits for
    each of ``MOST_BROADCAST`` words, so it stays small however many there are; a few rows whose
    mark is that of another hash are in the second part too.
    """
    shared_dir(df.sparkSession)
    hashed = F.xxhash64(F.lit(0), *[_comparable(f) for f in df.schema.fields if _hashable(f.dataType)])
    # Dealt out before grouping: grouping first within the tasks that read would hold all their hashes and save nothing.
    hashes = df.select(hashed.alias("_hash")).repartition(-(-df.count() // HASHES_EACH) or 1, "_hash")
    repeated = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    word, mark = F.pmod("_hash", F.lit(max(1, MOST_BROADCAST))), F.expr("shiftleft(1L, cast(shiftrightunsigned(_hash, 58) as int))")
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(mark).alias("_marks")).checkpoint()
    marked = (word == F.col("_word")) & (F.col("_marks").bitwiseAND(mark) != 0)
    part = lambda how: df.withColumn("_hash", hashed).join(F.broadcast(marks), marked, how).select(*[F.col(f"`{c}`") for c in df.columns])
    return part("left_anti"), part("left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row of each set of equal rows, equal as in ``dq_duplicate_rows``."""
    single, others = split_by_repeats(df)
    # Only columns that compare by another value than their own need a second one; rows are shuffled with both.
    own = [f.name for f in df.schema.fields if not isinstance(f.dataType, (*FLOAT_TYPES, T.MapType))]
    equal = {f"_equal{i}": _comparable(f) for i, f in enumerate(df.schema.fields) if f.name not in own}
    return single.unionAll(others.withColumns(equal).dropDuplicates([*own, *equal]).drop(*equal))


def row_repeats(df: DataFrame) -> DataFrame:
    """Each row that occurs more than once, with ``repeats``, how often beyond the first time."""
    # Grouped as one struct: the optimizer takes time exponential in the number of renamed columns under a hash of them all.
    equal = split_by_repeats(df)[1].select(F.struct(*[_comparable(f) for f in df.schema.fields]).alias("_equal"))
    counted = equal.groupBy("_equal").agg((F.count(F.lit(1)) - 1).alias("repeats")).select("_equal.*", "repeats")
    return counted.where(F.col("repeats") > 0)


def dq_duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name and the row count minus the number of distinct rows (NULL equals NULL, NaN equals NULL)."""
    total = row_repeats(df).agg(F.coalesce(F.sum("repeats"), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    return total.select(F.lit(table_name).alias("table_name"), "duplicate_rows")


def empty_message(row_count: Column) -> Column:
    return F.when(row_count == 0, F.lit("✗ EMPTY_TABLE: Table is empty")).otherwise(
        F.concat(F.lit("✓ EMPTY_TABLE: Table has "), row_count.cast("string"), F.lit(" rows"))
    )


def dq_empty_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count and a message saying whether the table is empty. Never fails."""
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.lit(table_name).alias("table_name"), "row_count", empty_message(F.col("row_count")).alias("message"))


def _format_counts(rows: list[tuple[str, int]]) -> str:
    return "{" + ", ".join(f"'{name}': {count}" for name, count in rows) + "}"


def quality_report(df: DataFrame, table_name: str) -> dict:
    """Run the four checks in order; raise :class:`DuplicateRowsError` when rows repeat.

    Returns the report as a dict with table_name, status, checks_performed and failures.
    """
    fields = df.schema.fields
    numeric = numeric_fields(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [missing_count(f).alias(f"m{i}") for i, f in enumerate(fields)]
    aggs += [F.count_if(F.col(f"`{f.name}`") < 0).alias(f"n{i}") for i, f in enumerate(numeric)]
    summary = df.agg(*aggs).collect()[0]
    row_count = int(summary["__rows"])
    missing = [(f.name, int(summary[f"m{i}"])) for i, f in enumerate(fields) if summary[f"m{i}"] > 0]
    negative = [(f.name, int(summary[f"n{i}"])) for i, f in enumerate(numeric) if summary[f"n{i}"] > 0]

    checks, failures = [], []
    if missing:
        checks.append(f"✗ {NULL_VALUES} (Severity: HIGH): {_format_counts(missing)}")
        failures.append(NULL_VALUES)
    else:
        checks.append(f"✓ {NULL_VALUES}: No null values found")
    if negative:
        checks.append(f"✗ {NEGATIVE_VALUES} (Severity: HIGH): {_format_counts(negative)}")
        failures.append(NEGATIVE_VALUES)
    else:
        checks.append(f"✓ {NEGATIVE_VALUES}: No negative values in numerical columns")

    duplicates = int(dq_duplicate_rows(df, table_name).collect()[0]["duplicate_rows"]) if row_count else 0
    if duplicates:
        raise DuplicateRowsError(f"Data quality check failed for {table_name}: {duplicates} duplicate rows found.")
    checks.append(f"✓ {DUPLICATES}: No duplicate records found")

    if row_count == 0:
        checks.append("✗ EMPTY_TABLE: Table is empty")
        failures.append(EMPTY_TABLE)
    else:
        checks.append(f"✓ EMPTY_TABLE: Table has {row_count} rows")
    return {
        "table_name": table_name,
        "status": "WARN" if failures else "PASS",
        "checks_performed": checks,
        "failures": failures,
    }


REPORT_SCHEMA = "table_name string, status string, checks_performed array<string>, failures array<string>"


def report_frame(spark, reports: list[dict]) -> DataFrame:
    """Quality reports as a DataFrame, one row each."""
    return spark.createDataFrame(
        [(r["table_name"], r["status"], r["checks_performed"], r["failures"]) for r in reports], REPORT_SCHEMA
    )


def dq_validate(df: DataFrame, table_name: str) -> DataFrame:
    """The one-row quality report of a table; raises when rows are duplicated."""
    return report_frame(df.sparkSession, [quality_report(df, table_name)])


# Reference SQL (DuckDB dialect) for the checks over the source sales table, used by the tests.
DQ_DUPLICATE_ROWS_SQL = """
SELECT 'liquor_sales' AS table_name,
       (SELECT count(*) FROM liquor_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM liquor_sales)) AS duplicate_rows
"""
DQ_EMPTY_TABLE_SQL = """
SELECT 'liquor_sales' AS table_name, count(*) AS row_count,
       CASE WHEN count(*) = 0 THEN '✗ EMPTY_TABLE: Table is empty'
            ELSE '✓ EMPTY_TABLE: Table has ' || CAST(count(*) AS VARCHAR) || ' rows' END AS message
FROM liquor_sales
"""

# Columns of the source sales table, and which of them are floating point or numeric,
# for the reference SQL of the per-column checks below.
SOURCE_SALES_COLUMNS = (
    "invoice_and_item_number", "date", "store_number", "store_name", "address", "city", "zip_code",
    "store_location", "county_number", "county", "category", "category_name", "vendor_number",
    "vendor_name", "item_number", "item_description", "pack", "bottle_volume_ml", "state_bottle_cost",
    "state_bottle_retail", "bottles_sold", "sale_dollars", "volume_sold_liters", "volume_sold_gallons",
)
SOURCE_SALES_FLOATS = ("state_bottle_cost", "state_bottle_retail", "sale_dollars", "volume_sold_liters", "volume_sold_gallons")
SOURCE_SALES_NUMERIC = ("pack", "bottle_volume_ml", "bottles_sold", *SOURCE_SALES_FLOATS)

DQ_NULL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in SOURCE_SALES_FLOATS else "")
    + ") AS missing_count FROM liquor_sales"
    for c in SOURCE_SALES_COLUMNS
) + ") WHERE missing_count > 0"
DQ_NEGATIVE_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS negative_count FROM liquor_sales"
    for c in SOURCE_SALES_NUMERIC
) + ") WHERE negative_count > 0"
