"""Comparisons between the recent source sales and the silver sales table, ahead of a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.operators.cleaning import SALES_KEY


def invoice_key_conflicts(source: DataFrame, target: DataFrame, key: str = SALES_KEY) -> DataFrame:
    """Keys repeated in the cleaned source, their distinct versions, target rows, and whether they break a merge."""
    repeated = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in source.columns])).alias("distinct_versions"),
        )
        .where(F.col("source_rows") >= 2)
    )
    in_target = target.groupBy(key).agg(F.count(F.lit(1)).alias("target_rows"))
    joined = repeated.join(in_target, key, "left")
    target_rows = F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint")
    return joined.select(key, "source_rows", "distinct_versions", target_rows.alias("target_rows"), (target_rows > 0).alias("breaks_merge"))


def silver_source_reconciliation(source: DataFrame, silver: DataFrame, key: str = SALES_KEY) -> DataFrame:
    """Key counts per status: only_silver, only_source, same (equal sets of distinct rows) and different."""
    columns = silver.columns
    tagged = (
        source.select(*columns).where(F.col(key).isNotNull()).distinct().withColumn("__src", F.lit(1))
        .withColumn("__slv", F.lit(0))
        .unionByName(silver.where(F.col(key).isNotNull()).distinct().withColumn("__src", F.lit(0)).withColumn("__slv", F.lit(1)))
    )
    rows = tagged.groupBy(*columns).agg(F.max("__src").alias("in_src"), F.max("__slv").alias("in_slv"))
    per_key = rows.groupBy(key).agg(
        F.max("in_src").alias("has_src"),
        F.max("in_slv").alias("has_slv"),
        F.min(F.col("in_src") * F.col("in_slv")).alias("all_both"),
    )
    status = (
        F.when(F.col("has_src") == 0, "only_silver")
        .when(F.col("has_slv") == 0, "only_source")
        .when(F.col("all_both") == 1, "same")
        .otherwise("different")
    )
    counted = per_key.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("key_count"))
    statuses = source.sparkSession.createDataFrame(
        [(s,) for s in ("only_silver", "only_source", "same", "different")], "status string"
    )
    return statuses.join(counted, "status", "left").select(
        "status", F.coalesce("key_count", F.lit(0)).cast("bigint").alias("key_count")
    )


# Reference SQL (DuckDB dialect) over the cleaned recent source and the silver table, used by the tests.
_SOURCE_SQL = """
SELECT invoice_and_item_number, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       coalesce(county, 'NO DATA') AS county, store_name, category_name, volume_sold_liters,
       volume_sold_gallons, sale_dollars, bottles_sold
FROM liquor_sales WHERE date >= make_date(CAST(year(current_date) AS INTEGER) - 2, 1, 1)
"""
INVOICE_KEY_CONFLICTS_SQL = f"""
WITH s AS ({_SOURCE_SQL}),
rep AS (SELECT invoice_and_item_number, count(*) AS source_rows FROM s
        WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
ver AS (SELECT invoice_and_item_number, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM s) GROUP BY 1),
tgt AS (SELECT invoice_and_item_number, count(*) AS target_rows FROM liquor_sales_data GROUP BY 1)
SELECT rep.invoice_and_item_number, rep.source_rows, ver.distinct_versions, coalesce(tgt.target_rows, 0) AS target_rows,
       coalesce(tgt.target_rows, 0) > 0 AS breaks_merge
FROM rep JOIN ver USING (invoice_and_item_number) LEFT JOIN tgt USING (invoice_and_item_number)
"""
_OTHER = ("date", "year", "month", "county", "store_name", "category_name", "volume_sold_liters",
          "volume_sold_gallons", "sale_dollars", "bottles_sold")
MERGE_CHANGE_SUMMARY_SQL = f"""
WITH s AS (SELECT *, 1 AS __s FROM ({_SOURCE_SQL})),
j AS (
  SELECT CASE WHEN s.__s IS NULL THEN 'kept'
              WHEN t.invoice_and_item_number IS NULL THEN 'inserted'
              WHEN {' AND '.join(f't.{c} IS NOT DISTINCT FROM s.{c}' for c in _OTHER)} THEN 'same'
              ELSE 'changed' END AS action
  FROM liquor_sales_data t FULL OUTER JOIN s ON t.invoice_and_item_number = s.invoice_and_item_number),
a AS (SELECT unnest(['changed', 'same', 'kept', 'inserted']) AS action)
SELECT a.action, (SELECT count(*) FROM j WHERE j.action = a.action) AS row_count FROM a
"""
SILVER_SOURCE_RECONCILIATION_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({_SOURCE_SQL}) WHERE invoice_and_item_number IS NOT NULL),
t AS (SELECT DISTINCT * FROM liquor_sales_data WHERE invoice_and_item_number IS NOT NULL),
u AS (SELECT *, 1 AS in_s, 0 AS in_t FROM s UNION ALL SELECT *, 0, 1 FROM t),
r AS (SELECT invoice_and_item_number, {', '.join(_OTHER)}, max(in_s) AS in_s, max(in_t) AS in_t FROM u
      GROUP BY invoice_and_item_number, {', '.join(_OTHER)}),
k AS (SELECT invoice_and_item_number,
             CASE WHEN max(in_s) = 0 THEN 'only_silver' WHEN max(in_t) = 0 THEN 'only_source'
                  WHEN min(in_s * in_t) = 1 THEN 'same' ELSE 'different' END AS status
      FROM r GROUP BY 1),
a AS (SELECT unnest(['only_silver', 'only_source', 'same', 'different']) AS status)
SELECT a.status, (SELECT count(*) FROM k WHERE k.status = a.status) AS key_count FROM a
"""
