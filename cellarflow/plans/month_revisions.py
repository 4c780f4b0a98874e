"""How the fed total of a sale month changed as late lines and corrections arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.functions.dates import utc_date
from cellarflow.sources.feed import SALES_FEED_LANDING_SQL


def _month_number(date):
    return F.year(date) * 12 + F.month(date) - 1


def sales_month_revisions(lines: DataFrame) -> DataFrame:
    """Lines and dollars of each sale month as known at the end of it and of every later month.

    A version of a line counts from the month it arrives in until a later version arrives. It
    is added in the first of these months and taken off in the second, so the sums run over
    changes, not over every line in every month.
    """
    key = "invoice_and_item_number"
    arrived = lines.select(
        key, "feed_id", "sale_dollars", _month_number(F.col("date")).alias("sold"), _month_number(utc_date(F.col("received_at"))).alias("known")
    )
    last = arrived.agg(F.max("known")).first()[0]
    latest = arrived.groupBy(key, "known").agg(F.max("feed_id").alias("feed_id"), F.max_by(F.struct("sold", "sale_dollars"), "feed_id").alias("v"))
    by_key = Window.partitionBy(key).orderBy("known")
    versions = latest.withColumn("newest", F.max("feed_id").over(by_key)).where("feed_id = newest").withColumn("until", F.lead("known").over(by_key))
    spans = versions.select("v.*", F.greatest("known", "v.sold").alias("since"), "until").where("until is null or until > since")
    step = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))
    steps = spans.select("sold", "sale_dollars", F.explode(F.array(step("since", 1), step("until", -1))).alias("s")).select("sold", "sale_dollars", "s.*")
    changes = (
        steps.where(F.col("at") <= F.lit(last))
        .groupBy("sold", "at")
        .agg(F.sum("sign").alias("lines"), F.sum(F.col("sign") * F.col("sale_dollars")).alias("dollars"), F.sum(F.when(F.col("sale_dollars").isNotNull(), F.col("sign"))).alias("priced"))
    )
    months = changes.select("sold").distinct().select("sold", F.explode(F.sequence("sold", F.lit(last))).alias("at"))
    so_far = Window.partitionBy("sold").orderBy("at")
    known = months.join(changes, ["sold", "at"], "left").select("sold", "at", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "dollars", "priced")])
    return known.where("lines > 0").select(
        F.floor(F.col("sold") / 12).cast("int").alias("year"),
        (F.col("sold") % 12 + 1).cast("int").alias("month"),
        (F.col("at") - F.col("sold")).cast("int").alias("months_after"),
        "lines",
        F.when(F.col("priced") > 0, F.col("dollars")).alias("total_sales_dollars"),
    )


# Reference SQL (DuckDB dialect) that looks up every line in every month, used by the tests.
SALES_MONTH_REVISIONS_SQL = f"""
WITH l AS (SELECT *, year(date) * 12 + month(date) - 1 AS sold,
                  year(received_at AT TIME ZONE 'UTC') * 12 + month(received_at AT TIME ZONE 'UTC') - 1 AS known
           FROM ({SALES_FEED_LANDING_SQL})),
     m AS (SELECT unnest(range((SELECT min(least(sold, known)) FROM l), (SELECT max(known) + 1 FROM l))) AS seen),
     v AS (SELECT seen, arg_max(struct_pack(sold := sold, dollars := sale_dollars), feed_id) AS v
           FROM l JOIN m ON known <= seen GROUP BY seen, invoice_and_item_number)
SELECT CAST(v.sold // 12 AS INTEGER) AS year, CAST(v.sold % 12 + 1 AS INTEGER) AS month,
       CAST(seen - v.sold AS INTEGER) AS months_after, count(*) AS lines, sum(v.dollars) AS total_sales_dollars
FROM v WHERE seen >= v.sold GROUP BY 1, 2, 3
"""
