"""Learned reports: category imputation, county sales forecasts, store profiles and store-day anomalies.

Each is built from aggregations and joins on the DataFrame API, except store profiles,
which fit Spark ML's distributed k-means; nothing is collected but the small set of
category codes that names the profile features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.functions.text import title_case

# --- category imputation ------------------------------------------------------------


def _mode(labeled: DataFrame, keys: list[str], label: str, out: str) -> DataFrame:
    """Most frequent ``label`` per key (ties to the smallest label), from labeled rows."""
    counts = labeled.where(F.col(label).isNotNull()).groupBy(*keys, label).agg(F.count(F.lit(1)).alias("__n"))
    for k in keys:
        counts = counts.where(F.col(k).isNotNull())
    return counts.groupBy(*keys).agg(F.min_by(label, F.struct((-F.col("__n")).alias("n"), F.col(label))).alias(out))


def _tokens(col):
    return F.array_distinct(F.split(F.upper(F.trim(col)), r"[^A-Z0-9]+"))


def category_imputation(sales: DataFrame, key: str = "invoice_and_item_number") -> DataFrame:
    """Predict category_name for source lines that lack one, from lines that have one.

    Evidence is used in order: the item's most frequent name, the category code's, and
    otherwise a vote of the description's words, each word weighted by how often it
    appears with each name. ``method`` says which one decided.
    """
    labeled = sales.where(F.col("category_name").isNotNull())
    by_item = _mode(labeled, ["item_number"], "category_name", "by_item")
    by_code = _mode(labeled, ["category"], "category_name", "by_code")
    word_counts = (
        labeled.select(F.explode(_tokens(F.col("item_description"))).alias("word"), "category_name")
        .where(F.length("word") > 0)
        .groupBy("word", "category_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    word_totals = word_counts.groupBy("word").agg(F.sum("n").alias("total"))
    word_weights = word_counts.join(word_totals, "word").select(
        "word", "category_name", (F.col("n") / F.col("total")).alias("weight")
    )
    missing = sales.where(F.col("category_name").isNull()).select(key, "item_number", "category", "item_description")
    # Words vote per distinct description, so equal descriptions get one prediction.
    descriptions = missing.where(F.col("item_description").isNotNull()).select("item_description").distinct()
    votes = (
        descriptions.select("item_description", F.explode(_tokens(F.col("item_description"))).alias("word"))
        .join(word_weights, "word")
        .groupBy("item_description", "category_name")
        .agg(F.sum("weight").alias("score"))
        .groupBy("item_description")
        .agg(F.max_by("category_name", F.struct("score", F.col("category_name"))).alias("by_words"))
    )
    joined = (
        missing.join(by_item, "item_number", "left")
        .join(by_code, "category", "left")
        .join(votes, "item_description", "left")
    )
    predicted = F.coalesce("by_item", "by_code", "by_words")
    method = (
        F.when(F.col("by_item").isNotNull(), "item")
        .when(F.col("by_code").isNotNull(), "category_code")
        .when(F.col("by_words").isNotNull(), "description_words")
    )
    return joined.select(key, "item_number", "category", "item_description", predicted.alias("predicted_category_name"), method.alias("method"))


# --- county sales forecast ------------------------------------------------------------


def county_sales_forecast(silver_sales: DataFrame, horizon: int = 3, as_of: dt.date | None = None) -> DataFrame:
    """Monthly dollar forecasts per title-cased county for the ``horizon`` months after the last month with sales.

    Seasonal naive with trend: the same month a year earlier, scaled by the ratio of
    the last twelve months' sales to the twelve before (1 when that is undefined).
    Months without sales count as 0. Months after ``as_of`` (default: today) hold mistyped
    dates and are ignored.
    """
    as_of = as_of or dt.date.today()
    monthly = silver_sales.where(F.col("county").isNotNull()).groupBy(
        title_case(F.col("county")).alias("county"), (F.col("year") * 12 + F.col("month") - 1).alias("period")
    ).agg(F.coalesce(F.sum("sale_dollars"), F.lit(0.0)).alias("dollars")).where(F.col("period") <= as_of.year * 12 + as_of.month - 1)
    # The last month with sales anywhere: one number, read once.
    last_period = monthly.agg(F.max("period")).first()[0]
    if last_period is None:
        return monthly.sparkSession.createDataFrame([], "county string, year int, month int, step int, forecast_dollars double")
    recent = monthly.groupBy("county").agg(
        F.sum(F.when(F.col("period") > last_period - 12, F.col("dollars"))).alias("last12"),
        F.sum(F.when((F.col("period") <= last_period - 12) & (F.col("period") > last_period - 24), F.col("dollars"))).alias(
            "prev12"
        ),
    ).withColumn("last_period", F.lit(last_period))
    trend = F.when((F.col("prev12") > 0) & F.col("last12").isNotNull(), F.col("last12") / F.col("prev12")).otherwise(1.0)
    steps = recent.select("county", "last_period", trend.alias("trend"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    steps = steps.withColumn("period", F.col("last_period") + F.col("step"))
    season = monthly.select("county", (F.col("period") + 12).alias("period"), F.col("dollars").alias("season_dollars"))
    forecast = steps.join(season, ["county", "period"], "left")
    return forecast.select(
        "county",
        F.floor(F.col("period") / 12).cast("int").alias("year"),
        (F.col("period") % 12 + 1).cast("int").alias("month"),
        "step",
        (F.coalesce(F.col("season_dollars"), F.lit(0.0)) * F.col("trend")).alias("forecast_dollars"),
    )


# --- store profiles -------------------------------------------------------------------


def store_category_clusters(sales: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster store numbers by the category mix of their dollar sales with k-means.

    Features are each category code's share of the store's positive dollars. The set of
    category codes is small and bounded, so it is read once to fix the feature columns.
    """
    positive = sales.where(F.col("store_number").isNotNull() & F.col("category").isNotNull() & (F.col("sale_dollars") > 0))
    codes = sorted(r["category"] for r in positive.select("category").distinct().collect())
    mix = positive.groupBy("store_number").pivot("category", codes).agg(F.sum("sale_dollars")).na.fill(0.0)
    total = sum((F.col(f"`{c}`") for c in codes), F.lit(0.0))
    shares = mix.select("store_number", *[(F.col(f"`{c}`") / total).alias(f"share_{i}") for i, c in enumerate(codes)])
    features = VectorAssembler(inputCols=[f"share_{i}" for i in range(len(codes))], outputCol="features").transform(shares)
    model = KMeans(k=min(k, max(1, features.count())), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features).select("store_number", F.col("cluster").cast("int"))
    top = (
        positive.groupBy("store_number", "category")
        .agg(F.sum("sale_dollars").alias("d"))
        .groupBy("store_number")
        .agg(F.max_by("category", F.struct("d", F.col("category"))).alias("top_category"))
    )
    return clustered.join(top, "store_number")


# --- store-day anomalies --------------------------------------------------------------


def store_sales_anomalies(sales: DataFrame, threshold: float = 3.5, min_days: int = 8, accuracy: int = 10000) -> DataFrame:
    """Store-days whose dollars are far from the store's usual level for that weekday.

    The usual level is the median of the store's daily dollars on the same weekday and
    the spread their median absolute deviation (both approximate, bounded memory); a day
    is flagged when its robust score 0.6745 x (dollars - median) / MAD exceeds the
    threshold in absolute value, for store-weekdays with at least ``min_days`` days.
    """
    daily = (
        sales.where(F.col("store_number").isNotNull() & F.col("date").isNotNull())
        .groupBy("store_number", "date")
        .agg(F.coalesce(F.sum("sale_dollars"), F.lit(0.0)).alias("dollars"))
        .withColumn("weekday", F.weekday("date") + 1)
    )
    keys = ["store_number", "weekday"]
    centre = daily.groupBy(*keys).agg(
        F.percentile_approx("dollars", 0.5, accuracy).alias("median"), F.count(F.lit(1)).alias("days")
    )
    with_centre = daily.join(centre, keys)
    spread = with_centre.groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("dollars") - F.col("median")), 0.5, accuracy).alias("mad")
    )
    scored = with_centre.join(spread, keys).withColumn(
        "score", F.when(F.col("mad") > 0, 0.6745 * (F.col("dollars") - F.col("median")) / F.col("mad"))
    )
    flagged = scored.where((F.col("days") >= min_days) & (F.abs(F.col("score")) > threshold))
    return flagged.select("store_number", "date", "weekday", "dollars", F.col("median").alias("usual_dollars"), "mad", "score")
