"""Hand-worked cases for cleaning, the gold tables, the merge and the quality checks.

All rows are made up for these tests.
"""

import datetime as dt

import pytest

from cellarflow.operators import cleaning, merge, quality
from cellarflow.plans import gold
from tests.helpers import assert_same_rows, rows_of

D = dt.date
AS_OF = D(2024, 6, 15)

CENSUS_RAW = [
    ("2023-07-01", "Alder County", 100),
    ("2024-07-01T00:00:00.000", "ALDER County", 200),
    ("2023-07-01", "Red Oak County", 50),
    ("2023", "Birch County", 0),
    ("2023-07-01", "Cedar County", None),
    ("2023-07-01", "Elm County", 10),
    ("2023-07-01", "Elm", 20),
    ("2023-07-01", "FIR COUNTY", 30),
    ("2023-07-01", "Hazel County", 40),
]
CENSUS_SCHEMA = "calendar_year string, geographic_name string, population bigint"

SALES_RAW = [
    ("k01", D(2023, 1, 5), "ALDER", "S1", "GIN", 4.0, 1.0, 100.0, 4),
    ("k02", D(2023, 1, 20), "ALDER", "S1", "GIN", 16.0, 4.0, 200.0, 16),
    ("k03", D(2023, 1, 25), "Alder", "S1", "GIN", 4.0, 1.0, 50.0, 2),
    ("k04", D(2023, 2, 1), "RED OAK", "S2", "RUM", 8.0, 2.0, 80.0, 8),
    ("k05", D(2023, 2, 2), "BIRCH", "S2", "RUM", 0.0, 0.0, 30.0, 1),
    ("k06", D(2023, 3, 1), "CEDAR", "S3", None, None, None, 40.0, 2),
    ("k07", D(2023, 3, 2), None, "S3", "GIN", 4.0, 1.0, 20.0, 1),
    ("k08", D(2023, 4, 1), "ELM", "S4", "GIN", 4.0, 1.0, 60.0, 3),
    ("k09", D(2023, 5, 1), "HAZEL", "S5", "GIN", 4.0, 1.0, None, None),
    ("k10", D(2021, 12, 31), "ALDER", "S1", "GIN", 4.0, 1.0, 999.0, 9),
    ("k11", D(2022, 1, 1), "ALDER", "S1", "GIN", 4.0, 1.0, 10.0, 1),
    ("k12", D(2025, 1, 1), "ALDER", "S1", "GIN", -4.0, -1.0, -10.0, -1),
    ("k13", None, "ALDER", "S1", "GIN", 4.0, 1.0, 999.0, 9),
    ("k14", D(2024, 1, 10), "ALDER", "S1", "GIN", 4.0, 1.0, 100.0, 4),
    ("k15", D(2024, 1, 11), "ALDER", "S1", "GIN", None, None, 100.0, 4),
]
SALES_SCHEMA = (
    "invoice_and_item_number string, date date, county string, store_name string, category_name string, "
    "volume_sold_liters double, volume_sold_gallons double, sale_dollars double, bottles_sold bigint"
)


@pytest.fixture()
def census(spark):
    return cleaning.clean_census(spark.createDataFrame(CENSUS_RAW, CENSUS_SCHEMA))


@pytest.fixture()
def silver_sales(spark):
    return cleaning.clean_sales(spark.createDataFrame(SALES_RAW, SALES_SCHEMA), as_of=AS_OF, years=3)


def test_clean_census(census):
    assert census.columns == ["year", "county", "population"]
    assert_same_rows(
        rows_of(census),
        [
            (2023, "Alder", 100), (2024, "Alder", 200), (2023, "Red oak", 50), (2023, "Birch", 0),
            (2023, "Cedar", None), (2023, "Elm", 10), (2023, "Elm", 20), (2023, "Fir county", 30),
            (2023, "Hazel", 40),
        ],
    )


def test_unreadable_census_year_fails(spark):
    from cellarflow.jobs.silver import UnreadableCensusYearError, checked_clean_census

    raw = spark.createDataFrame([("2023", "A County", 1), ("July 2023", "B County", 2)], CENSUS_SCHEMA)
    with pytest.raises(UnreadableCensusYearError):
        checked_clean_census(raw)
    with pytest.raises(UnreadableCensusYearError):
        checked_clean_census(spark.createDataFrame([(None, "A County", 1)], CENSUS_SCHEMA))


def test_clean_sales(silver_sales):
    rows = {r["invoice_and_item_number"]: r for r in silver_sales.collect()}
    assert sorted(rows) == sorted(k for k, *_ in SALES_RAW if k not in ("k10", "k13"))
    assert rows["k07"]["county"] == "NO DATA"
    assert (rows["k12"]["year"], rows["k12"]["month"]) == (2025, 1)
    assert silver_sales.columns == list(cleaning.SILVER_SALES_COLUMNS)


def test_recent_window_reaches_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "sales")
    spark.createDataFrame(SALES_RAW, SALES_SCHEMA).write.parquet(path)
    plan = cleaning.recent_window(spark.read.parquet(path), as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2022-01-01)" in plan


def test_county_sales_summary(silver_sales, census):
    expected = [
        (2022, "Alder", 1.0, 10.0, 0, 0.0),
        (2023, "Alder", 6.0, 350.0, 100, 3.5),
        (2023, "Red Oak", 2.0, 80.0, 0, 0.0),
        (2023, "Birch", 0.0, 30.0, 0, 0.0),
        (2023, "Cedar", None, 40.0, 0, 0.0),
        (2023, "No Data", 1.0, 20.0, 0, 0.0),
        (2023, "Elm", 1.0, 60.0, 10, 6.0),
        (2023, "Elm", 1.0, 60.0, 20, 3.0),
        (2023, "Hazel", 1.0, None, 40, None),
        (2024, "Alder", 1.0, 200.0, 200, 1.0),
        (2025, "Alder", -1.0, -10.0, 0, 0.0),
    ]
    assert_same_rows(rows_of(gold.county_sales_summary(silver_sales, census)), expected)


def test_county_sales_summary_title_case(spark, silver_sales):
    census = cleaning.clean_census(spark.createDataFrame(CENSUS_RAW, CENSUS_SCHEMA), county_case="title")
    rows = {(r["year"], r["county"]): r for r in gold.county_sales_summary(silver_sales, census).collect()}
    assert rows[(2023, "Red Oak")]["population"] == 50
    assert rows[(2023, "Red Oak")]["sales_per_capita"] == pytest.approx(1.6)


def test_store_and_product_analysis(silver_sales):
    expected = [
        (2022, 1, "S1", "GIN", 10.0, 1), (2023, 1, "S1", "GIN", 350.0, 22), (2023, 2, "S2", "RUM", 110.0, 9),
        (2023, 3, "S3", None, 40.0, 2), (2023, 3, "S3", "GIN", 20.0, 1), (2023, 4, "S4", "GIN", 60.0, 3),
        (2023, 5, "S5", "GIN", None, None), (2024, 1, "S1", "GIN", 200.0, 8), (2025, 1, "S1", "GIN", -10.0, -1),
    ]
    assert_same_rows(rows_of(gold.store_and_product_analysis(silver_sales)), expected)


def test_price_inflation_tracker(silver_sales):
    expected = [
        (2022, 1, "ALDER", "GIN", 2.5), (2023, 1, "ALDER", "GIN", 15.0), (2023, 1, "Alder", "GIN", 12.5),
        (2023, 2, "RED OAK", "RUM", 10.0), (2023, 2, "BIRCH", "RUM", 0.0), (2023, 3, "CEDAR", None, 0.0),
        (2023, 3, "NO DATA", "GIN", 5.0), (2023, 4, "ELM", "GIN", 15.0), (2023, 5, "HAZEL", "GIN", None),
        (2024, 1, "ALDER", "GIN", 50.0), (2025, 1, "ALDER", "GIN", 2.5),
    ]
    assert_same_rows(rows_of(gold.price_inflation_tracker(silver_sales)), expected)


def test_price_tracker_unchanged_when_rows_doubled(silver_sales):
    once = rows_of(gold.price_inflation_tracker(silver_sales))
    twice = rows_of(gold.price_inflation_tracker(silver_sales.unionByName(silver_sales)))
    assert_same_rows(twice, once)


def test_newest_first_order(silver_sales):
    keys = [(r["date"], r["invoice_and_item_number"]) for r in cleaning.newest_first(silver_sales).collect()]
    assert keys == sorted(keys, reverse=True)


MERGE_SCHEMA = "k string, v bigint"
TARGET = [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("d", 5), (None, 6)]
SOURCE = [("b", 20), ("c", None), ("d", 40), ("e", 50), ("f", 60), ("f", 61), (None, 70)]


def test_merge_upsert(spark):
    target = spark.createDataFrame(TARGET, MERGE_SCHEMA)
    source = spark.createDataFrame(SOURCE, MERGE_SCHEMA)
    merge.check_unambiguous(target, source, key="k")
    result = merge.merge_upsert(target, source, key="k")
    expected = [("a", 1), ("b", 20), ("c", None), ("d", 40), ("d", 40), ("e", 50), ("f", 60), ("f", 61), (None, 6), (None, 70)]
    assert_same_rows(rows_of(result), expected)
    with pytest.raises(merge.AmbiguousMergeError):
        merge.check_unambiguous(result, source, key="k")


def test_merge_is_idempotent_for_unique_keys(spark):
    target = spark.createDataFrame(TARGET, MERGE_SCHEMA)
    source = spark.createDataFrame([r for r in SOURCE if r[0] not in ("f", None)], MERGE_SCHEMA)
    once = merge.merge_upsert(target, source, key="k")
    twice = merge.merge_upsert(once, source, key="k")
    assert_same_rows(rows_of(twice), rows_of(once))


def test_merge_actions(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], MERGE_SCHEMA)
    source = spark.createDataFrame([("b", 2), ("c", 30), ("e", 5), (None, 7)], MERGE_SCHEMA)
    result = dict(rows_of(merge.merge_actions(target, source, key="k")))
    assert result == {"changed": 1, "same": 1, "kept": 1, "inserted": 2}


QUALITY_SCHEMA = "id bigint, label string, amount double"
QUALITY = [
    (1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (2, None, None), (2, None, float("nan")),
    (-3, "b", -2.5), (4, "-5", 0.0),
]


def test_quality_checks(spark):
    df = spark.createDataFrame(QUALITY, QUALITY_SCHEMA)
    assert dict(rows_of(quality.dq_null_counts(df))) == {"label": 2, "amount": 2}
    assert dict(rows_of(quality.dq_negative_counts(df))) == {"id": 1, "amount": 1}
    assert rows_of(quality.dq_duplicate_rows(df, "t")) == [("t", 3)]
    assert rows_of(quality.dq_empty_table(df, "t")) == [("t", 7, "✓ EMPTY_TABLE: Table has 7 rows")]
    with pytest.raises(quality.DuplicateRowsError, match="Data quality check failed for t: 3 duplicate rows found."):
        quality.dq_validate(df, "t")


def test_quality_report_without_duplicates(spark):
    df = spark.createDataFrame(QUALITY[-3:], QUALITY_SCHEMA)
    report = quality.quality_report(df, "t")
    assert report["status"] == "WARN"
    assert report["failures"] == ["NULL_VALUES", "NEGATIVE_VALUES"]
    assert report["checks_performed"][2] == "✓ DUPLICATES: No duplicate records found"
    assert report["checks_performed"][3] == "✓ EMPTY_TABLE: Table has 3 rows"


def test_quality_report_empty_table(spark):
    df = spark.createDataFrame([], QUALITY_SCHEMA)
    report = quality.quality_report(df, "t")
    assert report["failures"] == ["EMPTY_TABLE"]
    assert report["checks_performed"][-1] == "✗ EMPTY_TABLE: Table is empty"
    assert rows_of(quality.dq_null_counts(df)) == []
    assert rows_of(quality.dq_duplicate_rows(df, "t")) == [("t", 0)]


def test_duplicates_treat_negative_zero_and_nan_like_sql(spark):
    from cellarflow.plans.source_reports import sales_exact_dedup

    df = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, float("nan")), (2, None), (3, 1.5)], "id bigint, x double")
    assert rows_of(quality.dq_duplicate_rows(df, "t")) == [("t", 2)]
    assert sales_exact_dedup(df).count() == df.dropDuplicates().count()
