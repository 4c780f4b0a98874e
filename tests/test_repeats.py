"""Repeated rows are found by hashes, and compared by all columns only where hashes repeat."""

import pytest
from pyspark.sql import functions as F

from cellarflow.operators import quality
from cellarflow.plans.source_reports import sales_exact_dedup
from tests.helpers import assert_same_rows, rows_of

ROWS = [(1, "a", 0.0), (1, "a", -0.0), (2, None, None), (2, None, float("nan")), (3, "b", 1.5), (3, "B", 1.5), (4, "c", 2.0)]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, "id bigint, label string, amount double")


def test_rows_unlike_all_others_are_not_compared(table):
    single, others = quality.split_by_repeats(table)
    assert sorted(r.id for r in single.collect()) == [3, 3, 4]
    assert sorted(r.id for r in others.collect()) == [1, 1, 2, 2]


@pytest.mark.parametrize("most", [0, 2_000_000])
def test_repeats_with_few_and_with_many_repeated_hashes(table, monkeypatch, most):
    monkeypatch.setattr(quality, "MOST_BROADCAST", most)
    assert rows_of(quality.dq_duplicate_rows(table, "t")) == [("t", 2)]
    assert sorted(r.id for r in quality.distinct_rows(table).collect()) == [1, 2, 3, 3, 4]
    assert_same_rows(rows_of(sales_exact_dedup(table)), rows_of(table.dropDuplicates()))


def test_distinct_rows_pass_the_quality_report(table):
    report = quality.dq_validate(quality.distinct_rows(table), "t").first()
    assert (report.status, report.failures) == ("WARN", ["NULL_VALUES"])
    assert report.checks_performed[2:] == ["✓ DUPLICATES: No duplicate records found", "✓ EMPTY_TABLE: Table has 5 rows"]


def test_repeats_are_counted_by_several_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "HASHES_EACH", 2)
    rows = spark.createDataFrame([(i % 7, None) for i in range(10)], "a long, b string")
    assert quality.dq_duplicate_rows(rows, "t").first().duplicate_rows == 3
    assert quality.dq_duplicate_rows(rows.limit(0), "t").first().duplicate_rows == 0


def test_many_repeated_hashes_do_not_make_all_rows_compared(spark, monkeypatch):
    monkeypatch.setattr(quality, "MOST_BROADCAST", 100)
    rows = spark.range(3000).select(F.when(F.col("id") < 600, F.col("id") % 300).otherwise(F.col("id")).alias("a"))
    single, others = quality.split_by_repeats(rows)
    assert single.count() > 2000 and others.where("a < 300").count() == 600
    assert quality.distinct_rows(rows).count() == 2700
    assert quality.dq_duplicate_rows(rows, "t").first().duplicate_rows == 300
