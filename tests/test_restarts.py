"""Jobs that are stopped between two writes and run again, and jobs that leave other data alone.

The sales, census pages and feed records are made up for these tests.
"""

import datetime as dt
import json

import pytest

from cellarflow.jobs import bronze, gated, withdrawn, yearly
from cellarflow.operators.quality import DuplicateRowsError
from cellarflow.plans.gold import store_and_product_analysis
from cellarflow.sources.census_json import UnreadableResponseError
from cellarflow.sources.http_json import pages_of
from tests.helpers import assert_same_rows, rows_of

SILVER = (
    "invoice_and_item_number string, date date, year int, month int, county string, store_name string, category_name string, "
    "volume_sold_liters double, volume_sold_gallons double, sale_dollars double, bottles_sold bigint"
)
AS_OF = dt.date(2026, 12, 1)


def line(key, day, dollars=10.0):
    return (key, day, day and day.year, day and day.month, "Elm", "S", "GIN", 1.0, 0.3, dollars, 2)


def sales(spark, *lines):
    return spark.createDataFrame(list(lines), SILVER)


def test_merge_by_year_rewrites_changed_years_only(spark, warehouse):
    table = yearly.YearlyTable(warehouse, "sales")
    same = line("D", dt.date(2023, 5, 1))
    table.write(sales(spark, line("A", dt.date(2024, 1, 5)), line("A", dt.date(2024, 1, 5)), line("B", dt.date(2022, 1, 6)), same, line("E", None)))
    before = table.folders()
    moved, new = line("A", dt.date(2025, 1, 4)), line("F", dt.date(2025, 2, 1))
    assert yearly.merge_by_year(table, sales(spark, moved, new, same)) == {2024, 2025}
    after = table.folders()
    assert {y for y in after if after[y] == before.get(y)} == {0, 2022, 2023} and set(after) == {0, 2022, 2023, 2025}
    assert_same_rows(rows_of(table.read()), [moved, moved, new, line("B", dt.date(2022, 1, 6)), same, line("E", None)])
    assert_same_rows(rows_of(table.read([2025])), [moved, moved, new])
    assert table.read([1999]).count() == 0
    assert yearly.merge_by_year(table, sales(spark, moved, new, same)) == set()


def test_withdrawn_lines_are_archived_once_after_a_stop(spark, warehouse, monkeypatch):
    kept, gone = line("A", dt.date(2024, 1, 5)), line("B", dt.date(2024, 1, 6))
    warehouse.publish("liquor_sales_data", sales(spark, kept, kept, gone, gone))
    source = sales(spark, line("A", None))
    publish = warehouse.publish

    def stop_at_silver(name, *args, **kwargs):
        if name == "liquor_sales_data":
            raise KeyboardInterrupt
        return publish(name, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "publish", stop_at_silver)
        with pytest.raises(KeyboardInterrupt):
            withdrawn.remove_withdrawn(warehouse, source)
    assert withdrawn.remove_withdrawn(warehouse, source) == 2
    assert withdrawn.remove_withdrawn(warehouse, source) == 0
    assert_same_rows(rows_of(warehouse.read("liquor_sales_data")), [kept, kept])
    assert_same_rows(rows_of(withdrawn.withdrawn_sales(warehouse)), [gone, gone])


def test_lines_withdrawn_after_an_idle_run_are_removed(spark, warehouse):
    a, b = line("A", dt.date(2024, 1, 5)), line("B", dt.date(2024, 1, 6))
    warehouse.publish("liquor_sales_data", sales(spark, a, b))
    assert withdrawn.remove_withdrawn(warehouse, sales(spark, a, b)) == 0
    assert withdrawn.remove_withdrawn(warehouse, sales(spark, a)) == 1
    assert withdrawn.remove_withdrawn(warehouse, sales(spark)) == 1
    assert_same_rows(rows_of(withdrawn.withdrawn_sales(warehouse)), [a, b])
    assert warehouse.read("liquor_sales_data").count() == 0


def test_census_pages_are_fetched_and_landed_or_nothing_changes(spark, warehouse, tmp_path):
    good, bad = tmp_path / "good.json", tmp_path / "bad.json"
    good.write_text(json.dumps([{"calendar_year": "2023", "geographic_name": "Elm County", "population": "10"}]))
    bad.write_text('[{"calendar_year": "20')
    assert bronze.fetch_and_land_census(warehouse, pages_of(spark, [good.as_uri()])).row_count == 1
    with pytest.raises(UnreadableResponseError):
        bronze.fetch_and_land_census(warehouse, pages_of(spark, [good.as_uri(), bad.as_uri()]), pause=0)
    assert [r.population for r in warehouse.read("census_bronze").collect()] == [10]


def test_quality_gates_pass_clean_input_and_stop_duplicates(spark, warehouse):
    clean = sales(spark, line("A", dt.date(2026, 1, 5)), line("B", dt.date(2026, 1, 6)))
    report = gated.quality_gated_silver_load(warehouse, clean.drop("year", "month"), as_of=AS_OF)
    assert report and warehouse.read("liquor_sales_data").count() == 2
    census = spark.createDataFrame([(2026, "Elm", 100)], "year int, county string, population bigint")
    assert len(gated.quality_gated_gold_create(warehouse, clean, census)) == 2
    assert warehouse.read("county_sales_summary").count() == 1
    with pytest.raises(DuplicateRowsError):
        gated.quality_gated_silver_load(warehouse, clean.union(clean).drop("year", "month"), as_of=AS_OF)
    assert warehouse.read("liquor_sales_data").count() == 2
