"""The versions of silver lines, yearly quality counts, rolling price quantiles and county repair, each against plain Python.

All rows are made up for these tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellarflow.jobs import history, quality_profile
from cellarflow.operators import quality
from cellarflow.plans.county_repair import county_repairs, repair_counties
from cellarflow.plans.price_history import price_sketches, rolling_price_quantiles
from tests.helpers import assert_same_rows, rows_of
from tests.test_restarts import SILVER, line, sales

CHANGES = SILVER + ", feed_id long, correction_id long"


def _replayed(base, changes):
    """All versions by applying the changes one after the other."""
    versions = [[*row, None, None, None, None] for row in dict.fromkeys(base)]
    for *row, feed_id, correction_id in sorted(changes, key=lambda c: (c[-1] is not None, c[-1] or c[-2])):
        current = [v for v in versions if v[0] == row[0] and v[-1] is None and v[-2] is None]
        if len(current) == 1 and current[0][1:11] == row[1:]:
            continue
        for v in current:
            v[-2:] = [feed_id, correction_id]
        versions.append([*row, feed_id, correction_id, None, None])
    return [tuple(v) for v in versions]


def _changes(seed, numbers, corrections):
    rng = random.Random(seed)
    made = []
    for n in numbers:
        row = line(rng.choice("ABCDEF"), dt.date(2026, rng.choice([1, 2, 3]), 1), rng.choice([10.0, 20.0, None]))
        made.append((*row, None, n) if corrections else (*row, n, None))
    return made


def test_history_equals_replaying_changes_one_by_one(spark, warehouse, monkeypatch):
    d = dt.date(2026, 1, 1)
    base = [line("A", d), line("A", d), line("B", d), line("B", d, 20.0), line("C", d, None), line("G", d)]
    history.start_history(warehouse, sales(spark, *base))
    batches = [_changes(1, range(1, 25), False), _changes(2, range(25, 31), False), _changes(3, range(1, 12), True)]
    applied = []
    for batch in batches:
        changes = spark.createDataFrame(batch, CHANGES)
        table = history.history_table(warehouse)
        with monkeypatch.context() as patch:  # a stop before the history itself is written
            patch.setattr(history.SlicedTable, "replace", lambda *_, **__: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                history.extend_history(warehouse, changes)
        history.extend_history(warehouse, changes)
        before = table.folders()
        history.extend_history(warehouse, changes)
        assert table.folders() == before
        applied += batch
        assert_same_rows(rows_of(table.read()), _replayed(base, applied))
    versions = history.history_table(warehouse).read()
    ended = [v[:11] for v in _replayed(base, batches[0]) if v[-1] is None and v[-2] is None]
    assert_same_rows(rows_of(history.current_after(versions, feed_id=24)), ended)
    assert_same_rows(rows_of(history.current_after(versions, feed_id=0)), list(dict.fromkeys(base)))


def test_quality_counts_follow_changed_years_only(spark, warehouse):
    d = dt.date
    rows = [line("A", d(2024, 1, 5)), line("A", d(2024, 1, 5)), line("B", d(2022, 1, 6), None), line("C", d(2023, 5, 1), -3.0), line("E", None)]
    profiled = quality_profile.ProfiledSales(warehouse)
    profiled.start(sales(spark, *rows))
    assert profiled.load(sales(spark, rows[3])) == set()
    moved, new = line("B", d(2025, 1, 4), -1.0), line("F", d(2025, 2, 1))
    assert profiled.load(sales(spark, moved, new, rows[3])) == {2022, 2025}
    now = profiled.sales.read()
    assert_same_rows(rows_of(profiled.profile()), rows_of(quality_profile.yearly_profile(now)))
    totals = {(r.check_name, r.column_name): r.n for r in profiled.profile().groupBy("check_name", "column_name").agg(F.sum("count").alias("n")).collect()}
    assert totals[("ROWS", None)] == now.count() and totals[("DUPLICATES", None)] == 1
    assert {c: n for (k, c), n in totals.items() if k == "NULL_VALUES"} == {r[0]: r[1] for r in quality.dq_null_counts(now).collect()}
    assert {c: n for (k, c), n in totals.items() if k == "NEGATIVE_VALUES"} == {r[0]: r[1] for r in quality.dq_negative_counts(now).collect()}


def test_rolling_quantiles_keep_their_rank(spark):
    rng = random.Random(6)
    rows = [(rng.choice("xy"), dt.date(2024 + m // 12, m % 12 + 1, 3), round(rng.lognormvariate(2, 1), 2), 1.5) for m in (0, 1, 5, 11, 12, 30) for _ in range(3000)]
    rows += [("x", None, 1.0, 1.0), (None, dt.date(2024, 1, 1), 1.0, 1.0), ("z", dt.date(2024, 1, 1), -1.0, 1.0), ("z", dt.date(2024, 1, 1), 1.0, 0.0), ("z", dt.date(1970, 1, 1), 3.0, 1.0)]
    table = spark.createDataFrame(rows, "category string, date date, sale_dollars double, volume_sold_liters double")
    found = rolling_price_quantiles(price_sketches(table)).collect()
    assert len(found) == 13
    for r in found:
        end = r.year * 12 + r.month
        prices = [s / v for c, day, s, v in rows if c == r.category and day and s > 0 and v > 0 and end - 12 < day.year * 12 + day.month <= end]
        assert r.rows == len(prices)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(p < value for p in prices) / len(prices) <= q + 0.01 and sum(p <= value for p in prices) / len(prices) >= q - 0.01


def test_counties_are_repaired_unless_tied_or_too_far(spark, warehouse):
    spelt = ["RED OAK", "Rd Oak", "red  oaks", "Elm", "elf", "Äsh", "zzzzzz", "", None, "Fi"]
    table = sales(spark, *[(str(i), None, None, None, c, "S", "GIN", 1.0, 1.0, 1.0, 1) for i, c in enumerate(spelt)])
    census = spark.createDataFrame([(c,) for c in ("Red oak", "Elm", "Elk", "Ash", "Fir", "Fig", "Red oak", None)], "county string")
    repairs = county_repairs(table, census)
    found = {r.county: (r.distance, r.candidates, r.repaired_county) for r in repairs.collect()}
    assert found == {
        "red oak": (0, 1, "Red oak"), "rd oak": (1, 1, "Red oak"), "red  oaks": (2, 1, "Red oak"), "elm": (0, 1, "Elm"), "elf": (1, 2, None),
        "äsh": (1, 1, "Ash"), "zzzzzz": (None, 0, None), "": (None, 0, None), "fi": (1, 2, None),
    }
    repair_counties(warehouse, table, repairs)
    written = {r.invoice_and_item_number: r.county for r in warehouse.read("liquor_sales_repaired").collect()}
    assert [written[str(i)] for i in range(10)] == ["Red oak", "Red oak", "Red oak", "Elm", "elf", "Ash", "zzzzzz", "", None, "Fi"]
