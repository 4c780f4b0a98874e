"""Incremental landing and the daily feed run over a growing folder, with a stop at every write.

All feed records are made up for these tests.
"""

import datetime as dt
import json

import pytest

from cellarflow.config import run_folder
from cellarflow.jobs import daily_feed
from cellarflow.plans.gold import store_and_product_analysis
from cellarflow.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, rows_of
from tests.test_restarts import line, sales

AS_OF = dt.date(2026, 12, 1)
AT = dt.datetime(2026, 6, 1)


def record(key, day, dollars=10.0):
    fields = dict(county="Elm", store_name="S", category_name="GIN", volume_sold_liters=1, volume_sold_gallons=0.3)
    return json.dumps({"invoice_and_item_number": key, "date": day, "sale_dollars": dollars, "bottles_sold": 2} | fields)


def deliver(spark, folder, *rows):
    feed = spark.createDataFrame([(i, AT, name, text) for i, name, text in rows], "feed_id long, received_at timestamp, file_name string, record string")
    feed.write.partitionBy("file_name").mode("append").parquet(folder)


FIRST = [(3, "b/2.json", record("A", "2026-02-01", 30.0)), (4, "b/2.json", "cut {"), (5, "007", record("N", "2026-03-01")), (6, "x y+%.json", "")]
LATER = [(1, "a/1.json", record("A", "2026-01-09", 10.0)), (2, "a/1.json", record("O", "2019-01-09")), (7, "c", record("B", "2026-04-01", 5.0)), (8, "c", record("N", "2026-03-01"))]
SILVER = [line("A", dt.date(2026, 1, 5)), line("A", dt.date(2026, 1, 5)), line("B", dt.date(2026, 1, 6)), line("C", dt.date(2026, 5, 6)), line(None, dt.date(2026, 1, 6))]


def stopped_at(warehouse, monkeypatch, number, job):
    """Run ``job`` but stop it before its write of this number; whether there was one."""
    publish, seen = warehouse.publish, []

    def counted(name, *args, **kwargs):
        seen.append(name)
        if len(seen) == number:
            raise KeyboardInterrupt
        return publish(name, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "publish", counted)
        try:
            job()
        except KeyboardInterrupt:
            return True
    return False


def test_daily_runs_merge_only_news_and_end_alike_after_any_stop(spark, monkeypatch):
    folder = run_folder(spark, "landing")
    root = run_folder(spark, "test")
    deliver(spark, folder, *FIRST)
    warehouse = Warehouse(spark, f"{root}/first")
    daily_feed.start(warehouse, sales(spark, *SILVER))
    daily_feed.daily_feed_run(warehouse, folder, as_of=AS_OF)
    silver, gold = daily_feed.silver_table(warehouse), daily_feed.gold_table(warehouse)
    before_silver, before_gold = silver.folders(), gold.folders()
    deliver(spark, folder, *LATER)

    stop, log = 1, None
    while stopped_at(warehouse, monkeypatch, stop, lambda: daily_feed.daily_feed_run(warehouse, folder, as_of=AS_OF)):
        stop += 1
    log = warehouse.read(daily_feed.RUN_LOG)
    fed_a, fed_b, fed_n = line("A", dt.date(2026, 2, 1), 30.0), line("B", dt.date(2026, 4, 1), 5.0), line("N", dt.date(2026, 3, 1))
    expected = [fed_a, fed_a, fed_b, fed_n, *SILVER[3:]]
    assert_same_rows(rows_of(silver.read().drop("feed_id")), expected)
    assert_same_rows(rows_of(gold.read()), rows_of(store_and_product_analysis(sales(spark, *expected))))
    assert_same_rows(rows_of(log), [(1, 3, 2, 2, 6, 100.0, 4), (2, 2, 4, 0, 6, 95.0, 5)])
    # Line N was delivered again unchanged: its gold month keeps its files.
    assert {m for m, path in gold.folders().items() if before_gold.get(m) != path} == {202601, 202604}
    assert {m for m, path in silver.folders().items() if before_silver.get(m) != path} == {202601, 202603, 202604}


def test_a_run_without_new_files_changes_nothing(spark, warehouse):
    folder = run_folder(spark, "landing")
    deliver(spark, folder, *FIRST)
    daily_feed.start(warehouse, sales(spark, *SILVER))
    daily_feed.daily_feed_run(warehouse, folder, as_of=AS_OF)
    tables = daily_feed.silver_table(warehouse), daily_feed.gold_table(warehouse)
    before = [t.folders() for t in tables]
    log = rows_of(daily_feed.daily_feed_run(warehouse, folder, as_of=AS_OF))
    assert before == [t.folders() for t in tables]
    assert sorted(r[:4] for r in log) == [(1, 3, 2, 2), (2, 0, 0, 0)]
