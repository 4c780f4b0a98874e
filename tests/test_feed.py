"""Feed record validation, checked against a plain-Python reading of the rules.

The records in the first test are made up for this test, including broken ones.
"""

import os

import pytest

from cellarflow.functions.feed_record import with_parsed_record
from cellarflow.sources.tables import SALES_FEED, read_table
from tests.feed_reference import parse

MADE_UP = [
    '{"invoice_and_item_number": "INV-1", "date": "2026-07-01", "county": "ELM", "store_name": "S", '
    '"category_name": "GIN", "volume_sold_liters": 1.5, "volume_sold_gallons": "0.4", "sale_dollars": 10, "bottles_sold": 2}',
    '{"invoice_and_item_number": "INV-2", "date": "2026-07-01", "bottles_sold": "3", "extra": [1, 2]}',
    '{"invoice_and_item_number": "INV-3", "date": "2026-02-30"}',
    '{"invoice_and_item_number": "INV-4", "date": "2026-7-1"}',
    '{"invoice_and_item_number": "", "date": "2026-07-01"}',
    '{"invoice_and_item_number": 5, "date": "2026-07-01"}',
    '{"date": "2026-07-01"}',
    '{"invoice_and_item_number": "INV-6", "date": "2026-07-01", "bottles_sold": 2.5}',
    '{"invoice_and_item_number": "INV-7", "date": "2026-07-01", "sale_dollars": "ten"}',
    '{"invoice_and_item_number": "INV-8", "date": "2026-07-01", "county": 12}',
    '{"invoice_and_item_number": "INV-9", "date": "2026-07-01", "county": null, "sale_dollars": true}',
    '{"invoice_and_item_number": "INV-10", "date": "2026-07-01", "county": null, "bottles_sold": 4.0}',
    '{"invoice_and_item_number": "INV-11", "date": "2026-07',
    '[{"invoice_and_item_number": "INV-12"}]',
    '{"invoice_and_item_number": "INV-13", "date": "2026-07-01"} trailing junk',
    '{"invoice_and_item_number": "INV-14", "date": "2026-07-01"}{"a": 1}',
    '{"invoice_and_item_number": "INV-15", "date": "2026-07-01"}, {"a": 1}',
    '{"invoice_and_item_number": "INV-16", "date": "2026-07-01", "extra": 1, "extra": 2}',
    *['{"invoice_and_item_number": "INV-17", "date": "2026-07-01", "sale_dollars": "%s"}' % n for n in ("NaN", "Infinity", "12d", "0x1p3", "1e999", "-1.5e2", "7.")],
    "\u00a0\u00a0",
    "",
    "   ",
    "null",
]


def _compare(rows):
    """Spark's reason and typed fields per record, against the reference reading."""
    for record, parsed in rows:
        reason, fields = parse(record)
        assert parsed["reason"] == reason, record
        if reason is None:
            for name, value in fields.items():
                got = parsed[name]
                if isinstance(value, float):
                    assert got == pytest.approx(value), (record, name)
                else:
                    assert got == value, (record, name)


def test_made_up_records(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(MADE_UP)], "feed_id long, record string")
    _compare([(r["record"], r["parsed"]) for r in with_parsed_record(df).collect()])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_feed_tables(spark, data_root, folder):
    df = read_table(spark, os.path.join(data_root, folder), SALES_FEED)
    _compare([(r["record"], r["parsed"]) for r in with_parsed_record(df).select("record", "parsed").collect()])
