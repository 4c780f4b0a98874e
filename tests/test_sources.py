"""Census responses: the URL source over file:// URLs, and bronze landing from response rows.

The response bodies are made up for these tests.
"""

import datetime as dt
import json

import pytest

from cellarflow.jobs import bronze
from cellarflow.sources.census_json import UnreadableResponseError, census_records, unreadable_responses
from cellarflow.sources.http_json import fetch_pages, pages_of

PAGE_1 = [
    {"calendar_year": "2023-07-01T00:00:00.000", "geographic_name": "Elm County", "population": 10, "fips": "1"},
    {"calendar_year": "2023", "geographic_name": "Oak County", "population": "20", "primary_point": "POINT (1 2)"},
]
PAGE_2 = [{"calendar_year": "2024-07-01", "geographic_name": "Elm County", "population": 11, "source_note": "est"}]


def test_url_source_reads_files_in_parallel(spark, tmp_path):
    urls = []
    for i, page in enumerate([PAGE_1, PAGE_2, []]):
        path = tmp_path / f"page{i}.json"
        path.write_text(json.dumps(page))
        urls.append(path.as_uri())
    responses = fetch_pages(pages_of(spark, urls), parallel=3)
    assert responses.rdd.getNumPartitions() == 3
    rows = responses.collect()
    assert sorted(r["url"] for r in rows) == sorted(urls)
    assert {r["http_status"] for r in rows} == {200}
    records = census_records(responses).collect()
    assert len(records) == 3
    oak = [r for r in records if r["geographic_name"] == "Oak County"][0]
    assert oak["population"] == 20 and oak["primary_point"] == "POINT (1 2)" and oak["source_note"] is None


SCHEMA = "payload_id bigint, url string, fetched_at timestamp, http_status int, content_type string, body string"
T0 = dt.datetime(2026, 12, 1, 6, 0)


def test_bronze_uses_latest_fetch_and_fails_on_bad_body(spark, warehouse):
    good = [
        (1, "u1", T0, 503, "text/html", "<html>busy</html>"),
        (2, "u1", T0 + dt.timedelta(minutes=5), 200, "application/json", json.dumps(PAGE_1)),
        (3, "u2", T0, 200, "application/json", json.dumps(PAGE_2)),
        (4, "u3", T0, 200, "application/json", "[]"),
    ]
    published = bronze.bronze_census_extract(warehouse, spark.createDataFrame(good, SCHEMA))
    assert published.row_count == 3
    landed = warehouse.read("census_bronze")
    assert set(landed.columns) >= {"calendar_year", "geographic_name", "population", "fips", "primary_point", "source_note"}
    bad = good + [(5, "u2", T0 + dt.timedelta(days=1), 200, "application/json", '[{"calendar_year": "20')]
    with pytest.raises(UnreadableResponseError):
        bronze.bronze_census_extract(warehouse, spark.createDataFrame(bad, SCHEMA))
    assert warehouse.read("census_bronze").count() == 3


def test_unreadable_responses_are_listed(spark):
    rows = [
        (1, "u1", T0, 200, "application/json", json.dumps(PAGE_1)),
        (2, "u2", T0, 500, "text/html", "oops"),
        (3, "u3", T0, 200, "application/json", '{"not": "an array"}'),
        (4, "u4", T0, 200, "application/json", "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r["payload_id"] for r in unreadable_responses(df).collect()) == [2, 3, 4]
    tagged = census_records(df, keep=("payload_id",)).collect()
    assert [r["payload_id"] for r in tagged] == [1, 1]


def test_response_files_land_like_fetched_pages(spark, tmp_path):
    from cellarflow.sources.census_json import responses_from_files

    for i, page in enumerate([PAGE_1, PAGE_2]):
        (tmp_path / f"page{i}.json").write_text(json.dumps(page, indent=2))
    responses = responses_from_files(spark, str(tmp_path))
    assert responses.count() == 2
    records = census_records(responses).collect()
    assert sorted(r["geographic_name"] for r in records) == ["Elm County", "Elm County", "Oak County"]
