"""Fetching pages with retries and a deadline, through transports that need no server.

The pages and their answers are made up for these tests.
"""

import json
import time
import urllib.error

import pytest

from cellarflow.jobs import bronze
from cellarflow.sources.census_json import UnreadableResponseError
from cellarflow.sources.http_json import Answer, answer_within, fetch_pages, holds_objects, http_get, pages_of

PAGE = json.dumps([{"calendar_year": "2023", "geographic_name": "Elm County", "population": "12.0"}])


def scripted(page, timeout):
    """Answers by the page's script: a status and body for each request, slow or failing ones by name."""
    script = page["script"].split("|")
    step = script[min(scripted.asked.get(page["url"], 0), len(script) - 1)]
    scripted.asked[page["url"]] = scripted.asked.get(page["url"], 0) + 1
    if step == "slow":
        time.sleep(timeout * 5)
    if step == "refused":
        raise urllib.error.URLError("connection refused")
    status, body = step.split(" ", 1)
    return Answer(int(status), "application/json", body)


scripted.asked = {}


def fetched(spark, pages, **settings):
    table = spark.createDataFrame(pages, "url string, script string")
    rows = fetch_pages(table, pause=0, transport=scripted, **settings).collect()
    assert len({r.payload_id for r in rows}) == len(rows)
    found = {}
    for r in sorted(rows, key=lambda r: r.fetched_at):
        found.setdefault(r.url, []).append((r.http_status, r.body))
    return found


def test_pages_are_requested_until_a_good_answer_or_the_last_attempt(spark):
    found = fetched(
        spark,
        [("a", f"503 busy|200 [{{|200 {PAGE}"), ("b", "refused|200 []"), ("c", "404 no"), ("d", "slow|200 []"), (None, "200 []")],
        timeout=0.5,
    )
    assert found == {
        "a": [(503, "busy"), (200, "[{"), (200, PAGE)],
        "b": [(0, ""), (200, "[]")],
        "c": [(404, "no")] * 3,
        "d": [(0, ""), (200, "[]")],
    }


def test_no_pages_give_no_requests_and_settings_are_checked(spark):
    assert fetched(spark, []) == {}
    with pytest.raises(ValueError):
        fetch_pages(pages_of(spark, ["a"]), attempts=0)


@pytest.mark.parametrize(
    "body, good",
    [("[]", True), (' \n[{"a": 1}]\t', True), ("[{}] x", False), ("[1]", False), ("{}", False), ("", False), ("[{'a': 1}]", False), ('[{"a": NaN}]', False), ("[" * 100_000, False)],
)
def test_good_bodies_are_arrays_of_objects(body, good):
    assert holds_objects(body) is good


def test_a_request_ends_at_its_deadline():
    start = time.monotonic()
    assert answer_within(lambda page, timeout: time.sleep(3), {"url": "a"}, 0.2).http_status == 0
    assert time.monotonic() - start < 1


def test_files_answer_like_pages(tmp_path):
    (tmp_path / "page").write_text("Größe", encoding="utf-8")
    assert http_get({"url": (tmp_path / "page").as_uri()}, 5).body == "Größe"


def test_failed_requests_leave_no_trace_and_a_lost_page_keeps_the_old_snapshot(spark, warehouse):
    pages = lambda *rows: spark.createDataFrame(list(rows), "url string, script string")
    land = lambda table: bronze.fetch_and_land_census(warehouse, table, pause=0, transport=scripted)
    assert land(pages(("p", f'500 x|200 [{{"fips": "cut|200 {PAGE}'), ("q", "200 []"))).row_count == 1
    with pytest.raises(UnreadableResponseError):
        land(pages(("r", f"200 {PAGE}"), ("s", "500 gone")))
    assert [(r.geographic_name, r.population) for r in warehouse.read("census_bronze").collect()] == [("Elm County", 12)]
