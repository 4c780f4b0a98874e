"""Census landing and revisions against a plain-Python reading of the census_payloads table."""

import json
import os
from collections import Counter, defaultdict

import pytest

from cellarflow.jobs.bronze import bronze_snapshot
from cellarflow.jobs.silver import checked_clean_census
from cellarflow.plans import census_reports
from cellarflow.sources.census_json import census_records
from cellarflow.sources.tables import CENSUS_PAYLOADS, CENSUS_RAW, read_table

FIELDS = ("calendar_year", "geographic_name", "population", "fips", "primary_point", "source_note")


@pytest.fixture(scope="module")
def payloads(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), CENSUS_PAYLOADS)


def _readable(body, status):
    if status >= 400:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
        return None
    return doc


def _typed(obj):
    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    pop = obj.get("population")
    return tuple(
        (int(pop) if pop is not None else None) if f == "population" else text(obj.get(f)) for f in FIELDS
    )


def test_payload_records_match_python(payloads):
    expected = Counter()
    for r in payloads.collect():
        doc = _readable(r["body"], r["http_status"])
        for obj in doc or []:
            expected[(r["payload_id"], *_typed(obj))] += 1
    got = Counter(tuple(r) for r in census_records(payloads, keep=("payload_id",)).select("payload_id", *FIELDS).collect())
    assert got == expected


def test_bronze_snapshot_uses_latest_fetch_per_url(payloads):
    latest = {}
    for r in payloads.collect():
        if r["url"] not in latest or (r["fetched_at"], r["payload_id"]) > (latest[r["url"]]["fetched_at"], latest[r["url"]]["payload_id"]):
            latest[r["url"]] = r
    expected = Counter()
    for r in latest.values():
        for obj in _readable(r["body"], r["http_status"]):
            expected[_typed(obj)] += 1
    got = Counter(tuple(r) for r in bronze_snapshot(payloads).select(*FIELDS).collect())
    assert got == expected


def _populations(rows):
    values = defaultdict(set)
    keys = set()
    for year_text, name, population in rows:
        key = (int(year_text[:4]), None if name is None else name.replace(" County", "").capitalize())
        keys.add(key)
        if population is not None:
            values[key].add(population)
    return {k: (next(iter(values[k])) if len(values[k]) == 1 else None) for k in keys}


def test_census_revisions_match_python(spark, data_root, payloads):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), CENSUS_RAW)
    new_raw = bronze_snapshot(payloads)
    old = _populations(tuple(r) for r in raw.select("calendar_year", "geographic_name", "population").collect())
    new = _populations(tuple(r) for r in new_raw.select("calendar_year", "geographic_name", "population").collect())
    expected = set()
    for key in set(old) | set(new):
        o, n = old.get(key), new.get(key)
        if o == n:
            continue
        status = "added" if key not in old else "removed" if key not in new else "revised"
        expected.add((*key, o, n, status))
    got = census_reports.census_revisions(checked_clean_census(raw), checked_clean_census(new_raw)).collect()
    assert {tuple(r) for r in got} == expected
