"""Bronze: land the census portal's responses as one raw Parquet snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellarflow.jobs.settings import TableNames, require
from cellarflow.sources.census_json import (
    UnreadableResponseError,
    census_records,
    latest_fetch_per_url,
    unreadable_responses,
)
from cellarflow.sources.http_json import Transport, fetch_pages, http_get
from cellarflow.sources.warehouse import Published, Warehouse


def bronze_snapshot(payloads: DataFrame) -> DataFrame:
    """Rows of the newest fetch of each url; raises when a counted fetch is unreadable."""
    counted = latest_fetch_per_url(payloads)
    bad = unreadable_responses(counted).limit(5).collect()
    if bad:
        listed = ", ".join(f"{r['url']} (status {r['http_status']})" for r in bad)
        raise UnreadableResponseError(f"census responses cannot be landed: {listed}")
    return census_records(counted)


def bronze_census_extract(warehouse: Warehouse, payloads: DataFrame, names: TableNames = TableNames()) -> Published:
    """Land the counted census responses, replacing the previous snapshot; fails before writing on a bad response."""
    require(warehouse=warehouse.root, census_bronze=names.census_bronze)
    return warehouse.publish(names.census_bronze, bronze_snapshot(payloads))


def fetch_census_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    attempts: int = 3,
    timeout: float = 30.0,
    pause: float = 1.0,
    transport: Transport = http_get,
    names: TableNames = TableNames(),
) -> DataFrame:
    """Request every url of ``pages`` and keep all responses, failed ones too, as a table, so each page is asked once."""
    require(warehouse=warehouse.root, census_bronze=names.census_bronze)
    responses = f"{names.census_bronze}_responses"
    warehouse.publish(responses, fetch_pages(pages, attempts, timeout, pause, transport))
    return warehouse.read(responses)


def fetch_and_land_census(
    warehouse: Warehouse,
    pages: DataFrame,
    attempts: int = 3,
    timeout: float = 30.0,
    pause: float = 1.0,
    transport: Transport = http_get,
    names: TableNames = TableNames(),
) -> Published:
    """Fetch the portal's pages and land them as the new snapshot.

    The last request of a page is the one that counts, so failed attempts before it leave no
    trace. A page without a good response fails the job and the previous snapshot stays.
    """
    return bronze_census_extract(warehouse, fetch_census_pages(warehouse, pages, attempts, timeout, pause, transport, names), names)
