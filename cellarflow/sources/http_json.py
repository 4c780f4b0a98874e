"""Fetch the census portal's pages over HTTP on the executors, with retries and a deadline for each request.

Every request becomes one row in the census response shape (payload_id, url, fetched_at,
http_status, content_type, body), which :mod:`cellarflow.jobs.bronze` lands. Bodies never pass
through the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "payload_id bigint, url string, fetched_at timestamp, http_status int, content_type string, body string"
)
_CHUNK = 1 << 16


class Answer(NamedTuple):
    """What came back for one request."""

    http_status: int
    content_type: str
    body: str


NO_ANSWER = Answer(0, "", "")

# Takes a page (its url and whatever else the table of pages says about it) and a time limit in seconds.
Transport = Callable[[dict[str, Any], float], Answer]


def http_get(page: dict[str, Any], timeout: float) -> Answer:
    """One GET request, with the page's ``headers`` if it has any. An error status is an answer too."""
    ends = time.monotonic() + timeout
    request = urllib.request.Request(page["url"], headers=dict(page.get("headers") or {}))
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        read = getattr(response, "read1", response.read)
        parts = []
        while part := read(_CHUNK):
            parts.append(part)
            if time.monotonic() > ends:
                raise TimeoutError(page["url"])
        headers = response.headers
        charset = headers.get_content_charset("utf-8")
        try:
            body = b"".join(parts).decode(charset, errors="replace")
        except LookupError:
            body = b"".join(parts).decode("utf-8", errors="replace")
        return Answer(int(getattr(response, "status", None) or 200), headers.get("Content-Type") or "", body)


def answer_within(transport: Transport, page: dict[str, Any], timeout: float) -> Answer:
    """The whole answer if it arrives within ``timeout`` seconds, else ``NO_ANSWER``.

    The limit covers everything from name lookup to the last byte: the request runs in a thread
    of its own, which is no longer waited for when the time is up.
    """
    found: list[Answer] = []

    def request() -> None:
        try:
            found.append(transport(page, timeout))
        except Exception:  # A page that fails in any way must not keep others from being fetched.
            pass

    thread = threading.Thread(target=request, daemon=True)
    thread.start()
    thread.join(timeout)
    return found[0] if found else NO_ANSWER


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def holds_objects(body: str) -> bool:
    """Whether ``body`` is one JSON array of objects, possibly empty, with only white space around it."""
    try:
        value = json.loads(body, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return False
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


def succeeded(answer: Answer) -> bool:
    return 0 < answer.http_status < 400 and holds_objects(answer.body)


def requests_of(
    page: dict[str, Any], transport: Transport, attempts: int, timeout: float, pause: float
) -> Iterator[tuple[dt.datetime, Answer]]:
    """Request a page until a request succeeds or ``attempts`` have failed; the pause doubles after each failure."""
    at = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
    for attempt in range(attempts):
        if attempt and pause:
            time.sleep(pause * 2 ** (attempt - 1))
        # Later requests of a page always have a later time, whatever the clock does.
        at = max(dt.datetime.now(dt.timezone.utc), at + dt.timedelta(microseconds=1))
        answer = answer_within(transport, page, timeout)
        yield at, answer
        if succeeded(answer):
            return


def fetch_pages(
    pages: DataFrame,
    attempts: int = 3,
    timeout: float = 30.0,
    pause: float = 1.0,
    transport: Transport = http_get,
    parallel: int = 16,
) -> DataFrame:
    """Request every distinct ``url`` of ``pages``; one row per request, failed ones included.

    A request without a whole answer within ``timeout`` seconds has status 0 and empty texts.
    ``parallel`` tasks work through the pages at a time. Other columns of ``pages`` are handed to
    ``transport``; of rows that repeat a url one counts, and rows without a url are left out.

    Reading the result again requests the pages again: write it first.
    """
    if attempts < 1 or timeout <= 0:
        raise ValueError("attempts must be at least 1 and timeout above 0")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                asked = list(requests_of(page, transport, attempts, timeout, pause))
                yield pa.record_batch(
                    {
                        "url": pa.array([page["url"]] * len(asked), pa.string()),
                        "fetched_at": pa.array([at for at, _ in asked], pa.timestamp("us", "UTC")),
                        "http_status": pa.array([a.http_status for _, a in asked], pa.int32()),
                        "content_type": pa.array([a.content_type for _, a in asked], pa.string()),
                        "body": pa.array([a.body for _, a in asked], pa.string()),
                    }
                )

    distinct = pages.where(F.col("url").isNotNull()).dropDuplicates(["url"]).repartition(parallel, "url")
    answered = distinct.mapInArrow(fetch, "url string, fetched_at timestamp, http_status int, content_type string, body string")
    return answered.select(F.monotonically_increasing_id().alias("payload_id"), "*")


def pages_of(spark: SparkSession, urls: list[str]) -> DataFrame:
    return spark.createDataFrame([(url,) for url in urls], "url string")
