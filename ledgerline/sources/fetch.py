"""Keyed fetching: every request of a batch as one Spark job.

The keys to fetch are a DataFrame (watched company ids, or the symbols of
watched companies); they are spread over a fixed number of tasks and each
task calls the transport once per key.  The request rate is divided among
the tasks, so ``requests_per_second`` holds for the whole job.  A transport
is any picklable callable ``key -> response text`` that raises on failure;
only the exception's class name is recorded, so credentials carried in a URL
or a header never reach a row.

Fetching has side effects and Spark may re-run tasks, so the responses are
checkpointed before anything reads them twice; routing to bronze and the
dead-letter table then works on the stored responses.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("request_key string, processing_date date, fetched_at timestamp, "
                "payload string, fetch_error string")
FETCH_FAILED = "FETCH_FAILED"


class FileTransport:
    """Responses stored as ``<folder>/<key>.json`` (a captured batch or a
    test double of the remote service)."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, key: str) -> str:
        with open(os.path.join(self.folder, f"{key}.json"), encoding="utf-8") as fh:
            return fh.read()


class HttpTransport:
    """GET ``url_template.format(key=...)`` with fixed headers.  The key is
    URL-quoted; the response body is decoded as UTF-8."""

    def __init__(self, url_template: str, headers: dict[str, str] | None = None,
                 timeout: float = 30.0):
        self.url_template = url_template
        self.headers = dict(headers or {})
        self.timeout = timeout

    def __call__(self, key: str) -> str:
        url = self.url_template.format(key=urllib.parse.quote(key, safe=""))
        request = urllib.request.Request(url, headers=self.headers)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read().decode("utf-8")


def fetch_payloads(keys: DataFrame, transport: Callable[[str], str],
                   processing_date: _dt.date, tasks: int = 8,
                   requests_per_second: float | None = None) -> DataFrame:
    """Fetch every distinct non-null ``request_key`` once.

    Returns (request_key, processing_date, fetched_at, payload, fetch_error):
    a failed request has a null payload and the exception's class name."""
    interval = tasks / requests_per_second if requests_per_second else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            rows = []
            for key in batch["request_key"]:
                if interval and not first:
                    time.sleep(interval)
                first = False
                at = _dt.datetime.now(_dt.timezone.utc)
                try:
                    body, error = transport(key), None
                except Exception as exc:
                    body, error = None, type(exc).__name__
                rows.append((key, processing_date, at, body, error))
            yield pd.DataFrame(rows, columns=["request_key", "processing_date", "fetched_at",
                                              "payload", "fetch_error"])

    distinct = keys.select("request_key").where(F.col("request_key").isNotNull()).distinct()
    return distinct.repartition(tasks, "request_key").mapInPandas(run, FETCH_SCHEMA)


def watched_company_keys(watchlist: DataFrame) -> DataFrame:
    """Distinct watched company ids as request keys (filings and facts)."""
    return watchlist.select(F.col("cik").alias("request_key")).where(
        F.col("request_key").isNotNull()).distinct()


def watched_symbol_keys(staged: DataFrame, snapshot_date: _dt.date) -> DataFrame:
    """Distinct tickers of watched companies in one directory snapshot as
    request keys (daily prices)."""
    return staged.where((F.col("snapshot_date") == F.lit(snapshot_date))
                        & F.col("ticker").isNotNull()).select(
        F.col("ticker").alias("request_key")).distinct()
