"""One fetch run for all sources, in the order in which they depend on each other.

A service answers requests: it takes a DataFrame of request_key and a date and
returns the answers in the columns of ``FETCH_SCHEMA``, a failed request with its
fetch_error.  ``http_service`` is one over a transport.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.concurrency import run_side_by_side
from ledgerline.plans.ingest import ingest_report, land_fetched, staged_listings
from ledgerline.session import materialize
from ledgerline.sources.fetch import fetch_payloads, watched_company_keys, watched_symbol_keys
from ledgerline.sources.storage import Warehouse
from ledgerline.sources.tables import PAYLOAD_SOURCES, TICKER_SOURCE

Service = Callable[[DataFrame, _dt.date], DataFrame]
DIRECTORY_TYPE = "struct<fields: array<string>, data: array<array<string>>>"


def http_service(transport: Callable[[str], str], tasks: int = 8,
                 requests_per_second: float | None = None) -> Service:
    return lambda keys, d: fetch_payloads(keys, transport, d, tasks, requests_per_second)


def directory_lines(answers: DataFrame) -> DataFrame:
    """The lines of ticker directory answers, each with its answer's header.  An
    answer that is not an object of fields and data has none."""
    answer = F.from_json("payload", DIRECTORY_TYPE)
    return answers.select(F.col("processing_date").alias("snapshot_date"), answer.alias("a")).select(
        "snapshot_date", "a.fields", F.explode("a.data").alias("data"))


def fetch_day(wh: Warehouse, services: dict[str, Service], watchlist: DataFrame, d: _dt.date) -> None:
    """Fetch and land all sources of one date.

    The directory comes first: its answer is landed as it is, the listings of
    watched companies are staged, and their tickers are the price requests of the
    same run.  Answers are checkpointed, so no request is made twice.  A failing
    source does not stop the others; its error is raised once they are done."""

    def fetched(source: str, keys: DataFrame) -> DataFrame:
        answers = materialize(services[source](keys, d))
        land_fetched(wh, answers, source, covered=(d,))
        return answers

    directory = fetched(TICKER_SOURCE, wh.spark.createDataFrame([(TICKER_SOURCE,)], "request_key string"))
    staged = materialize(staged_listings(directory_lines(directory), watchlist))
    wh.write_dated(staged, ("staging", TICKER_SOURCE), date_col="snapshot_date",
                   empty_dates=(d,) if staged.isEmpty() else ())
    companies = watched_company_keys(watchlist)
    requests = {s: companies for s in PAYLOAD_SOURCES} | {"alpha_vantage": watched_symbol_keys(staged, d)}
    outcomes = run_side_by_side({s: (lambda s=s: fetched(s, requests[s])) for s in requests})
    for outcome in outcomes.values():
        if isinstance(outcome, Exception):
            raise outcome


def fetch_all_sources(spark: SparkSession, services: dict[str, Service], watchlist: DataFrame,
                      dates: list[_dt.date], root: str, resume: bool = False) -> DataFrame:
    """Fetch all sources for the watched companies, date by date, and return one
    row for each request: where its answer went and why.

    A date counts as fetched once all its answers are landed.  With ``resume`` such
    dates are not fetched again, so a stopped run goes on where it was."""
    wh = Warehouse.of(spark, root)
    for d in sorted(dates):
        marker = ("fetched", f"processing_date={d.isoformat()}")
        if resume and wh.latest_version(*marker):
            continue
        fetch_day(wh, services, watchlist, d)
        spark.createDataFrame([(d,)], "fetched date").write.format(wh.fmt).save(wh.new_version(*marker))
    reports = [ingest_report(wh, source, sorted(dates)) for source in (TICKER_SOURCE, *PAYLOAD_SOURCES)]
    return reduce(DataFrame.unionByName, reports).select(
        "processing_date", "source", "request_key", "destination", "reason_error").distinct()
