"""Fetch runs and late fetches, on answers made up for the tests and on the tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from ledgerline.plans import fetching, ingest
from ledgerline.plans.silver import silver_parts, transform_dlq_parts
from ledgerline.sources.storage import Warehouse
from ledgerline.sources.tables import SourceTables

D1, D2 = dt.date(2024, 5, 6), dt.date(2024, 5, 7)
DIRECTORY = json.dumps({"fields": ["ticker", "cik"], "data": [["AAA", "1"], ["BBB", "2"], [None, "1"], ["aaa", "1"], ["AAA", "1"]]})
PRICES = json.dumps({"Meta Data": {}, "Time Series (Daily)": {}})


def answering(folder, answers):
    """A transport that answers from a dict and notes each request in a folder."""
    def answer(key):
        with open(f"{folder}/requests", "a") as log:
            log.write(key + "\n")
        return answers[key]

    answer.__module__ = "__main__"  # workers cannot import this module
    return answer


@pytest.fixture()
def run(spark, root, tmp_path):
    watchlist = spark.createDataFrame([("0000000001",), ("0000000001",), ("0000000009",)], "cik string")

    def go(dates, resume=False, **answers):
        (tmp_path / "requests").write_text("")
        given = {"company_tickers": {"company_tickers": DIRECTORY}, "company_forms": {"0000000001": '{"filings": {}}'},
                 "company_facts": {"0000000001": "<html>"}, "alpha_vantage": {"AAA": PRICES}} | answers
        services = {s: fetching.http_service(answering(tmp_path, a), tasks=2) for s, a in given.items()}
        rows = fetching.fetch_all_sources(spark, services, watchlist, dates, root, resume).collect()
        return sorted(map(tuple, rows), key=repr), sorted((tmp_path / "requests").read_text().split())

    return go


def test_prices_are_requested_for_the_symbols_of_the_same_run(spark, run, root):
    rows, requests = run([D1])
    assert requests == sorted(["company_tickers", *["0000000001", "0000000009"] * 2, "AAA", "aaa"])
    assert rows == sorted([
        (D1, "company_tickers", "company_tickers", "bronze", None),
        (D1, "company_forms", "0000000001", "bronze", None),
        (D1, "company_forms", "0000000009", "dlq", "FETCH_FAILED"),
        (D1, "company_facts", "0000000001", "dlq", "INVALID_JSON_STRUCTURE"),
        (D1, "company_facts", "0000000009", "dlq", "FETCH_FAILED"),
        (D1, "alpha_vantage", "AAA", "bronze", None),
        (D1, "alpha_vantage", "aaa", "dlq", "FETCH_FAILED")], key=repr)
    wh = Warehouse.of(spark, root)
    assert [r.payload for r in ingest.landed_fetches(wh, "company_tickers", [D1]).collect()] == [DIRECTORY]
    staged = wh.read_dated(("staging", "company_tickers"), date_col="snapshot_date")
    assert sorted((r.cik, r.ticker or "") for r in staged.collect()) == [("0000000001", t) for t in ("", "AAA", "AAA", "aaa")]


def test_a_failed_directory_leaves_the_companies_requests(run):
    run([D1])
    rows, requests = run([D1], company_tickers={})
    assert "AAA" not in requests and (D1, "company_tickers", "company_tickers", "dlq", "FETCH_FAILED") in rows
    assert not [r for r in rows if r[1] == "alpha_vantage"]
    assert (D1, "company_forms", "0000000001", "bronze", None) in rows


def test_a_resumed_run_asks_only_for_dates_that_are_missing(run):
    first, _ = run([D1])
    both, requests = run([D1, D2], resume=True)
    assert requests.count("company_tickers") == 1 and [r for r in both if r[0] == D1] == first
    assert run([D1, D2], resume=True) == (both, [])


# -- late fetches

def stored(wh, source):
    """Everything stored for a source, without write times."""
    out = {}
    dates = [dt.date(2026, 10, d) for d in range(1, 32)] + [D1, D2]
    out["landed"] = sorted(map(tuple, ingest.landed_fetches(wh, source, dates).collect()), key=repr)
    for parts in (silver_parts(source), transform_dlq_parts(source)):
        table = wh.read_dated(parts) if wh.exists(*parts) else None
        out[parts] = sorted(map(tuple, table.drop("processed_at").collect()), key=repr) if table is not None else []
    return out
