"""Analyses against plain Python over the rows they start from."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from ledgerline.plans import analysis, facts, ingest, market, prices
from ledgerline.plans.silver import source_silver_rows
from ledgerline.sources.tables import SourceTables


@pytest.fixture(scope="module", params=["sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def latest_facts(spark, folder):
    return facts.latest_valid_facts(SourceTables(spark, folder)).collect()


@pytest.fixture(scope="module")
def closes(spark, folder):
    out = defaultdict(dict)
    for r in prices.daily_bars_view(spark, folder).collect():
        out[r.symbol][r.date] = r.close
    return out


def newest(rows):
    """The row of the latest, then longest, period that was filed last."""
    end = max(r.end for r in rows)
    rows = [r for r in rows if r.end == end]
    start = min((r.start for r in rows if r.start is not None), default=None)
    return max((r for r in rows if r.start == start), key=lambda r: (r.filed, r.accn, r.val))


def quotient(a, b):
    return None if a is None or not b else float(a) / float(b)


def plain_ratios(rows):
    groups = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.unit_name == "USD" and r.fp == "FY" and r.fy is not None and r.fact_name in analysis.ANNUAL_CONCEPTS:
            groups[r.cik, r.fy][r.fact_name].append(r)
    out = {}
    for key, found in groups.items():
        revenue, income, assets, debts, equity = [newest(found[c]).val if c in found else None for c in analysis.ANNUAL_CONCEPTS]
        out[key] = (revenue, income, assets, debts, equity, quotient(income, revenue), quotient(income, assets),
                    quotient(income, equity), quotient(debts, assets))
    return out


def test_ratios(spark, folder, latest_facts):
    rows = analysis.financial_ratios(spark, folder).collect()
    want = plain_ratios(latest_facts)
    assert len(rows) == len(want) > 0
    for r in rows:
        assert tuple(r)[2:7] == want[r.cik, r.fy][:5]
        assert tuple(r)[7:] == pytest.approx(want[r.cik, r.fy][5:])


def test_earnings_count_from_the_day_they_are_filed(spark, folder, latest_facts, closes):
    eps = defaultdict(list)
    for r in latest_facts:
        if (r.fact_name, r.unit_name, r.fp) == ("EarningsPerShareDiluted", "USD/shares", "FY"):
            try:
                eps[r.cik].append((dt.date.fromisoformat(r.filed), r))
            except ValueError:
                pass
    want = {}
    for cik, symbol in market.latest_symbols(SourceTables(spark, folder)).collect():
        for day, close in closes.get(symbol, {}).items():
            known = [r for filed, r in eps[cik] if filed <= day]
            if known:
                e = newest(known)
                want[cik, symbol, day] = (close, e.val, e.end, dt.date.fromisoformat(e.filed), quotient(close, e.val))
    rows = analysis.price_earnings_as_known(spark, folder).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        got, expected = tuple(r)[3:], want[tuple(r)[:3]]
        assert got[:4] == expected[:4] and got[4] == (expected[4] and pytest.approx(expected[4]))


def test_events_are_counted_in_the_symbols_own_days(spark, folder, closes):
    returns, days = defaultdict(dict), {s: sorted(c) for s, c in closes.items()}
    for s, own in days.items():
        for before, day in zip(own, own[1:]):
            if closes[s][before]:
                change = closes[s][day] / closes[s][before] - 1
                if math.isfinite(change):
                    returns[day][s] = change
    found = defaultdict(list)
    for e in market.filing_price_reaction(spark, folder).collect():
        at = days[e.symbol].index(e.event_date)
        for offset in range(-5, 6):
            day = days[e.symbol][at + offset] if 0 <= at + offset < len(days[e.symbol]) else None
            if day and e.symbol in returns[day]:
                found[e.form_type, offset].append(returns[day][e.symbol] - sum(returns[day].values()) / len(returns[day]))
    rows = analysis.filing_event_study(spark, folder).collect()
    assert len(rows) == len(found) > 0
    for r in rows:
        means = [sum(v) / len(v) for (form, offset), v in found.items() if form == r.form_type and offset <= r.day_offset]
        own = found[r.form_type, r.day_offset]
        assert r.events == len(own)
        assert (r.mean_excess, r.cumulative_excess) == pytest.approx((sum(own) / len(own), sum(means)), abs=1e-9)


def test_every_watched_company_has_an_overview(spark, folder, latest_facts, closes):
    tables = SourceTables(spark, folder)
    latest = tables.ticker_directory.agg({"snapshot_date": "max"}).first()[0]
    staged = [r for r in ingest.staged_listings(tables.ticker_directory, tables.watchlist).collect() if r.snapshot_date == latest and r.ticker]
    profiles = {r.request_key: r for r in sorted(facts.company_profiles(spark, folder).collect(), key=lambda r: r.processing_date)}
    filings = defaultdict(list)
    for r in source_silver_rows(tables, "company_forms").where("error_reason is null").collect():
        if r.cik and r.cik.isdigit():
            filings[int(r.cik)].append((r.filingDate, r.accessionNumber, r.processing_date, r.form))
    ratios = plain_ratios(latest_facts)
    want = set()
    for (cik,) in tables.watchlist.select("cik").distinct().collect():
        years = [(fy, v[0]) for (c, fy), v in ratios.items() if c == int(cik) and v[0] is not None]
        filing = max(filings[int(cik)], default=(None,) * 4)
        profile = profiles.get(cik)
        for symbol in {r.ticker for r in staged if r.cik == cik} or {None}:
            last = max(closes.get(symbol, {}).items(), default=(None, None))
            want.add((cik, symbol, profile and profile.name, profile and profile.sic, filing[0], filing[3], *max(years, default=(None, None)), *last))
    rows = [tuple(r) for r in analysis.company_overview(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want
