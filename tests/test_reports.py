"""Fact, filing, price-grid and market reports against the plain-Python
statements in plain_python."""

import os
from collections import Counter, defaultdict

import pytest

import plain_python as ref
from ledgerline.plans import dimensions, facts, market, prices, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _latest_valid_facts(tables_dir):
    rows = [r for r in ref.fact_rows(tables_dir) if r["error_reason"] is None]
    latest = max(r["processing_date"] for r in ref.read(tables_dir, "fact_payloads"))
    return [r for r in rows if r["processing_date"] == latest]


PERIOD = ("cik", "fact_name", "unit_name", "start", "end")


def _key(r):
    return tuple(r[c] for c in PERIOD)


def _desc(x):
    return (x is not None, x)


def test_latest_fact_values(spark, tables_dir):
    groups = defaultdict(list)
    for r in _latest_valid_facts(tables_dir):
        groups[_key(r)].append(r)
    expected = Counter()
    for k, rs in groups.items():
        best = max(rs, key=lambda r: (r["filed"], r["accn"], r["val"], _desc(r["fy"]),
                                      _desc(r["fp"]), _desc(r["form"]), _desc(r["frame"])))
        expected[(*k, best["val"], best["accn"], best["filed"], best["fy"], best["fp"],
                  best["form"], best["frame"], len({r["accn"] for r in rs}))] += 1
    assert _bag(facts.latest_fact_values(spark, tables_dir)) == expected


def test_fact_restatements(spark, tables_dir):
    groups = defaultdict(list)
    for r in _latest_valid_facts(tables_dir):
        groups[_key(r)].append(r)
    expected = Counter()
    for k, rs in groups.items():
        values = {r["val"] for r in rs}
        if len(values) < 2:
            continue
        first = min(rs, key=lambda r: (r["filed"], r["accn"], r["val"]))
        last = max(rs, key=lambda r: (r["filed"], r["accn"], r["val"]))
        expected[(*k, first["val"], first["accn"], last["val"], last["accn"], len(values),
                  last["val"] - first["val"])] += 1
    assert _bag(facts.fact_restatements(spark, tables_dir)) == expected


def test_annual_fact_panel(spark, tables_dir):
    best = {}
    for r in _latest_valid_facts(tables_dir):
        frame = r["frame"] or ""
        if len(frame) == 6 and frame[:2] == "CY" and frame[2:].isdigit():
            k = (r["cik"], r["fact_name"], r["unit_name"], int(frame[2:]))
            o = (r["filed"], r["accn"], r["val"])
            if k not in best or o > best[k]:
                best[k] = o
    expected = Counter((*k, o[2]) for k, o in best.items())
    assert _bag(facts.annual_fact_panel(spark, tables_dir)) == expected


def test_top_companies_by_revenue(spark, tables_dir):
    latest = facts.latest_fact_values(spark, tables_dir).collect()
    per = {}
    for r in latest:
        if r.fact_name == "Revenue" and r.unit_name == "USD" and r.fp == "FY" and r.fy is not None:
            o = (r.end, r.val)
            if (r.fy, r.cik) not in per or o > per[(r.fy, r.cik)]:
                per[(r.fy, r.cik)] = o
    by_year = defaultdict(list)
    for (fy, cik), (_, val) in per.items():
        by_year[fy].append((cik, val))
    expected = Counter()
    for fy, items in by_year.items():
        for rank, (cik, val) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))[:10], 1):
            expected[(fy, rank, cik, val)] += 1
    assert _bag(facts.top_companies_by_revenue(spark, tables_dir)) == expected


def test_facts_with_filing(spark, tables_dir):
    forms = defaultdict(set)
    for r in ref.form_rows(tables_dir):
        if r["error_reason"] is None:
            forms[(r["processing_date"], ref.digits(r["cik"]), r["accessionNumber"])].add(
                (r["form"], r["filingDate"], r["primaryDocument"]))
    expected = Counter()
    for r in ref.fact_rows(tables_dir):
        if r["error_reason"] is not None:
            continue
        matches = forms.get((r["processing_date"], r["cik"], r["accn"])) or {(None, None, None)}
        for m in matches:
            expected[(r["processing_date"], r["cik"], r["fact_name"], r["unit_name"], r["end"],
                      r["val"], r["accn"], *m)] += 1
    assert _bag(facts.facts_with_filing(spark, tables_dir)) == expected


def test_fact_concepts_and_usd_concepts(spark, tables_dir):
    companies = defaultdict(set)
    usd = set()
    for d, _, _, doc in ref.valid_docs(tables_dir, "company_facts"):
        concepts = doc["facts"].get("us-gaap")
        if not isinstance(concepts, dict):
            continue
        cik = ref.whole(doc.get("cik"))
        for name, body in concepts.items():
            companies[(d, name)]
            if cik is not None:
                companies[(d, name)].add(cik)
            units = body.get("units") if isinstance(body, dict) else None
            obs = units.get("USD") if isinstance(units, dict) else None
            if isinstance(obs, list) and any(isinstance(o, dict) and o.get("start") is not None
                                             for o in obs):
                usd.add((d, name))
    assert _bag(facts.fact_concepts(spark, tables_dir)) == Counter(
        (d, n, len(c)) for (d, n), c in companies.items())
    assert _bag(facts.usd_duration_concepts(spark, tables_dir)) == Counter(usd)
    labelled = Counter(
        (r["processing_date"], r["cik"], r["entityName"], r["fact_name"], r["label"], "USD",
         r["start"], r["end"], r["val"], r["accn"], r["fy"], r["fp"], r["form"], r["filed"],
         r["frame"])
        for r in ref.fact_rows(tables_dir, keep_label=True)
        if r["unit_name"] == "USD" and (r["processing_date"], r["fact_name"]) in usd)
    assert _bag(facts.usd_facts_labelled(spark, tables_dir)) == labelled


def test_usd_facts_wide_and_series(spark, tables_dir):
    wide, series = Counter(), Counter()
    for d, _, _, doc in ref.valid_docs(tables_dir, "company_facts"):
        concepts = doc["facts"].get("us-gaap")
        concepts = concepts if isinstance(concepts, dict) else {}

        def usd(name):
            body = concepts.get(name)
            units = body.get("units") if isinstance(body, dict) else None
            obs = units.get("USD") if isinstance(units, dict) else None
            return obs if isinstance(obs, list) else None

        cols = []
        for name in ("Revenue", "NetIncome", "TotalAssets"):
            obs = usd(name)
            cols.append(None if obs is None else tuple(
                ref.exact(o.get("val")) if isinstance(o, dict) else None for o in obs))
        wide[(d, ref.whole(doc.get("cik")), ref.text(doc.get("entityName")), *cols)] += 1
        for o in usd("Revenue") or []:
            o = o if isinstance(o, dict) else {}
            series[(d, ref.whole(doc.get("cik")), concepts["Revenue"].get("label"),
                    ref.exact(o.get("val")), ref.text(o.get("start")), ref.text(o.get("end")))] += 1
    got_wide = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                       for r in facts.usd_facts_wide(spark, tables_dir).collect())
    assert got_wide == wide
    assert _bag(facts.fact_series(spark, tables_dir)) == series


def test_forms_all_fields_profiles_and_monthly_counts(spark, tables_dir):
    rows = ref.form_rows(tables_dir)
    expected = Counter((r["processing_date"], r["cik"], *[r[n] for n in ref.FORM_ARRAYS])
                       for r in rows)
    assert _bag(facts.flatten_forms_all_fields(spark, tables_dir)) == expected
    profiles = Counter()
    for d, k, _, doc in ref.valid_docs(tables_dir, "company_forms"):
        def first(name):
            a = doc.get(name)
            return ref.text(a[0]) if isinstance(a, list) and a else None
        profiles[(d, k, *[ref.text(doc.get(m)) for m in
                          ("cik", "name", "sic", "sicDescription", "fiscalYearEnd")],
                  first("tickers"), first("exchanges"))] += 1
    assert _bag(facts.company_profiles(spark, tables_dir)) == profiles
    latest = max(r["processing_date"] for r in ref.read(tables_dir, "submission_payloads"))
    distinct = {(ref.digits(r["cik"]), r["accessionNumber"], r["form"], r["filingDate"])
                for r in rows if r["error_reason"] is None and r["processing_date"] == latest}
    months = defaultdict(lambda: [0, 0])
    for _, _, form, filed in distinct:
        months[(form, filed[:7])][0] += 1
        months[(form, filed[:7])][1] += form.endswith("/A")
    assert _bag(reports.filings_by_form_month(spark, tables_dir)) == Counter(
        (f, m, a, b) for (f, m), (a, b) in months.items())


def test_invalid_date_strings(spark, tables_dir):
    bad = set()
    for r in ref.form_rows(tables_dir):
        for field in ("filingDate", "reportDate"):
            v = r[field]
            if v and ref.iso(v) is None:
                bad.add(("company_forms", r["processing_date"], r["cik"], field, v))
    for r in ref.price_rows(tables_dir):
        if r["date_key"] and r["date"] is None:
            bad.add(("alpha_vantage", r["processing_date"], r["symbol"], "date", r["date_key"]))
    assert _bag(reports.invalid_date_strings(spark, tables_dir)) == Counter(bad)


def test_price_grids(spark, tables_dir):
    rows = ref.price_rows(tables_dir)
    docs = ref.valid_docs(tables_dir, "alpha_vantage")
    symbols, dates, keys, own = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(set)
    for d, _, _, doc in docs:
        symbol = ref.text(doc["Meta Data"].get("2. Symbol"))
        symbols[d].add(symbol)
        for key in doc["Time Series (Daily)"]:
            keys[d].add(key)
            own[(d, symbol)].add(key)
            if ref.iso(key):
                dates[d].add(ref.iso(key))
    calendar = Counter((d, s, x) for d in symbols for s in symbols[d] if s is not None
                       for x in dates[d])
    assert _bag(prices.price_calendar(spark, tables_dir)) == calendar
    dense = Counter((r["processing_date"], r["symbol"], r["date"], r["open"], r["high"], r["low"],
                     r["close"], r["volume"], r["error_reason"]) for r in rows)
    for d in symbols:
        for s in symbols[d]:
            for key in keys[d] - own[(d, s)]:
                reason = ("symbol col is NULL" if s is None else
                          "date is NULL" if ref.iso(key) is None else "open is NULL")
                dense[(d, s, ref.iso(key), None, None, None, None, None, reason)] += 1
    got = Counter(tuple(None if ref.is_nan(v) else v for v in r)
                  for r in prices.dense_price_bars(spark, tables_dir).collect())
    assert got == Counter({tuple(None if ref.is_nan(v) else v for v in k): n
                           for k, n in dense.items()})
    on_date = Counter()
    for d, k, _, doc in docs:
        bar = doc["Time Series (Daily)"].get(d.isoformat())
        if isinstance(bar, dict):
            on_date[(d, k, ref.text(doc["Meta Data"].get("2. Symbol")),
                     *[ref.text(bar.get(f)) for f in ("1. open", "2. high", "3. low", "4. close",
                                                      "5. volume")])] += 1
    assert _bag(prices.price_bar_on_date(spark, tables_dir)) == on_date


def _latest_symbols(tables_dir):
    rows = ref.staged(tables_dir)
    latest = max(r["snapshot_date"] for r in rows)
    return {(ref.digits(r["cik"]), r["ticker"]) for r in rows
            if r["snapshot_date"] == latest and r["ticker"] is not None
            and ref.digits(r["cik"]) is not None}


def test_filing_price_reaction(spark, tables_dir):
    bars = ref.daily_bars(tables_dir)
    by_symbol = defaultdict(list)
    for (s, d), r in sorted(bars.items()):
        by_symbol[s].append((d, r["close"]))
    rows = ref.form_rows(tables_dir)
    latest = max(r["processing_date"] for r in ref.read(tables_dir, "submission_payloads"))
    filings = {(ref.digits(r["cik"]), r["accessionNumber"], r["form"], r["filingDate"])
               for r in rows if r["error_reason"] is None and r["processing_date"] == latest}
    symbols = _latest_symbols(tables_dir)
    expected = Counter()
    for cik, accn, form, filed in filings:
        day = ref.iso(filed)
        if day is None:
            continue
        for c, s in symbols:
            if c != cik:
                continue
            series = by_symbol.get(s, [])
            idx = next((i for i, (d, _) in enumerate(series) if d >= day), None)
            if idx is None or idx == 0:
                continue
            (ed, close), (_, prev) = series[idx], series[idx - 1]
            expected[(cik, accn, form, day, s, ed, prev, close, close / prev - 1)] += 1
    assert _bag(market.filing_price_reaction(spark, tables_dir)) == expected


def test_market_value_daily(spark, tables_dir):
    latest = max(r["processing_date"] for r in ref.read(tables_dir, "fact_payloads"))
    shares = {}
    for d, _, _, doc in ref.valid_docs(tables_dir, "company_facts"):
        if d != latest:
            continue
        dei = doc["facts"].get("dei")
        body = dei.get("EntityCommonStockSharesOutstanding") if isinstance(dei, dict) else None
        units = body.get("units") if isinstance(body, dict) else None
        obs = units.get("shares") if isinstance(units, dict) else None
        cik = ref.whole(doc.get("cik"))
        for o in obs if isinstance(obs, list) and cik is not None else []:
            if isinstance(o, dict) and o.get("end") is not None and ref.exact(o.get("val")) is not None:
                cand = (o["end"], ref.exact(o["val"]))
                if cik not in shares or cand > shares[cik]:
                    shares[cik] = cand
    expected = Counter()
    for (s, d), r in ref.daily_bars(tables_dir).items():
        for cik, sym in _latest_symbols(tables_dir):
            if sym == s and cik in shares:
                n = int(shares[cik][1])
                expected[(cik, s, d, n, r["close"], n * r["close"])] += 1
    assert _bag(market.market_value_daily(spark, tables_dir)) == expected


def test_missing_sources_and_reject_summaries(spark, tables_dir):
    watch = {r["cik"] for r in ref.read(tables_dir, "watchlist") if r["cik"] is not None}
    outcomes = {s: ref.latest(tables_dir, s) for s in ref.TABLES}
    dates = {d for s in outcomes for (d, _) in outcomes[s]}
    symbols = defaultdict(set)
    for r in ref.staged(tables_dir):
        if r["ticker"] is not None:
            symbols[r["snapshot_date"]].add(r["ticker"])
    expected = Counter()
    for d in dates:
        for source in ref.TABLES:
            keys = symbols.get(d, set()) if source == "alpha_vantage" else watch
            for k in keys:
                got = outcomes[source].get((d, k))
                if got is not None and got[2] is not None:
                    continue
                expected[(d, source, k, "rejected" if got is not None else "not_fetched")] += 1
    assert _bag(reports.missing_sources_report(spark, tables_dir)) == expected
    rejects = Counter()
    for source, rows in (("alpha_vantage", ref.price_rows(tables_dir)),
                         ("company_forms", ref.form_rows(tables_dir)),
                         ("company_facts", ref.fact_rows(tables_dir))):
        for r in rows:
            if r["error_reason"]:
                rejects[(r["processing_date"], source, r["error_reason"])] += 1
    assert _bag(reports.transformation_reject_summary(spark, tables_dir)) == Counter(
        {(*k, n): 1 for k, n in rejects.items()})


def test_stage_snapshots(spark, tables_dir):
    companies = Counter({(r["processing_date"], r["cik"], r["entityName"]): 1
                         for r in ref.fact_rows(tables_dir) if r["error_reason"] is None})
    assert _bag(dimensions.stage_company_snapshot(spark, tables_dir)) == companies
    tickers = Counter((r["snapshot_date"], ref.digits(r["cik"]), r["ticker"], r["exchange"])
                      for r in ref.staged(tables_dir))
    assert _bag(dimensions.stage_ticker_snapshot(spark, tables_dir)) == tickers
    filings = Counter((r["processing_date"], ref.digits(r["cik"]), r["accessionNumber"], r["form"],
                       r["primaryDocument"], r["isXBRL"], r["isInlineXBRL"],
                       int(r["form"].endswith("/A")))
                      for r in ref.form_rows(tables_dir) if r["error_reason"] is None)
    assert _bag(dimensions.stage_filing_snapshot(spark, tables_dir)) == filings


def test_approx_distinct_concepts_within_five_percent(spark, tables_dir):
    exact = defaultdict(lambda: (set(), set()))
    for r in ref.fact_rows(tables_dir):
        if r["error_reason"] is None:
            exact[r["processing_date"]][0].add(r["fact_name"])
            exact[r["processing_date"]][1].add((r["cik"], r["fact_name"]))
    got = {r.processing_date: (r.concepts, r.company_concepts)
           for r in facts.approx_distinct_concepts(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for d, (names, pairs) in exact.items():
        assert abs(got[d][0] - len(names)) <= 0.05 * len(names)
        assert abs(got[d][1] - len(pairs)) <= 0.05 * len(pairs)


def test_assign_surrogate_ids_are_dense_above_stored(spark, tables_dir):
    stored = max(r["dwh_id_filing"] for r in ref.read(tables_dir, "filing_history"))
    got = sorted((r.cik, r.accession_number, r.dwh_id_filing)
                 for r in dimensions.assign_surrogate_ids(spark, tables_dir).collect())
    assert [i for _, _, i in got] == list(range(stored + 1, stored + 1 + len(got)))



def test_price_fact_alignment(spark, tables_dir):
    bars = ref.daily_bars(tables_dir)
    by_symbol = defaultdict(list)
    for (s, d), r in sorted(bars.items()):
        by_symbol[s].append((d, r["close"]))

    def close_on_or_before(symbol, day):
        last = None
        for d, c in by_symbol.get(symbol, []):
            if d <= day:
                last = c
        return last

    expected = Counter()
    for r in _latest_valid_facts(tables_dir):
        start, end = ref.iso(r["start"]), ref.iso(r["end"])
        if start is None or end is None:
            continue
        for cik, symbol in _latest_symbols(tables_dir):
            if cik != r["cik"]:
                continue
            a, b = close_on_or_before(symbol, start), close_on_or_before(symbol, end)
            ret = None if a in (None, 0) or b is None else b / a - 1
            expected[(cik, r["fact_name"], r["unit_name"], r["start"], r["end"], r["val"], r["accn"],
                      symbol, a, b, ret)] += 1
    assert _bag(market.price_fact_alignment(spark, tables_dir)) == expected


def test_filing_lag_report(spark, tables_dir):
    latest = max(r["processing_date"] for r in ref.read(tables_dir, "submission_payloads"))
    filings = {(ref.digits(r["cik"]), r["accessionNumber"], r["form"], ref.iso(r["filingDate"]),
                ref.iso(r["reportDate"]))
               for r in ref.form_rows(tables_dir)
               if r["error_reason"] is None and r["processing_date"] == latest}
    lags = defaultdict(list)
    for cik, _, form, filed, end in filings:
        if filed is not None and end is not None:
            lags[(cik, form)].append((filed - end).days)
    expected = {k: (len(v), sum(v) / len(v), max(v)) for k, v in lags.items()}
    got = {(r.cik, r.form_type): (r.filings, r.avg_lag_days, r.max_lag_days)
           for r in facts.filing_lag_report(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (n, avg, mx) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - avg) < 1e-9 and got[k][2] == mx


def test_fact_growth_rates(spark, tables_dir):
    panel = {(r.cik, r.fact_name, r.unit_name, r.calendar_year): r.val
             for r in facts.annual_fact_panel(spark, tables_dir).collect()}
    expected = {}
    for (cik, name, unit, year), val in panel.items():
        prev = panel.get((cik, name, unit, year - 1))
        growth = None if prev in (None, 0) else float(val) / float(prev) - 1
        expected[(cik, name, unit, year)] = (val, prev, growth)
    got = {(r.cik, r.fact_name, r.unit_name, r.calendar_year): (r.val, r.previous_val, r.growth)
           for r in facts.fact_growth_rates(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (val, prev, growth) in expected.items():
        assert got[k][:2] == (val, prev)
        assert (got[k][2] is None) == (growth is None)
        assert growth is None or abs(got[k][2] - growth) < 1e-9
