"""Plain-Python statements of the reports over payload documents, used by
the tests as an independent second implementation."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import re

import pyarrow.parquet as pq

decimal.getcontext().prec = 80
MEMBERS = {"company_forms": ["filings"], "company_facts": ["facts"],
           "alpha_vantage": ["Meta Data", "Time Series (Daily)"]}
TABLES = {"company_forms": "submission_payloads", "company_facts": "fact_payloads",
          "alpha_vantage": "price_payloads"}


def read(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist()


def parse(text: str):
    try:
        return json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return None


def latest(tables_dir: str, source: str) -> dict:
    """(date, key) -> (fetched_at, payload, doc or None when invalid)."""
    best = {}
    for r in read(tables_dir, TABLES[source]):
        k = (r["processing_date"], r["request_key"])
        cand = (r["fetched_at"], r["payload"])
        if k not in best or cand > best[k]:
            best[k] = cand
    out = {}
    for k, (f, p) in best.items():
        doc = parse(p)
        ok = isinstance(doc, dict) and all(isinstance(doc.get(m), dict) for m in MEMBERS[source])
        out[k] = (f, p, doc if ok else None)
    return out


def valid_docs(tables_dir: str, source: str) -> list[tuple]:
    return [(d, k, f, doc) for (d, k), (f, _, doc) in latest(tables_dir, source).items()
            if doc is not None]


def text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x) if not isinstance(x, decimal.Decimal) else str(x)


def whole(x):
    return x if isinstance(x, int) and not isinstance(x, bool) else None


def exact(x):
    if isinstance(x, bool) or not isinstance(x, (int, decimal.Decimal)):
        return None
    q = decimal.Decimal(x).quantize(decimal.Decimal("0.000000001"))
    return None if abs(q) >= decimal.Decimal(10) ** 29 else q


def iso(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def digits(s):
    return int(s) if isinstance(s, str) and re.fullmatch(r"[0-9]+", s) and int(s) < 2 ** 63 else None


FACT_REQUIRED = ["cik", "entityName", "fact_name", "unit_name", "end", "val", "accn", "form",
                 "filed"]


def fact_rows(tables_dir: str, taxonomy: str = "us-gaap", keep_label: bool = False) -> list[dict]:
    rows = []
    for d, _, _, doc in valid_docs(tables_dir, "company_facts"):
        concepts = doc["facts"].get(taxonomy)
        if not isinstance(concepts, dict):
            continue
        cik = whole(doc.get("cik"))
        if cik is None and isinstance(doc.get("cik"), str):
            cik = digits(doc["cik"])
        for concept, body in concepts.items():
            units = body.get("units") if isinstance(body, dict) else None
            label = body.get("label") if isinstance(body, dict) else None
            for unit, obs in (units or {}).items() if isinstance(units, dict) else []:
                for o in obs if isinstance(obs, list) else []:
                    o = o if isinstance(o, dict) else {}
                    r = dict(processing_date=d, cik=cik, entityName=text(doc.get("entityName")),
                             fact_name=concept, unit_name=unit, start=text(o.get("start")),
                             end=text(o.get("end")), val=exact(o.get("val")),
                             accn=text(o.get("accn")), fy=whole(o.get("fy")), fp=text(o.get("fp")),
                             form=text(o.get("form")), filed=text(o.get("filed")),
                             frame=text(o.get("frame")))
                    if keep_label:
                        r["label"] = label
                    r["error_reason"] = next((f"{n} IS NULL" for n in FACT_REQUIRED
                                              if r[n] is None), None)
                    rows.append(r)
    return rows


FORM_ARRAYS = ["accessionNumber", "filingDate", "reportDate", "acceptanceDateTime", "act", "form",
               "fileNumber", "items", "size", "isXBRL", "isInlineXBRL", "primaryDocument",
               "primaryDocDescription"]
FORM_REQUIRED = ["accessionNumber", "filingDate", "form", "primaryDocument", "isXBRL",
                 "isInlineXBRL"]


def form_rows(tables_dir: str) -> list[dict]:
    rows = []
    for d, k, _, doc in valid_docs(tables_dir, "company_forms"):
        recent = doc["filings"].get("recent")
        if not isinstance(recent, dict):
            continue
        arrays = {n: recent.get(n) if isinstance(recent.get(n), list) else [] for n in FORM_ARRAYS}
        n = max(len(a) for a in arrays.values())
        for i in range(n):
            r = {"processing_date": d, "request_key": k, "cik": text(doc.get("cik"))}
            for name, a in arrays.items():
                x = a[i] if i < len(a) else None
                r[name] = whole(x) if name in ("size", "isXBRL", "isInlineXBRL") else text(x)
            r["error_reason"] = next((f"{c} IS NULL" for c in FORM_REQUIRED if r[c] is None), None)
            rows.append(r)
    return rows


def price_rows(tables_dir: str) -> list[dict]:
    rows = []
    for d, k, f, doc in valid_docs(tables_dir, "alpha_vantage"):
        symbol = text(doc["Meta Data"].get("2. Symbol"))
        for key, bar in doc["Time Series (Daily)"].items():
            bar = bar if isinstance(bar, dict) else {}

            def num(field, cast):
                v = text(bar.get(field))
                try:
                    return cast(v) if v is not None else None
                except ValueError:
                    return None

            r = dict(processing_date=d, request_key=k, fetched_at=f, symbol=symbol, date_key=key,
                     date=iso(key), open=num("1. open", float), high=num("2. high", float),
                     low=num("3. low", float), close=num("4. close", float),
                     volume=num("5. volume", lambda s: int(s) if re.fullmatch(r"[+-]?[0-9]+", s.strip()) else int("x")))
            names = ["symbol", "date", "open", "high", "low", "close", "volume"]
            reason = next((n for n in names if r[n] is None), None)
            r["error_reason"] = None if reason is None else (
                "symbol col is NULL" if reason == "symbol" else f"{reason} is NULL")
            rows.append(r)
    return rows


def daily_bars(tables_dir: str) -> dict:
    best = {}
    for r in price_rows(tables_dir):
        if r["error_reason"]:
            continue
        k = (r["symbol"], r["date"])
        o = (r["processing_date"], r["close"], r["open"], r["high"], r["low"], r["volume"])
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def staged(tables_dir: str) -> list[dict]:
    watch = {r["cik"] for r in read(tables_dir, "watchlist") if r["cik"] is not None}
    out = []
    for r in read(tables_dir, "ticker_directory"):
        fields, data = r["fields"] or [], r["data"] or []

        def get(name):
            if name not in fields:
                return None
            i = fields.index(name)
            return data[i] if i < len(data) else None

        cik = get("cik")
        padded = cik if cik is None or len(cik) >= 10 else cik.rjust(10, "0")
        if padded in watch:
            out.append(dict(snapshot_date=r["snapshot_date"], cik=padded, name=get("name"),
                            ticker=get("ticker"), exchange=get("exchange")))
    return out


def is_nan(x):
    return isinstance(x, float) and math.isnan(x)
