"""Jobs over the scale-factor tables, checked against plain-Python versions
of the same rules, and their rerun and restart laws."""

import datetime as dt
import decimal
import json
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import dimensions, ingest, prices, reports, silver
from ledgerline.sources.storage import Warehouse
from ledgerline.sources.tables import SourceTables

decimal.getcontext().prec = 80
REQUIRED = {"company_forms": ("submission_payloads", ["filings"]),
            "company_facts": ("fact_payloads", ["facts"]),
            "alpha_vantage": ("price_payloads", ["Meta Data", "Time Series (Daily)"])}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _payload_rows(tables_dir, table):
    t = pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist()
    return [(r["request_key"], r["processing_date"], r["fetched_at"], r["payload"]) for r in t]


def _latest(rows):
    best = {}
    for k, d, f, p in rows:
        if (d, k) not in best or (f, p) > best[(d, k)]:
            best[(d, k)] = (f, p)
    return best


def _valid(text, members):
    try:
        doc = json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not all(isinstance(doc.get(m), dict) for m in members):
        return None
    return doc


@pytest.mark.parametrize("source", sorted(REQUIRED))
def test_ingest_routes_latest_fetch(spark, tables_dir, root, source):
    table, members = REQUIRED[source]
    expected = Counter((d, k, "bronze" if _valid(p, members) is not None else "dlq")
                       for (d, k), (_, p) in _latest(_payload_rows(tables_dir, table)).items())
    got = Counter((r.processing_date, r.request_key, r.destination)
                  for r in ingest.ingest_source(spark, tables_dir, source, root).collect())
    assert got == expected


def _decimal(x):
    if isinstance(x, bool) or not isinstance(x, (int, decimal.Decimal)):
        return None
    q = decimal.Decimal(x).quantize(decimal.Decimal("0.000000001"))
    return None if abs(q) >= decimal.Decimal(10) ** 29 else q


def test_silver_facts_matches_python(spark, tables_dir, root):
    names = ["cik", "entityName", "fact_name", "unit_name", "end", "val", "accn", "form", "filed"]
    expected = Counter()
    for (d, _), (_, p) in _latest(_payload_rows(tables_dir, "fact_payloads")).items():
        doc = _valid(p, ["facts"])
        if doc is None or not isinstance(doc["facts"].get("us-gaap"), dict):
            continue
        cik = doc.get("cik")
        cik = cik if isinstance(cik, int) and not isinstance(cik, bool) else None
        for concept, body in doc["facts"]["us-gaap"].items():
            units = body.get("units") if isinstance(body, dict) else None
            for unit, observations in (units or {}).items():
                for o in observations if isinstance(observations, list) else []:
                    o = o if isinstance(o, dict) else {}
                    row = dict(cik=cik, entityName=doc.get("entityName"), fact_name=concept,
                               unit_name=unit, start=o.get("start"), end=o.get("end"),
                               val=_decimal(o.get("val")), accn=o.get("accn"), fy=o.get("fy"),
                               fp=o.get("fp"), form=o.get("form"), filed=o.get("filed"),
                               frame=o.get("frame"))
                    reason = next((f"{n} IS NULL" for n in names if row[n] is None), None)
                    expected[(d, *row.values(), reason)] += 1
    got = Counter(tuple(r) for r in silver.silver_facts(spark, tables_dir, root).collect())
    assert got == expected


def test_silver_rerun_gives_same_rows(spark, tiny, root):
    first = sorted(map(tuple, silver.silver_prices(spark, tiny, root).collect()), key=repr)
    second = sorted(map(tuple, silver.silver_prices(spark, tiny, root).collect()), key=repr)
    assert first == second


def test_silver_all_sources_rejects_bad_date_before_reading(spark, root):
    with pytest.raises(ValueError):
        silver.silver_all_sources(spark, "/nonexistent", root, processing_date="2026-02-31")


def test_backfill_resume_equals_one_run(spark, tiny, root):
    one_run = silver.silver_all_sources(spark, tiny, root + "-single").collect()
    first = silver.silver_backfill_resume(spark, tiny, root).collect()
    again = silver.silver_backfill_resume(spark, tiny, root).collect()
    key = lambda r: (r.processing_date, r.source)
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, one_run), key=repr)
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, first), key=repr)
    assert len({key(r) for r in again}) == len(again)


def test_replay_is_repeatable_and_ids_never_repeat(spark, tiny, root):
    first = sorted(map(tuple, dimensions.replay_dimensions(spark, tiny, root).collect()), key=repr)
    again = sorted(map(tuple, dimensions.replay_dimensions(spark, tiny, root).collect()), key=repr)
    assert first == again
    last = max(r[1] for r in first)
    for name, spec_id in (("company", "dwh_id_company"), ("filing", "dwh_id_filing")):
        state = dimensions.replayed_state(spark, tiny, name, last, root)
        ids = [r[0] for r in state.select(spec_id).collect()]
        assert len(ids) == len(set(ids))


def test_bronze_fetch_history_appends_only_new_fetches(spark, tiny, root):
    first = reports.bronze_fetch_history(spark, tiny, root).count()
    second = reports.bronze_fetch_history(spark, tiny, root).count()
    assert first == second > 0


def test_daily_bars_store_rewrites_nothing_when_unchanged(spark, tiny, root):
    first = sorted(map(tuple, prices.daily_bars(spark, tiny, root).collect()), key=repr)
    second = sorted(map(tuple, prices.daily_bars(spark, tiny, root).collect()), key=repr)
    assert first == second


def test_invalid_date_strings_are_really_invalid(spark, tiny):
    for r in reports.invalid_date_strings(spark, tiny).collect():
        ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}", r.value)
        if ok:
            with pytest.raises(ValueError):
                dt.date.fromisoformat(r.value)


def test_silver_from_stored_bronze_equals_direct_silver(spark, tiny, root):
    report = ingest.ingest_company_facts(spark, tiny, root)
    day = max(r.processing_date for r in report.collect())
    counts = silver.silver_from_bronze(spark, root, "company_facts", day.isoformat())
    direct = silver.silver_facts(spark, tiny, root + "-direct").where(
        f"processing_date = DATE'{day.isoformat()}'").collect()
    valid = sum(r.error_reason is None for r in direct)
    assert counts[day] == (valid, len(direct) - valid)
    with pytest.raises(ValueError):
        silver.silver_from_bronze(spark, root, "company_facts", "2026-10-32")


def test_ingest_all_sources_counts_every_fetched_key(spark, tables_dir, root):
    rows = ingest.ingest_all_sources(spark, tables_dir, root).collect()
    got = {(r.source, r.processing_date): (r.landed, r.rejected) for r in rows}
    assert len(got) == len(rows)
    for source, (table, members) in REQUIRED.items():
        latest = _latest(_payload_rows(tables_dir, table))
        per_date = {}
        for (d, _), (_, p) in latest.items():
            ok = _valid(p, members) is not None
            landed, rejected = per_date.get(d, (0, 0))
            per_date[d] = (landed + ok, rejected + (not ok))
        assert {d: v for (s, d), v in got.items() if s == source} == per_date
    directory = pq.read_table(os.path.join(tables_dir, "ticker_directory.parquet")).to_pylist()
    ticker_dates = {r["snapshot_date"] for r in directory}
    assert {d for (s, d) in got if s == "company_tickers"} == ticker_dates


def test_backfill_redoes_a_day_written_without_its_marker(spark, tiny, root):
    tables = SourceTables(spark, tiny)
    dates = silver.payload_dates(tables)
    wh = Warehouse.of(spark, root)
    # A stopped run: the first day's silver and dead letters are written,
    # its statistics and done marker are not.
    silver.silver_for_dates(spark, wh, tables, dates[:1])
    resumed = sorted(map(tuple, silver.silver_backfill_resume(spark, tiny, root).collect()), key=repr)
    single = sorted(map(tuple, silver.silver_all_sources(spark, tiny, root + "-single").collect()),
                    key=repr)
    assert resumed == single
    # The redone day holds its dead letters once: stored rows per day equal
    # the reported rejects.
    dlq = wh.read_dated(silver.transform_dlq_parts("company_facts"))
    per_day = Counter(r.processing_date for r in dlq.collect())
    counts = {r[0]: r[4] for r in resumed if r[1] == "company_facts"}
    assert {d: per_day.get(d, 0) for d in counts} == counts


def test_silver_run_reads_each_body_once(spark, tiny, root, monkeypatch):
    read, flatten = spark.sparkContext.accumulator(0), silver.silver_rows

    def counted(bodies, source):
        @F.udf("boolean")
        def count(key):
            read.add(1)
            return True
        return flatten(bodies.where(count.asNondeterministic()("request_key")), source)

    monkeypatch.setattr(silver, "silver_rows", counted)
    silver.silver_all_sources(spark, tiny, root).collect()
    assert read.value == sum(_valid(p, members) is not None for table, members in REQUIRED.values()
                             for _, p in _latest(_payload_rows(tiny, table)).values())


def test_silver_run_keeps_good_rows_and_renews_dead_letters(spark, root):
    """Made-up rows of two dates, then a second run in which the first date has no
    valid row and the second no rejected one."""
    wh, (first, second) = Warehouse.of(spark, root), (dt.date(2026, 10, 1), dt.date(2026, 10, 2))
    rows = lambda *r: spark.createDataFrame(list(r), "close int, processing_date date, error_reason string")
    stored = lambda parts: sorted((r.processing_date.day, r.close) for r in wh.read_dated(parts).collect())
    tables = silver.silver_parts("alpha_vantage"), silver.transform_dlq_parts("alpha_vantage")
    run = lambda df, **how: silver.write_silver(wh, df, "alpha_vantage", [first, second], **how)
    assert run(rows((1, first, None), (2, first, "bad"), (3, second, None), (4, second, "bad"))) == {first: (1, 1), second: (1, 1)}
    assert run(rows((5, first, "bad"), (6, second, None))) == {first: (0, 1), second: (1, 0)}
    assert [stored(t) for t in tables] == [[(1, 1), (2, 6)], [(1, 5)]]
    assert run(rows(), keep_last_good=False) == {first: (0, 0), second: (0, 0)}
    assert [stored(t) for t in tables] == [[], []]


def test_a_restarted_ingest_lands_only_incomplete_dates(spark, tiny, root, monkeypatch):
    want = sorted(map(tuple, ingest.ingest_all_sources(spark, tiny, root).collect()))
    land, landed = ingest.land_payloads, []
    payloads = SourceTables(spark, tiny).payloads("company_forms")
    day, key = payloads.agg(F.max(F.struct("processing_date", "request_key"))).collect()[0][0]
    # The newest date loses a key, as if its write had stopped.
    land(Warehouse.of(spark, root), payloads.where((F.col("processing_date") == day) & (F.col("request_key") != key)), "company_forms")

    def noted(wh, fetches, source, covered=()):
        landed.append((source, covered))
        return land(wh, fetches, source, covered)

    monkeypatch.setattr(ingest, "land_payloads", noted)
    for again in ([("company_forms", (day,))], []):
        landed.clear()
        assert sorted(map(tuple, ingest.ingest_all_sources(spark, tiny, root).collect())) == want
        assert landed == again
    monkeypatch.setattr(ingest, "DATES_PER_WRITE", 2)
    assert sorted(map(tuple, ingest.ingest_all_sources(spark, tiny, root + "-small").collect())) == want
    assert len(landed) > 3 and max(len(dates) for _, dates in landed) == 2


def test_compaction_and_snapshot_view_hold_the_valid_silver_rows(spark, tiny, root):
    valid = {(silver.SILVER[r.source].table, r.processing_date): r.valid_rows
             for r in silver.silver_all_sources(spark, tiny, root + "-plain").collect() if r.valid_rows}
    assert {(r.table_name, r.processing_date): r.rows
            for r in silver.compact_silver_tables(spark, tiny, root).collect()} == valid
    facts = silver.silver_facts(spark, tiny, root + "-facts").where("error_reason is null").drop("error_reason")
    latest = facts.agg(F.max("processing_date")).collect()[0][0]
    view = silver.silver_snapshot_view(spark, tiny, root)
    assert view.columns == facts.columns
    assert Counter(map(tuple, view.collect())) == Counter(map(tuple, facts.where(F.col("processing_date") == latest).collect()))
    assert spark.table(silver.SNAPSHOT_VIEW).count() == view.count() > 0
