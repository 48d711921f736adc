"""Fact tables against a plain statement, with overlapping, repeated and null versions
made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerline.plans import fact_tables, prices
from ledgerline.plans.facts import valid_facts
from ledgerline.sources.storage import Warehouse
from ledgerline.sources.tables import SourceTables

DAY = dt.date(2024, 3, 1)


def day(n):
    return DAY + dt.timedelta(n)


def newest(versions, holds):
    """(id, cik) of the last begun of the matching versions (id, cik, from, to, ...)."""
    found = [v for v in versions if holds(v)]
    return max(found, key=lambda v: (v[2], -v[0]), default=(None, None))[:2]


def some_versions(rng, names):
    out = []
    for i in range(60):
        start = rng.randrange(20)
        out.append((i, rng.choice([1, 2, 3, None]), day(start), day(start + rng.randrange(12)), rng.choice(names)))
    return out


def test_bars_find_one_version_each(spark):
    rng = random.Random(4)
    listings, companies = some_versions(rng, ["A", "B", None]), some_versions(rng, ["x"])
    bars = [(s, day(n), 1.0, 2.0, 0.5, float(n), n) for s in "ABC" for n in range(30)]
    frame = lambda rows, names: spark.createDataFrame(rows, f"{names[0]} long, cik long, valid_from_date date, valid_to_date date, {names[1]} string")
    got = fact_tables.price_facts(
        spark.createDataFrame(bars, "symbol string, date date, open double, high double, low double, close double, volume long"),
        frame(listings, ("dwh_id_ticker", "ticker")), frame(companies, ("dwh_id_company", "company_name"))).collect()
    want = []
    for bar in bars:
        listing, cik = newest(listings, lambda v: v[4] == bar[0] and v[2] <= bar[1] < v[3])
        company, _ = newest(companies, lambda v: cik is not None and v[1] == cik and v[2] <= bar[1] < v[3])
        want.append((listing, company, *bar))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert any(row[1] is not None for row in want) and any(row[0] is None for row in want)


def test_price_facts_have_a_row_for_each_bar(spark, tiny, root):
    facts = fact_tables.load_price_facts(spark, tiny, root)
    bars = prices.daily_bars_view(spark, tiny).select("symbol", "date", "open", "high", "low", "close", "volume")
    assert sorted(map(tuple, facts.drop("dwh_id_ticker", "dwh_id_company").collect())) == sorted(map(tuple, bars.collect()))


FACTS = ("cik long, fact_name string, unit_name string, start string, end string, accn string, processing_date date, "
         "filed string, val decimal(38,9)")
HISTORY = [(1, 7, day(0), day(5), "Old"), (2, 7, day(5), day(90), "New"), (3, 7, day(5), day(90), "New again")]
FILINGS = [(5, 7, day(0), day(1), "F1"), (6, 7, day(3), day(3), "F1"), (9, 8, day(4), day(9), "F1")]


def some_facts():
    rng = random.Random(6)
    return [(rng.choice([7, 8]), "Revenue", "USD", rng.choice([None, "2023-01-01"]), rng.choice(["2023-12-31", "2022-12-31", "soon"]),
             rng.choice(["F1", "F2"]), day(rng.randrange(3)), rng.choice(["2024-03-02", "2024-03-08", "2024-02-30"]), Decimal(rng.randrange(9)))
            for _ in range(200)]


def test_batches_in_any_order_give_the_same_values(spark, tmp_path):
    rows = some_facts()
    best = {}
    for *key, batch, filed, val in rows:
        best[tuple(key)] = max(best.get(tuple(key), (batch, filed, val)), (batch, filed, val))
    want = []
    for key, (_, filed, val) in best.items():
        on = None if filed == "2024-02-30" else dt.date.fromisoformat(filed)
        company, _ = newest(HISTORY, lambda v: on and v[1] == key[0] and v[2] <= on < v[3])
        filing, _ = newest(FILINGS, lambda v: v[1] == key[0] and v[4] == key[5])
        want.append((company, filing, *key, filed, val))
    history = spark.createDataFrame(HISTORY, "dwh_id_company long, cik long, valid_from_date date, valid_to_date date, company_name string")
    filings = spark.createDataFrame(FILINGS, "dwh_id_filing long, cik long, valid_from_date date, valid_to_date date, accession_number string")
    for name, order in (("up", [0, 1, 2]), ("down", [2, 0, 1, 0])):
        wh = Warehouse.of(spark, f"{tmp_path}/{name}")
        for batch in order:
            fact_tables.merge_financial_facts(wh, spark.createDataFrame([r for r in rows if r[6] == day(batch)], FACTS), history, filings)
        got = wh.read_dated(fact_tables.FINANCIAL_FACTS).select(
            "dwh_id_company", "dwh_id_filing", "cik", "fact_name", "unit_name", "start", "end", "accn", "filed", "val")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_every_reported_value_is_stored_once(spark, tiny, root):
    stored = fact_tables.load_financial_facts(spark, tiny, root)
    keys = valid_facts(SourceTables(spark, tiny)).select(*fact_tables.FACT_KEY).distinct()
    assert sorted(map(tuple, stored.select(*fact_tables.FACT_KEY).collect()), key=repr) == sorted(map(tuple, keys.collect()), key=repr)
