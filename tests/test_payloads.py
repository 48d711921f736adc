import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import payload_frame
from ledgerline.operators.flatten import fact_observations
from ledgerline.sources.payloads import INVALID_STRUCTURE, latest_fetch, shape_checked, valid_bodies

D = dt.date(2026, 10, 1)
T = dt.datetime(2026, 10, 1, 22, 0, tzinfo=dt.timezone.utc)


def _check(spark, source, bodies):
    rows = [(f"k{i}", D, T, b) for i, b in enumerate(bodies)]
    out = shape_checked(payload_frame(spark, rows), source).orderBy("request_key").collect()
    return [(r.is_valid, r.reason_error) for r in out]


@pytest.mark.parametrize("body", [
    "[]", "{}", "<html><body>busy</body></html>", '{"facts": null}', '{"facts": [1]}',
    '{"facts": "{}"}', '{"facts": {"us-gaap": {}', "null", '{"facts": {}} trailing',
    '{"Facts": {}}', '{"message": "Not Found", "status": 404}'])
def test_facts_shape_check_rejects(spark, body):
    assert _check(spark, "company_facts", [body]) == [(False, INVALID_STRUCTURE)]


@pytest.mark.parametrize("body", ['{"facts": {}}', ' {"facts": {"us-gaap": {}}}\n',
                                  '{"cik": 1, "facts": {"dei": {}}, "extra": [1, 2]}'])
def test_facts_shape_check_accepts_objects(spark, body):
    assert _check(spark, "company_facts", [body]) == [(True, None)]


def test_prices_need_both_members(spark):
    bodies = ['{"Meta Data": {}, "Time Series (Daily)": {}}',
              '{"Meta Data": {"2. Symbol": "X"}}',
              '{"Information": "Thank you for using our service"}',
              '{"Error Message": "Invalid API call."}',
              '{"Meta Data": {}, "Time Series (Daily)": []}']
    assert [v for v, _ in _check(spark, "alpha_vantage", bodies)] == [True, False, False, False,
                                                                       False]


def test_forms_need_filings_object(spark):
    bodies = ['{"cik": "1", "filings": {"recent": {}}}', '{"cik": "1", "filings": []}']
    assert [v for v, _ in _check(spark, "company_forms", bodies)] == [True, False]


def test_latest_fetch_prefers_later_fetch_then_greater_text(spark):
    later = T + dt.timedelta(days=2)
    rows = [
        ("a", D, T, '{"v": 1}'),
        ("a", D, later, '{"v": 2}'),
        ("a", D, later, '{"v": 3}'),
        ("b", D, T, '{"v": 9}'),
        ("b", D, T, '{"v": 9}'),  # an exact copy counts once
        ("a", D + dt.timedelta(days=1), T, '{"v": 0}'),
    ]
    got = sorted(tuple(r) for r in latest_fetch(payload_frame(spark, rows)).collect())
    assert [(k, d, p) for k, d, _, p in got] == [
        ("a", D, '{"v": 3}'), ("a", D + dt.timedelta(days=1), '{"v": 0}'), ("b", D, '{"v": 9}')]


def test_repeated_keys_keep_the_last_value(spark):
    # Made up for the test: every level of the body repeats a key.
    obs = '{"val": %s, "accn": "a-1", "end": "2026-06-30", "fy": 2026, "fp": "Q2", "form": "10-Q", "filed": "2026-08-01"}'
    concept = lambda n: '{"label": "old", "label": "new", "units": {"USD": [' + obs % n + "]}}"
    body = ('{"cik": 1, "cik": 7, "entityName": "Test Co", "facts": {"us-gaap": {"Cash": ' + concept(1)
            + ', "Debt": ' + concept(2) + ', "Cash": ' + concept(3) + "}}}")
    assert _check(spark, "company_facts", [body]) == [(True, None)]
    bodies = valid_bodies(payload_frame(spark, [("k", D, T, body)]), "company_facts")
    found = fact_observations(bodies, keep_label=True).select("cik", "fact_name", "label", F.col("val").cast("int"))
    assert sorted(map(tuple, found.collect())) == [(7, "Cash", "new", 3), (7, "Debt", "new", 2)]


def test_bodies_beyond_128_mib_are_read(spark, tmp_path):
    note = F.repeat(F.concat(F.lit("made up for the test "), "request_key"), 100)
    concept = lambda name, value: F.concat(
        F.lit(f'"{name}": {{"units": {{"USD": [{{"val": {value}}}]}}, "notes": ['),
        F.repeat(F.concat(F.lit('"'), note, F.lit('",')), 32_000), F.lit('""]}'))
    body = F.concat(F.lit('{"cik": 7, "facts": {"us-gaap": {'), concept("Cash", "1.000000001"), F.lit(","),
                    concept("Debt", "2"), F.lit("}}}"))
    payload_frame(spark, [("k", D, T, "")]).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows").withColumn("payload", body)
    assert rows.select(F.length("payload") > 128 * 2 ** 20).first()[0]
    found = fact_observations(shape_checked(rows, "company_facts").where("is_valid")).select("fact_name", F.col("val").cast("string"))
    assert sorted(map(tuple, found.collect())) == [("Cash", "1.000000001"), ("Debt", "2.000000000")]


def test_one_concept_beyond_128_mib_is_read(spark, tmp_path):
    # Made up for the test: a single concept longer than a variant can be.
    note = F.repeat(F.concat(F.lit("made up for the test "), "request_key"), 100)
    body = F.concat(
        F.lit('{"cik": 7, "facts": {"us-gaap": {"Debt": {"units": {"USD": [{"val": 2}]}}, "Cash": {"notes": ['),
        F.repeat(F.concat(F.lit('"'), note, F.lit('",')), 64_000),
        F.lit('""], "units": {"USD": [{"val": 1, "fy": 2025}, {"val": 12345678901234567890.123456789}]}}}}}'))
    payload_frame(spark, [("k", D, T, "")]).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows").withColumn("payload", body)
    assert rows.select(F.length("payload") > 134 * 10 ** 6).first()[0]
    found = fact_observations(shape_checked(rows, "company_facts").where("is_valid")).select(
        "fact_name", F.col("val").cast("string"))
    assert sorted(map(tuple, found.collect())) == [
        ("Cash", "1.000000000"), ("Cash", "12345678901234567890.123456789"), ("Debt", "2.000000000")]


def test_values_of_wrong_type_null_only_themselves(spark):
    # Made up for the test: damage at every level of one body.
    body = """{"cik": 7, "facts": {"dei": [1], "us-gaap": {"Text": "bad", "List": {"units": [1]},
        "Unit": {"units": {"EUR": "bad", "USD": [{"val": 1}]}},
        "Row": {"units": {"USD": [5, {"val": 2, "fy": "soon", "accn": "a"}]}},
        "Whole": {"label": "w", "units": {"USD": [{"val": 3, "fy": 2025}]}}}}}"""
    bodies = valid_bodies(payload_frame(spark, [("k", D, T, body)]), "company_facts")
    found = fact_observations(bodies, keep_label=True).where("val is not null").select(
        "cik", "fact_name", "label", F.col("val").cast("int"), "fy", "accn")
    assert sorted(map(tuple, found.collect())) == [
        (7, "Row", None, 2, None, "a"), (7, "Unit", None, 1, None, None), (7, "Whole", "w", 3, 2025, None)]
