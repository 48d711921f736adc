"""Each query with reference SQL is compared with DuckDB running that SQL
over the same tables."""

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerline.plans import dimensions, facts, ingest, prices, reports

CASES = {
    "row_counts": (reports.row_counts, reports.ROW_COUNTS_SQL),
    "bronze_volume_report": (reports.bronze_volume_report, reports.BRONZE_VOLUME_REPORT_SQL),
    "shape_check_payloads": (reports.shape_check_payloads, reports.SHAPE_CHECK_PAYLOADS_SQL),
    "ingest_dlq_summary": (reports.ingest_dlq_summary, reports.INGEST_DLQ_SUMMARY_SQL),
    "approx_top_request_keys": (reports.approx_top_request_keys,
                                reports.APPROX_TOP_REQUEST_KEYS_SQL),
    "bronze_fetch_history": (reports.bronze_fetch_history, reports.BRONZE_FETCH_HISTORY_SQL),
    "flatten_ticker_directory": (reports.flatten_ticker_directory,
                                 reports.FLATTEN_TICKER_DIRECTORY_SQL),
    "ingest_ticker_directory": (ingest.ingest_ticker_directory, reports.INGEST_TICKER_DIRECTORY_SQL),
    "watchlist_symbols": (reports.watchlist_symbols, reports.WATCHLIST_SYMBOLS_SQL),
    "non_null_counts": (reports.non_null_counts, reports.NON_NULL_COUNTS_SQL),
    "tickers_per_company_ranked": (reports.tickers_per_company_ranked,
                                   reports.TICKERS_PER_COMPANY_RANKED_SQL),
    "first_watchlist_companies": (reports.first_watchlist_companies,
                                  reports.FIRST_WATCHLIST_COMPANIES_SQL),
    "directory_changes": (reports.directory_changes, reports.DIRECTORY_CHANGES_SQL),
    "ingest_company_forms": (ingest.ingest_company_forms, reports.ingest_source_sql("company_forms")),
    "ingest_company_facts": (ingest.ingest_company_facts, reports.ingest_source_sql("company_facts")),
    "ingest_daily_prices": (ingest.ingest_daily_prices, reports.ingest_source_sql("alpha_vantage")),
    "current_dimension_rows": (dimensions.current_dimension_rows,
                               dimensions.CURRENT_DIMENSION_ROWS_SQL),
    "dimension_as_of": (dimensions.dimension_as_of, dimensions.DIMENSION_AS_OF_SQL),
    "duplicate_versions": (dimensions.duplicate_versions, dimensions.DUPLICATE_VERSIONS_SQL),
    "duplicate_keys": (dimensions.duplicate_keys, dimensions.DUPLICATE_KEYS_SQL),
    "dimension_integrity_report": (dimensions.dimension_integrity_report,
                                   dimensions.DIMENSION_INTEGRITY_REPORT_SQL),
    "insert_dimension_rows": (dimensions.insert_dimension_rows,
                              dimensions.INSERT_DIMENSION_ROWS_SQL),
    "stage_ticker_snapshot": (dimensions.stage_ticker_snapshot, reports.STAGE_TICKER_SNAPSHOT_SQL),
    "ingest_all_sources": (ingest.ingest_all_sources, reports.INGEST_ALL_SOURCES_SQL),
    "missing_sources_report": (reports.missing_sources_report, reports.MISSING_SOURCES_REPORT_SQL),
    "filing_history_changes": (dimensions.filing_history_changes,
                               dimensions.FILING_HISTORY_CHANGES_SQL),
    "company_profiles": (facts.company_profiles, facts.COMPANY_PROFILES_SQL),
    "price_bar_on_date": (prices.price_bar_on_date, prices.PRICE_BAR_ON_DATE_SQL),
}

WRITES = {"bronze_fetch_history", "ingest_ticker_directory", "ingest_company_forms",
          "ingest_company_facts", "ingest_daily_prices", "ingest_all_sources"}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 12)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables_dir, tmp_path, name):
    fn, sql = CASES[name]
    expected = Counter(tuple(_norm(v) for v in row) for row in _duck(tables_dir).sql(sql).fetchall())
    df = fn(spark, tables_dir, str(tmp_path / "wh")) if name in WRITES else fn(spark, tables_dir)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == expected
