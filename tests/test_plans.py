"""Physical plans of the reports: no Python evaluation, no single-partition
exchange, no Cartesian or nested-loop join, and scans that read only the
columns a report needs."""

import datetime as dt
import re

import pytest

from ledgerline.plans import dimensions, facts, market, prices, reports, silver
from ledgerline.plans.ingest import land_payloads
from ledgerline.sources.payloads import tagged_fetches
from ledgerline.sources.storage import Warehouse

PURE = {
    "stage_company_snapshot": dimensions.stage_company_snapshot,
    "stage_ticker_snapshot": dimensions.stage_ticker_snapshot,
    "stage_filing_snapshot": dimensions.stage_filing_snapshot,
    "dimension_change_set": dimensions.dimension_change_set,
    "dimension_integrity_report": dimensions.dimension_integrity_report,
    "dimension_as_of": dimensions.dimension_as_of,
    "daily_returns": prices.daily_returns,
    "moving_average_close": prices.moving_average_close,
    "price_gaps": prices.price_gaps,
    "price_quality_flags": prices.price_quality_flags,
    "weekly_price_bars": prices.weekly_price_bars,
    "approx_close_quantiles": prices.approx_close_quantiles,
    "price_calendar": prices.price_calendar,
    "dense_price_bars": prices.dense_price_bars,
    "price_bar_on_date": prices.price_bar_on_date,
    "latest_fact_values": facts.latest_fact_values,
    "fact_restatements": facts.fact_restatements,
    "annual_fact_panel": facts.annual_fact_panel,
    "top_companies_by_revenue": facts.top_companies_by_revenue,
    "facts_with_filing": facts.facts_with_filing,
    "approx_distinct_concepts": facts.approx_distinct_concepts,
    "fact_concepts": facts.fact_concepts,
    "usd_facts_labelled": facts.usd_facts_labelled,
    "usd_facts_wide": facts.usd_facts_wide,
    "fact_series": facts.fact_series,
    "flatten_forms_all_fields": facts.flatten_forms_all_fields,
    "company_profiles": facts.company_profiles,
    "tickers_per_company_ranked": reports.tickers_per_company_ranked,
    "watchlist_symbols": reports.watchlist_symbols,
    "directory_changes": reports.directory_changes,
    "non_null_counts": reports.non_null_counts,
    "shape_check_payloads": reports.shape_check_payloads,
    "bronze_volume_report": reports.bronze_volume_report,
    "ingest_dlq_summary": reports.ingest_dlq_summary,
    "transformation_reject_summary": reports.transformation_reject_summary,
    "missing_sources_report": reports.missing_sources_report,
    "invalid_date_strings": reports.invalid_date_strings,
    "filings_by_form_month": reports.filings_by_form_month,
    "approx_top_request_keys": reports.approx_top_request_keys,
    "filing_price_reaction": market.filing_price_reaction,
    "market_value_daily": market.market_value_daily,
    "price_fact_alignment": market.price_fact_alignment,
    "filing_history_changes": dimensions.filing_history_changes,
    "filing_lag_report": facts.filing_lag_report,
    "fact_growth_rates": facts.fact_growth_rates,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_misuse(plan: str) -> list[str]:
    """Single-partition exchanges not feeding a keyless (global) aggregate,
    and windows without a partition spec."""
    lines = plan.splitlines()
    bad = [line for line in lines if re.search(r"Window \[.*\], \[\], \[", line)]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1] if i else ""
            if "HashAggregate(keys=[]" not in parent and "ObjectHashAggregate(keys=[]" not in parent:
                bad.append(parent.strip() + " <- " + line.strip())
    return bad


@pytest.mark.parametrize("name", sorted(PURE))
def test_plan_stays_distributed_and_in_the_jvm(spark, tiny, name):
    plan = _plan(PURE[name](spark, tiny))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"
    assert _single_partition_misuse(plan) == []


def test_directory_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(reports.non_null_counts(spark, tiny))
    assert "ReadSchema: struct<snapshot_date:date,fields:array<string>,data:array<string>>" in plan
    plan = _plan(reports.bronze_volume_report(spark, tiny))
    assert "fetched_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_date_filter_reaches_the_scan(spark, tiny):
    bodies = silver.valid_bodies(silver.SourceTables(spark, tiny).fact_payloads, "company_facts")
    plan = _plan(bodies.where("processing_date = DATE'2026-10-08'"))
    assert "PushedFilters: [IsNotNull(processing_date), EqualTo(processing_date,2026-10-08)]" in plan


def test_latest_fetch_pre_aggregates_before_the_shuffle(spark, tiny):
    plan = _plan(silver.valid_bodies(silver.SourceTables(spark, tiny).price_payloads,
                                     "alpha_vantage"))
    assert "partial_max" in plan


def test_payload_is_parsed_once(spark, tiny):
    plan = _plan(silver.source_silver_rows(silver.SourceTables(spark, tiny), "company_facts"))
    # Once into its members and once for its syntax, both in one generator; a
    # body with values of a wrong type is read once more, behind a condition.
    again, first = sorted((line for line in plan.splitlines() if "Generate inline" in line and "from_json(" in line),
                          key=lambda line: line.count("from_json("))
    assert first.count("from_json(") == 2 and "inline(array(struct(v, from_json(" in first, plan
    assert plan.count("from_json(") == 3, plan
    guard, _ = again.split("from_json(")
    assert "CASE WHEN" in guard and "isnotnull(v" in guard and "_corrupt_record" in guard, plan


def test_bodies_are_read_once_between_landing_and_silver(spark, tiny, root):
    """Landing checks the syntax of a body, and silver made from bronze reads its members."""
    payloads = silver.SourceTables(spark, tiny).price_payloads
    landed = tagged_fetches(payloads, "alpha_vantage")
    assert _plan(landed).count("from_json(") == 1
    wh = Warehouse.of(spark, root)
    land_payloads(wh, payloads, "alpha_vantage")
    plan = _plan(silver.silver_rows(silver.bronze_bodies(wh, "alpha_vantage", [dt.date(2026, 10, 8)]), "alpha_vantage"))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan, plan
