"""Companies' results and how the market values them and reacts to their filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import digits_to_long, strict_date
from ledgerline.operators import bars as B
from ledgerline.operators.flatten import company_profile
from ledgerline.operators.gate import NullGate
from ledgerline.plans.dimensions import latest_input_date
from ledgerline.plans.facts import form_bodies, latest_valid_facts
from ledgerline.plans.ingest import staged_listings
from ledgerline.plans.market import filing_price_reaction, latest_symbols
from ledgerline.plans.prices import consolidated_bars
from ledgerline.plans.silver import source_silver_rows
from ledgerline.session import materialize
from ledgerline.sources.tables import SourceTables

ANNUAL_CONCEPTS = {"Revenue": "revenue", "NetIncome": "net_income", "TotalAssets": "total_assets",
                   "TotalLiabilities": "total_liabilities", "StockholdersEquity": "stockholders_equity"}


def latest_report_first() -> list[Column]:
    """Among reports of one value: the latest period end, then the longest period,
    then the last filing; dates compare as text."""
    return [F.desc("end"), F.asc_nulls_last("start"), F.desc("filed"), F.desc("accn"), F.desc("val")]


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def annual_results(facts: DataFrame) -> DataFrame:
    """One row per company and fiscal year with what its annual reports say last
    of each of ANNUAL_CONCEPTS, and the ratios between them; a ratio lacks a value
    when a part is missing or the divisor is zero."""
    annual = facts.where((F.col("unit_name") == "USD") & (F.col("fp") == "FY") & F.col("fy").isNotNull()
                         & F.col("fact_name").isin(*ANNUAL_CONCEPTS))
    best = Window.partitionBy("cik", "fy", "fact_name").orderBy(*latest_report_first())
    chosen = annual.withColumn("nth", F.row_number().over(best)).where("nth = 1")
    values = chosen.groupBy("cik", "fy").agg(*[
        F.max(F.when(F.col("fact_name") == concept, F.col("val"))).alias(name) for concept, name in ANNUAL_CONCEPTS.items()])
    return values.select(
        "*", _ratio("net_income", "revenue").alias("net_margin"), _ratio("net_income", "total_assets").alias("return_on_assets"),
        _ratio("net_income", "stockholders_equity").alias("return_on_equity"),
        _ratio("total_liabilities", "total_assets").alias("liabilities_to_assets"))


def financial_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profitability and leverage per company and fiscal year."""
    return annual_results(latest_valid_facts(SourceTables(spark, tables_dir)))


def earnings_as_known(bars: DataFrame, earnings: DataFrame) -> DataFrame:
    """Each bar (cik, symbol, date, close) with the best of its company's
    ``earnings`` (cik, start, end, filed, accn, val) that had been filed by then.

    Two orders meet here: earnings count from the day they were filed, and of those
    known the latest period wins.  So a company's earnings are ranked by period,
    and the least rank so far is carried along the days of each of its symbols."""
    rank = F.row_number().over(Window.partitionBy("cik").orderBy(*latest_report_first()))
    known = earnings.where(strict_date("filed").isNotNull()).select(
        "cik", strict_date("filed").alias("date"),
        F.struct(rank.alias("rank"), F.col("val").alias("eps"), F.col("end").alias("period_end"), strict_date("filed").alias("filed")).alias("e"))
    filed = bars.select("cik", "symbol").distinct().join(known, "cik").select(
        "cik", "symbol", "date", F.lit(None).cast("double").alias("close"), "e", F.lit(0).alias("kind"))
    days = bars.select("cik", "symbol", "date", "close", F.lit(None).cast(filed.schema["e"].dataType).alias("e"), F.lit(1).alias("kind"))
    # What is filed on a day is known for that day's bar.
    so_far = (Window.partitionBy("cik", "symbol").orderBy("date", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filed.unionByName(days).withColumn("best", F.min("e").over(so_far)).where(
        (F.col("kind") == 1) & F.col("best").isNotNull()).select(
        "cik", "symbol", "date", "close", "best.eps", "best.period_end", "best.filed",
        F.when(F.col("best.eps") != 0, F.col("close") / F.col("best.eps").cast("double")).alias("price_earnings"))


def price_earnings_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close over the annual earnings per share published by that day."""
    tables = SourceTables(spark, tables_dir)
    eps = latest_valid_facts(tables).where(
        (F.col("fact_name") == "EarningsPerShareDiluted") & (F.col("unit_name") == "USD/shares") & (F.col("fp") == "FY"))
    bars = consolidated_bars(tables).join(latest_symbols(tables), "symbol")
    return earnings_as_known(materialize(bars.select("cik", "symbol", "date", "close")), eps)


def event_study(events: DataFrame, bars: DataFrame, days: int = 5) -> DataFrame:
    """Mean excess return per form type for each trading day from ``days`` before
    an event to ``days`` after.

    ``events`` has form_type, symbol and event_date, a day on which the symbol has a
    bar.  Days are counted in the symbol's own bars.  The excess is the return over
    the mean return of all symbols on that date."""
    place = F.row_number().over(Window.partitionBy("symbol").orderBy("date")).alias("place")
    usable = F.col("daily_return").isNotNull() & ~F.isnan("daily_return") & (F.abs("daily_return") != float("inf"))
    returns = materialize(B.daily_returns(bars).select(
        "symbol", "date", place, F.when(usable, F.col("daily_return")).alias("daily_return")))
    market = returns.groupBy("date").agg(F.avg("daily_return").alias("market"))
    excess = returns.where(F.col("daily_return").isNotNull()).join(market, "date").select(
        "symbol", "place", (F.col("daily_return") - F.col("market")).alias("excess"))
    # Events that share a symbol and a day count together.
    counted = events.groupBy("form_type", "symbol", F.col("event_date").alias("date")).agg(F.count("*").alias("n"))
    around = counted.join(returns.select("symbol", "date", "place"), ["symbol", "date"]).select(
        "form_type", "symbol", "n", "place", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day_offset")).withColumn(
        "place", F.col("place") + F.col("day_offset"))
    means = around.join(excess, ["symbol", "place"]).groupBy("form_type", "day_offset").agg(
        F.sum("n").alias("events"), (F.sum(F.col("n") * F.col("excess")) / F.sum("n")).alias("mean_excess"))
    return means.select("*", F.sum("mean_excess").over(
        Window.partitionBy("form_type").orderBy("day_offset")).alias("cumulative_excess"))


def filing_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the market moves around filings, per form type."""
    return event_study(filing_price_reaction(spark, tables_dir), consolidated_bars(SourceTables(spark, tables_dir)))


def company_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watched company and symbol with its name, industry, last filing,
    latest annual revenue and last close; what a company lacks is null."""
    tables = SourceTables(spark, tables_dir)
    watched = tables.watchlist.select("cik", digits_to_long("cik").alias("number")).distinct()
    directory = tables.ticker_directory.where(F.col("snapshot_date") == F.lit(latest_input_date(tables, "ticker")))
    symbols = staged_listings(directory, tables.watchlist).where(F.col("ticker").isNotNull()).select(
        "cik", F.col("ticker").alias("symbol")).distinct()
    profiles = company_profile(form_bodies(tables)).groupBy(F.col("request_key").alias("cik")).agg(
        F.max(F.struct("processing_date", "name", "sic")).alias("profile"))
    last = F.max(F.struct("filingDate", "accessionNumber", "processing_date", "form")).alias("filing")
    filings = NullGate.valid(source_silver_rows(tables, "company_forms")).groupBy(digits_to_long("cik").alias("number")).agg(last)
    revenue = financial_ratios(spark, tables_dir).where(F.col("revenue").isNotNull()).groupBy(F.col("cik").alias("number")).agg(
        F.max(F.struct("fy", "revenue")).alias("year"))
    closes = consolidated_bars(tables).groupBy("symbol").agg(F.max(F.struct("date", "close")).alias("bar"))
    return (watched.join(symbols, "cik", "left").join(profiles, "cik", "left").join(filings, "number", "left")
            .join(revenue, "number", "left").join(closes, "symbol", "left").select(
        "cik", "symbol", F.col("profile.name").alias("company_name"), "profile.sic",
        F.col("filing.filingDate").alias("last_filing_date"), F.col("filing.form").alias("last_form"), "year.fy", "year.revenue",
        F.col("bar.date").alias("last_close_date"), F.col("bar.close").alias("last_close")))
