"""Market reactions: filings and reported shares joined to daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import strict_date
from ledgerline.operators.bars import close_as_of, consolidate_bars
from ledgerline.operators.flatten import concept_unit_values, exact_decimal, fact_root
from ledgerline.plans.dimensions import filing_rows_with_dates, latest_input_date, ticker_snapshot_rows
from ledgerline.plans.facts import fact_bodies, latest_valid_facts
from ledgerline.plans.prices import valid_price_bars
from ledgerline.sources.storage import materialize
from ledgerline.sources.tables import SourceTables


def latest_symbols(tables: SourceTables) -> DataFrame:
    """(cik, symbol) of the staged listings of the latest directory snapshot."""
    listings = ticker_snapshot_rows(tables)
    latest = latest_input_date(tables, "ticker")
    return listings.where((F.col("processing_date") == F.lit(latest)) & F.col("ticker").isNotNull()
                          & F.col("cik").isNotNull()).select(
        "cik", F.col("ticker").alias("symbol")).distinct()


def filing_price_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close return of each filing's listed symbols into the first
    trading day on or after the filing date.

    The as-of lookup runs on distinct (symbol, filing date) events, not on
    filings: a per-symbol window over those events and the symbol's bars,
    sorted from the future backwards, carries the next bar to each event.
    Such a window partition is bounded by one symbol's calendar, however
    many filings one issuer lands on a day; filings then pick up their event
    by an equi join."""
    tables = SourceTables(spark, tables_dir)
    rows = filing_rows_with_dates(tables)
    latest = latest_input_date(tables, "filing")
    filings = rows.where(F.col("processing_date") == F.lit(latest)).select(
        "cik", "accession_number", "form_type", F.col("filing_date").alias("filing_text")).distinct()
    filings = filings.select("*", strict_date("filing_text").alias("filing_date")).where(
        F.col("filing_date").isNotNull())
    # Pairs feed the event lookup and the join back: compute them once.
    pairs = materialize(filings.join(latest_symbols(tables), "cik"))
    bars = consolidate_bars(valid_price_bars(tables)).select("symbol", "date", "close")
    bars = bars.select("symbol", "date", "close", F.lag("close").over(
        Window.partitionBy("symbol").orderBy("date")).alias("prev_close"))
    events = pairs.select("symbol", F.col("filing_date").alias("t")).distinct().select(
        "symbol", "t", F.lit(0).alias("kind"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("close"), F.lit(None).cast("double").alias("prev_close"))
    marks = bars.select("symbol", F.col("date").alias("t"), F.lit(1).alias("kind"), "date", "close",
                        "prev_close")
    # Bars sort before events of the same day, so a bar on the filing date
    # counts as the first bar on or after it.
    ahead = (Window.partitionBy("symbol").orderBy(F.desc("t"), F.desc("kind"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.last(F.when(F.col("kind") == 1, F.struct("date", "close", "prev_close")),
                 ignorenulls=True).over(ahead)
    looked_up = events.unionByName(marks).select("symbol", "t", "kind", nxt.alias("event")).where(
        (F.col("kind") == 0) & F.col("event.prev_close").isNotNull()).select(
        "symbol", F.col("t").alias("filing_date"), "event")
    return pairs.join(looked_up, ["symbol", "filing_date"]).select(
        "cik", "accession_number", "form_type", "filing_date", "symbol",
        F.col("event.date").alias("event_date"), F.col("event.prev_close").alias("prev_close"),
        F.col("event.close").alias("event_close"),
        F.when(F.col("event.prev_close") != 0, F.col("event.close") / F.col("event.prev_close") - 1)
        .alias("reaction"))


SHARES_CONCEPT = ("dei", "EntityCommonStockSharesOutstanding", "shares")


def market_value_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily market value per listed company and symbol: the latest reported
    shares outstanding times each bar's close."""
    tables = SourceTables(spark, tables_dir)
    bodies = fact_bodies(tables)
    latest = latest_input_date(tables, "company")
    taxonomy, concept, unit = SHARES_CONCEPT
    obs = bodies.where(F.col("processing_date") == F.lit(latest)).select(
        fact_root(F.col("v"))[0],
        F.explode(concept_unit_values(F.col("v"), concept, unit, taxonomy)).alias("o"))
    shares = obs.select("cik", F.col("o.end").alias("end"),
                        exact_decimal(F.col("o.val")).alias("val")).where(
        F.col("cik").isNotNull() & F.col("end").isNotNull() & F.col("val").isNotNull())
    per_cik = shares.groupBy("cik").agg(F.max(F.struct("end", "val")).alias("b")).select(
        "cik", F.col("b.val").try_cast("bigint").alias("shares"))
    bars = consolidate_bars(valid_price_bars(tables)).select("symbol", "date", "close")
    listed = latest_symbols(tables).join(per_cik, "cik")
    return listed.join(bars, "symbol").select(
        "cik", "symbol", "date", "shares", "close",
        (F.col("shares").cast("double") * F.col("close")).alias("market_value"))


def price_fact_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each period-measured fact of the latest batch beside the market over
    the same period: for every listed symbol of the company, the close of
    the last trading day on or before the period start and on or before the
    period end, and the return between them."""
    tables = SourceTables(spark, tables_dir)
    facts = latest_valid_facts(tables).select(
        "cik", "fact_name", "unit_name", "start", "end", "val", "accn",
        strict_date("start").alias("start_day"), strict_date("end").alias("end_day")).where(
        F.col("start_day").isNotNull() & F.col("end_day").isNotNull())
    periods = materialize(facts.join(latest_symbols(tables), "cik"))
    bars = consolidate_bars(valid_price_bars(tables)).select("symbol", "date", "close")
    days = periods.select("symbol", F.col("start_day").alias("t")).unionByName(
        periods.select("symbol", F.col("end_day").alias("t")))
    asof = close_as_of(days, bars)
    at_start = asof.select("symbol", F.col("t").alias("start_day"),
                           F.col("close").alias("start_close"))
    at_end = asof.select("symbol", F.col("t").alias("end_day"), F.col("close").alias("end_close"))
    joined = (periods.join(at_start, ["symbol", "start_day"], "left")
              .join(at_end, ["symbol", "end_day"], "left"))
    return joined.select(
        "cik", "fact_name", "unit_name", "start", "end", "val", "accn", "symbol", "start_close",
        "end_close", F.when(F.col("start_close") != 0, F.col("end_close") / F.col("start_close") - 1)
        .alias("period_return"))
