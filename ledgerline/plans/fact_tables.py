"""The warehouse's fact tables: bars and reported values with the surrogate ids of
the dimension versions they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import strict_date
from ledgerline.operators.versions import with_newest_version, with_version_on
from ledgerline.plans.facts import valid_facts
from ledgerline.plans.prices import daily_bars
from ledgerline.sources.storage import Warehouse, materialize
from ledgerline.sources.tables import SourceTables

PRICE_FACTS = ("gold", "price_facts")
FINANCIAL_FACTS = ("gold", "financial_facts")
FACT_KEY = ("cik", "fact_name", "unit_name", "start", "end", "accn")


def price_facts(bars: DataFrame, listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Each bar with the listing version of its symbol and the version of that
    listing's company that held on its day."""
    listed = with_version_on(bars, listings, {"symbol": "ticker"}, "date", "dwh_id_ticker",
                             {"dwh_id_ticker": "dwh_id_ticker", "cik": "cik"})
    both = with_version_on(listed, companies, {"cik": "cik"}, "date", "dwh_id_company",
                           {"dwh_id_company": "dwh_id_company"})
    return both.select("dwh_id_ticker", "dwh_id_company", "symbol", "date", "open", "high", "low", "close", "volume")


def load_price_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the price fact table, one row for each consolidated daily bar, and
    return it."""
    tables = SourceTables(spark, tables_dir)
    wh = Warehouse.for_tables(spark, tables_dir, root)
    facts = price_facts(daily_bars(spark, tables_dir, root), tables.listing_history, tables.company_history)
    wh.write_dated(facts, PRICE_FACTS, date_col="date")
    return wh.read_dated(PRICE_FACTS, date_col="date").select(*facts.columns)


def merge_financial_facts(wh: Warehouse, facts: DataFrame, companies: DataFrame, filings: DataFrame) -> None:
    """Merge valid silver facts of any processing dates into the stored table.

    A value is stored once for each company, concept, unit, period and filing.
    The newest batch supplies it, then the greatest filed date, then the greatest
    value, so batches may arrive in any order.  Only years of period ends that
    ``facts`` has are rewritten."""
    year = F.coalesce(F.year(strict_date("end")), F.lit(0)).alias("period_year")
    columns = [*FACT_KEY, "processing_date", "filed", "val", "period_year"]
    rows = facts.select(*columns[:-1], year)
    stored = wh.read_dated(FINANCIAL_FACTS, date_col="processing_date") if wh.exists(*FINANCIAL_FACTS) else None
    if stored is not None:
        years = [r[0] for r in rows.select("period_year").distinct().collect()]
        rows = rows.unionByName(stored.where(F.col("period_year").isin(years)).select(*columns))
    newest = rows.groupBy("period_year", *FACT_KEY).agg(
        F.max(F.struct("processing_date", "filed", "val")).alias("of")).select("period_year", *FACT_KEY, "of.*")
    dated = with_version_on(newest.withColumn("filed_on", strict_date("filed")), companies, {"cik": "cik"}, "filed_on",
                            "dwh_id_company", {"dwh_id_company": "dwh_id_company"})
    merged = with_newest_version(dated, filings, {"cik": "cik", "accn": "accession_number"}, "dwh_id_filing", "dwh_id_filing")
    # The merge rewrites partitions that it reads.
    wh.write_dated(materialize(merged.drop("filed_on")), FINANCIAL_FACTS, date_col="period_year")


def load_financial_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge every batch's reported values into the financial fact table and
    return it."""
    tables = SourceTables(spark, tables_dir)
    wh = Warehouse.for_tables(spark, tables_dir, root)
    merge_financial_facts(wh, materialize(valid_facts(tables)), tables.company_history, tables.filing_history)
    return wh.read_dated(FINANCIAL_FACTS).select(
        "dwh_id_company", "dwh_id_filing", "cik", "fact_name", "unit_name", "start", "end", "accn", "filed", "val")
