"""Input tables: the ticker directory, the watchlist, the three bronze payload
tables and the stored state of the three dimensions, one Parquet table each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "ticker_directory",
    "watchlist",
    "submission_payloads",
    "fact_payloads",
    "price_payloads",
    "company_history",
    "listing_history",
    "filing_history",
)

# Payload source name -> (payload table, JSON members that must be objects).
PAYLOAD_SOURCES = {
    "company_forms": ("submission_payloads", ("filings",)),
    "company_facts": ("fact_payloads", ("facts",)),
    "alpha_vantage": ("price_payloads", ("Meta Data", "Time Series (Daily)")),
}

TICKER_SOURCE = "company_tickers"


@dataclass(frozen=True)
class SourceTables:
    """Reads the input tables of one folder as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def payloads(self, source: str) -> DataFrame:
        """The payload table of a source: request_key, processing_date,
        fetched_at, payload."""
        return self.table(PAYLOAD_SOURCES[source][0])

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return self.table(name)
        raise AttributeError(name)
