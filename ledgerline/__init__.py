"""Ledgerline: a Spark-native pipeline for company filings and daily market data.

Raw API responses (company submissions, XBRL company facts, daily price series)
and a daily ticker directory are landed as bronze payload tables, flattened
into typed silver tables behind a rule-driven null gate with dead-letter
tables, and historised into three type-2 slowly changing dimensions
(companies, tickers, filings).  Everything is expressed with the DataFrame
API so Catalyst plans it and the work scales with the cluster.

Layout:

- ``sources``    input tables, payload selection and shape checks, storage
- ``functions``  column expressions (padding, strict casts, date checks)
- ``operators``  DataFrame -> DataFrame building blocks (flatten, gate, SCD2)
- ``plans``      the jobs and reports built from those blocks
- ``streaming``  Structured Streaming versions of the landing jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
