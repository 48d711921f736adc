"""Rule-driven validation gate.

A rule set is an ordered list of (column, reason).  One expression names the
first failing rule, so the valid/rejected split and the reason can never
disagree, and splitting is two filters over one tagged frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import first_failing


@dataclass(frozen=True)
class NullGate:
    """Rejects a row when a required column is null; ``reasons`` pairs each
    required column with its reason text, in rule order."""

    reasons: tuple[tuple[str, str], ...]

    def tag(self, df: DataFrame) -> DataFrame:
        rules = [(F.col(f"`{c}`").isNull(), reason) for c, reason in self.reasons]
        return df.withColumn("error_reason", first_failing(rules))

    @staticmethod
    def valid(tagged: DataFrame) -> DataFrame:
        return tagged.where(F.col("error_reason").isNull())

    @staticmethod
    def rejected(tagged: DataFrame) -> DataFrame:
        return tagged.where(F.col("error_reason").isNotNull())


# Reason texts of the silver price gate, in rule order (note the lower-case 'is').
PRICE_GATE = NullGate((
    ("symbol", "symbol col is NULL"),
    ("date", "date is NULL"),
    ("open", "open is NULL"),
    ("high", "high is NULL"),
    ("low", "low is NULL"),
    ("close", "close is NULL"),
    ("volume", "volume is NULL"),
))

# Reason texts of the silver filing gate, in rule order; reportDate is optional.
FORM_GATE = NullGate((
    ("accessionNumber", "accessionNumber IS NULL"),
    ("filingDate", "filingDate IS NULL"),
    ("form", "form IS NULL"),
    ("primaryDocument", "primaryDocument IS NULL"),
    ("isXBRL", "isXBRL IS NULL"),
    ("isInlineXBRL", "isInlineXBRL IS NULL"),
))

# Reason texts of the silver fact gate, in rule order.
FACT_GATE = NullGate((
    ("cik", "cik IS NULL"),
    ("entityName", "entityName IS NULL"),
    ("fact_name", "fact_name IS NULL"),
    ("unit_name", "unit_name IS NULL"),
    ("end", "end IS NULL"),
    ("val", "val IS NULL"),
    ("accn", "accn IS NULL"),
    ("form", "form IS NULL"),
    ("filed", "filed IS NULL"),
))
