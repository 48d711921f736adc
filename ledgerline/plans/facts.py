"""Reports over reported XBRL facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import digits_to_long, strict_date
from ledgerline.operators.flatten import (
    company_profile, concept_label, concept_names, concept_unit_values, exact_decimal,
    fact_observations, fact_root, flatten_recent_filings, taxonomy_concepts, ALL_FORM_ARRAYS)
from ledgerline.operators.gate import NullGate
from ledgerline.plans.silver import source_silver_rows
from ledgerline.sources.payloads import VALID_BODIES_SQL, last_of_each_key, valid_bodies
from ledgerline.sources.storage import materialize
from ledgerline.sources.tables import SourceTables

PERIOD_KEY = ("cik", "fact_name", "unit_name", "start", "end")


def valid_facts(tables: SourceTables) -> DataFrame:
    return NullGate.valid(source_silver_rows(tables, "company_facts")).drop("error_reason")


def latest_valid_facts(tables: SourceTables) -> DataFrame:
    facts = valid_facts(tables)
    latest = tables.fact_payloads.agg(F.max("processing_date")).collect()[0][0]
    return facts.where(F.col("processing_date") == F.lit(latest))


def fact_bodies(tables: SourceTables) -> DataFrame:
    return valid_bodies(tables.payloads("company_facts"), "company_facts")


def _best(order: list[str], keep: list[str]) -> Column:
    """Max of a struct led by the ordering columns: a decomposable 'row with
    the greatest ...' pick."""
    return F.max(F.struct(*order, *[c for c in keep if c not in order]))


def latest_fact_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current value per company, concept, unit and period of the latest
    batch: the greatest filed, then accn, then val, wins; ``reports`` counts
    the distinct filings reporting the period."""
    facts = latest_valid_facts(SourceTables(spark, tables_dir))
    keep = ["filed", "accn", "val", "fy", "fp", "form", "frame"]
    agg = facts.groupBy(*PERIOD_KEY).agg(_best(["filed", "accn", "val"], keep).alias("b"),
                                         F.count_distinct("accn").alias("reports"))
    return agg.select(*PERIOD_KEY, "b.val", "b.accn", "b.filed", "b.fy", "b.fp", "b.form",
                      "b.frame", "reports")


def fact_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of the latest batch reported with more than one distinct value:
    the first and last report by (filed, accn) and the change between them."""
    facts = latest_valid_facts(SourceTables(spark, tables_dir))
    agg = facts.groupBy(*PERIOD_KEY).agg(
        F.min(F.struct("filed", "accn", "val")).alias("first"),
        F.max(F.struct("filed", "accn", "val")).alias("last"),
        F.count_distinct("val").alias("distinct_values"))
    # Subtracting two decimal(38,9) drops the ninth digit; one digit less in
    # front keeps it, and only values that need all 29 digits go the other way.
    last, first = F.col("last.val"), F.col("first.val")
    change = F.coalesce(
        last.try_cast("decimal(37,9)") - first.try_cast("decimal(37,9)"), (last - first).try_cast("decimal(38,9)"))
    return agg.where("distinct_values > 1").select(
        *PERIOD_KEY, F.col("first.val").alias("first_val"), F.col("first.accn").alias("first_accn"),
        F.col("last.val").alias("last_val"), F.col("last.accn").alias("last_accn"),
        "distinct_values", change.alias("change"))


def annual_fact_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company x concept x calendar-year values from observations framed
    exactly 'CY' plus four digits."""
    facts = latest_valid_facts(SourceTables(spark, tables_dir)).where(
        F.col("frame").rlike(r"^CY[0-9]{4}\z"))
    year = F.substring("frame", 3, 4).cast("int").alias("calendar_year")
    return facts.groupBy("cik", "fact_name", "unit_name", year).agg(
        F.max(F.struct("filed", "accn", "val")).alias("b")).select(
        "cik", "fact_name", "unit_name", "calendar_year", F.col("b.val").alias("val"))


def top_companies_by_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per fiscal year the ten companies with the largest annual revenue."""
    latest = latest_fact_values(spark, tables_dir).where(
        (F.col("fact_name") == "Revenue") & (F.col("unit_name") == "USD") & (F.col("fp") == "FY")
        & F.col("fy").isNotNull())
    per_company = latest.groupBy("fy", "cik").agg(F.max(F.struct("end", "val")).alias("b")).select(
        "fy", "cik", F.col("b.val").alias("val"))
    rank = F.row_number().over(Window.partitionBy("fy").orderBy(F.desc("val"), F.asc("cik")))
    return per_company.select("fy", rank.alias("rank"), "cik", "val").where(F.col("rank") <= n)


def facts_with_filing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid observation with the form, date and document of the filing
    that reported it (same batch, same company, accn = accession number)."""
    tables = SourceTables(spark, tables_dir)
    facts = valid_facts(tables)
    forms = NullGate.valid(source_silver_rows(tables, "company_forms")).select(
        "processing_date", digits_to_long("cik").alias("cik"),
        F.col("accessionNumber").alias("accn"), F.col("form").alias("filing_form"),
        F.col("filingDate").alias("filing_date"), "primaryDocument").distinct()
    # Spark can't estimate how many filings come out of a payload, and would take
    # all of them for few enough to copy to each executor.
    joined = facts.join(forms.hint("merge"), ["processing_date", "cik", "accn"], "left")
    return joined.select("processing_date", "cik", "fact_name", "unit_name", "end", "val", "accn",
                         "filing_form", "filing_date",
                         F.col("primaryDocument").alias("primary_document"))


def approx_distinct_concepts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct concepts and company-concept pairs
    per batch (relative standard deviation ``rsd``)."""
    facts = valid_facts(SourceTables(spark, tables_dir))
    pair = F.concat_ws("\u0000", F.col("cik").cast("string"), F.col("fact_name"))
    return facts.groupBy("processing_date").agg(
        F.approx_count_distinct("fact_name", rsd).alias("concepts"),
        F.approx_count_distinct(pair, rsd).alias("company_concepts"))


def fact_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, every us-gaap concept present and how many companies
    report it (concepts without observations count too)."""
    bodies = fact_bodies(SourceTables(spark, tables_dir))
    concepts = bodies.select("processing_date", *fact_root(F.col("v")),
                             F.explode(concept_names(F.col("v"))).alias("fact_name"))
    return concepts.groupBy("processing_date", "fact_name").agg(
        F.count_distinct("cik").alias("companies"))


def _usd_duration(bodies: DataFrame) -> DataFrame:
    concepts = bodies.select("processing_date",
                             F.explode(taxonomy_concepts(F.col("v"))).alias("fact_name", "c"))
    usd = F.try_element_at(last_of_each_key(F.col("c.units")), F.lit("USD"))
    return concepts.where(F.exists(usd, lambda o: o.getField("start").isNotNull())).select(
        "processing_date", "fact_name").distinct()


def usd_duration_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts with a USD observation that has a start date, per batch."""
    return _usd_duration(fact_bodies(SourceTables(spark, tables_dir)))


def usd_facts_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every USD observation of the period-measured concepts, with the
    concept's label."""
    bodies = fact_bodies(SourceTables(spark, tables_dir))
    obs = materialize(fact_observations(bodies, keep_label=True).where(F.col("unit_name") == "USD"))
    # A concept qualifies on its USD observations alone, so the observations
    # computed once answer both the filter and the rows.
    duration = obs.where(F.col("start").isNotNull()).select("processing_date", "fact_name").distinct()
    kept = obs.join(duration, ["processing_date", "fact_name"], "left_semi")
    return kept.select("processing_date", "cik", "entityName", "fact_name", "label",
                       F.col("unit_name").alias("units"), "start", "end", "val", "accn", "fy", "fp",
                       "form", "filed", "frame")


WIDE_CONCEPTS = (("Revenue", "revenue"), ("NetIncome", "net_income"),
                 ("TotalAssets", "total_assets"))


def usd_facts_wide(spark: SparkSession, tables_dir: str,
                   concepts: tuple[tuple[str, str], ...] = WIDE_CONCEPTS) -> DataFrame:
    """Per payload, one column per chosen concept holding its USD values in
    reported order."""
    bodies = fact_bodies(SourceTables(spark, tables_dir))
    cols = [F.transform(concept_unit_values(F.col("v"), concept, "USD"),
                        lambda o: exact_decimal(o.getField("val"))).alias(alias)
            for concept, alias in concepts]
    return bodies.select("processing_date", *fact_root(F.col("v")), *cols)


def fact_series(spark: SparkSession, tables_dir: str, concept: str = "Revenue") -> DataFrame:
    """One concept's USD observations for every company."""
    bodies = fact_bodies(SourceTables(spark, tables_dir))
    rows = bodies.select("processing_date", fact_root(F.col("v"))[0],
                         concept_label(F.col("v"), concept).alias("label"),
                         F.explode(concept_unit_values(F.col("v"), concept, "USD")).alias("o"))
    return rows.select("processing_date", "cik", "label", exact_decimal(F.col("o.val")).alias("val"),
                       F.col("o.start").alias("start"), F.col("o.end").alias("end"))


# --------------------------------------------------------------- filings

def form_bodies(tables: SourceTables) -> DataFrame:
    return valid_bodies(tables.payloads("company_forms"), "company_forms")


def flatten_forms_all_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parallel array of filings.recent by position, unvalidated."""
    rows = flatten_recent_filings(form_bodies(SourceTables(spark, tables_dir)), ALL_FORM_ARRAYS)
    return rows.drop("request_key")


def company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industry code and description, name, fiscal year end, first ticker
    and exchange of each valid submissions payload."""
    return company_profile(form_bodies(SourceTables(spark, tables_dir)))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables registered under their names; the
# tests compare each query with its statement.

def _valid_bodies_sql(source: str) -> str:
    return f"SELECT * FROM ({VALID_BODIES_SQL}) WHERE source = '{source}'"


COMPANY_PROFILES_SQL = f"""
SELECT processing_date, request_key,
       json_extract_string(payload, '$.cik') AS cik,
       json_extract_string(payload, '$.name') AS name,
       json_extract_string(payload, '$.sic') AS sic,
       json_extract_string(payload, '$.sicDescription') AS sicDescription,
       json_extract_string(payload, '$.fiscalYearEnd') AS fiscalYearEnd,
       json_extract_string(payload, '$.tickers[0]') AS ticker,
       json_extract_string(payload, '$.exchanges[0]') AS exchange
FROM ({_valid_bodies_sql('company_forms')})
"""


def filing_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from period end (report date) to filing date per company and
    form type in the latest batch's valid filings, to spot late filers.
    Filings whose dates are not both real yyyy-MM-dd dates are left out;
    each filing counts once however often it is listed."""
    tables = SourceTables(spark, tables_dir)
    forms = NullGate.valid(source_silver_rows(tables, "company_forms"))
    latest = tables.submission_payloads.agg(F.max("processing_date")).collect()[0][0]
    filings = forms.where(F.col("processing_date") == F.lit(latest)).select(
        digits_to_long("cik").alias("cik"), F.col("accessionNumber").alias("accession_number"),
        F.col("form").alias("form_type"), strict_date("filingDate").alias("filed"),
        strict_date("reportDate").alias("period_end")).where(
        F.col("filed").isNotNull() & F.col("period_end").isNotNull()).distinct()
    lag = F.datediff("filed", "period_end")
    return filings.groupBy("cik", "form_type").agg(
        F.count("*").alias("filings"), F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"))


def fact_growth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth of each company's annual values per concept
    and unit, from the annual panel: the change against the value of the
    immediately preceding calendar year (null when that year is missing or
    its value is zero).  Each window group is one company's series."""
    panel = annual_fact_panel(spark, tables_dir)
    w = Window.partitionBy("cik", "fact_name", "unit_name").orderBy("calendar_year")
    prev = F.lag(F.struct("calendar_year", "val")).over(w)
    rows = panel.select("cik", "fact_name", "unit_name", "calendar_year", "val", prev.alias("p"))
    consecutive = F.col("p.calendar_year") == F.col("calendar_year") - 1
    prev_val = F.when(consecutive, F.col("p.val"))
    growth = F.when(prev_val != 0, F.col("val").cast("double") / prev_val.cast("double") - 1)
    return rows.select("cik", "fact_name", "unit_name", "calendar_year", "val",
                       prev_val.alias("previous_val"), growth.alias("growth"))
