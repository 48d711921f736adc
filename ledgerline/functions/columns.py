"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a type-2 validity interval.
OPEN_END = _dt.date(9999, 12, 31)

# The ISO calendar-date shape accepted for dates: four digits, two, two.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Time zone of the path-safe fetch labels, and their layout.
FETCH_LABEL_ZONE = "Europe/Warsaw"
FETCH_LABEL_FORMAT = "yyyyMMdd_HHmmss"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_cik(c: str | Column) -> Column:
    """Left-pad a company id with '0' to at least ten characters; longer ids
    are never truncated and null stays null."""
    c = col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(10)), "0")


def digits_to_long(c: str | Column) -> Column:
    """Read text made only of ASCII digits as a long; anything else (signs,
    spaces, decimals, overflow) is null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def amendment_flag(form: str | Column) -> Column:
    """1 when the form type ends with '/A' (case-sensitive), else 0 (also for
    a null form)."""
    form = col(form)
    return F.when(form.endswith("/A"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def strict_date(c: str | Column) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else null."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def to_double(c: str | Column) -> Column:
    return col(c).try_cast("double")


def to_long(c: str | Column) -> Column:
    """Text of a whole number as a long; '100.0', 'n/a' and overflow give null."""
    return col(c).try_cast("bigint")


def fetch_label(ts: str | Column) -> Column:
    """Path-safe local fetch time: the instant shown in Warsaw time as
    yyyyMMdd_HHmmss, independent of the session time zone."""
    # Casting the instant to a zone-less timestamp renders it in the session
    # zone, which is also convert_timezone's default source zone.
    local = F.convert_timezone(None, F.lit(FETCH_LABEL_ZONE), col(ts).cast("timestamp_ntz"))
    return F.date_format(local, FETCH_LABEL_FORMAT)


def first_failing(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition holds, else null."""
    return F.coalesce(*[F.when(cond, F.lit(reason)) for cond, reason in rules])


_ISO_ARG = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def check_processing_date(value: str) -> _dt.date:
    """Validate a job's processing-date argument: a real date written exactly
    yyyy-MM-dd.  Anything else (other field orders, impossible days, compact
    or week forms) raises ValueError before any data is read."""
    if not isinstance(value, str) or not _ISO_ARG.fullmatch(value):
        raise ValueError(f"processing date must be yyyy-MM-dd, got {value!r}")
    try:
        return _dt.date(int(value[0:4]), int(value[5:7]), int(value[8:10]))
    except ValueError as exc:
        raise ValueError(f"processing date is not a real date: {value!r}") from exc
