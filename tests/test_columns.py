import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    amendment_flag, check_processing_date, digits_to_long, fetch_label, pad_cik, strict_date)


def _values(spark, values, fn, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_pad_cik_pads_and_never_truncates(spark):
    got = _values(spark, ["1045810", "0001045810", "12345678901", None, ""], pad_cik)
    assert got == ["0001045810", "0001045810", "12345678901", None, "0000000000"]


def test_digits_to_long_rejects_anything_but_digits(spark):
    got = _values(spark, ["0003008854", "123\n", "12a", " 12", "-5", "1.0", None, "99999999999999999999"],
                  digits_to_long)
    assert got == [3008854, None, None, None, None, None, None, None]


def test_strict_date_accepts_only_real_iso_dates(spark):
    got = _values(spark, ["2026-10-05", "2026-02-31", "20261005", "2026-1-05", "2026-10-05 ", None],
                  strict_date)
    assert got == [dt.date(2026, 10, 5), None, None, None, None, None]


def test_amendment_flag_is_case_sensitive_and_zero_for_null(spark):
    got = _values(spark, ["10-K/A", "10-K", "10-k/a", None, "/A"], amendment_flag)
    assert got == [1, 0, 0, 0, 1]


@pytest.mark.parametrize("value", ["2024-02-29", "2025-01-01", "1999-12-31"])
def test_processing_date_accepts_iso_dates(value):
    assert check_processing_date(value).isoformat() == value


@pytest.mark.parametrize("value", ["2025-02-29", "2024-04-31", "2024-00-10", "24-02-29", "2024/02/29",
                                   "2024-060", "2024-02-29\n", " 2024-02-29", "2024-02-29T00:00", "٢٠٢٤-02-29"])
def test_processing_date_rejects_everything_else(value):
    with pytest.raises(ValueError):
        check_processing_date(value)


def test_fetch_label_is_warsaw_local_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 10, 1, 22, 8, 1, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 12, 1, 23, 30, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    got = [r[0] for r in df.select(fetch_label("t")).collect()]
    # Summer time is UTC+2, winter time UTC+1.
    assert got == ["20261002_000801", "20261202_003000"]
