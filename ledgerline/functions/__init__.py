"""Column expressions used across the jobs."""

from ledgerline.functions.columns import (
    OPEN_END,
    amendment_flag,
    check_processing_date,
    digits_to_long,
    fetch_label,
    first_failing,
    pad_cik,
    strict_date,
    to_double,
    to_long,
)

__all__ = [
    "OPEN_END", "amendment_flag", "check_processing_date", "digits_to_long", "fetch_label",
    "first_failing", "pad_cik", "strict_date", "to_double", "to_long",
]
