"""Scalar column expressions built from Spark's own functions."""

from shopsnap.functions.numbers import exact_sum, is_missing, round_half_even, safe_ratio, to_amount
from shopsnap.functions.times import (
    before,
    cutoff,
    elapsed_micros,
    elapsed_seconds,
    elapsed_whole_days,
    in_window,
    instant_literal,
    parse_iso_instant,
    parse_run_date,
    to_utc_instant,
    utc_day,
)

__all__ = [
    "before",
    "cutoff",
    "elapsed_micros",
    "elapsed_seconds",
    "elapsed_whole_days",
    "exact_sum",
    "in_window",
    "instant_literal",
    "is_missing",
    "parse_iso_instant",
    "parse_run_date",
    "round_half_even",
    "safe_ratio",
    "to_amount",
    "to_utc_instant",
    "utc_day",
]
