"""Time and amount parsing agree with a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsnap.functions import elapsed_whole_days, parse_iso_instant, to_amount

_ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\Z"
)


def python_instant(text):
    """The ISO rule in plain Python: UTC instant or None."""
    if text is None:
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    if frac:
        base += dt.timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        hours, minutes = int(off[1:3]), int(off[4:6])
        if hours > 18 or minutes > 59:
            return None
        base -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return base


_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\Z")


def python_amount(text):
    if text is None or not _NUM.match(text):
        return 0.0
    value = float(text)
    return value if abs(value) != float("inf") else 0.0


# Made-up sign-up values, valid and invalid, as an extract might deliver them.
SIGNUPS = [
    "2024-01-01", "2024-01-01T10:00:00", "2024-01-01 10:00:00", "2024-01-01T10:00:00+03:00",
    "2024-01-01T10:00:00Z", "2024-01-01T10:00:00.25-02:30", "2024-02-29", "2025-02-29", "2025-02-30",
    "2024-13-45", "2024-01-01T24:00:00", "12:00:00", "31/12/2024", "2024.05.06", "", " 2024-01-01",
    "2024-01-01 ", "unknown", "yesterday", "n/a", "2024-01-01T10:00", "2024-1-1", None,
]
AMOUNTS = [
    "20", "-12.50", "1e3", "+5", ".5", "5.", "1E-2", "NaN", "n/a", "", "abc", "12,50", "1,299.00", "$45.00",
    "1d", "--", "TBD", " 5", "5 ", "Infinity", "1e999", None,
]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def _naive_utc(value):
    if value is None:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value


def test_sign_up_parsing(spark):
    got = _eval(spark, SIGNUPS, parse_iso_instant)
    assert [_naive_utc(g) for g in got] == [python_instant(v) for v in SIGNUPS]


def test_amount_coercion(spark):
    assert _eval(spark, AMOUNTS, to_amount) == [python_amount(v) for v in AMOUNTS]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.from_regex(r"[0-9eE.+\-, $a-z]{0,8}", fullmatch=True), min_size=1, max_size=40))
def test_amount_coercion_on_random_text(spark, values):
    assert _eval(spark, values, to_amount) == [python_amount(v) for v in values]


@pytest.mark.parametrize(
    "last, days",
    [("2025-09-30 23:00:00", 0), ("2025-09-30 00:00:00", 1), ("2024-01-01 07:08:00", 638), ("2025-09-01 00:00:00", 30)],
)
def test_whole_days_floor(spark, last, days):
    df = spark.createDataFrame([(last,)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    got = df.select(elapsed_whole_days("t", F.lit("2025-10-01 00:00:00").cast("timestamp"))).first()[0]
    assert got == days


def test_trailing_line_breaks_are_not_trimmed(spark):
    rows = spark.createDataFrame([("2024-01-01T10:00:00Z", "20"), ("2024-01-01T10:00:00Z\n", "20\n"), ("2024-01-01\n", "2.5\r\n")], "t string, n string")
    found = rows.select(parse_iso_instant("t").isNotNull(), to_amount("n")).collect()
    assert [tuple(r) for r in found] == [(True, 20.0), (False, 0.0), (False, 0.0)]
