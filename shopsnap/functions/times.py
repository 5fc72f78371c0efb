"""Time expressions: parsing, UTC conversion, cut-offs, windows and elapsed time.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Catalyst allows.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO 8601 as the sign-up column accepts it: a date, optionally 'T' or one
# space and a time with optional fraction and optional 'Z' or +-HH:MM offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_RUN_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(c: str | Column) -> Column:
    """ISO 8601 text to a UTC instant; anything else, NULL.

    Zone-less text is UTC wall-clock and a date alone means midnight UTC.
    The calendar date and time must exist.  Nothing is trimmed.  The text is
    given an explicit offset before the cast, so the result does not depend
    on the session time zone.
    """
    s = _col(c)
    explicit = (
        F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z")))
        .when(~s.rlike(_HAS_OFFSET), F.concat(s, F.lit("Z")))
        .otherwise(s)
    )
    return F.when(s.rlike(ISO_INSTANT_PATTERN), explicit.try_cast(T.TimestampType()))


def to_utc_instant(c: str | Column, data_type: T.DataType) -> Column:
    """Any raw time column to a UTC ``TIMESTAMP``.

    Zone-less timestamps are UTC wall-clock (the session must be UTC), zoned
    ones are kept, dates mean midnight and text is parsed as ISO 8601.
    """
    col = _col(c)
    if isinstance(data_type, T.StringType):
        return parse_iso_instant(col)
    if isinstance(data_type, T.TimestampType):
        return col
    return col.cast(T.TimestampType())


def parse_run_date(run_date: str) -> dt.datetime:
    """``YYYY-MM-DD`` to its midnight as an aware UTC datetime."""
    if not isinstance(run_date, str) or not _RUN_DATE.fullmatch(run_date):
        raise ValueError(f"run_date must be YYYY-MM-DD text, got {run_date!r}")
    day = dt.date.fromisoformat(run_date)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def instant_literal(moment: dt.datetime) -> Column:
    """A zone-aware Python datetime as a ``TIMESTAMP`` literal."""
    if moment.tzinfo is None:
        raise ValueError("instants must be zone-aware")
    micros = round(moment.timestamp() * MICROS_PER_SECOND)
    return F.timestamp_micros(F.lit(micros))


def cutoff(run_date: str, days_back: int = 0) -> Column:
    """The run date's midnight UTC, optionally ``days_back`` whole days earlier."""
    moment = parse_run_date(run_date) - dt.timedelta(days=days_back)
    return instant_literal(moment)


def in_window(c: str | Column, run_date: str, days: int) -> Column:
    """``c`` lies in ``[T - days, T)``: the lower end is in, the cut-off out."""
    col = _col(c)
    return (col >= cutoff(run_date, days)) & (col < cutoff(run_date))


def before(c: str | Column, run_date: str) -> Column:
    """``c`` lies strictly before the run date's midnight UTC."""
    return _col(c) < cutoff(run_date)


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end``."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from ``start`` to ``end``, keeping microseconds."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_SECOND))


def elapsed_whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Unlike ``datediff`` it counts elapsed time, not calendar boundaries: 23:00
    the day before midnight gives 0.
    """
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_day(c: str | Column) -> Column:
    """The UTC calendar date of an instant (the session is UTC)."""
    return F.to_date(_col(c))
