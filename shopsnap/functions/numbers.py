"""Numeric expressions: amount coercion, guarded ratios and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Plain decimal or scientific notation with an optional sign.  Spark's own
# cast is looser (it trims spaces and reads '1d', 'NaN' and 'Infinity'), so
# text must match this before it is cast.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_amount(c: str | Column) -> Column:
    """Text (or a number) to a finite DOUBLE; anything else becomes 0.0.

    Negative amounts stay.  A value too large for a double is not a usable
    amount either and becomes 0.0.
    """
    col = _col(c)
    text = col.cast("string")
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    finite = F.when(F.abs(value) < F.lit(float("inf")), value)
    return F.coalesce(finite, F.lit(0.0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` when ``den > 0``; otherwise, or when either is NULL, 0.0."""
    n, d = _col(num), _col(den)
    return F.coalesce(
        F.when(d > 0, F.try_divide(n.cast("double"), d.cast("double"))), F.lit(0.0)
    )


def exact_sum(c: str | Column, over: WindowSpec | None = None) -> Column:
    """Sum of amounts that does not depend on the order of the rows; 0.0 for none.

    Amounts below 1e15 are added as decimals with 12 places, the rare larger
    ones as doubles.  ``over`` makes it a window sum.
    """
    value = _col(c)
    usual = F.abs(value) < F.lit(1e15)
    sums = [F.sum(F.when(usual, value).cast("decimal(27,12)")), F.sum(F.when(~usual, value))]
    if over is not None:
        sums = [s.over(over) for s in sums]
    exact, large = (F.coalesce(s.cast("double"), F.lit(0.0)) for s in sums)
    return exact + large


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round report statistics half to even; features are never rounded."""
    return F.bround(_col(c), places)


def is_missing(c: str | Column, floating: bool) -> Column:
    """NULL, or NaN for floating columns."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()
