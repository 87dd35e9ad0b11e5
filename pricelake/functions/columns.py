"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and work under ANSI mode (no error on division by zero or bad casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c: str | Column) -> Column:
    """Symbols compare after trimming white space and upper-casing."""
    return F.upper(F.regexp_replace(_col(c), r"^(?U:\s)+|(?U:\s)+$", ""))


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so aggregates skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and for both infinities."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return F.try_divide(_col(a), _col(b))


def safe_float(c: str | Column) -> Column:
    """Text to a finite double; unparseable, NaN or infinite values give NULL.

    Accepts plain decimal numbers with optional sign, fraction and exponent
    after trimming; words such as "N/A", "NaN" or "Infinity" give NULL.
    """
    s = F.trim(_col(c).cast("string"))
    numeric = s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return finite_or_null(F.when(numeric, s.try_cast("double")))


def bar_day(ts: str | Column) -> Column:
    """The calendar day of a bar's timestamp."""
    return F.to_date(_col(ts))


def trading_date(day: str | Column) -> Column:
    """Saturday and Sunday move back to the preceding Friday; no holidays."""
    d = _col(day)
    # weekday(): 0 = Monday ... 6 = Sunday
    return F.date_sub(d, F.greatest(F.weekday(d) - F.lit(4), F.lit(0)))
