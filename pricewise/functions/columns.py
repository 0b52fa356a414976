"""Null-aware Column helpers.

Missing values follow one convention across the library: a floating NaN counts
as missing (SQL NULL), arithmetic with a missing value stays missing, and a 0/1
flag over a missing input is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged.

    Spark orders NaN above every number (``NaN > 150`` is true), so a NaN must
    be removed before any threshold comparison.
    """
    return F.nanvl(col(c), F.lit(None).cast("double"))


def flag(predicate: Column) -> Column:
    """1 where ``predicate`` is true, else 0 (also when it is NULL)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that yields NULL instead of infinity or an error for a zero divisor."""
    return F.try_divide(col(numerator), col(denominator))


def is_missing(c: str | Column, dtype: str) -> Column:
    """True where the value is NULL, or NaN for floating columns."""
    c = col(c)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()
