"""Rounding to cents.

Two conventions are needed:

- ``round_cents_exact`` rounds half to even on the *exact* binary value of the
  double, as Python's ``round(x, 2)`` does: 2.675 is stored as
  2.67499999999999982236431605997495353221893310546875 and gives 2.67, while
  the exact tie 0.125 gives 0.12.  Spark's ``round`` and ``bround`` work on the
  decimal text of the double and give 2.68, so they cannot be used.
- ``round_cents_rint`` is ``rint(x * 100) / 100``: NumPy's rounding of a
  float64, used for figures that were rounded as NumPy scalars.

The exact version recovers the rounding error of ``x * 100`` with Veltkamp's
split (Dekker, "A floating-point technique for extending the available
precision", 1971).  When ``x * 100`` lands exactly on a half, the sign of that
error says on which side of the tie the true product lies.  Everything stays a
native Spark expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.columns import col

# 2**27 + 1, the Veltkamp splitting constant for IEEE doubles.
_SPLITTER = 134217729.0


def round_cents_exact(x: str | Column) -> Column:
    """Round half to even, to 2 decimals, on the exact binary value of ``x``."""
    x = col(x)
    y = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * F.lit(100.0) - y) + (x - hi) * F.lit(100.0)
    tie = F.abs(y - F.rint(y)) == F.lit(0.5)
    cents = (
        F.when(tie & (err > 0), y + F.lit(0.5))
        .when(tie & (err < 0), y - F.lit(0.5))
        .otherwise(F.rint(y))
    )
    return cents / F.lit(100.0)


def round_cents_rint(x: str | Column) -> Column:
    """``rint(x * 100) / 100``: half to even on the already rounded product."""
    return F.rint(col(x) * F.lit(100.0)) / F.lit(100.0)
