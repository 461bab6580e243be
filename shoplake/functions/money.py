"""Exact money arithmetic.

Prices arrive as doubles with noise beyond the cent. Each value is rounded once to
cents (half away from zero, on its shortest decimal form) and from then on summed as
whole cents, so totals do not depend on row order or partitioning. Ratios use exact
integer division and are rounded half away from zero to two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(18, 2)
_WIDE = DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c) -> Column:
    """A double rounded to cents, half away from zero, as an exact decimal(18,2)."""
    return _col(c).cast(CENTS)


def cents(c) -> Column:
    """A double rounded to cents, as a whole number of cents (bigint)."""
    return (round_cents(c) * 100).cast("bigint")


def from_cents(c) -> Column:
    """Whole cents back to a double currency amount."""
    return (_col(c).cast(_WIDE) / 100).cast("double")


def rounded_ratio(num, den, scale: int = 1) -> Column:
    """``scale * num / den`` in hundredths, rounded half away from zero, as a double.

    ``num`` and ``den`` are integral (counts, cents, seconds); the result is
    ``round(scale * num / den / 100, 2)``. Pass ``scale=1`` for an average of cents
    per unit and ``scale=10000`` for a percentage of two cent totals. NULL when the
    divisor is zero or NULL. The quotient is taken with Spark's exact integer
    division on 38-digit decimals, so nothing is rounded twice.
    """
    n = _col(num).cast(_WIDE) * F.lit(scale).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    safe_d = F.when(d != 0, d)
    two = F.lit(2).cast(_WIDE)
    # half-up rounding of |n| / |d| equals floor((2|n| + |d|) / (2|d|))
    whole = F.call_function("div", two * F.abs(n) + F.abs(safe_d), two * F.abs(safe_d))
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return (signed.cast(_WIDE) / 100).cast("double")
