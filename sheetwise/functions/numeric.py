"""Exact decimal arithmetic for report figures.

Report figures are rounded once, half away from zero, on the exact quotient
of two integers.  Floating point would turn 603/600 into 1.00 instead of 1.01,
and Spark's decimal division keeps only six digits when both operands are
wide, so the quotient is formed with exact integer steps on ``decimal(38,0)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def round_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale``
    decimals, as ``decimal(38, scale)``; null when the denominator is 0 or null.

    Both operands must hold whole numbers (counts, seconds, or decimals scaled
    up to whole numbers with :func:`scaled_whole`).
    """
    n = numerator.cast(_WHOLE)
    d = denominator.cast(_WHOLE)
    factor = F.lit(Decimal(10) ** scale).cast(_WHOLE)
    # round-half-up of |n| * 10^s / |d| is floor((2 |n| 10^s + |d|) / (2 |d|))
    top = (F.abs(n) * factor * F.lit(2) + F.abs(d)).cast(_WHOLE)
    bottom = (F.abs(d) * F.lit(2)).cast(_WHOLE)
    units = ((top - top % bottom) / bottom).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = (signed / factor).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def minutes(seconds: Column, scale: int = 2) -> Column:
    """Whole seconds as minutes, rounded half away from zero."""
    return round_ratio(seconds, F.lit(60), scale)


def scaled_whole(value: Column, scale: int = 6) -> Column:
    """A decimal with ``scale`` fractional digits as a whole number
    (value * 10^scale), so it can enter :func:`round_ratio` exactly."""
    return (value * F.lit(Decimal(10) ** scale)).cast(_WHOLE)
