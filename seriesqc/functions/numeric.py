"""Exact half-even rounding of count ratios.

Percentages such as ``100 * n_missing / n_total`` are rounded half to even.
Rounding the floating-point quotient is not exact (``100 * 1 / 2000`` is
slightly above 0.05 as a double), so the helpers here round the exact rational
with integer arithmetic: with ``q = a div b`` and ``r = a mod b``, the result is
``q + 1`` when ``2r > b``, or when ``2r = b`` and ``q`` is odd.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even_ratio(numerator, denominator, scale: int = 1) -> Column:
    """Integer nearest to ``numerator * scale / denominator``, ties to even.

    Both inputs are non-negative integers.  Null when the denominator is null
    or zero.
    """
    den = _col(denominator).cast("long")
    num = _col(numerator).cast("long") * F.lit(scale).cast("long")
    safe_den = F.when(den > 0, den)
    q = F.call_function("div", num, safe_den)
    r = num - q * safe_den
    bump = (2 * r > safe_den) | ((2 * r == safe_den) & (q % 2 == 1))
    return q + F.when(bump, F.lit(1)).otherwise(F.lit(0))


def pct_from_counts(n_missing, n_total) -> Column:
    """``100 * n_missing / n_total`` rounded half-even to one decimal."""
    return half_even_ratio(n_missing, n_total, 1000) / F.lit(10.0)


def rate_from_counts(n_missing, n_total) -> Column:
    """``n_missing / n_total`` rounded half-even to two decimals."""
    return half_even_ratio(n_missing, n_total, 100) / F.lit(100.0)


def tenths_of(pct) -> Column:
    """A one-decimal percentage as an exact integer number of tenths."""
    return F.round(_col(pct) * 10).cast("long")


def mean_of_tenths_rounded(sum_tenths, count) -> Column:
    """Mean of one-decimal values given as summed tenths, half-even to one decimal."""
    return half_even_ratio(sum_tenths, count, 1) / F.lit(10.0)


def mean_of_tenths(sum_tenths, count) -> Column:
    """Unrounded mean of one-decimal values given as summed tenths."""
    return _col(sum_tenths) / (F.lit(10.0) * _col(count))
