"""Calendar helpers built from plain integer arithmetic.

Observation tables store a date as three integer parts.  A part triple that is
not a real Gregorian day (February 30, month 13, day 0) must give a null date,
never an error, so validity is computed arithmetically first and ``make_date``
is only evaluated for valid parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_leap_year(year) -> Column:
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def days_in_year(year) -> Column:
    """365 or 366."""
    return F.when(is_leap_year(year), F.lit(366)).otherwise(F.lit(365))


def days_in_month(year, month) -> Column:
    """Length of a month; null when the month is outside 1-12."""
    m = _col(month)
    return (
        F.when(m == 2, F.when(is_leap_year(year), F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m.between(1, 12), F.lit(31))
    )


def is_real_day(year, month, day) -> Column:
    """True when the parts name a real Gregorian day, false otherwise (never null)."""
    y, m, d = _col(year), _col(month), _col(day)
    ok = y.isNotNull() & m.between(1, 12) & (d >= 1) & (d <= days_in_month(y, m))
    return F.coalesce(ok, F.lit(False))


def build_date(year, month, day) -> Column:
    """The date of the parts, or null when they do not form a real day."""
    y, m, d = _col(year), _col(month), _col(day)
    # A CASE branch is only evaluated when its condition holds, so make_date
    # never sees invalid parts and ANSI mode cannot raise.
    return F.when(is_real_day(y, m, d), F.make_date(y, m, d))


def year_start(year) -> Column:
    return F.make_date(_col(year), F.lit(1), F.lit(1))


def year_end(year) -> Column:
    return F.make_date(_col(year), F.lit(12), F.lit(31))


def format_date_dmy(date) -> Column:
    """Day-first display form, 31/12/2020; for presentation only."""
    return F.date_format(_col(date), "dd/MM/yyyy")
