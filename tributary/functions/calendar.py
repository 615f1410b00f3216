"""Calendar column expressions: month ends, water years, mid-month knots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_end(col: Column | str) -> Column:
    """Last day of the month of a date or timestamp."""
    return F.last_day(F.to_date(_c(col)))


def month_start(col: Column | str) -> Column:
    return F.trunc(_c(col), "month")


def days_in_month(col: Column | str) -> Column:
    return F.dayofmonth(F.last_day(_c(col)))


def seconds_in_month(col: Column | str) -> Column:
    return days_in_month(col) * F.lit(SECONDS_PER_DAY)


def water_year(col: Column | str) -> Column:
    """Water year July to June, named by the calendar year in which it ends."""
    return F.year(F.add_months(_c(col), 6))


def mid_month(month_end_col: Column | str) -> Column:
    """Month end minus half the month rounded half to even: the 15th, or the 14th of a 28-day February."""
    d = _c(month_end_col)
    return F.date_sub(d, F.bround(days_in_month(d) / 2, 0).cast("int"))


def month_index(col: Column | str) -> Column:
    """Months since January 1970, for calendar-month arithmetic."""
    d = _c(col)
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def in_season(month_col: Column | str, from_month: Column | str, to_month: Column | str) -> Column:
    """Whether a month number lies in a season that may wrap past December."""
    m, lo, hi = _c(month_col), _c(from_month), _c(to_month)
    return F.when(lo <= hi, (m >= lo) & (m <= hi)).otherwise((m >= lo) | (m <= hi))
