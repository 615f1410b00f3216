"""Numeric column expressions shared by the flow and usage operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Missing as NULL: a NaN double becomes NULL (``NaN >= x`` is true in Spark)."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def positive_or_null(col: Column | str) -> Column:
    """Keep values > 0; others become NULL, ready for a log fit."""
    c = _c(col)
    return F.when(c > 0, c)


def replace_nonpositive(col: Column | str, standin: float) -> Column:
    """Values <= 0 become ``standin``; values between 0 and ``standin`` stay."""
    c = _c(col)
    return F.when(c <= 0, F.lit(standin)).otherwise(c)


def round_report(col: Column | str, decimals: int = 3) -> Column:
    """Round half to even on the scaled value, as NumPy's ``round`` does."""
    scale = float(10**decimals)
    return F.rint(_c(col) * scale) / scale


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL for a zero or NULL denominator."""
    return F.try_divide(_c(num), _c(den))
