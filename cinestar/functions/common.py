"""Small helpers shared by the column rules and operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half up to ``scale`` decimals, returned as double.

    Goes through a decimal so that 2.675 rounds to 2.68, not 2.67.
    """
    c = col_of(c)
    return F.round(c.cast("decimal(38,10)"), scale).cast("double")


def pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 * part / whole rounded half up; NULL when whole is 0."""
    return rounded_ratio(col_of(part).cast("bigint") * 100, whole, scale)


def rounded_ratio(part: Column | str, whole: Column | str, scale: int) -> Column:
    """part / whole of two whole numbers, rounded half up once, as double; NULL when whole is 0.

    Stays in whole numbers until the end: an average rounded first and again
    later can end on the wrong side of a half.
    """
    part, whole = col_of(part).cast("bigint"), col_of(whole).cast("bigint")
    steps = F.call_function("div", part * (2 * 10 ** scale) + whole, F.when(whole != 0, whole * 2))
    return steps.cast("double") / F.lit(float(10 ** scale))


def mean_of_one_decimal(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: the mean of one-decimal values, rounded half up once."""
    c = col_of(c)
    return rounded_ratio(F.sum((c * 10).cast("bigint")), F.count(c) * 10, scale)


def one_decimal(c: Column | str) -> Column:
    """A float rating taken as a one-decimal value (5.7f is 5.7, not 5.6999998)."""
    return col_of(c).try_cast("decimal(12,1)")
