"""Exact rounding of ratios and means.

Rates and rounded means are defined on the exact quotient, rounded half
up. Dividing doubles first and rounding after can land on the wrong side
of a half (201/200 is 1.00499... as a double), so the quotient is rounded
in integer or decimal arithmetic and only the result becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _floor_div(num: Column, den: Column) -> Column:
    """floor(num / den) for num >= 0 and den > 0, computed exactly."""
    return (num - F.pmod(num, den)) / den


def _round_half_up(doubled: Column, den: Column, scale: int) -> Column:
    """``doubled`` / ``den`` / 2 as a number of 1/``scale``, rounded half up; ``doubled`` is whole."""
    return F.when(den > 0, (_floor_div(doubled + den, F.lit(2) * den) / F.lit(scale)).cast("double"))


def round_ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half up to ``places`` decimals, as double.

    ``num`` and ``den`` are non-negative integers; a zero or null
    denominator gives null.
    """
    scale = 10 ** places
    return _round_half_up(num * F.lit(2 * scale), den, scale)


def round_mean_half_up(total: Column, count: Column, places: int) -> Column:
    """(total / count) rounded half up, for non-negative totals."""
    return round_ratio_half_up(total, count, places)


def round_double_mean_half_up(value: Column, places: int, divisor: int = 1) -> Column:
    """The mean of non-negative doubles, divided by ``divisor`` and rounded half up; an aggregate.

    Each double counts as the decimal it is written as, to 18 places.
    Whole parts and fractions are added on their own, since their common
    sum would not fit a decimal with all its digits.
    """
    scale = 10 ** places
    written = value.cast("decimal(38,18)")
    fraction = (written % F.lit(1)).cast("decimal(19,18)")
    whole = (written - fraction).cast("decimal(20,0)")
    doubled = F.sum(whole) * F.lit(2 * scale) + F.floor(F.sum(fraction) * F.lit(2 * scale))
    return _round_half_up(doubled, F.count(value) * F.lit(divisor), scale)
