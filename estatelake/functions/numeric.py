"""Exact rounding helpers.

Means and ratios of integers are rounded half away from zero on their exact
value (integer arithmetic on decimals), never on a binary double, so results
do not depend on summation order or floating-point representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def exact_floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, computed without any rounding step."""
    a, b = _dec(a), _dec(b)
    return _dec((a - a % b) / b)


def ratio_cents(num: Column, den: Column) -> Column:
    """round_half_up(100 * num / den) for num >= 0 and den > 0, as an exact integer."""
    n, d = _dec(num), _dec(den)
    q = exact_floor_div(n, d)
    r = n - q * d
    return q * 100 + exact_floor_div(r * 200 + d, d * 2)


def round_ratio_2(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 2 decimals, as double; NULL when den is 0 or NULL."""
    return F.when(den == 0, F.lit(None)).otherwise((ratio_cents(num, den) / F.lit(100)).cast("double"))


def mean_round_2(total: Column, count: Column) -> Column:
    """Exact mean rounded half away from zero to 2 decimals (NULL for an empty group)."""
    return F.when(count == 0, F.lit(None)).otherwise((ratio_cents(total, count) / F.lit(100)).cast("double"))


def cents_of(c: Column) -> Column:
    """A double that holds a 2-decimal value, as an exact integer number of cents."""
    return _dec(F.round(c * 100))
