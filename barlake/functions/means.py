"""Exact means rounded half away from zero.

Averaging binary doubles lets floating-point error decide ties at the half
cent.  Instead, prices are summed as exact cents (a 2-place decimal times 100)
and the mean is rounded with integer arithmetic on DECIMAL(38, 0), so the
result is the exact decimal mean rounded half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def price_cents(price: Column) -> Column:
    """A 2-place price as whole cents, DECIMAL(38, 0)."""
    return (price.try_cast("decimal(20,2)") * F.lit(100)).cast(_INT)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for integral a >= 0 and b > 0, as DECIMAL(38, 0).

    ``a - a % b`` is an exact multiple of ``b``, so the decimal division has no
    rounding left to do.
    """
    a = a.cast(_INT)
    b = b.cast(_INT)
    return ((a - a % b) / b).cast(_INT)


def half_away_mean(total: Column, n: Column) -> Column:
    """round(total / n) half away from zero for an integral ``total``; NULL if n = 0.

    Computed as sign(total) * floor((2 * |total| + n) / (2 * n)).
    """
    total = total.cast(_INT)
    n = n.cast(_INT)
    magnitude = floor_div(F.abs(total) * 2 + n, n * 2)
    return F.when(n > 0, F.when(total < 0, -magnitude).otherwise(magnitude)).cast(_INT)


def mean_cents_to_price(mean_cents: Column) -> Column:
    """Whole cents back to a DOUBLE price (the double nearest the 2-place value)."""
    return (mean_cents.cast(_INT) / F.lit(100)).cast("double")
