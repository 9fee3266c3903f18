"""Price validity and rounding.

A close is usable when it is non-null, not NaN, positive and below ``MAX_PRICE``
(which also removes +infinity).  Spark orders NaN above every number, so
``NaN > 0`` is true: the explicit ``isnan`` test is required.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.volumes import coerce_volume

# Closes at or above this are rejected: they would ruin a mean and do not fit
# the decimal used for exact averages.
MAX_PRICE = 1e16


def is_valid_close(close: Column) -> Column:
    """True for a usable price: non-null, not NaN, > 0 and < 1e16."""
    return close.isNotNull() & ~F.isnan(close) & (close > 0) & (close < F.lit(MAX_PRICE))


def round_price(close: Column) -> Column:
    """Round to cents from the exact binary value of the double, exact ties to even.

    ``format_number`` formats the exact binary value with half-even rounding,
    which is what Python's ``round(x, 2)`` does; Spark's ``round`` and ``bround``
    both round the shortest decimal text instead (2.675 would give 2.68).
    Only meaningful for valid closes, whose text stays short.
    """
    return F.call_function("format_number", close, F.lit("0.00")).try_cast("double")


def price_reject_reason(close: Column, volume: Column) -> Column:
    """First reason a bar fails the strict cleaner, or NULL when it is kept."""
    return (
        F.when(close.isNull(), F.lit("null_close"))
        .when(F.isnan(close), F.lit("nan_close"))
        .when(close <= 0, F.lit("nonpositive_close"))
        .when(close >= F.lit(MAX_PRICE), F.lit("close_too_large"))
        .when(volume.isNull(), F.lit("null_volume"))
        .when(coerce_volume(volume).isNull(), F.lit("bad_volume"))
    )
