"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so the
expressions stay inside whole-stage code generation; nothing calls Python per row.
"""

from barlake.functions.amounts import amount_is_valid, parse_amount
from barlake.functions.dates import (
    bar_date_text,
    checked_date,
    checked_timestamp_from_date,
)
from barlake.functions.means import half_away_mean, mean_cents_to_price, price_cents
from barlake.functions.prices import (
    MAX_PRICE,
    is_valid_close,
    price_reject_reason,
    round_price,
)
from barlake.functions.volumes import coerce_volume

__all__ = [
    "MAX_PRICE",
    "amount_is_valid",
    "bar_date_text",
    "checked_date",
    "checked_timestamp_from_date",
    "coerce_volume",
    "half_away_mean",
    "is_valid_close",
    "mean_cents_to_price",
    "parse_amount",
    "price_cents",
    "price_reject_reason",
    "round_price",
]
