"""Parsing of spending amounts delivered as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Blanks around it are allowed.
_NUMBER = r"^[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$"
# NaN, inf or infinity with an optional sign, in any case.
_SPECIAL = r"^[ \t\r\n]*[+-]?(nan|inf|infinity)[ \t\r\n]*$"


def amount_is_valid(text: Column) -> Column:
    """True when the text would load as a number; a NULL text is valid."""
    lowered = F.lower(text)
    return text.isNull() | text.rlike(_NUMBER) | lowered.rlike(_SPECIAL)


def parse_amount(text: Column) -> Column:
    """DOUBLE value of a valid amount text, NULL for NULL or invalid text."""
    core = F.lower(F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    unsigned = F.regexp_replace(core, r"^[+-]", "")
    negative = core.startswith("-")
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(text.rlike(_NUMBER), core.try_cast("double"))
        .when(F.lower(text).rlike(_SPECIAL), special)
        .otherwise(F.lit(None).cast("double"))
    )
