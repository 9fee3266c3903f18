"""Date formatting and checked casts.

Checked casts fail the job on a bad value under any session setting: ``try_cast``
finds the bad value and ``raise_error`` stops the job, where a plain cast would
turn it into NULL with ANSI mode off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def bar_date_text(ts: Column) -> Column:
    """Bar timestamp as yyyy-MM-dd text, with no time-zone conversion."""
    return F.date_format(ts, "yyyy-MM-dd")


def parse_date_text(text: Column) -> Column:
    """DATE of a strict yyyy-MM-dd text, NULL otherwise."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).cast(
        "date"
    )


def checked_date(text: Column, what: str = "date") -> Column:
    """DATE of a yyyy-MM-dd text; a non-null text that is not one fails the job."""
    parsed = parse_date_text(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what} text: "), text)),
    ).otherwise(parsed).cast("date")


def checked_timestamp_from_date(text: Column, what: str = "date") -> Column:
    """Midnight TIMESTAMP_NTZ of a yyyy-MM-dd text; a bad text fails the job."""
    return F.to_timestamp_ntz(F.date_format(checked_date(text, what), "yyyy-MM-dd"))
