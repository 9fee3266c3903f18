"""Volume coercion."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_volume(volume: Column) -> Column:
    """Truncate toward zero to BIGINT; NULL when that is impossible.

    ``try_cast`` gives NULL for NaN, infinities and values outside the BIGINT
    range whatever the session's ANSI setting, where a plain cast would either
    fail the job (ANSI on) or saturate silently (ANSI off).
    """
    # 2^63 itself is a double that a cast would turn into the largest BIGINT.
    fits = (volume >= F.lit(-(2.0**63))) & (volume < F.lit(2.0**63))
    return F.when(fits, volume.try_cast("bigint"))
