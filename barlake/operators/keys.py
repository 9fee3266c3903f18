"""Dense surrogate keys that rise with an order column, without a global sort.

A ``row_number`` over the whole table would pull every row into one task.  Instead the
rows are dealt into sorted ranges (Spark samples the column, so ranges hold similar
numbers of rows however the values cluster) and written, each with its place in its
range.  An id is that place plus the rows of all ranges before, so reading the written
rows again always gives the same ids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import cut_lineage

# monotonically_increasing_id holds the partition above these bits and the row's place below.
PLACE_BITS = 33


def number_in_order(
    rows: DataFrame, order: str, start: int, id_col: str = "fact_id", rows_per_range: int | None = None
) -> tuple[DataFrame, int]:
    """``rows`` with ``id_col`` = start + 1, start + 2, ... in ascending ``order``, and the row count.

    ``order`` must be unique.  Spark chooses the number of ranges, unless ``rows_per_range``
    asks for a size.
    """
    # Sampling the column reads the rows once more, which would repeat the joins they come from.
    rows = cut_lineage(rows, "to-number")
    ranges = [] if rows_per_range is None else [max(1, math.ceil(rows.count() / rows_per_range))]
    ranged = rows.repartitionByRange(*ranges, F.col(order)).sortWithinPartitions(order)
    ranged = cut_lineage(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    in_range = F.shiftright("_at", PLACE_BITS)
    # One row per range, so at most as many as Spark has shuffle partitions.
    counts = sorted(ranged.groupBy(in_range.alias("r")).agg(F.count(F.lit(1))).collect())
    place = F.col("_at").bitwiseAND((1 << PLACE_BITS) - 1)
    if len(counts) < 2:
        numbered = ranged.withColumn(id_col, F.lit(start + 1) + place)
    else:
        before, offsets = start + 1, []
        for number, count in counts:
            offsets.append((number, before))
            before += count
        first = ranged.sparkSession.createDataFrame(offsets, "_range bigint, _first bigint")
        numbered = ranged.join(F.broadcast(first), in_range == F.col("_range"))
        numbered = numbered.withColumn(id_col, F.col("_first") + place).drop("_range", "_first")
    return numbered.withColumn(id_col, F.col(id_col).cast("bigint")).drop("_at"), sum(count for _, count in counts)


def assign_surrogate_keys(
    rows: DataFrame, order: str, start: int, id_col: str = "fact_id", rows_per_range: int | None = None
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ascending ``order``."""
    return number_in_order(rows, order, start, id_col, rows_per_range)[0]


def max_key(table: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table."""
    return table.agg(F.max(id_col).alias("m")).first()["m"] or 0
