"""Running totals that no single task has to compute alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one stretch of an order should have.
STRETCH_ROWS = 20_000


def stretch_bits(rows: int) -> int:
    """Leading bits of a 64-bit hash that cut ``rows`` rows into stretches of fair length."""
    return max(0, (rows // STRETCH_ROWS).bit_length())


def stretch_of(hashed: Column, bits: int) -> Column:
    """The stretch of a row in the order of ``hashed``."""
    return F.shiftright(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def running_total(df: DataFrame, key: str, stretch: str, order: list[str], value: Column,
                  name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the earlier rows of the same key.

    ``key`` has no nulls. Rows are ordered by ``stretch``, then by ``order``. Sums are taken
    inside each stretch and moved by the totals of the stretches before it, so a key with a
    large part of all rows is worked on by as many tasks as it has stretches.
    """
    inside = Window.partitionBy(key, stretch).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    moved = (df.groupBy(key, stretch).agg(F.sum(value).alias("_total"))
             .select(key, stretch, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_moved")))
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(moved, [key, stretch])
            .withColumn(name, F.col("_inside") + F.col("_moved")).drop("_inside", "_moved"))
