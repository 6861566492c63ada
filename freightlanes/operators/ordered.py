"""Ordered scans over data too large for one task.

A window without a partition key moves every row into one task.  These
helpers compute the same prefix values in two levels instead: the rows are
range-partitioned on the ordering key, each range is scanned by its own
task, and the per-range totals (one row per range) are combined and joined
back.  The range-partitioned table is checkpointed so that its partition
assignment stays fixed for both levels, also when tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.session import checkpoint_root, shuffle_partitions


def _ranges(df: DataFrame, order: list[Column | str], ranges: int | None) -> DataFrame:
    """``df`` dealt by ranges of ``order`` and stored with the number of each row's range."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parted = df.repartitionByRange(ranges or shuffle_partitions(spark), *order)
    return parted.withColumn("_range", F.spark_partition_id()).checkpoint()


def running_sum(
    df: DataFrame, order: list[Column | str], value_col: str, out_col: str, ranges: int | None = None
) -> DataFrame:
    """``df`` plus ``out_col``: the sum of ``value_col`` up to and including each row.

    ``order`` must tell all rows apart, or equal rows are counted in any order.
    """
    parted = _ranges(df, order, ranges)
    local = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_range = parted.groupBy("_range").agg(F.try_sum(value_col).alias("_sum"))
    # One row per range: a window over them is bounded by the range count.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_range", F.coalesce(F.try_sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    return (
        parted.withColumn("_local", F.try_sum(value_col).over(local))
        .join(F.broadcast(offsets), "_range")
        .withColumn(out_col, F.try_add("_local", "_before"))
        .drop("_range", "_local", "_before")
    )


def row_numbers(df: DataFrame, order: list[Column | str], out_col: str, ranges: int | None = None) -> DataFrame:
    """``df`` plus ``out_col``: the position of each row in ``order``, from 1."""
    return running_sum(df.withColumn("_one", F.lit(1)), order, "_one", out_col, ranges).drop("_one")


def max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int | None = None
) -> DataFrame:
    """``df`` plus ``out_col``: the largest ``value_col`` over all rows with a
    smaller ``order_col`` (NULL for the first row).  ``order_col`` must be
    unique."""
    parted = _ranges(df, [order_col], ranges)
    local = Window.partitionBy("_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_range = parted.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    # One row per range: a window over them is bounded by the range count.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_range", F.max("_range_max").over(earlier).alias("_before"))
    return (
        parted.withColumn("_local", F.max(value_col).over(local))
        .join(F.broadcast(offsets), "_range")
        .withColumn(out_col, F.greatest("_local", "_before"))
        .drop("_range", "_local", "_before")
    )
