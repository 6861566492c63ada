"""Joins that stay balanced when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.session import shuffle_partitions


def attach(rows: DataFrame, values: DataFrame, key: str, count: str, how: str = "inner") -> DataFrame:
    """``rows`` plus the columns of ``values``, which has one row per ``key`` and in ``count`` the rows that share it.

    A key is hot if it has more than an even share of one shuffle partition.  So hot keys are fewer than
    partitions, and their values are broadcast; rows of hot keys stay where they are.  The other rows are
    shuffled.  Null keys match each other.  ``rows`` is read twice and ``values`` three times, so both
    should be stored or cheap.  ``how`` is ``inner`` or ``left``; ``count`` itself is not attached.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    named = values.withColumnRenamed(key, "_key")
    is_hot = F.col(count) * shuffle_partitions(rows.sparkSession) > total
    hot = F.broadcast(named.where(is_hot).drop(count))
    same = F.col(key).eqNullSafe(F.col("_key"))
    shuffled = rows.join(hot.select("_key"), same, "left_anti").join(named.where(~is_hot).drop(count), same, how)
    return rows.join(hot, same).unionByName(shuffled).drop("_key")
