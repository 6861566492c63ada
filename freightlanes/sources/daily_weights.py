"""Stored daily summaries of order weights per lane, which answer quantiles for any range of days.

A summary is a mergeable sketch (KLL) of a few kilobytes, however many orders it stands for.  Newly landed files add
summaries of their own; earlier files and summaries are not read for that, only the list of files that are already in.
One writer at a time may add files.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlanes.functions import lanes as L
from freightlanes.functions.orders import order_weight
from freightlanes.operators.lookup import RegionLookup
from freightlanes.operators.quality import classified_lines
from freightlanes.streaming import versions

# Size of a sketch: ranks are then off by less than 0.5 % of the orders with 99 % confidence.
SKETCH_SIZE = 1000


def add_daily_weights(order_lines: DataFrame, lookup: RegionLookup, root: str) -> None:
    """Add the accepted orders of those files that are not in yet, under the UTC day on which they landed."""
    stored = versions.every(order_lines.sparkSession, root)
    files = order_lines.select("file_path").distinct()
    if stored is not None:
        files = files.join(stored.where("file_path IS NOT NULL").select("file_path"), "file_path", "left_anti")
        if files.isEmpty():
            return
        order_lines = order_lines.join(files, "file_path", "left_semi")
    summaries = (
        classified_lines(order_lines, lookup)
        .where(F.col("reason").isNull())
        .groupBy(
            F.date_from_unix_date(F.floor(F.unix_seconds("file_time") / 86400).cast("int")).alias("day"),
            L.region_a().alias("region_a"), L.region_b().alias("region_b"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.kll_sketch_agg_bigint(order_weight("order.packages"), F.lit(SKETCH_SIZE)).alias("weights"),
        )
    )
    # Files and summaries are one table, so they are committed together.
    versions.write_next(summaries.unionByName(files, allowMissingColumns=True), root)


def lane_weight_quantiles(
    spark: SparkSession,
    root: str,
    first_day: datetime.date,
    last_day: datetime.date,
    shares: tuple[float, ...] = (0.5, 0.9, 0.99),
) -> DataFrame:
    """Quantiles of order weight per lane, both directions together, over the orders that landed from ``first_day`` to
    ``last_day``, both included.  Only the stored summaries of these days are read."""
    stored = versions.every(spark, root)
    if stored is None:
        raise LookupError(f"no summaries stored under {root}")
    lanes = (
        stored.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("region_a", "region_b")
        .agg(F.sum("n_orders").alias("n_orders"), F.kll_merge_agg_bigint("weights", F.lit(SKETCH_SIZE)).alias("weights"))
    )
    each = [
        F.struct(F.lit(q).alias("q"), "n_orders", F.kll_sketch_get_quantile_bigint("weights", F.lit(q)).alias("weight"))
        for q in shares
    ]
    return lanes.select("region_a", "region_b", F.inline(F.array(*each)))
