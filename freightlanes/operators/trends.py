"""How lane traffic changes: between two datasets, and from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.functions import lanes as L
from freightlanes.functions.orders import LARGEST, held_sum, order_weight
from freightlanes.operators.lookup import RegionLookup
from freightlanes.operators.quality import classified_lines, daily_lane_balance
from freightlanes.operators.routing import route_measures

LANE = ["region_a", "region_b"]


def compare_datasets(shipments: DataFrame, order_lines: DataFrame, lookup: RegionLookup) -> DataFrame:
    """Weight and share of every lane in an earlier dataset (``shipments``) and a new one (the accepted
    ``order_lines``), and whether the lane is new, gone or kept."""
    old = route_measures(shipments, lookup, {"weight": order_weight()})
    new = classified_lines(order_lines, lookup).where(F.col("reason").isNull()).select(
        "origin_region", "dest_region", order_weight("order.packages").alias("weight")
    )
    both = _lane_weights(old, "old").join(_lane_weights(new, "new"), LANE, "full")
    zero = F.lit(0).cast("bigint")
    status = F.when(F.col("old_weight").isNull(), "new").when(F.col("new_weight").isNull(), "gone").otherwise("kept")
    return both.select(
        *LANE,
        F.coalesce("old_weight", zero).alias("old_weight"),
        F.coalesce("new_weight", zero).alias("new_weight"),
        F.coalesce("old_share", F.lit(0.0)).alias("old_share"),
        F.coalesce("new_share", F.lit(0.0)).alias("new_share"),
        status.alias("status"),
    )


def _lane_weights(routed: DataFrame, prefix: str) -> DataFrame:
    """Weight per lane, both directions together, and its share of the weight of all lanes."""
    lanes = routed.groupBy(L.region_a().alias("region_a"), L.region_b().alias("region_b")).agg(
        held_sum("weight").alias("weight")
    )
    everything = lanes.agg(F.sum(F.col("weight").cast("decimal(38,0)")).cast("double").alias("total"))
    share = F.when(F.col("total") == 0, 0.0).otherwise(F.col("weight") / F.nullif("total", F.lit(0.0)))
    return lanes.crossJoin(F.broadcast(everything)).select(
        *LANE, F.col("weight").alias(f"{prefix}_weight"), share.alias(f"{prefix}_share")
    )


def daily_lane_series(order_lines: DataFrame, lookup: RegionLookup) -> DataFrame:
    """``region_a, region_b, day, weight``: the weight of each lane, both directions together, on every day with a
    landed line since the lane's first order; days without an order weigh 0."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("file_time") / 86400).cast("int"))
    days = order_lines.select(day.alias("day")).agg(F.collect_set("day").alias("days"))
    weight = F.coalesce(F.try_add("forward_weight", "reverse_weight"), F.lit(LARGEST))
    weights = daily_lane_balance(order_lines, lookup).select(*LANE, F.struct("day", weight.alias("weight")).alias("entry"))
    # One entry per day: the list of a lane is as long as the list of days.
    lanes = weights.groupBy(*LANE).agg(F.map_from_entries(F.collect_list("entry")).alias("by_day"))
    return (
        lanes.withColumn("first", F.array_min(F.map_keys("by_day")))
        .crossJoin(F.broadcast(days))
        .select(*LANE, "by_day", F.explode(F.filter("days", lambda d: d >= F.col("first"))).alias("day"))
        .select(*LANE, "day", F.coalesce(F.try_element_at("by_day", "day"), F.lit(0)).cast("bigint").alias("weight"))
    )


def lane_weight_jumps(order_lines: DataFrame, lookup: RegionLookup, min_days: int = 5, k: int = 3) -> DataFrame:
    """Days on which a lane's weight is more than ``k`` standard deviations from the mean of its earlier days.

    The days are those of :func:`daily_lane_series`.
    The test is multiplied out to whole numbers, ``(n*w - sum)^2 > k^2 * (n*sum of squares - sum^2)``, so it has no
    rounding error.  The windows hold one row per day of one lane."""
    whole = "decimal(38,0)"
    past = Window.partitionBy(*LANE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    w = F.col("weight").cast(whole)
    seen = daily_lane_series(order_lines, lookup).select(
        *LANE, "day", "weight",
        F.count(F.lit(1)).over(past).alias("past_days"),
        F.sum(w).over(past).cast(whole).alias("total"),
        F.sum((w * w).cast(whole)).over(past).cast(whole).alias("squares"),
    )
    n, total = F.col("past_days").cast(whole), F.col("total")
    gap = (n * w - total).cast(whole)
    spread = (n * F.col("squares") - total * total).cast(whole)
    return seen.where((F.col("past_days") >= min_days) & (gap * gap > F.lit(k * k).cast(whole) * spread)).select(
        *LANE, "day", "weight", "past_days", (total.cast("double") / F.col("past_days")).alias("past_mean")
    )
