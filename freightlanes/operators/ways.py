"""Ways round nearly idle lanes.

Among all ways between two regions, the one whose weakest lane is strongest runs inside the maximum spanning forest of the
lanes.  Borůvka's rounds build that forest: every group of regions takes its strongest lane to another group, and the
groups merge.  Each round at least halves the groups, so few rounds do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.orders import LARGEST
from freightlanes.operators.reports import DEFAULT_LOW_BAND, lane_totals, low_traffic_lanes
from freightlanes.session import checkpointed


def _merged(parents: DataFrame) -> DataFrame:
    """``(group, parent)`` with every group pointing at the root of its tree."""
    while True:
        above = parents.select(F.col("group").alias("parent"), F.col("parent").alias("above"))
        jumped = checkpointed(parents.join(above, "parent").select("group", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")))
        parents = jumped.select("group", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def spanning_forest(lanes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lanes ``(region_a, region_b, total_weight)`` of a maximum spanning forest, and ``(region, group)`` with one region of each tree as its group.

    Equal lanes rank by region codes."""
    ends = F.array(F.struct(F.col("region_a").alias("region"), F.col("region_b").alias("other")), F.struct(F.col("region_b").alias("region"), F.col("region_a").alias("other")))
    both = checkpointed(lanes.select(F.struct("total_weight", "region_a", "region_b").alias("lane"), F.inline(ends)))
    groups = both.select("region", F.col("region").alias("group")).distinct()
    chosen = lanes.limit(0)
    while True:
        other = groups.select(F.col("region").alias("other"), F.col("group").alias("parent"))
        leaving = both.join(groups, "region").join(other, "other").where(F.col("group") != F.col("parent"))
        best = checkpointed(leaving.groupBy("group").agg(F.max(F.struct("lane", "parent")).alias("best")).select("group", "best.*"))
        if best.isEmpty():
            return chosen, groups
        chosen = chosen.unionByName(best.select("lane.region_a", "lane.region_b", "lane.total_weight").distinct())
        # Lanes have a strict order, so the only cycles are two groups that chose the same lane.
        back = best.select(F.col("group").alias("parent"), F.col("parent").alias("back"))
        is_root = (F.col("back") == F.col("group")) & (F.col("group") < F.col("parent"))
        parents = best.join(back, "parent").select("group", F.when(is_root, F.col("group")).otherwise(F.col("parent")).alias("parent"))
        groups = checkpointed(groups.join(_merged(parents), "group", "left").select("region", F.coalesce("parent", "group").alias("group")))


def _from_roots(forest: DataFrame, groups: DataFrame) -> DataFrame:
    """For each region, the regions on its way from the root of its tree, and the weight of the lane to each (the root's is the largest bigint)."""
    steps = checkpointed(forest.select("region_a", "region_b", "total_weight").unionByName(forest.select(F.col("region_b").alias("region_a"), F.col("region_a").alias("region_b"), "total_weight")))
    roots = groups.where(F.col("region") == F.col("group"))
    found = level = checkpointed(roots.select("region", F.array("region").alias("way"), F.array(F.lit(LARGEST)).alias("weights")))
    while True:
        onward = level.join(steps, level["region"] == steps["region_a"]).where(~F.array_contains("way", F.col("region_b")))
        level = checkpointed(onward.select(
            F.col("region_b").alias("region"), F.concat("way", F.array("region_b")).alias("way"), F.concat("weights", F.array("total_weight")).alias("weights")
        ))
        if level.isEmpty():
            return found
        found = found.unionByName(level)


def route_advice(lanes: DataFrame, band: float = DEFAULT_LOW_BAND) -> DataFrame:
    """For every nearly idle lane, the way round over two or more lanes whose weakest lane is the strongest.

    ``path`` lists its regions from ``region_a`` to ``region_b`` and ``path_weight`` is the total of its weakest
    lane.  Both are NULL when no way round is stronger than the lane itself.
    """
    totals = checkpointed(lane_totals(lanes).withColumn("total_weight", F.coalesce("total_weight", F.lit(LARGEST))))
    ways = _from_roots(*spanning_forest(totals))
    a, b = (ways.select(F.col("region").alias(f"region_{x}"), F.col("way").alias(f"way_{x}"), F.col("weights").alias(f"weights_{x}")) for x in "ab")
    # Both ways start at the same root and part once.
    shared = F.size(F.filter(F.arrays_zip("way_a", "way_b"), lambda s: F.coalesce(s["way_a"] == s["way_b"], F.lit(False))))
    joined = low_traffic_lanes(lanes, band).join(a, "region_a").join(b, "region_b").withColumn("shared", shared)
    way_b, weights_a, weights_b = (F.slice(c, F.col("shared") + 1, F.size(c)) for c in ("way_b", "weights_a", "weights_b"))
    path = F.concat(F.reverse(F.slice("way_a", F.col("shared"), F.size("way_a"))), way_b)
    weakest = F.array_min(F.concat(weights_a, weights_b))
    better = weakest > F.col("total_weight")
    return joined.select("region_a", "region_b", "total_weight", F.when(better, path).alias("path"), F.when(better, weakest).alias("path_weight"))
