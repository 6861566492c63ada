"""Route and lane aggregates.

A *route* is a directed pair of regions, a *lane* an unordered pair.  All
aggregates here start from :func:`~freightlanes.operators.routing.route_measures`,
so the orders are routed once and every measure is a sum: the partial
aggregate runs map-side and only one row per lane (or route) and task is
shuffled.  The number of lanes is bounded by the square of the region count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.functions import lanes as L
from freightlanes.functions.orders import order_volume, order_weight, package_count, package_kind, total
from freightlanes.operators.routing import route_measures
from freightlanes.schema import Dataset

def _one():
    return F.lit(1).cast("bigint")


def _by_lane(routed: DataFrame, *aggs) -> DataFrame:
    return routed.groupBy(
        L.region_a().alias("region_a"), L.region_b().alias("region_b")
    ).agg(*aggs)


def route_flows(ds: Dataset) -> DataFrame:
    """Weight per directed region pair with at least one routed order."""
    routed = route_measures(ds.shipments, ds.lookup, {"weight": order_weight()})
    return routed.groupBy("origin_region", "dest_region").agg(
        total("weight").alias("weight")
    )


def lane_balance(ds: Dataset) -> DataFrame:
    """Weight each way per lane with at least one routed order."""
    routed = route_measures(ds.shipments, ds.lookup, {"weight": order_weight()})
    return lanes_from_routed(routed)


def lanes_from_routed(routed: DataFrame, weight: str = "weight") -> DataFrame:
    """Fold routed weight rows into lanes: one aggregate with two conditional
    sums, so routes and lanes need a single shuffle of partial rows."""
    return _by_lane(
        routed,
        total(L.forward_part(F.col(weight))).alias("forward_weight"),
        total(L.reverse_part(F.col(weight))).alias("reverse_weight"),
    ).withColumn("is_intra", F.col("region_a") == F.col("region_b"))


def lane_order_counts(ds: Dataset) -> DataFrame:
    """Orders and packages each way per lane."""
    routed = route_measures(
        ds.shipments, ds.lookup, {"n": _one(), "packages_n": package_count().cast("bigint")}
    )
    return _by_lane(
        routed,
        total(L.forward_part(F.col("n"))).alias("forward_orders"),
        total(L.reverse_part(F.col("n"))).alias("reverse_orders"),
        total(L.forward_part(F.col("packages_n"))).alias("forward_packages"),
        total(L.reverse_part(F.col("packages_n"))).alias("reverse_packages"),
    )


def lane_volume(ds: Dataset) -> DataFrame:
    """Package volume (x * y * z) each way per lane."""
    routed = route_measures(ds.shipments, ds.lookup, {"volume": order_volume()})
    return _by_lane(
        routed,
        total(L.forward_part(F.col("volume"))).alias("forward_volume"),
        total(L.reverse_part(F.col("volume"))).alias("reverse_volume"),
    )


def lane_package_mix(ds: Dataset) -> DataFrame:
    """Packages of each standard kind per lane, both directions together.

    Packages are exploded and their kind computed in generated code before
    routing; the kind is routed as a key next to the two ends."""
    packages = ds.shipments.select("origin", "destination", F.explode("packages").alias("p"))
    kinds = packages.select("origin", "destination", package_kind(F.col("p")).alias("kind"))
    routed = route_measures(kinds, ds.lookup, {"n": _one()}, keys=("kind",))
    return routed.groupBy(
        L.region_a().alias("region_a"), L.region_b().alias("region_b"), "kind"
    ).agg(F.sum("n").cast("bigint").alias("n_packages"))


def one_way_lanes(ds: Dataset) -> DataFrame:
    """Inter-region lanes whose orders all go one way."""
    routed = route_measures(ds.shipments, ds.lookup, {"n": _one(), "weight": order_weight()})
    per_lane = _by_lane(
        routed,
        total(L.forward_part(F.col("n"))).alias("fn"),
        total(L.reverse_part(F.col("n"))).alias("rn"),
        total(L.forward_part(F.col("weight"))).alias("fw"),
        total(L.reverse_part(F.col("weight"))).alias("rw"),
    ).where((F.col("region_a") != F.col("region_b")) & ((F.col("fn") == 0) | (F.col("rn") == 0)))
    forward = F.col("rn") == 0
    return per_lane.select(
        "region_a",
        "region_b",
        F.when(forward, "forward").otherwise("reverse").alias("direction"),
        F.when(forward, F.col("fn")).otherwise(F.col("rn")).cast("bigint").alias("n_orders"),
        F.when(forward, F.col("fw")).otherwise(F.col("rw")).cast("bigint").alias("weight"),
    )


def lane_balance_by_duration(ds: Dataset) -> DataFrame:
    """Weight each way and orders per lane and requested duration class
    (a NULL duration is its own class)."""
    routed = route_measures(
        ds.shipments, ds.lookup, {"weight": order_weight(), "n": _one()}, keys=("duration",)
    )
    return routed.groupBy(
        L.region_a().alias("region_a"), L.region_b().alias("region_b"), "duration"
    ).agg(
        total(L.forward_part(F.col("weight"))).alias("forward_weight"),
        total(L.reverse_part(F.col("weight"))).alias("reverse_weight"),
        F.sum("n").cast("bigint").alias("n_orders"),
    )


def requirement_lanes(ds: Dataset, k: int = 5) -> DataFrame:
    """For each normalized handling tag, the ``k`` lanes carrying the most
    weight of orders with that tag (a tag counts once per order); ties by
    region codes.  Each window group holds one tag's lanes, bounded by the
    number of lanes."""
    from pyspark.sql import Window

    from freightlanes.functions.orders import normalized_tags

    tagged = ds.shipments.select(
        "origin", "destination", F.explode(normalized_tags("requirements")).alias("tag"),
        order_weight().alias("w"),
    )
    routed = route_measures(tagged, ds.lookup, {"weight": F.col("w"), "n": _one()}, keys=("tag",))
    per_lane = routed.groupBy(
        "tag", L.region_a().alias("region_a"), L.region_b().alias("region_b")
    ).agg(total("weight").alias("weight"), F.sum("n").cast("bigint").alias("n_orders"))
    w = Window.partitionBy("tag").orderBy(F.desc("weight"), "region_a", "region_b")
    return per_lane.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
