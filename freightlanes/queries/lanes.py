"""Queries over routes, lanes and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlanes.operators import capacity, expected, lanes, regions, reports, ways
from freightlanes.session import checkpointed
from freightlanes.sources.tables import load_dataset


def _ds(spark: SparkSession, root: str):
    return load_dataset(spark, root, with_order_lines=False)


def lane_balance(spark: SparkSession, root: str) -> DataFrame:
    return lanes.lane_balance(_ds(spark, root))


def route_flows(spark: SparkSession, root: str) -> DataFrame:
    return lanes.route_flows(_ds(spark, root))


def unbalanced_lanes(spark: SparkSession, root: str) -> DataFrame:
    return reports.unbalanced_lanes(lanes.lane_balance(_ds(spark, root)))


def imbalance_scores(spark: SparkSession, root: str) -> DataFrame:
    return reports.imbalance_scores(lanes.lane_balance(_ds(spark, root)))


def high_traffic_lanes(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_traffic_lanes(lanes.lane_balance(_ds(spark, root)))


def low_traffic_lanes(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_traffic_lanes(lanes.lane_balance(_ds(spark, root)))


def intra_region_traffic(spark: SparkSession, root: str) -> DataFrame:
    return reports.intra_region_traffic(lanes.lane_balance(_ds(spark, root)))


def lane_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.lane_bounds(lanes.lane_balance(_ds(spark, root)))


def ranked_lanes(spark: SparkSession, root: str) -> DataFrame:
    return reports.ranked_lanes(lanes.lane_balance(_ds(spark, root)))


def cumulative_lane_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_lane_share(lanes.lane_balance(_ds(spark, root)))


def top_partners_per_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_partners_per_region(lanes.lane_balance(_ds(spark, root)))


def preview_lanes(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview_lanes(lanes.lane_balance(_ds(spark, root)))


def lane_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return lanes.lane_order_counts(_ds(spark, root))


def lane_volume(spark: SparkSession, root: str) -> DataFrame:
    return lanes.lane_volume(_ds(spark, root))


def lane_package_mix(spark: SparkSession, root: str) -> DataFrame:
    return lanes.lane_package_mix(_ds(spark, root))


def one_way_lanes(spark: SparkSession, root: str) -> DataFrame:
    return lanes.one_way_lanes(_ds(spark, root))


def region_flows(spark: SparkSession, root: str) -> DataFrame:
    return regions.region_flows(_ds(spark, root))


def region_degree(spark: SparkSession, root: str) -> DataFrame:
    return regions.region_degree(_ds(spark, root))


def inter_region_share(spark: SparkSession, root: str) -> DataFrame:
    return regions.inter_region_share(_ds(spark, root))


def duration_by_route(spark: SparkSession, root: str) -> DataFrame:
    return regions.duration_by_route(_ds(spark, root))


def traffic_rollup(spark: SparkSession, root: str) -> DataFrame:
    return regions.traffic_rollup(_ds(spark, root))


def route_rank_within_origin(spark: SparkSession, root: str) -> DataFrame:
    return regions.route_rank_within_origin(_ds(spark, root))


def route_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    return regions.route_matrix_wide(_ds(spark, root))


def approx_distinct_destinations(spark: SparkSession, root: str) -> DataFrame:
    return regions.approx_distinct_destinations(_ds(spark, root))


def region_components(spark: SparkSession, root: str) -> DataFrame:
    from freightlanes.operators.graph import region_components as components

    return components(_ds(spark, root))


def region_hop_distances(spark: SparkSession, root: str) -> DataFrame:
    from freightlanes.operators.graph import region_hop_distances as hops

    return hops(_ds(spark, root))


def region_pagerank(spark: SparkSession, root: str) -> DataFrame:
    from freightlanes.operators.graph import region_pagerank as pagerank

    return pagerank(_ds(spark, root))


def region_traffic_clusters(spark: SparkSession, root: str) -> DataFrame:
    from freightlanes.operators.ml import region_traffic_clusters as clusters

    return clusters(_ds(spark, root))


def duration_classifier(spark: SparkSession, root: str) -> DataFrame:
    from freightlanes.operators.ml import duration_classifier as classifier

    return classifier(_ds(spark, root))


def lane_balance_by_duration(spark: SparkSession, root: str) -> DataFrame:
    return lanes.lane_balance_by_duration(_ds(spark, root))


def requirement_lanes(spark: SparkSession, root: str) -> DataFrame:
    return lanes.requirement_lanes(_ds(spark, root))


def relay_advice(spark: SparkSession, root: str) -> DataFrame:
    return reports.relay_advice(lanes.lane_balance(_ds(spark, root)))


def capacity_moves(spark: SparkSession, root: str) -> DataFrame:
    return capacity.capacity_moves(_ds(spark, root))


def route_advice(spark: SparkSession, root: str) -> DataFrame:
    return ways.route_advice(checkpointed(lanes.lane_balance(_ds(spark, root))))


def expected_route_weights(spark: SparkSession, root: str) -> DataFrame:
    return expected.expected_route_weights(_ds(spark, root))
