"""Queries over orders, locations and the dimension relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlanes.operators import approx, lookup, orders, repairs, summary, together
from freightlanes.session import scratch_path
from freightlanes.sources import stored
from freightlanes.sources.tables import load_dataset, read_table, spread
from freightlanes.streaming import versions


def _ds(spark: SparkSession, root: str):
    return load_dataset(spark, root, with_order_lines=False)


def _counted(spark: SparkSession, root: str):
    return [read_table(spark, root, t) for t in ("regions", "locations", "shipments")]


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.dataset_summary(*_counted(spark, root))


def summary_lines(spark: SparkSession, root: str) -> DataFrame:
    return summary.summary_lines(summary.dataset_summary(*_counted(spark, root)))


def location_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Store the lookup of locations and return the stored table."""
    table = scratch_path(spark, "location-lookup")
    stored.upsert_lookup(read_table(spark, root, "locations"), table)
    return versions.latest(spark, table)


def location_region_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of regions and return the stored periods."""
    table = scratch_path(spark, "region-history")
    stored.update_history(read_table(spark, root, "location_changes"), table)
    return stored.stored_history(spark, table)


def location_code_repairs(spark: SparkSession, root: str) -> DataFrame:
    return repairs.location_code_repairs(
        spread(read_table(spark, root, "shipments")), lookup.location_lookup(read_table(spark, root, "locations"))
    )


def conflicting_locations(spark: SparkSession, root: str) -> DataFrame:
    return lookup.conflicting_locations(read_table(spark, root, "locations"))


def rejected_locations(spark: SparkSession, root: str) -> DataFrame:
    return lookup.rejected_locations(
        read_table(spark, root, "locations"), read_table(spark, root, "regions")
    )


def region_coverage(spark: SparkSession, root: str) -> DataFrame:
    return lookup.region_coverage(
        read_table(spark, root, "regions"), read_table(spark, root, "locations")
    )


def unknown_locations(spark: SparkSession, root: str) -> DataFrame:
    return orders.unknown_locations(_ds(spark, root))


def routed_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.routed_orders(_ds(spark, root))


def sample_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.sample_orders(_ds(spark, root))


def order_weights(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_weights(spread(read_table(spark, root, "shipments")))


def location_traffic(spark: SparkSession, root: str) -> DataFrame:
    return orders.location_traffic(spread(read_table(spark, root, "shipments")))


def top_origin_locations(spark: SparkSession, root: str) -> DataFrame:
    return orders.top_origin_locations(spread(read_table(spark, root, "shipments")))


def top_location_routes(spark: SparkSession, root: str) -> DataFrame:
    return orders.top_location_routes(spread(read_table(spark, root, "shipments")))


def heaviest_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.heaviest_orders(spread(read_table(spark, root, "shipments")))


def order_weight_histogram(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_weight_histogram(spread(read_table(spark, root, "shipments")))


def package_size_mix(spark: SparkSession, root: str) -> DataFrame:
    return orders.package_size_mix(spread(read_table(spark, root, "shipments")))


def requirement_flows(spark: SparkSession, root: str) -> DataFrame:
    return orders.requirement_flows(spread(read_table(spark, root, "shipments")))


def tag_kind_sets(spark: SparkSession, root: str) -> DataFrame:
    return together.tag_kind_sets(spread(read_table(spark, root, "shipments")))


def repeated_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.repeated_orders(spread(read_table(spark, root, "shipments")))


def approx_order_weight_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_weight_quantiles(spread(read_table(spark, root, "shipments")))


def approx_heavy_senders(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_senders(spread(read_table(spark, root, "shipments")))
