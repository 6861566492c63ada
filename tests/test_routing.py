"""The broadcast and the shuffle routing give the same rows, and hot groups are spread over tasks."""

import pytest
from pyspark.sql import functions as F

from freightlanes.operators import lanes, orders, regions
from freightlanes.operators.lookup import region_lookup
from freightlanes.operators.routing import attach_regions
from freightlanes.sources.tables import load_dataset
from tests.conftest import dataset_dir
from tests.fixtures import M, S, dataset
from tests.helpers import assert_same_rows

QUERIES = [
    lanes.lane_balance, lanes.route_flows, lanes.lane_balance_by_duration, lanes.lane_package_mix,
    lanes.requirement_lanes, lanes.lane_order_counts, lanes.one_way_lanes,
    regions.inter_region_share, regions.duration_by_route, orders.routed_orders,
    orders.unknown_locations,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_shuffle_path_matches_broadcast_path(spark, query):
    root = dataset_dir("odd")
    small = load_dataset(spark, root, with_order_lines=False)
    large = load_dataset(spark, root, with_order_lines=False, broadcast_max_rows=0)
    assert small.lookup.broadcastable and not large.lookup.broadcastable
    assert_same_rows(query(large).collect(), query(small).collect())


def largest_task(df):
    """The most rows that one partition of ``df`` holds."""
    sizes = df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    return sizes.agg(F.max("count")).first()[0]


@pytest.fixture
def fixed_tasks(spark):
    """Shuffles keep all their partitions, so that the spread of rows shows."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_pair_is_spread_over_tasks(spark, fixed_tasks):
    ds = hub_dataset(spark)
    pair = ds.shipments.select("origin", "destination", "duration").repartition(16)
    routed = attach_regions(pair, region_lookup(ds.locations, broadcast_max_rows=0))
    assert routed.count() == 4000
    assert largest_task(routed) < 2000


def hub_dataset(spark):
    """Made-up orders that all go from one location to another."""
    return dataset(spark, ["aa", "bb"], [("l0", "aa"), ("l1", "bb")], [(0, "l0", "l1", 1, [], [S])] * 4000)


def test_hub_and_copies_route_the_same_on_both_paths(spark):
    regions = ["aa", "bb", "cc"]
    locations = [(f"l{i}", regions[i % 3]) for i in range(30)]
    # Made-up orders: a third are copies of one order, a third leave hub l0.
    copies = [(0, "l1", "l2", 1, [], [S])] * 300
    hub = [(0, "l0", f"l{i % 30}", 2, [], [M]) for i in range(300)]
    rest = [(0, f"l{i % 30}", f"l{(i * 7) % 30}", 5, [], [S, M]) for i in range(300)]
    ds = dataset(spark, regions, locations, copies + hub + rest)
    orders = ds.shipments.select("origin", "destination", "duration")
    small = region_lookup(ds.locations)
    large = region_lookup(ds.locations, broadcast_max_rows=0)
    got = attach_regions(orders, large)
    assert_same_rows(got.collect(), attach_regions(orders, small).collect())
    assert got.count() == 900
