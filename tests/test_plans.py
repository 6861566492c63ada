"""Physical plans have the intended shape."""

import re

from freightlanes.operators import lanes, orders, reports
from freightlanes.sources.tables import load_dataset
from tests.conftest import dataset_dir
from tests.helpers import plan_text


def test_lane_report_plan(spark):
    ds = load_dataset(spark, dataset_dir("sf0.01"), with_order_lines=False)
    plan = plan_text(reports.unbalanced_lanes(lanes.lane_balance(ds)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
    # Orders are read once, with only the fields routing needs.
    assert plan.count("shipments.parquet]") == 1
    assert "ReadSchema: struct<origin:string,destination:string,packages:array<struct<weight:bigint>>>" in plan
    # Routing shuffles no order: only the partial lane aggregate is exchanged.
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: hashpartitioning", plan)
    assert shuffled
    assert not any("packages" in columns or "destination" in columns for columns in shuffled)


def test_lookup_filters_reach_the_scan(spark):
    ds = load_dataset(spark, dataset_dir("sf0.01"), with_order_lines=False)
    plan = plan_text(ds.lookup.table)
    assert "PushedFilters: [IsNotNull(region), IsNotNull(location)]" in plan


def test_shuffle_routing_is_retry_safe(spark):
    ds = load_dataset(spark, dataset_dir("sf0.01"), with_order_lines=False, broadcast_max_rows=0)
    for df in (lanes.lane_balance(ds), orders.routed_orders(ds)):
        plan = plan_text(df, "extended")
        # Buckets come from row values and the partition, never from positions
        # that a retried task could assign differently.
        assert "_bucket" in plan
        assert "monotonically_increasing_id" not in plan
        assert "rand(" not in plan


def test_location_traffic_reads_the_orders_once(spark):
    ds = load_dataset(spark, dataset_dir("sf0.01"), with_order_lines=False)
    assert plan_text(orders.location_traffic(ds.shipments)).count("shipments.parquet]") == 1
