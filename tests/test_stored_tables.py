"""Stored tables under later, late and repeated batches; all rows are made up for the tests."""

import datetime
from freightlanes.operators.trends import lane_weight_jumps
from freightlanes.schema import LOCATION_CHANGES, ORDER_LINES
from freightlanes.sources.stored import (
    orders_set_aside, route_orders, routed_orders, stored_history, update_history, upsert_lookup,
)
from tests.fixtures import S, golden, order_line


def day(n):
    return datetime.datetime(2026, 3, n)


def test_history_takes_changes_recorded_late(spark, scratch):
    first = spark.createDataFrame([(1, "l1", "aa", day(1)), (2, "l1", None, day(9))], LOCATION_CHANGES)
    late = spark.createDataFrame([(3, "l1", "bb", day(4)), (4, "l1", "bb", day(5))], LOCATION_CHANGES)
    update_history(first, scratch)
    assert [tuple(r) for r in stored_history(spark, scratch).collect()] == [("l1", "aa", day(1), day(9))]
    for batch in (late, late):
        update_history(batch, scratch)
        periods = sorted(map(tuple, stored_history(spark, scratch).collect()))
        assert periods == [("l1", "aa", day(1), day(4)), ("l1", "bb", day(4), day(9))]


def test_orders_wait_until_both_ends_have_a_region(spark, scratch):
    ends = ("l2", "l2", "l1", "l9")
    rows = [("f", i, order_line("l1", end, 1, ["cold"], [S]), day(2)) for i, end in enumerate(ends)]
    rows.append(("f", 4, "bad line", day(2)))
    lines = spark.createDataFrame(rows, ORDER_LINES)
    known = [(1, "l1", "aa", day(1))]
    opened = known + [(2, "l2", "bb", day(5))]
    renamed = opened + [(3, "l2", "cc", day(5)), (4, "l9", "dd", day(1))]
    at_once, later = [(2, day(2), "aa")], [(0, day(5), "bb"), (1, day(5), "bb")]
    outcomes = [
        (known, at_once, [0, 1, 3]),
        (opened, later + at_once, [3]),
        (opened, later + at_once, [3]),
        # Orders that are routed stay as they are; l9 had a region all along, but that was recorded late.
        (renamed, later + at_once + [(3, day(2), "dd")], []),
    ]
    for changes, routed, waiting in outcomes:
        route_orders(lines, spark.createDataFrame(changes, LOCATION_CHANGES), scratch)
        found = routed_orders(spark, scratch).select("line_no", "routed_at", "dest_region").collect()
        assert sorted(map(tuple, found)) == routed
        assert sorted(r.line_no for r in orders_set_aside(spark, scratch).collect()) == waiting
    order = routed_orders(spark, scratch).where("line_no = 0").first()
    assert (order.origin, order.requirements, order.packages[0].weight) == ("l1", ["cold"], 1)


def test_a_jump_must_exceed_three_deviations(spark):
    ds = golden(spark)
    # Weights 1 and 3 in turn: mean 2 and deviation 1 after six days, so 5 is no jump and 6 is one.
    for last, jumps in ((5, []), (6, [(day(7).date(), 6, 6, 2.0)])):
        weights = [1, 3, 1, 3, 1, 3, last]
        rows = [("f", n, order_line("la1", "lb1", 1, [], [(1, 1, 1, w)]), day(n)) for n, w in enumerate(weights, 1)]
        found = lane_weight_jumps(spark.createDataFrame(rows, ORDER_LINES), ds.lookup)
        assert [tuple(r)[2:] for r in found.collect()] == jumps
