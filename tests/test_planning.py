"""Capacity moves, ways round, expected weights and vehicle loads against brute force; all rows are made up for the tests."""

import datetime
import random
from collections import defaultdict
from itertools import permutations

import numpy as np

from freightlanes.operators import lanes, regions, reports
from freightlanes.operators.capacity import capacity_moves, cheapest_moves
from freightlanes.operators.expected import expected_route_weights
from freightlanes.operators.vehicles import loads, plan_loads
from freightlanes.operators.ways import route_advice
from freightlanes.schema import LANES, ORDER_LINES
from tests.fixtures import dataset, golden, order_line

BIG = 2**62


def routes(spark, weights):
    """A dataset with one order of the given weight per pair of regions."""
    codes = sorted({r for pair in weights for r in pair})
    orders = [(f"l{a}", f"l{b}", 1, [], [(1, 1, 1, w)]) for (a, b), w in weights.items()]
    return dataset(spark, codes, [(f"l{r}", r) for r in codes], orders)


def test_moves_cost_no_more_than_any_other_plan():
    rng = np.random.default_rng(1)
    for _ in range(40):
        supply, demand = (np.bincount(rng.integers(0, 3, 6), minlength=3) for _ in range(2))
        cost = rng.integers(1, 5, (3, 3))
        moved = cheapest_moves(supply, demand, cost)
        assert (moved >= 0).all() and (moved.sum(axis=1) == supply).all() and (moved.sum(axis=0) == demand).all()
        units = np.repeat(np.arange(3), supply), np.repeat(np.arange(3), demand)
        least = min(sum(cost[a, b] for a, b in zip(units[0], p, strict=True)) for p in set(permutations(units[1])))
        assert (moved * cost).sum() == least


def test_capacity_moves_even_out_every_group_of_regions(spark):
    # a sends to b, b to c; d and e form a group of their own.
    ds = routes(spark, {("a", "b"): 10, ("b", "c"): 4, ("e", "d"): 7, ("c", "c"): 9})
    found = sorted(map(tuple, capacity_moves(ds).collect()))
    assert found == [("b", "a", 6, 1), ("c", "a", 4, 2), ("d", "e", 7, 1)]
    assert capacity_moves(routes(spark, {("a", "b"): 5, ("b", "a"): 5})).count() == 0


def test_way_round_has_the_strongest_weakest_lane(spark):
    rng = random.Random(2)
    nodes = [f"r{i:02d}" for i in range(14)]
    for spread in (1000, 4):  # with and without many equal totals
        total = {(a, b): rng.randrange(1, spread) for a in nodes[:10] for b in nodes[:10] if a < b and rng.random() < 0.5}
        total |= {("r10", "r11"): 1, ("r12", "r13"): 1, ("r11", "r12"): 900}
        frame = spark.createDataFrame([(a, b, w, 0, False) for (a, b), w in total.items()], LANES)
        wide = {(a, b): total.get((min(a, b), max(a, b)), 0) for a in nodes for b in nodes}
        found = {(r["region_a"], r["region_b"]): r for r in route_advice(frame, band=0.5).collect()}
        assert set(found) == {(r[0], r[1]) for r in reports.low_traffic_lanes(frame, band=0.5).collect()} and len(found) > 3
        for lane, r in found.items():
            best = {**wide, lane: 0, lane[::-1]: 0}
            for k in nodes:
                for a in nodes:
                    for b in nodes:
                        best[a, b] = max(best[a, b], min(best[a, k], best[k, b]))
            assert r["path_weight"] == (best[lane] if best[lane] > total[lane] else None)
            if r["path"]:
                steps = list(zip(r["path"], r["path"][1:], strict=False))
                assert (r["path"][0], r["path"][-1]) == lane and len(set(r["path"])) == len(r["path"]) > 2
                assert min(wide[s] for s in steps) == r["path_weight"]


def check_expected(spark, weights):
    found = expected_route_weights(routes(spark, weights)).collect()
    actual, fitted = defaultdict(float), defaultdict(float)
    for r in found:
        a, b = r["origin_region"], r["dest_region"]
        assert r["weight"] == weights.get((a, b), 0)
        assert abs(r["ratio"] - (r["weight"] / r["expected"] if r["weight"] else 0)) < 1e-9
        for end in ((a, "from"), (b, "to")):
            actual[end] += r["weight"]
            fitted[end] += r["expected"]
    assert all(abs(fitted[end] - actual[end]) <= 1e-7 * actual[end] for end in actual)
    by_pair = {(r["origin_region"], r["dest_region"]): r["expected"] for r in found}
    for (a, c), e in by_pair.items():  # products of factors
        for b, d in by_pair:
            if len({a, b, c, d}) == 4 and by_pair.get((a, d)) and by_pair.get((b, c)):
                assert abs(e * by_pair[b, d] / (by_pair[a, d] * by_pair[b, c]) - 1) < 1e-6
    return by_pair


def test_expected_weights_keep_every_total(spark):
    rng = random.Random(3)
    even = {(a, b): rng.randrange(1, 100) for a in "abcdefg" for b in "abcdefg" if a != b and rng.random() < 0.6}
    check_expected(spark, even | {("a", "a"): 50})
    check_expected(spark, even | {("a", b): 5000 for b in "bcd"} | {(b, "a"): 3000 for b in "ef"})  # one region dominates
    star = {("a", "b"): 5, ("a", "c"): 7, ("d", "a"): 2}
    assert check_expected(spark, star) == {("a", "b"): 5.0, ("a", "c"): 7.0, ("d", "a"): 2.0, ("d", "b"): 0.0, ("d", "c"): 0.0}


def fits(load, package, limits):
    return all(x + y <= limit for x, y, limit in zip(load, package, limits, strict=True))


def test_loads_leave_no_package_that_fits_an_earlier_vehicle(spark, scratch):
    rng = random.Random(4)
    kinds = [(10, 15, 1, 1), (120, 120, 120, 60), (50, 70, 20, 10), (300, 300, 300, 5), (1, 1, 1, 5000), (0, 5, 5, 0), (BIG, BIG, BIG, BIG)]
    rows = []
    for i in range(400):
        ends = rng.choice([("la1", "lb1"), ("lb1", "la1"), ("la1", "la2"), ("la1", "nowhere")])
        packages = rng.choices(kinds, [30, 30, 30, 3, 3, 3, 1], k=rng.randrange(1, 5))
        rows.append((f"f{i % 3}", i, order_line(*ends, 1, [], packages), datetime.datetime(2026, 3, 1 + i % 2, 23)))
    rows.append(("f0", 999, "not an order", rows[0][3]))
    lines = spark.createDataFrame(rows, ORDER_LINES)
    limits = (10_000_000, 1_000)
    plan_loads(lines, golden(spark).lookup, scratch)
    carried, expected = defaultdict(list), 0
    sizes = {(r[0], r[1], n): p for r in rows[:-1] for n, p in enumerate(tuple(map(int, g.split(","))) for g in r[2].split("\t")[4].split(";"))}
    for r in spark.read.parquet(f"{scratch}/plan").collect():
        x, y, z, weight = sizes[r["file_path"], r["line_no"], r["package_no"]]
        carried[r["origin_region"], r["dest_region"], r["day"], r["vehicle_no"]].append((x * y * z, weight))
    for r in rows[:-1]:
        expected += 0 if "nowhere" in r[2] else r[2].split("\t")[4].count(";") + 1
    assert sum(map(len, carried.values())) == expected
    total = {v: tuple(map(sum, zip(*packages, strict=True))) for v, packages in carried.items()}
    for vehicle, packages in carried.items():
        assert fits((0, 0), total[vehicle], limits) or len(packages) == 1
        for number in range(1, vehicle[3]):
            assert not any(fits(total[*vehicle[:3], number], p, limits) for p in packages)  # so numbers have no gaps
    counts = {tuple(r)[:3]: r["n_vehicles"] for r in spark.read.parquet(f"{scratch}/vehicles").collect()}
    assert counts == {trip: max(v[3] for v in carried if v[:3] == trip) for trip in {v[:3] for v in carried}}
    assert spark.read.parquet(f"{scratch}/rejects").count() == sum("nowhere" in r[2] for r in rows) + 1


def test_equal_loads_are_planned_at_once():
    runs = loads([(1, 10, 1_000_000)], 1000, 1000)
    assert runs == [(0, 0, 100, 1, 10_000)]


def test_totals_beyond_a_bigint_leave_the_others_their_figures(spark):
    ds = routes(spark, {("a", "b"): BIG, ("b", "a"): BIG, ("c", "d"): 5, ("d", "c"): 2, ("c", "a"): 1})
    table = lanes.lane_balance(ds)
    totals = {(r[0], r[1]): r["total_weight"] for r in reports.lane_totals(table).collect()}
    assert totals == {("a", "b"): None, ("c", "d"): 7, ("a", "c"): 1}
    for report in (reports.high_traffic_lanes, reports.low_traffic_lanes, reports.ranked_lanes, reports.cumulative_lane_share, reports.relay_advice, reports.unbalanced_lanes):
        report(table).collect()
    flows = {r["region"]: r["net_weight"] for r in regions.region_flows(ds).collect()}
    assert flows["c"] == 4 and flows["d"] == -3
    for report in (regions.inter_region_share, regions.traffic_rollup, regions.route_rank_within_origin, regions.duration_by_route):
        report(ds).collect()
