"""Level shifts, item sets and weight quantiles against brute force; all rows are made up for the tests."""

import datetime
import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

from freightlanes.operators.levels import lane_level_shifts, level_starts
from freightlanes.operators.together import tag_kind_sets
from freightlanes.schema import ORDER_LINES, ORDERS
from freightlanes.sources.daily_weights import add_daily_weights, lane_weight_quantiles
from tests.fixtures import L, S, golden, order_line


def day(n):
    return datetime.datetime(2026, 3, n)


def best_cuts(weights, min_days, k):
    n = len(weights)
    mean = Fraction(sum(weights), n)
    price = k * sum((w - mean) ** 2 for w in weights) / n

    def cost(cuts):
        total = price * len(cuts)
        for a, b in itertools.pairwise([0, *cuts, n]):
            level = Fraction(sum(weights[a:b]), b - a)
            total += sum((w - level) ** 2 for w in weights[a:b])
        return total

    options = [
        cuts for m in range(n // min_days) for cuts in itertools.combinations(range(1, n), m)
        if all(b - a >= min_days for a, b in itertools.pairwise([0, *cuts, n]))
    ]
    return list(min(options, key=lambda cuts: (cost(cuts), len(cuts), cuts), default=()))


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(300):
        # Few different weights make many equal costs.
        weights = [rng.choice((0, 1, 9)) for _ in range(rng.randint(1, 11))]
        min_days, k = rng.randint(1, 3), rng.randint(0, 3)
        assert level_starts(weights, min_days, k) == best_cuts(weights, min_days, k), (weights, min_days, k)
    assert level_starts([2**62] * 5 + [2**62 + 1] * 5, 3, 4) == [5]


def test_a_lane_moves_to_a_new_level(spark):
    weights = [5, 6, 7, 5, 20, 21, 22, 21]
    rows = [("f", n, order_line("la1", "lb1", 1, [], [(1, 1, 1, w)]), day(n)) for n, w in enumerate(weights, 1)]
    # Another lane with the same weight every day, and one that is too young to have two levels.
    rows += [("g", n, order_line("la1", "lc1", 1, [], [S]), day(n)) for n in range(1, 9)]
    rows += [("h", n, order_line("la1", "ld1", 1, [], [(1, 1, 1, n**3)]), day(n)) for n in range(4, 9)]
    found = lane_level_shifts(spark.createDataFrame(rows, ORDER_LINES), golden(spark).lookup)
    assert [tuple(r) for r in found.collect()] == [("aa", "bb", day(5).date(), 5.75, 21.0)]


def test_item_sets_match_counting_every_subset(spark):
    rng = random.Random(3)
    tags = [" Cold", "cold", "FRAGILE", "dry ", "", "late", None]
    orders = [
        ("a", "b", 1, rng.choice((None, rng.choices(tags, k=3))), rng.choice((None, [], rng.choices((S, L, (1, 1, 1, 1)), k=2))))
        for _ in range(200)
    ]
    counts = Counter()
    for *_, requirements, packages in orders:
        items = {f"tag:{t.strip().lower()}" for t in requirements or [] if t and t.strip()}
        items |= {"kind:" + {S: "S", L: "L"}.get(p, "other") for p in packages or []}
        counts.update(s for n in range(1, len(items) + 1) for s in itertools.combinations(sorted(items), n))
    least = sorted(counts.values())[len(counts) // 2]  # a share that some sets reach exactly
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= least}
    found = tag_kind_sets(spark.createDataFrame(orders, ORDERS), min_share=str(least / 200)).collect()
    assert {tuple(r["items"]): r.n_orders for r in found} == expected and len(found) == len(expected)
    for r in found:
        lift = Fraction(r.n_orders, 200)
        for item in r["items"]:
            lift /= Fraction(counts[item,], 200)
        assert abs(r.lift - lift) < 1e-9
    empty = spark.createDataFrame([("a", "b", 1, None, None)], ORDERS)
    assert tag_kind_sets(empty).collect() == tag_kind_sets(empty.limit(0)).collect() == []


def test_item_sets_read_each_order_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(order):
        read.add(1)
        return order

    orders = [("a", "b", 1, ["cold", "late"], [S])] * 500 + [("a", "b", 1, ["dry"], [L])] * 100
    found = tag_kind_sets(spark.createDataFrame(spark.sparkContext.parallelize(orders, 3).map(counted), ORDERS)).collect()
    assert {(*r["items"], r.n_orders) for r in found} == {
        ("kind:S", "tag:cold", 500), ("kind:S", "tag:late", 500), ("tag:cold", "tag:late", 500),
        ("kind:S", "tag:cold", "tag:late", 500), ("kind:L", "tag:dry", 100),
    }
    assert read.value == 600


def test_quantiles_come_from_stored_days(spark, scratch):
    rng = random.Random(9)
    lookup = golden(spark).lookup
    rows, weights = [], defaultdict(list)
    for n in range(9000):
        file_day, end = 1 + n % 5, "lb1" if n % 3 else "lc1"
        weight = int(rng.paretovariate(1))
        rows.append((f"f{file_day}", n, order_line("la1", end, 1, [], [(1, 1, 1, weight)]), day(file_day)))
        if 2 <= file_day <= 4:
            weights["bb" if n % 3 else "cc"].append(weight)
    lines = spark.createDataFrame(rows, ORDER_LINES)
    # Files come in any order, and some come again.
    for files in (["f4", "f5"], ["f1", "f2", "f4"], ["f3"], ["f1", "f2", "f3", "f4", "f5"]):
        add_daily_weights(lines.where(lines.file_path.isin(files)), lookup, scratch)
    found = lane_weight_quantiles(spark, scratch, day(2).date(), day(4).date()).collect()
    assert sorted((r.region_b, r.q) for r in found) == [(b, q) for b in ("bb", "cc") for q in (0.5, 0.9, 0.99)]
    for r in found:
        all_weights = weights[r.region_b]
        assert r.n_orders == len(all_weights) and r.weight in all_weights
        assert sum(w < r.weight for w in all_weights) <= (r.q + 0.01) * r.n_orders
        assert sum(w <= r.weight for w in all_weights) >= (r.q - 0.01) * r.n_orders
