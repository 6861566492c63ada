"""Approximate queries against exact brute-force answers."""

from collections import Counter

from pyspark.sql import functions as F

from freightlanes.functions.orders import order_weight
from freightlanes.operators.approx import approx_heavy_senders, approx_order_weight_quantiles
from freightlanes.operators.regions import approx_distinct_destinations
from freightlanes.operators.routing import route_measures
from freightlanes.sources.tables import load_dataset
from tests.conftest import dataset_dir


def test_distinct_destinations_within_bounds(spark):
    ds = load_dataset(spark, dataset_dir("sf0.01"), with_order_lines=False)
    est = {r.origin_region: r.n_destinations for r in approx_distinct_destinations(ds).collect()}
    routed = route_measures(ds.shipments, ds.lookup, {"n": F.lit(1)})
    exact = {r.origin_region: r.n for r in routed.groupBy("origin_region").agg(
        F.countDistinct("destination").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (5 if n < 100 else 0.05 * n), (k, est[k], n)


def test_weight_quantiles_within_rank_bounds(spark):
    shipments = load_dataset(spark, dataset_dir("odd"), with_order_lines=False).shipments
    weights = sorted(r.w for r in shipments.select(order_weight().alias("w")).collect())
    n = len(weights)
    for row in approx_order_weight_quantiles(shipments).collect():
        lo = sum(1 for w in weights if w < row.weight) + 1
        hi = sum(1 for w in weights if w <= row.weight)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row, lo, hi)


def test_heavy_senders_meet_the_guarantees(spark):
    shipments = load_dataset(spark, dataset_dir("odd"), with_order_lines=False).shipments.repartition(7)
    counts = Counter(r.origin for r in shipments.select("origin").collect())
    n = sum(counts.values())
    got = {r.location: r.est_orders for r in approx_heavy_senders(shipments).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
    for code, est in got.items():
        assert counts[code] >= 0.005 * n
        assert abs(est - counts[code]) <= 0.005 * n
