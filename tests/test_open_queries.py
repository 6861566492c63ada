"""Queries whose exact rows are open, checked by brute force or round trip."""

from collections import Counter

from pyspark.sql import functions as F

from freightlanes.operators import lanes, orders, regions, reports
from freightlanes.operators.summary import dataset_summary
from freightlanes.plans import jobs
from freightlanes.sources.results import read_result
from freightlanes.sources.tables import load_dataset
from freightlanes.sources.text import read_text_dataset
from tests.conftest import dataset_dir
from tests.helpers import assert_same_rows


def ds_of(spark, name="sf0.001"):
    return load_dataset(spark, dataset_dir(name), with_order_lines=False)


def test_preview_shows_true_lanes(spark):
    ds = ds_of(spark)
    lb = lanes.lane_balance(ds)
    shown = reports.preview_lanes(lb, n=5).collect()
    assert len(shown) == 5 and len({(r.region_a, r.region_b) for r in shown}) == 5
    every = {tuple(r) for r in lb.collect()}
    assert all(tuple(r) in every for r in shown)


def test_sample_is_a_seeded_sub_multiset(spark):
    ds = ds_of(spark, "odd")
    a = orders.sample_orders(ds, n=25, seed=3).collect()
    b = orders.sample_orders(ds.with_shipments(ds.shipments.repartition(11)), n=25, seed=3).collect()
    assert_same_rows(a, b)
    assert len(a) == 25
    def key(r):
        return repr((r.origin, r.destination, r.duration, r.requirements, r.packages))

    have = Counter(key(r) for r in ds.shipments.collect())
    drawn = Counter(key(r) for r in a)
    assert all(have[k] >= c for k, c in drawn.items())


def test_wide_matrix_is_the_route_matrix(spark):
    ds = ds_of(spark)
    wide = regions.route_matrix_wide(ds).collect()
    flows = {(r.origin_region, r.dest_region): r.weight for r in lanes.route_flows(ds).collect()}
    for row in wide:
        d = row.asDict()
        origin = d.pop("origin_region")
        for dest, w in d.items():
            assert w == flows.get((origin, dest), 0)
    assert {r.origin_region for r in wide} == {o for o, _ in flows}


def test_custom_analysis_is_stored_and_read_back(spark, scratch):
    ds = ds_of(spark)
    rid = jobs.custom_analysis(ds, jobs.weight_by_duration, scratch)
    assert_same_rows(read_result(spark, scratch, rid).collect(), jobs.weight_by_duration(ds).collect())


def test_generated_dataset_reads_back_with_its_sizes(spark, scratch):
    root = jobs.generate_dataset_job(spark, 20, 300, 2000, f"{scratch}/gen", seed=4)
    back = read_text_dataset(spark, root)
    s = dataset_summary(back.regions, back.locations, back.shipments).first()
    assert (s.n_regions, s.n_locations, s.n_orders) == (20, 300, 2000)
    assert back.order_lines.count() == 2000
    assert back.shipments.agg(F.min("duration"), F.max("duration")).first() == (1, 5)
