"""Edge cases of the lane reports on small made-up datasets."""

from freightlanes.operators import lanes, reports
from freightlanes.operators.summary import dataset_summary
from tests.fixtures import L, M, S, X, dataset


def lane_rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_listing_wins_and_every_line_counts(spark):
    ds = dataset(
        spark, ["aa", "bb"], [("la1", "aa"), ("lb1", "bb"), ("la1", "bb")],
        [(0, "la1", "lb1", 1, [], [L])],
    )
    assert lane_rows(lanes.lane_balance(ds), "region_a", "region_b", "forward_weight") == [("bb", "bb", 10)]
    assert dataset_summary(ds.regions, ds.locations, ds.shipments).first().n_locations == 3


def test_codes_of_other_lengths_stay_separate(spark):
    ds = dataset(
        spark, ["a", "ab", "bcd", "cd"],
        [("x1", "a"), ("x2", "bcd"), ("x3", "ab"), ("x4", "cd")],
        [(0, "x1", "x2", 1, [], [S]), (0, "x3", "x4", 1, [], [M])],
    )
    assert lane_rows(lanes.lane_balance(ds), "region_a", "region_b", "forward_weight") == [
        ("a", "bcd", 1), ("ab", "cd", 5)]


def test_zero_weight_lane_is_a_lane_but_never_unbalanced(spark):
    ds = dataset(
        spark, ["aa", "bb"], [("la1", "aa"), ("lb1", "bb")],
        [(0, "la1", "lb1", 1, [], [(1, 1, 1, 0)])],
    )
    lb = lanes.lane_balance(ds)
    assert lane_rows(lb, "region_a", "region_b", "forward_weight", "reverse_weight") == [("aa", "bb", 0, 0)]
    assert reports.unbalanced_lanes(lb).count() == 0


def test_no_orders_gives_zero_counts_and_empty_reports(spark):
    ds = dataset(spark, ["aa"], [("la1", "aa")], [])
    s = dataset_summary(ds.regions, ds.locations, ds.shipments).first()
    assert (s.n_orders, s.n_packages) == (0, 0)
    lb = lanes.lane_balance(ds)
    for df in (lb, reports.unbalanced_lanes(lb), reports.high_traffic_lanes(lb),
               reports.low_traffic_lanes(lb), reports.intra_region_traffic(lb), reports.lane_bounds(lb)):
        assert df.count() == 0


def test_only_internal_orders_give_no_inter_region_reports(spark):
    ds = dataset(spark, ["aa"], [("la1", "aa"), ("la2", "aa")], [(0, "la1", "la2", 1, [], [X])])
    lb = lanes.lane_balance(ds)
    assert reports.high_traffic_lanes(lb).count() == 0 and reports.low_traffic_lanes(lb).count() == 0
    assert lane_rows(reports.intra_region_traffic(lb), "region", "weight") == [("aa", 60)]


def test_ties_at_the_cut_break_on_region_codes(spark):
    codes = [f"r{i:02d}" for i in range(62)]
    locations = [(f"l{c}", c) for c in codes]
    # 61 one-way lanes r00 -> rNN, all of imbalance 1.
    orders = [(0, "lr00", f"l{c}", 1, [], [S]) for c in codes[1:]]
    lb = lanes.lane_balance(dataset(spark, codes, locations, orders))
    got = [r.region_b for r in reports.unbalanced_lanes(lb).collect()]
    assert got == codes[1:61]


def test_band_thresholds(spark):
    totals = [1, 16, 17, 630, 631, 1001]
    codes = [f"r{i}" for i in range(len(totals) + 1)]
    locations = [(f"l{c}", c) for c in codes]
    orders = [(0, "lr0", f"lr{i + 1}", 1, [], [(1, 1, 1, t)]) for i, t in enumerate(totals)]
    lb = lanes.lane_balance(dataset(spark, codes, locations, orders))
    assert sorted(r.total_weight for r in reports.high_traffic_lanes(lb).collect()) == [631, 1001]
    assert sorted(r.total_weight for r in reports.low_traffic_lanes(lb).collect()) == [1, 16]


def test_equal_totals_are_all_high_and_none_low(spark):
    ds = dataset(
        spark, ["aa", "bb", "cc"], [("la", "aa"), ("lb", "bb"), ("lc", "cc")],
        [(0, "la", "lb", 1, [], [M]), (0, "la", "lc", 1, [], [M])],
    )
    lb = lanes.lane_balance(ds)
    assert reports.high_traffic_lanes(lb).count() == 2
    assert reports.low_traffic_lanes(lb).count() == 0


def test_identical_orders_count_twice(spark):
    order = (0, "la", "lb", 1, [], [M])
    ds = dataset(spark, ["aa", "bb"], [("la", "aa"), ("lb", "bb")], [order, order])
    assert lane_rows(lanes.lane_balance(ds), "forward_weight") == [(10,)]


def test_rollup_has_an_overall_row_without_orders(spark):
    from freightlanes.operators.regions import traffic_rollup

    ds = dataset(spark, ["aa"], [("la1", "aa")], [])
    assert [tuple(r) for r in traffic_rollup(ds).collect()] == [("all", None, None, 0, 0)]


def test_wide_matrix_and_clusters_with_codes_differing_in_case(spark):
    from freightlanes.operators.ml import region_traffic_clusters
    from freightlanes.operators.regions import route_matrix_wide

    ds = dataset(
        spark, ["qk", "QK", "aa"], [("l1", "qk"), ("l2", "QK"), ("l3", "aa")],
        [(0, "l3", "l1", 1, [], [S]), (0, "l3", "l2", 1, [], [M]), (0, "l1", "l2", 1, [], [X])],
    )
    wide = route_matrix_wide(ds)
    # Destinations are qk and QK: two columns that differ only in case.
    assert wide.columns == ["origin_region", "QK", "qk_2"]
    rows = {r[0]: tuple(r[1:]) for r in wide.collect()}
    assert rows == {"aa": (5, 1), "qk": (60, 0)}
    assert len(region_traffic_clusters(ds, k=2).collect()) == 3
