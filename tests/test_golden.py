"""The golden dataset: eleven orders whose reports were worked out by hand."""

from freightlanes.operators import lanes, reports
from freightlanes.operators.summary import dataset_summary, summary_lines
from tests.fixtures import golden, golden_lines


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_lane_balance(spark):
    got = sorted(rows(lanes.lane_balance(golden(spark)), "region_a", "region_b", "forward_weight", "reverse_weight"))
    assert got == [
        ("aa", "aa", 15, 0), ("aa", "bb", 100, 67), ("aa", "cc", 10, 7), ("bb", "bb", 60, 0),
        ("bb", "dd", 0, 120), ("cc", "dd", 1, 0), ("cc", "ee", 0, 1),
    ]


def test_unbalanced_lanes_in_order(spark):
    got = rows(reports.unbalanced_lanes(lanes.lane_balance(golden(spark))),
               "region_a", "region_b", "forward_weight", "reverse_weight", "imbalance")
    # aa-bb has a ratio of exactly 0.33 and is kept; aa-cc (0.30) is not.
    assert got == [("bb", "dd", 0, 120, 120), ("aa", "bb", 100, 67, 33),
                   ("cc", "dd", 1, 0, 1), ("cc", "ee", 0, 1, 1)]


def test_bounds_high_low_hidden(spark):
    lb = lanes.lane_balance(golden(spark))
    b = reports.lane_bounds(lb).first()
    assert (b.min_total, b.max_total, b.total_range) == (1, 167, 166)
    assert abs(b.high_threshold - 105.58) < 1e-9 and abs(b.low_threshold - 3.656) < 1e-9
    assert sorted(rows(reports.high_traffic_lanes(lb), "region_a", "region_b", "total_weight")) == [
        ("aa", "bb", 167), ("bb", "dd", 120)]
    assert sorted(rows(reports.low_traffic_lanes(lb), "region_a", "region_b", "total_weight")) == [
        ("cc", "dd", 1), ("cc", "ee", 1)]
    assert sorted(rows(reports.intra_region_traffic(lb), "region", "weight")) == [("aa", 15), ("bb", 60)]


def test_summary(spark):
    ds = golden(spark)
    s = dataset_summary(ds.regions, ds.locations, ds.shipments).first()
    assert (s.n_locations, s.n_regions, s.n_orders, s.n_packages) == (7, 6, 11, 20)
    lines = [r.line for r in summary_lines(dataset_summary(ds.regions, ds.locations, ds.shipments)).orderBy("position").collect()]
    assert lines == ["Number of locations: 7", "Number of regions: 6",
                     "Number of orders: 11", "Number of packages: 20"]


def test_lane_job_fails_on_bad_lines_when_asked(spark, scratch):
    import datetime

    import pytest

    from freightlanes.plans.jobs import RejectedInput, lane_report_job
    from freightlanes.schema import ORDER_LINES
    from freightlanes.sources.results import read_result

    ds = golden(spark)
    # A made-up malformed line added to the golden files.
    bad = spark.createDataFrame(
        [("inputs/g/orders-part-00009", 0, "la1\tlb1\tx\t\t1,1,1,1", datetime.datetime(2026, 3, 9))],
        ORDER_LINES,
    )
    lines = golden_lines(spark).unionByName(bad)
    with pytest.raises(RejectedInput):
        lane_report_job(ds.locations, lines, scratch, "strict", on_error="fail")
    rid = lane_report_job(ds.locations, lines, scratch, "lenient")
    assert read_result(spark, scratch, f"{rid}-rejects").count() == 1
    assert read_result(spark, scratch, rid).where("report = 'high'").count() == 2
