"""Details that a reader of the results relies on: ties, codes, buckets, stored results and text files."""

import pytest

from freightlanes.operators.generate import generate_locations, generate_regions
from freightlanes.operators.lanes import lane_balance, lane_volume
from freightlanes.operators.ordered import row_numbers
from freightlanes.operators.orders import order_weight_histogram, sample_orders
from freightlanes.plans.jobs import lane_report_job
from freightlanes.schema import ORDERS
from freightlanes.sources import results, text

from .fixtures import golden


def test_many_regions_have_distinct_codes(spark):
    regions = generate_regions(spark, 800)
    assert regions.select("region").distinct().count() == 800
    used = generate_locations(spark, 3000, 800).select("region").distinct()
    assert used.join(regions, "region", "left_anti").count() == 0


def test_sample_does_not_depend_on_input_order(spark):
    rows = [("a", "b", 1, None, []), ("a", "b", 1, [], [])]
    ds = golden(spark)
    drawn = [
        sample_orders(ds.with_shipments(spark.createDataFrame(part, ORDERS).coalesce(1)), 1).collect()
        for part in (rows, rows[::-1])
    ]
    assert drawn[0] == drawn[1]


def test_histogram_bucket_of_a_weight_beyond_double_precision(spark):
    order = [("a", "b", 1, [], [(1, 1, 1, 9007199254740999)])]
    assert order_weight_histogram(spark.createDataFrame(order, ORDERS)).first()["bucket_low"] == 9007199254740990


def test_unfinished_result_is_not_read(spark, scratch, tmp_path):
    results.write_result(spark.range(2), scratch, "whole")
    assert results.read_result(spark, scratch, "whole").count() == 2
    (tmp_path / "whole" / "_SUCCESS").unlink()
    with pytest.raises(results.ResultNotFound):
        results.read_result(spark, scratch, "whole")


def test_lane_job_refuses_a_taken_result_id(spark, scratch):
    ds = golden(spark)
    lines = spark.createDataFrame([("f", 0, "x", None)], "file_path string, line_no long, line string, file_time timestamp")
    results.write_result(spark.range(1), scratch, "taken")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        lane_report_job(ds.locations, lines, scratch, "taken")


def test_carriage_return_stays_part_of_a_line(spark, tmp_path):
    (tmp_path / "orders-part-00000").write_bytes(b"one\r\ntwo\n")
    rows = text.read_lines(spark, f"{tmp_path}/orders*").orderBy("line_no").collect()
    assert [r["line"] for r in rows] == ["one\r", "two"]


def test_export_refuses_a_folder_with_order_files(spark, tmp_path):
    (tmp_path / "orders-part-00000").write_text("x\n")
    with pytest.raises(FileExistsError):
        text.export_dataset(golden(spark), str(tmp_path))


def test_row_numbers_follow_the_order_over_all_ranges(spark):
    numbered = row_numbers(spark.range(1000).selectExpr("999 - id AS id"), ["id"], "n", ranges=7)
    assert numbered.where("n <> id + 1").count() == 0 and numbered.count() == 1000


def test_absurd_sizes_cost_only_their_own_lane_its_total(spark):
    huge = 2**62
    # Made-up orders; the first cannot have its volume or its weights in 64 bits.
    orders = [("la1", "lb1", 1, [], [(huge, huge, huge, huge), (1, 1, 1, huge)]), ("la1", "lc1", 1, [], [(2, 3, 4, 5)])]
    ds = golden(spark)
    ds = ds.with_shipments(spark.createDataFrame(orders, ORDERS))
    volumes = {r.region_b: r.forward_volume for r in lane_volume(ds).collect()}
    weights = {r.region_b: r.forward_weight for r in lane_balance(ds).collect()}
    assert volumes == {"bb": None, "cc": 24}
    assert weights == {"bb": None, "cc": 5}
