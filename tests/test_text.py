"""The text format: line numbers under file splits, and relation readers."""

from freightlanes.schema import LOCATIONS, ORDERS, REGIONS, Dataset
from freightlanes.sources.text import export_dataset, read_lines, read_locations
from tests.helpers import plan_text


def test_line_numbers_follow_file_order_under_splits(spark, scratch):
    lines = [f"line-{i:05d}-" + "x" * 50 for i in range(3000)]
    path = f"{scratch}/orders"
    spark.createDataFrame([(t,) for t in lines], "value string").coalesce(1).write.text(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 4
        df = read_lines(spark, path)
        got = sorted((r.line_no, r.line) for r in df.collect())
        assert "Exchange hashpartitioning" not in plan_text(df, "simple") and "Sort" not in plan_text(df, "simple")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines))


def test_small_files_of_one_task_are_numbered_apart(spark, scratch):
    for name, n in (("orders-a", 3), ("orders-b", 1), ("orders-c", 0), ("orders-d", 5)):
        with open(f"{scratch}/{name}", "w") as f:
            f.writelines(f"{name} {i}\n" for i in range(n))
    got = read_lines(spark, f"{scratch}/orders-*").collect()
    assert len(got) == 9
    assert all(r.line == f"{r.file_path.rsplit('/', 1)[1]} {r.line_no}" for r in got)


def test_locations_without_region_field(spark, scratch):
    path = f"{scratch}/locations"
    spark.createDataFrame([("la1\taa",), ("lb1",), ("lc1\t",)], "value string").coalesce(1).write.text(path)
    got = sorted((r.location, r.region, r.line_no) for r in read_locations(spark, path).collect())
    assert got == [("la1", "aa", 0), ("lb1", None, 1), ("lc1", "", 2)]


def test_order_parts_in_files_and_folders(spark, scratch):
    from freightlanes.sources.text import read_text_dataset

    base = f"{scratch}/ds"
    spark.createDataFrame([("aa",), ("bb",)], "value string").coalesce(1).write.text(f"{base}/regions")
    spark.createDataFrame([("la1\taa",), ("lb1\tbb",)], "value string").coalesce(1).write.text(f"{base}/locations")
    # Made-up order lines, one of them malformed, spread over two kinds of order parts.
    spark.createDataFrame([("la1\tlb1\t2\t\t1,1,1,4",)], "value string").coalesce(1).write.text(f"{base}/orders")
    spark.createDataFrame([("lb1\tla1\t1\t\t1,1,1,6",), ("bad line",)], "value string").coalesce(1).write.text(
        f"{base}/orders-part-00007")
    ds = read_text_dataset(spark, base)
    assert ds.order_lines.count() == 3
    assert sorted(r.origin for r in ds.shipments.collect()) == ["la1", "lb1"]


def test_export_computes_orders_once_unless_some_are_rejected(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(order):
        computed.add(1)
        return order

    good, bad = ("la1", "lb1", 2, [], [(1, 1, 1, 4)]), ("la1", "lb1", None, [], [(1, 1, 1, 4)])
    for name, orders, rejected in (("good", [good] * 30, 0), ("mixed", [good, bad], 1)):
        computed.value = 0
        shipments = spark.createDataFrame(spark.sparkContext.parallelize(orders, 2).map(counted), ORDERS)
        ds = Dataset(spark.createDataFrame([], REGIONS), spark.createDataFrame([], LOCATIONS), shipments)
        export_dataset(ds, f"{scratch}/{name}")
        assert spark.read.text(f"{scratch}/{name}/orders").count() == len(orders) - rejected
        rejects = spark.read.parquet(f"{scratch}/{name}/rejects")
        assert [r.reason for r in rejects.collect()] == ["null_duration"] * rejected
        assert computed.value == len(orders) * (1 + rejected)
