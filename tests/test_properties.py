"""Laws that hold for any input."""

from pyspark.sql import functions as F

from freightlanes.functions.orders import order_weight
from freightlanes.operators import lanes, regions
from freightlanes.operators.routing import attach_regions
from freightlanes.sources.ingest import ingest_order_lines
from freightlanes.sources.tables import load_dataset, read_table
from freightlanes.sources.text import export_dataset, read_text_dataset
from tests.conftest import dataset_dir
from tests.helpers import assert_same_rows


def odd(spark):
    return load_dataset(spark, dataset_dir("odd"))


def test_lane_weights_add_up_to_routed_weight(spark):
    ds = odd(spark)
    lb = lanes.lane_balance(ds).agg(F.sum(F.col("forward_weight") + F.col("reverse_weight"))).first()[0]
    routed = attach_regions(ds.shipments.select("origin", "destination", order_weight().alias("w")), ds.lookup)
    kept = routed.where("origin_region IS NOT NULL AND dest_region IS NOT NULL").agg(F.sum("w")).first()[0]
    assert lb == kept


def test_reversing_orders_swaps_directions(spark):
    ds = odd(spark)
    flipped = ds.with_shipments(
        ds.shipments.select(F.col("destination").alias("origin"), F.col("origin").alias("destination"),
                            "duration", "requirements", "packages"))
    a = lanes.lane_balance(ds).where("NOT is_intra")
    b = lanes.lane_balance(flipped).where("NOT is_intra").select(
        "region_a", "region_b", F.col("reverse_weight").alias("forward_weight"),
        F.col("forward_weight").alias("reverse_weight"), "is_intra")
    assert_same_rows(a.collect(), b.collect())


def test_repartitioning_changes_nothing(spark):
    ds = odd(spark)
    other = ds.with_shipments(ds.shipments.repartition(13))
    assert_same_rows(lanes.lane_balance(other).collect(), lanes.lane_balance(ds).collect())


def test_net_flow_sums_to_zero(spark):
    assert regions.region_flows(odd(spark)).agg(F.sum("net_weight")).first()[0] == 0


def test_accepted_plus_quarantined_is_the_input(spark):
    lines = read_table(spark, dataset_dir("odd"), "order_lines")
    accepted, quarantine = ingest_order_lines(lines)
    keys = accepted.select("file_path", "line_no").unionByName(quarantine.select("file_path", "line_no"))
    assert keys.count() == lines.count()
    assert keys.distinct().count() == lines.select("file_path", "line_no").distinct().count()


def test_export_then_read_back(spark, scratch):
    ds = load_dataset(spark, dataset_dir("sf0.001"), with_order_lines=False)
    written = export_dataset(ds, f"{scratch}/ds")
    assert written.where("relation = 'orders'").count() == ds.shipments.where(
        "duration IS NOT NULL AND size(packages) > 0 AND "
        "NOT exists(packages, p -> p.x IS NULL OR p.y IS NULL OR p.z IS NULL OR p.weight IS NULL)"
    ).count()
    back = read_text_dataset(spark, f"{scratch}/ds")
    writable = ds.shipments.where(
        "duration IS NOT NULL AND size(packages) > 0 AND "
        "NOT exists(packages, p -> p.x IS NULL OR p.y IS NULL OR p.z IS NULL OR p.weight IS NULL) AND "
        "origin RLIKE '^[A-Za-z0-9_]+$' AND destination RLIKE '^[A-Za-z0-9_]+$' AND "
        "forall(coalesce(requirements, array()), t -> t RLIKE '^[A-Za-z0-9_]+$')")
    normalized = writable.withColumn("requirements", F.coalesce("requirements", F.array().cast("array<string>")))
    assert_same_rows(back.shipments.collect(), normalized.collect())
    assert back.locations.count() == ds.locations.count()
    assert back.regions.count() == ds.regions.count()
