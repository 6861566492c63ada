"""Learned views: held-out accuracy and cluster shape."""

from pyspark.sql import functions as F

from freightlanes.operators.ml import duration_classifier, region_traffic_clusters
from freightlanes.schema import LOCATIONS, ORDERS, REGIONS, Dataset
from freightlanes.sources.tables import load_dataset
from tests.conftest import dataset_dir


def test_duration_classifier_beats_nothing_on_held_out_orders(spark):
    ds = load_dataset(spark, dataset_dir("sf0.01"), with_order_lines=False)
    scored = duration_classifier(ds).persist()
    assert scored.count() == ds.shipments.count()
    test = scored.where(F.col("part") == "test")
    n = test.count()
    assert n > 0
    accuracy = test.where(F.col("duration") == F.col("predicted_duration")).count() / n
    majority = test.groupBy("duration").count().agg(F.max("count")).first()[0] / n
    # Durations here do not depend on routes or packages, so the bar is the
    # majority class, with a small margin.
    assert accuracy >= majority - 0.05
    assert scored.where(F.col("part") == "unknown").count() == ds.shipments.where("duration IS NULL").count()


def test_a_region_with_an_empty_name_is_a_category_like_any_other(spark):
    package = [(1, 1, 1, 1)]
    # Made up for the test: orders to the nameless region ask for 1 day, all others for 5.
    ends = {"to-empty": 1, "to-b": 5, "to-nowhere": 5}
    orders = [("from-a", end, days, [], package) for end, days in ends.items() for _ in range(20)]
    orders += [("from-a", end, None, [], package) for end in ends]
    locations = [("from-a", "a", 0), ("to-empty", "", 1), ("to-b", "b", 2)]
    ds = Dataset(
        spark.createDataFrame([("a", 0), ("", 1), ("b", 2)], REGIONS),
        spark.createDataFrame(locations, LOCATIONS), spark.createDataFrame(orders, ORDERS),
    )
    scored = duration_classifier(ds, test_fraction=0.0).where("part = 'unknown'").collect()
    assert {r.destination: (r.dest_region, r.predicted_duration) for r in scored} == {
        "to-empty": ("", 1), "to-b": ("b", 5), "to-nowhere": (None, 5)
    }


def test_every_region_gets_one_cluster(spark):
    ds = load_dataset(spark, dataset_dir("sf0.001"), with_order_lines=False)
    clusters = region_traffic_clusters(ds, k=3).collect()
    regions = [r.region for r in clusters]
    assert len(regions) == len(set(regions)) > 0
    assert {r.cluster for r in clusters} <= {0, 1, 2}
