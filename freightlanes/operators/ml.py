"""Learned views of the shipments, with Spark MLlib.

* :func:`duration_classifier` predicts an order's requested duration class
  from its route and packages with multinomial naive Bayes, trained on
  orders whose duration is known.  Training is one aggregation pass over
  the orders (counts per class and feature), so it scales with the data
  like any other aggregate.
* :func:`region_traffic_clusters` groups regions by their traffic profile
  (the share of their outgoing and incoming weight per partner region) with
  k-means.

Features are assembled with built-in expressions and MLlib transformers;
training and scoring are distributed MLlib jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.orders import PACKAGE_KINDS, kind_count, order_volume, order_weight, package_count
from freightlanes.operators.routing import attach_regions
from freightlanes.schema import Dataset
from freightlanes.session import checkpointed

NUMERIC_FEATURES = ["n_packages", "log_weight", "log_volume", "is_intra"] + [
    f"n_{k}" for k in PACKAGE_KINDS
]


def region_key(region: str) -> Column:
    """A category for each region and one for none.  It is never empty, which MLlib refuses, also where the region is."""
    return F.coalesce(F.concat(F.lit("region "), F.col(region)), F.lit("none"))


def order_features(ds: Dataset) -> DataFrame:
    """Routed orders with the numeric and categorical classifier inputs."""
    orders = ds.shipments.select(
        "origin", "destination", "duration",
        package_count().alias("n_packages"),
        F.log1p(order_weight().cast("double")).alias("log_weight"),
        F.log1p(order_volume().cast("double")).alias("log_volume"),
        *[kind_count("packages", k).cast("double").alias(f"n_{k}") for k in PACKAGE_KINDS],
    )
    routed = attach_regions(orders, ds.lookup)
    return routed.select(
        "*",
        region_key("origin_region").alias("origin_key"),
        region_key("dest_region").alias("dest_key"),
        F.coalesce(F.col("origin_region") == F.col("dest_region"), F.lit(False))
        .cast("double")
        .alias("is_intra"),
    )


def duration_classifier(
    ds: Dataset, test_fraction: float = 0.2, seed: int = 42, smoothing: float = 1.0
) -> DataFrame:
    """Every order with its predicted duration and its part: ``train`` and
    ``test`` (known durations, split by a seeded hash of the row) or
    ``unknown`` (NULL duration, scored only)."""
    features = order_features(ds).withColumn(
        "_u",
        (F.abs(F.xxhash64(F.lit(seed), "origin", "destination", "duration", "n_packages", "log_weight"))
         % 1_000_000) / 1_000_000.0,
    )
    known = features.where(F.col("duration").isNotNull())
    train = known.where(F.col("_u") >= test_fraction)
    index = StringIndexer(inputCols=["duration_label", "origin_key", "dest_key"],
                          outputCols=["label", "origin_ix", "dest_ix"], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["origin_ix", "dest_ix"], outputCols=["origin_vec", "dest_vec"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["origin_vec", "dest_vec", *NUMERIC_FEATURES], outputCol="features")
    # All features are counts, sizes or indicators, so they are non-negative.
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing)
    pipeline = Pipeline(stages=[index, onehot, assemble, model])
    fitted = pipeline.fit(train.withColumn("duration_label", F.col("duration").cast("string")))
    back = IndexToString(inputCol="prediction", outputCol="predicted_label",
                         labels=fitted.stages[0].labelsArray[0])
    scored = back.transform(
        fitted.transform(features.withColumn("duration_label", F.coalesce(F.col("duration").cast("string"), F.lit("?"))))
    )
    part = (
        F.when(F.col("duration").isNull(), "unknown")
        .when(F.col("_u") < test_fraction, "test")
        .otherwise("train")
    )
    return scored.select(
        "origin", "destination", "duration", "origin_region", "dest_region",
        F.col("predicted_label").cast("bigint").alias("predicted_duration"),
        part.alias("part"),
    )


def region_traffic_clusters(ds: Dataset, k: int = 4, seed: int = 42) -> DataFrame:
    """Each region with its k-means cluster of traffic profiles: for every
    partner region, the share of the region's inter-region outgoing and of
    its incoming weight.  Profiles have one entry per partner region, a
    bounded dimension."""
    from freightlanes.operators.graph import route_edges

    edges = checkpointed(route_edges(ds).where(F.col("src") != F.col("dst")))
    sent = edges.groupBy("src").agg(F.sum("weight").alias("_total"))
    received = edges.groupBy("dst").agg(F.sum("weight").alias("_total"))
    out_share = edges.join(sent, "src").select(
        F.col("src").alias("region"), F.concat(F.lit("to_"), "dst").alias("feature"),
        F.try_divide(F.col("weight").cast("double"), F.col("_total").cast("double")).alias("share"),
    )
    in_share = edges.join(received, "dst").select(
        F.col("dst").alias("region"), F.concat(F.lit("from_"), "src").alias("feature"),
        F.try_divide(F.col("weight").cast("double"), F.col("_total").cast("double")).alias("share"),
    )
    shares = out_share.unionByName(in_share)
    names = [r[0] for r in shares.select("feature").distinct().orderBy("feature").collect()]
    # Feature names hold region codes, which may differ only in case, so
    # the pivot output is renamed by position.
    positions = [f"f{i}" for i in range(len(names))]
    profiles = (
        shares.groupBy("region").pivot("feature", names).agg(F.first("share"))
        .toDF("region", *positions)
        .na.fill(0.0)
    )
    vectors = VectorAssembler(inputCols=positions, outputCol="features").transform(profiles)
    clusters = min(k, max(1, vectors.count()))
    model = KMeans(k=clusters, seed=seed, featuresCol="features").fit(vectors)
    return model.transform(vectors).select("region", F.col("prediction").cast("int").alias("cluster"))
