"""What a route should carry, given how much its two regions send and receive.

The expected weight of a route is a factor of its origin times a factor of its destination, so that every region's
expected totals equal its actual ones.  A route leads to another region, so those within a region have no part in this.

The factors are usually found by scaling rows and columns in turn, which crawls if one region dominates.  Here, once
the product of the two factor sums is known, each region's factors solve a quadratic equation of their own.  That
leaves a single unknown, and a few aggregates over the regions close in on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.orders import LARGEST
from freightlanes.operators.lanes import route_flows
from freightlanes.schema import Dataset
from freightlanes.session import checkpointed

#: Values of the unknown that one aggregate tries; each round narrows it by as much.
PROBES = 64
ROUNDS = 10


def _factors(q: Column, dominant: Column) -> tuple[Column, Column]:
    """Shares of the origin and the destination factor of a region with the shares ``sent`` and ``received`` of all weight.

    With ``q`` the whole weight over the product of the factor sums, shares x and y satisfy ``x(1 - y) = q sent`` and ``y(1 - x) = q received``.
    Only one region, ``dominant``, can take the larger solution."""
    sent, received = F.col("sent") * q, F.col("received") * q
    gap = sent - received
    root = F.sqrt(F.greatest(F.lit(0.0), 1 - 2 * (sent + received) + gap * gap))
    both = F.when(dominant, 1 + root).otherwise((2 * (sent + received) - gap * gap) / (1 + root))
    larger = (both + F.abs(gap)) / 2
    x = F.when(gap >= 0, larger).otherwise(F.try_divide(sent, 1 - larger))
    y = F.when(gap >= 0, F.try_divide(received, 1 - larger)).otherwise(larger)
    return x, y


def expected_route_weights(ds: Dataset) -> DataFrame:
    """Every route between a region that sends and another that receives: ``weight``, ``expected`` and their ``ratio``.

    Routes without orders weigh 0, as do negative ones.  If all weight has one region at an end, expected equals weight.
    The result has a row per pair of regions.
    """
    flows = route_flows(ds).where(F.col("origin_region") != F.col("dest_region"))
    flows = checkpointed(flows.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(LARGEST)), F.lit(0).cast("bigint"))))
    weight = F.col("weight").cast("double")
    ends = flows.select(F.col("origin_region").alias("region"), weight.alias("sent"), F.lit(0.0).alias("received")).unionByName(
        flows.select(F.col("dest_region").alias("region"), F.lit(0.0).alias("sent"), weight.alias("received"))
    )
    everything = flows.agg(F.sum(weight)).first()[0] or 1.0
    regions = checkpointed(ends.groupBy("region").agg((F.sum("sent") / everything).alias("sent"), (F.sum("received") / everything).alias("received")))
    root = F.sqrt("sent") + F.sqrt("received")
    top = regions.orderBy(F.desc(root), "region").select("region", (1 / (root * root)).alias("q"), (F.col("sent") + F.col("received")).alias("share")).first()
    if top is None or top["share"] > 1 - 1e-12:
        x = y = F.lit(None).cast("double")
        q = 1.0
    else:
        dominant = F.col("region") == top["region"]

        def excess(probes: np.ndarray, larger: bool) -> np.ndarray:
            """How far the shares of all regions add up beyond 2 for each value of q."""
            x, y = _factors(F.col("q"), dominant & larger)
            tried = regions.withColumn("q", F.explode(F.array(*[F.lit(float(p)) for p in probes])))
            found = tried.select("q", (x + y).alias("both")).groupBy("q").agg((F.sum("both") - 2).alias("excess")).orderBy("q")
            return found.toPandas()["excess"].to_numpy()

        # Up to the largest q the sum grows; if it is still too small there, the dominant region takes the other solution.
        larger = bool(excess(np.array([top["q"]]), False)[0] < 0)
        low, high = 0.0, top["q"]
        for _ in range(ROUNDS):
            probes = np.linspace(low, high, PROBES + 2)[1:-1]
            if low == 0 and larger:
                probes = high * 2.0 ** -np.arange(PROBES, 0, -1)
            if len(np.unique(probes)) < PROBES:
                break
            below = excess(probes, larger) > 0 if larger else excess(probes, larger) < 0
            n = int(np.flatnonzero(below).max(initial=-1)) + 1  # rounding may hide the sign of the first ones
            low, high = (probes[n - 1] if n else low), (probes[n] if n < PROBES else high)
        q = (low + high) / 2
        x, y = _factors(F.lit(float(q)), dominant & larger)
    factors = regions.withColumns({"x": x, "y": y})
    origins = factors.where("sent > 0").select(F.col("region").alias("origin_region"), "x")
    destinations = factors.where("received > 0").select(F.col("region").alias("dest_region"), "y")
    routes = origins.join(destinations, F.col("origin_region") != F.col("dest_region")).join(flows, ["origin_region", "dest_region"], "left")
    actual = F.coalesce("weight", F.lit(0).cast("bigint"))
    expected = F.coalesce(F.col("x") * F.col("y") / q * everything, actual.cast("double"))
    return routes.select(
        "origin_region", "dest_region", actual.alias("weight"), expected.alias("expected"),
        F.when(actual == 0, 0.0).otherwise(F.try_divide(actual.cast("double"), expected)).alias("ratio"),
    )
