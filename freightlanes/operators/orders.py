"""Order- and location-level views of the shipments.

Skew note: one hub location may send a large share of all orders and a
group of identical orders may be large.  Every aggregate here is a hash
aggregate with a map-side partial step, so a hot key reaches the shuffle as
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.functions.hashing import row_hash
from freightlanes.functions.orders import (
    normalized_tags,
    order_weight,
    package_count,
    package_kind,
)
from freightlanes.operators.routing import attach_regions
from freightlanes.schema import ORDER_COLUMNS, Dataset

def _one():
    return F.lit(1).cast("bigint")


def _zero():
    return F.lit(0).cast("bigint")


def order_weights(shipments: DataFrame) -> DataFrame:
    """Package count and total weight of every order, repeats kept."""
    return shipments.select(
        "origin",
        "destination",
        package_count().alias("n_packages"),
        order_weight().alias("order_weight"),
    )


def routed_orders(ds: Dataset) -> DataFrame:
    """Every order with the regions of its two ends (NULL when unknown)."""
    orders = ds.shipments.select(
        "origin", "destination", "duration", order_weight().alias("order_weight")
    )
    routed = attach_regions(orders, ds.lookup)
    return routed.select(
        "origin", "destination", "duration", "origin_region", "dest_region", "order_weight"
    )


def unknown_locations(ds: Dataset) -> DataFrame:
    """Codes used by orders that have no region, with how often they send
    and receive.  Ends are counted per code first (partial aggregation
    absorbs the hub), then anti-joined with the lookup."""
    ends = location_end_counts(ds.shipments)
    known = ds.lookup.table.select("location")
    if ds.lookup.broadcastable:
        known = F.broadcast(known)
    return ends.join(known, "location", "left_anti").select("location", "n_sent", "n_received")


def location_end_counts(shipments: DataFrame, with_weight: bool = False) -> DataFrame:
    """Per code seen as origin or destination: orders (and weight) sent and
    received.  An order from a code to itself counts in both."""
    weight = order_weight() if with_weight else _zero()
    sent = F.struct(F.col("origin").alias("location"), _one().alias("s"), "w", _zero().alias("r"))
    received = F.struct(F.col("destination").alias("location"), _zero().alias("s"), "w", _one().alias("r"))
    ends = shipments.select("origin", "destination", weight.alias("w")).select(F.inline(F.array(sent, received)))
    aggs = [F.sum("s").alias("n_sent"), F.sum("r").alias("n_received")]
    if with_weight:
        aggs += [
            F.try_sum(F.col("w") * F.col("s")).alias("weight_sent"),
            F.try_sum(F.col("w") * F.col("r")).alias("weight_received"),
        ]
    return ends.groupBy("location").agg(*aggs)


def location_traffic(shipments: DataFrame) -> DataFrame:
    """Orders and weight sent and received per location code."""
    return location_end_counts(shipments, with_weight=True).select(
        "location", "n_sent", "weight_sent", "n_received", "weight_received"
    )


def top_origin_locations(shipments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` origins sending the most weight; ties by code."""
    per_origin = shipments.groupBy(F.col("origin").alias("location")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.try_sum(order_weight()).alias("weight_sent")
    )
    top = per_origin.orderBy(F.desc("weight_sent"), F.asc("location")).limit(k)
    w = Window.orderBy(F.desc("weight_sent"), F.asc("location"))
    return top.select(F.row_number().over(w).alias("rank"), "location", "n_orders", "weight_sent")


def top_location_routes(shipments: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` location pairs carrying the most weight; ties by codes."""
    per_pair = shipments.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_orders"), F.try_sum(order_weight()).alias("weight")
    )
    order = [F.desc("weight"), F.asc("origin"), F.asc("destination")]
    top = per_pair.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "origin", "destination", "n_orders", "weight",
    )


def heaviest_orders(shipments: DataFrame, k: int = 100) -> DataFrame:
    """Every order at least as heavy as the ``k``-th heaviest (ties kept).

    The cut is the minimum of a bounded top-k, joined back as one row."""
    weighted = shipments.select(
        "origin", "destination", "duration",
        package_count().alias("n_packages"), order_weight().alias("order_weight"),
    )
    cut = (
        weighted.select("order_weight")
        .orderBy(F.desc("order_weight"))
        .limit(k)
        .agg(F.min("order_weight").alias("_cut"))
    )
    return (
        weighted.crossJoin(F.broadcast(cut))
        .where(F.col("order_weight") >= F.col("_cut"))
        .drop("_cut")
    )


def order_weight_histogram(shipments: DataFrame, bucket: int = 10) -> DataFrame:
    """Orders per weight bucket ``[low, low + bucket)``."""
    low = (order_weight() - F.pmod(order_weight(), F.lit(bucket))).cast("bigint")
    return shipments.groupBy(low.alias("bucket_low")).agg(F.count(F.lit(1)).alias("n_orders"))


def package_size_mix(shipments: DataFrame) -> DataFrame:
    """Packages and weight per standard kind ('other' for the rest).

    Packages are exploded so the kind test runs in generated code; the
    aggregate is partial per task, so only one row per kind and task is
    shuffled."""
    packages = shipments.select(F.explode("packages").alias("p"))
    return packages.groupBy(package_kind(F.col("p")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n_packages"),
        F.coalesce(F.try_sum("p.weight"), _zero()).cast("bigint").alias("total_weight"),
    )


def requirement_flows(shipments: DataFrame) -> DataFrame:
    """Orders and weight per normalized requirement tag (trimmed, lower
    case, counted once per order)."""
    tagged = shipments.select(
        F.explode(normalized_tags("requirements")).alias("tag"), order_weight().alias("w")
    )
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_orders"), F.try_sum("w").alias("total_weight")
    )


def repeated_orders(shipments: DataFrame) -> DataFrame:
    """Orders occurring more than once as identical rows, with the number of
    copies.  Grouping uses whole-value equality of the nested columns, with
    NULL matching NULL.

    Hashes are counted first, so that tasks hold whole rows only of orders whose hash repeats."""
    hashed = shipments.select(*ORDER_COLUMNS, F.xxhash64(*ORDER_COLUMNS).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def sample_orders(ds: Dataset, n: int = 2, seed: int = 42) -> DataFrame:
    """``n`` orders drawn without replacement, with their regions.

    Rows are ranked by two seeded hashes of their values, then by the values
    (hashes skip NULLs, so a NULL and an empty list can tie), so the same seed gives the same rows under any
    partitioning; identical rows may both be drawn, as separate orders."""
    cols = [F.col(c) for c in ORDER_COLUMNS]
    drawn = (
        ds.shipments.select(
            *ORDER_COLUMNS,
            row_hash(seed, *cols).alias("_h1"),
            row_hash(seed + 1, *cols).alias("_h2"),
        )
        .orderBy("_h1", "_h2", *cols)
        .limit(n)
        .drop("_h1", "_h2")
    )
    # Only the lookup rows of the drawn codes (at most 2n) are joined back.
    lookup = ds.lookup.table
    codes = drawn.select(F.col("origin").alias("location")).unionByName(
        drawn.select(F.col("destination").alias("location"))
    )
    needed = lookup.join(F.broadcast(codes.distinct()), "location", "left_semi")
    origin = needed.select(F.col("location").alias("origin"), F.col("region").alias("origin_region"))
    dest = needed.select(F.col("location").alias("destination"), F.col("region").alias("dest_region"))
    return (
        drawn.join(F.broadcast(origin), "origin", "left")
        .join(F.broadcast(dest), "destination", "left")
        .select(*ORDER_COLUMNS, "origin_region", "dest_region")
    )
