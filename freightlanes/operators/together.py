"""Handling tags and package kinds that go together in orders."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.orders import normalized_tags, package_kind
from freightlanes.session import scratch_path

ITEM_SETS = "items array<string>, n_orders bigint, lift double"


def order_items():
    """The different items of an order: ``tag:`` with each handling tag and ``kind:`` with each kind of its packages."""
    tags = F.transform(normalized_tags("requirements"), lambda t: F.concat(F.lit("tag:"), t))
    kinds = F.transform("packages", lambda p: F.concat(F.lit("kind:"), package_kind(p)))
    return F.array_distinct(F.concat(F.array_compact(tags), F.coalesce(kinds, F.array().cast("array<string>"))))


def tag_kind_sets(shipments: DataFrame, min_share: str = "0.001") -> DataFrame:
    """Sets of two or more items that at least ``min_share`` of all orders hold in full, with their lift: how many times
    more often they go together than if they were independent.

    ``min_share`` is a decimal number in text, so that equality counts exactly.  Orders with the same items are counted
    together.  Sets then grow by one item at a time, in ascending order, and only those that enough orders hold grow on."""
    spark = shipments.sparkSession
    baskets = _stored(shipments.groupBy(F.sort_array(order_items()).alias("rest")).agg(F.count(F.lit(1)).alias("n")))
    n_all = baskets.agg(F.sum("n")).first()[0] or 0
    least = max(1, int(-(-Fraction(min_share) * n_all // 1)))
    single = _stored(
        baskets.select(F.explode("rest").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    )
    # One row; at most 1 / min_share times the items of an order.
    shares = single.agg(
        F.collect_list("item").alias("frequent"),
        F.map_from_entries(F.collect_list(F.struct("item", (F.col("n") / n_all).alias("share")))).alias("shares"),
    )
    # Each row is a set, the items after it in the orders that hold it, and the number of these orders.
    held = baskets.crossJoin(F.broadcast(shares)).select(
        F.array().cast("array<string>").alias("items"), F.array_intersect("rest", "frequent").alias("rest"), "n"
    )
    held, found = _grown(held), []
    while True:
        held = _stored(_grown(held))
        frequent = _stored(held.groupBy("items").agg(F.sum("n").alias("n_orders")).where(F.col("n_orders") >= least))
        if frequent.isEmpty():
            break
        found.append(frequent)
        held = held.join(F.broadcast(frequent), "items", "left_semi")
    if not found:
        return spark.createDataFrame([], ITEM_SETS)
    expected = F.aggregate("items", F.lit(1.0), lambda p, item: p * F.col("shares")[item])
    return (
        reduce(DataFrame.unionByName, found)
        .crossJoin(F.broadcast(shares))
        .select("items", "n_orders", (F.col("n_orders") / n_all / expected).alias("lift"))
    )


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the session's checkpoint folder, in as few files as its size needs."""
    path = scratch_path(df.sparkSession, "item-sets")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _grown(held: DataFrame) -> DataFrame:
    """Each set with each one of the items after it."""
    each = held.select("items", "rest", "n", F.posexplode("rest").alias("place", "item"))
    after = F.slice("rest", F.col("place") + 2, F.size("rest"))
    return each.groupBy(F.concat("items", F.array("item")).alias("items"), after.alias("rest")).agg(F.sum("n").alias("n"))
