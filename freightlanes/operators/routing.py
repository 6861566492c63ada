"""Attaching regions to orders.

Every order is looked up twice in the location-to-region lookup, once for
its origin and once for its destination.  Two physical strategies give the
same rows:

* **Broadcast** when the lookup is known to be small (a row count of the
  locations relation, see :class:`~freightlanes.operators.lookup.RegionLookup`):
  two broadcast hash joins that share one broadcast exchange, so the orders
  are never shuffled for routing.
* **Shuffle join** otherwise.  One location (a hub) may send a large share of
  all orders, so a plain join would put all of its rows in one task.  A code
  is *hot* when it has more rows than an even share of one task.  So there are
  never more hot codes than shuffle partitions, and their lookup rows are
  broadcast.  Rows with a hot code, or with none, have nothing left to find in the
  shuffle join and are spread evenly over its tasks.

Aggregating reports route *additive measures* (:func:`route_measures`): on
the shuffle path the orders are first pre-aggregated per location pair,
which collapses repeated pairs map-side before any join shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.orders import held_sum
from freightlanes.operators.lookup import RegionLookup
from freightlanes.session import shuffle_partitions


def hot_codes(rows: DataFrame, key: str) -> DataFrame:
    """The codes of ``key`` with more rows than an even share of one shuffle task, as ``code``.

    Fewer codes than shuffle partitions can have that many, so the result is safe to broadcast."""
    tasks = shuffle_partitions(rows.sparkSession)
    sizes = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("code")).agg(F.count(F.lit(1)).alias("_size"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return sizes.crossJoin(F.broadcast(total)).where(F.col("_size") * tasks > F.col("_total")).select("code")


def join_region(
    rows: DataFrame, table: DataFrame, key: str, region_col: str, hot: DataFrame | None = None
) -> DataFrame:
    """``rows`` plus the region of the location in ``key``, by a shuffle join with the lookup ``table``.

    Rows whose code is in ``hot`` (a small table of ``code``) get their region from a broadcast.  They and
    the rows without a code take a NULL join key and a bucket of their own.  The bucket depends on the row and its
    partition, so equal rows of different partitions part, and a retried task deals its rows the same way."""
    columns = rows.columns
    regions = table.select(F.col("location").alias("_code"), F.col("region").alias("_region"))
    settled = F.col(key).isNull()
    found = F.col("_region")
    marked = rows
    if hot is not None:
        near = hot.join(regions, hot["code"] == regions["_code"], "left").select(
            F.col("code").alias("_hot"), F.col("_region").alias("_hot_region")
        )
        marked = rows.join(F.broadcast(near), F.col(key) == F.col("_hot"), "left")
        settled = settled | F.col("_hot").isNotNull()
        found = F.coalesce("_hot_region", "_region")
    own_bucket = F.xxhash64(*[F.col(c) for c in columns], F.spark_partition_id())
    keyed = marked.withColumns({
        "_code": F.when(~settled, F.col(key)),
        "_bucket": F.when(settled, own_bucket).otherwise(F.xxhash64(key)),
    })
    side = regions.withColumn("_bucket", F.xxhash64("_code"))
    return keyed.join(side, ["_code", "_bucket"], "left").select(*columns, found.alias(region_col))


def attach_regions(
    orders: DataFrame,
    lookup: RegionLookup,
    origin: str = "origin",
    destination: str = "destination",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """``orders`` plus ``origin_region`` and ``dest_region`` (NULL when that
    end has no region).  No row is lost or repeated.

    On the shuffle path the hot codes of each end are counted on ``key_source``
    (default ``orders``), from a scan of its one key column with map-side counting."""
    routed = orders
    for key, region_col in ((origin, "origin_region"), (destination, "dest_region")):
        if lookup.broadcastable:
            side = lookup.table.select(F.col("location").alias(key), F.col("region").alias(region_col))
            routed = routed.join(F.broadcast(side), key, "left")
        else:
            hot = hot_codes(orders if key_source is None else key_source, key)
            routed = join_region(routed, lookup.table, key, region_col, hot)
    return routed.select(*orders.columns, "origin_region", "dest_region")


def route_measures(
    orders: DataFrame,
    lookup: RegionLookup,
    measures: dict[str, Column],
    keep_unrouted: bool = False,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Additive per-order measures with the regions of both ends.

    Returns ``origin, destination, origin_region, dest_region`` and one
    column per measure.  A row stands for one order (broadcast path) or for
    all orders of one location pair (shuffle path); either way callers sum
    the measures.  Orders with an end lacking a region are dropped unless
    ``keep_unrouted``.
    """
    rows = orders.select(
        "origin", "destination", *keys, *[expr.alias(name) for name, expr in measures.items()]
    )
    if not lookup.broadcastable:
        rows = rows.groupBy("origin", "destination", *keys).agg(
            *[held_sum(name).alias(name) for name in measures]
        )
    routed = attach_regions(rows, lookup)
    if not keep_unrouted:
        routed = routed.where(F.col("origin_region").isNotNull() & F.col("dest_region").isNotNull())
    return routed
