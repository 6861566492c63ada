"""Region-level views of the routed traffic.

Like the lane aggregates, these start from additive routed measures, so
only partial aggregates (one row per route and task) are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.functions.orders import order_weight, total
from freightlanes.operators.routing import route_measures
from freightlanes.schema import Dataset
from freightlanes.session import checkpointed

def _one():
    return F.lit(1).cast("bigint")


def _routes(ds: Dataset, **measures) -> DataFrame:
    """Per directed region pair: the sums of the given measures."""
    routed = route_measures(ds.shipments, ds.lookup, measures)
    return routed.groupBy("origin_region", "dest_region").agg(
        *[F.try_sum(name).cast("bigint").alias(name) for name in measures]
    )


def region_flows(ds: Dataset) -> DataFrame:
    """Per region: weight sent to and received from other regions, weight
    kept inside, and the net flow (sent - received)."""
    routes = _routes(ds, weight=order_weight())
    inter = F.col("origin_region") != F.col("dest_region")
    zero = F.lit(0).cast("bigint")
    ends = routes.select(
        F.col("origin_region").alias("region"),
        F.when(inter, F.col("weight")).otherwise(zero).alias("sent"),
        zero.alias("received"),
        F.when(inter, zero).otherwise(F.col("weight")).alias("internal"),
    ).unionByName(
        routes.where(inter).select(
            F.col("dest_region").alias("region"),
            zero.alias("sent"),
            F.col("weight").alias("received"),
            zero.alias("internal"),
        )
    )
    return ends.groupBy("region").agg(
        F.try_sum("sent").alias("sent_weight"),
        F.try_sum("received").alias("received_weight"),
        F.try_sum("internal").alias("internal_weight"),
        F.try_subtract(F.try_sum("sent"), F.try_sum("received")).alias("net_weight"),
    )


def region_degree(ds: Dataset) -> DataFrame:
    """Per region: distinct other regions it sends to, receives from, and
    trades with in either direction."""
    routes = _routes(ds, n=_one())
    inter = F.col("origin_region") != F.col("dest_region")
    ends = routes.select(
        F.col("origin_region").alias("region"),
        F.when(inter, F.col("dest_region")).alias("out_to"),
        F.lit(None).cast("string").alias("in_from"),
    ).unionByName(
        routes.select(
            F.col("dest_region").alias("region"),
            F.lit(None).cast("string").alias("out_to"),
            F.when(inter, F.col("origin_region")).alias("in_from"),
        )
    )
    return ends.groupBy("region").agg(
        F.countDistinct("out_to").alias("n_out"),
        F.countDistinct("in_from").alias("n_in"),
        F.size(
            F.array_distinct(
                F.array_union(
                    F.collect_set("out_to"), F.collect_set("in_from")
                )
            )
        ).cast("bigint").alias("n_partners"),
    )


def inter_region_share(ds: Dataset) -> DataFrame:
    """Weight crossing region borders, staying inside, or unroutable, and the
    crossing share of the routed weight."""
    routed = route_measures(
        ds.shipments, ds.lookup, {"weight": order_weight()}, keep_unrouted=True
    )
    routed_ok = F.col("origin_region").isNotNull() & F.col("dest_region").isNotNull()
    inter = routed_ok & (F.col("origin_region") != F.col("dest_region"))
    intra = routed_ok & (F.col("origin_region") == F.col("dest_region"))
    zero = F.lit(0).cast("bigint")
    totals = routed.agg(
        F.coalesce(F.try_sum(F.when(inter, F.col("weight"))), zero).alias("inter_weight"),
        F.coalesce(F.try_sum(F.when(intra, F.col("weight"))), zero).alias("intra_weight"),
        F.coalesce(F.try_sum(F.when(~routed_ok, F.col("weight"))), zero).alias("unrouted_weight"),
    )
    return totals.withColumn(
        "inter_share",
        F.try_divide(
            F.col("inter_weight").cast("double"),
            (F.col("inter_weight").cast("double") + F.col("intra_weight").cast("double")),
        ),
    )


def duration_by_route(ds: Dataset) -> DataFrame:
    """Per route: orders, orders with a duration, the mean requested
    duration and the weight."""
    d = F.col("duration")
    routes = _routes(
        ds,
        n_orders=_one(),
        n_with_duration=F.when(d.isNotNull(), _one()).otherwise(F.lit(0).cast("bigint")),
        sum_duration=F.coalesce(d, F.lit(0).cast("bigint")),
        weight=order_weight(),
    )
    return routes.select(
        "origin_region",
        "dest_region",
        "n_orders",
        "n_with_duration",
        F.try_divide(F.col("sum_duration").cast("double"), F.col("n_with_duration").cast("double"))
        .alias("mean_duration"),
        "weight",
    )


def traffic_rollup(ds: Dataset) -> DataFrame:
    """Orders and weight per route, per origin region and overall.

    Routes and origins come from one ROLLUP over the route aggregate; the
    overall row is a global aggregate, so it exists (with zeros) even
    when no order is routed."""
    routes = _routes(ds, n_orders=_one(), weight=order_weight())
    rolled = (
        routes.rollup("origin_region", "dest_region")
        .agg(
            F.sum("n_orders").cast("bigint").alias("n_orders"),
            total("weight").alias("weight"),
            F.grouping_id().alias("_level"),
        )
        .where(F.col("_level") < 3)
    )
    level = F.when(F.col("_level") == 0, "route").otherwise("origin")
    zero = F.lit(0).cast("bigint")
    overall = routes.agg(
        F.coalesce(F.sum("n_orders"), zero).cast("bigint").alias("n_orders"),
        F.coalesce(F.try_sum("weight"), zero).cast("bigint").alias("weight"),
    ).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("origin_region"),
        F.lit(None).cast("string").alias("dest_region"),
        "n_orders",
        "weight",
    )
    return rolled.select(
        level.alias("level"), "origin_region", "dest_region", "n_orders", "weight"
    ).unionByName(overall)


def route_rank_within_origin(ds: Dataset) -> DataFrame:
    """Each origin region's destinations ranked by weight, with their share
    of the origin's total.  Window groups hold one row per destination
    region, so they are bounded by the region count."""
    routes = _routes(ds, weight=order_weight())
    by_origin = Window.partitionBy("origin_region")
    ranked = Window.partitionBy("origin_region").orderBy(F.desc("weight"), F.asc("dest_region"))
    return routes.select(
        "origin_region",
        "dest_region",
        "weight",
        F.row_number().over(ranked).alias("rank"),
        F.try_divide(
            F.col("weight").cast("double"), F.sum(F.col("weight").cast("double")).over(by_origin)
        ).alias("share"),
    )


def route_matrix_wide(ds: Dataset) -> DataFrame:
    """The route matrix with one row per origin region and one column per
    destination region (0 where no order goes).

    The destination codes become column names, so they are gathered first
    (a distinct over the bounded region list) and passed to ``pivot``."""
    routes = checkpointed(_routes(ds, weight=order_weight()))
    dests = [r[0] for r in routes.select("dest_region").distinct().orderBy("dest_region").collect()]
    wide = routes.groupBy("origin_region").pivot("dest_region", dests).agg(F.try_sum("weight"))
    # Codes that differ only in case would clash as column names, so the
    # pivot output is renamed by position first.
    names = _unique_names(dests)
    wide = wide.toDF("origin_region", *names)
    return wide.select(
        "origin_region", *[F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n) for n in names]
    )


def _unique_names(codes: list[str]) -> list[str]:
    """Column names for codes: the code itself, suffixed where it would
    clash (compared case-insensitively) with an earlier one."""
    seen, names = set(), []
    for code in codes:
        name, k = code, 1
        while name.lower() in seen:
            k += 1
            name = f"{code}_{k}"
        seen.add(name.lower())
        names.append(name)
    return names


def approx_distinct_destinations(ds: Dataset, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct destination codes reached from each origin
    region, with HyperLogLog++ (relative standard deviation ``rsd``)."""
    routed = route_measures(ds.shipments, ds.lookup, {"n": _one()})
    return routed.groupBy("origin_region").agg(
        F.approx_count_distinct("destination", rsd).cast("bigint").alias("n_destinations")
    )
