"""Graph views of the region network.

Vertices are the regions that are an end of a routed order; edges come from
the route aggregate (one row per directed region pair), so the graph size
depends on the region dimension, not on the number of orders.  Every
algorithm is an iterative DataFrame job: each round is a join plus an
aggregate, and its small result is stored with a reliable ``checkpoint()``,
which cuts the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.functions.orders import held_sum, order_weight
from freightlanes.operators.routing import route_measures
from freightlanes.schema import Dataset
from freightlanes.session import checkpointed

def route_edges(ds: Dataset) -> DataFrame:
    """``src, dst, weight, n_orders`` per directed region pair."""
    routed = route_measures(
        ds.shipments, ds.lookup, {"weight": order_weight(), "n": F.lit(1).cast("bigint")}
    )
    return routed.groupBy(
        F.col("origin_region").alias("src"), F.col("dest_region").alias("dst")
    ).agg(held_sum("weight").alias("weight"), F.sum("n").alias("n_orders"))


def _vertices(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("region"))
        .unionByName(edges.select(F.col("dst").alias("region")))
        .distinct()
    )


def region_components(ds: Dataset) -> DataFrame:
    """Each region with the smallest region code reachable from it over
    inter-region traffic in either direction (label propagation).

    Every vertex carries a self-loop, so one join plus one aggregate per
    round keeps each label and takes the smallest offer; each round
    references the previous labels once, and rounds are bounded by the
    graph diameter."""
    edges = checkpointed(route_edges(ds).select("src", "dst"))
    vertices = _vertices(edges)
    both_ways = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = checkpointed(both_ways.unionByName(vertices.select(F.col("region").alias("src"), F.col("region").alias("dst"))).distinct())
    labels = vertices.select("region", F.col("region").alias("component"))
    while True:
        new = checkpointed(
            undirected.join(labels, undirected["src"] == labels["region"])
            .groupBy(F.col("dst").alias("region"))
            .agg(F.min("component").alias("component"))
        )
        changed = (
            new.join(labels.withColumnRenamed("component", "_old"), "region")
            .where(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    return labels


def region_hop_distances(ds: Dataset, both_ways: bool = False) -> DataFrame:
    """Fewest hops from each region to each region reachable over used
    routes (breadth-first from all sources at once); rounds are bounded by
    the graph diameter.  With ``both_ways`` a route serves in either direction."""
    edges = checkpointed(route_edges(ds).where(F.col("src") != F.col("dst")).select("src", "dst"))
    if both_ways:
        edges = checkpointed(edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    frontier = edges.select(F.col("src").alias("source"), F.col("dst").alias("target"), F.lit(1).alias("hops"))
    known = frontier
    for hops in count(2):
        step = checkpointed(
            frontier.join(edges, frontier["target"] == edges["src"])
            .select("source", F.col("dst").alias("target"))
            .where(F.col("source") != F.col("target"))
            .distinct()
            .join(known.select("source", "target"), ["source", "target"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        if step.limit(1).count() == 0:
            break
        known = checkpointed(known.unionByName(step))
        frontier = step
    return known.select("source", "target", F.col("hops").cast("int").alias("hops"))


def region_pagerank(
    ds: Dataset,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    rounds_per_block: int = 10,
) -> DataFrame:
    """PageRank over shipped weight: edge probabilities proportional to
    weight, uniform teleport, and rank of vertices without outgoing weight
    spread over all vertices.  Power iteration until no rank moves by more
    than ``tolerance`` over a block of rounds; ranks sum to 1.

    Each round is one join and one aggregate and references the previous
    ranks once, so a block of rounds is one linear plan, checkpointed at its
    end.  The rank held by vertices without outgoing weight is one minus the
    rank passed along edges, taken with a window over the vertex set (one
    row per region, bounded by the region dimension)."""
    edges = checkpointed(route_edges(ds))
    vertices = checkpointed(_vertices(edges))
    n = vertices.count()
    weighted = edges.where((F.col("src") != F.col("dst")) & (F.col("weight") > 0))
    out_weight = weighted.groupBy("src").agg(F.sum(F.col("weight").cast("double")).alias("_out"))
    links = checkpointed(
        weighted.join(out_weight, "src")
        .select("src", "dst", (F.col("weight").cast("double") / F.col("_out")).alias("p"))
    )
    everything = Window.partitionBy()

    def step(ranks: DataFrame) -> DataFrame:
        received = (
            ranks.join(links, ranks["region"] == links["src"])
            .groupBy(F.col("dst").alias("region"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        passed = vertices.join(received, "region", "left").withColumn(
            "_in", F.coalesce("_in", F.lit(0.0))
        )
        dangling = F.lit(1.0) - F.sum("_in").over(everything)
        return passed.select(
            "region",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.col("_in") + dangling / F.lit(n))
            ).alias("rank"),
        )

    ranks = vertices.select("region", F.lit(1.0 / max(1, n)).alias("rank"))
    while n:
        new = ranks
        for _ in range(rounds_per_block):
            new = step(new)
        new = checkpointed(new)
        moved = (
            new.join(ranks.withColumnRenamed("rank", "_old"), "region")
            .agg(F.max(F.abs(F.col("rank") - F.col("_old"))).alias("d"))
            .first()["d"]
        )
        ranks = new
        if moved is not None and moved < tolerance:
            break
    return ranks
