"""Connected components: inside one task with numpy, and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.llm.storage import stored


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of ``a[i]`` and ``b[i]`` for every i.

    ``parent`` maps each item straight to the smallest item of its component,
    and so does the result.
    """
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        if not len(a):
            break
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent = above
    return parent


def _linked_to_smallest(links: DataFrame, keep_all: bool) -> DataFrame:
    """One contraction step over ``(node, other)`` rows: every ``other`` (with
    ``keep_all``: also the node itself) is linked to the smallest of the group."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.withColumn("low", F.least("low", "node"))
    joined = links.join(smallest, "node")
    if keep_all:
        moved = joined.select(F.col("other").alias("node"), F.col("low").alias("other"))
        own = smallest.select("node", F.col("low").alias("other"))
        return moved.unionByName(own).where("node <> other").distinct()
    return (
        joined.where("other > node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(node, other)`` that is not
    the smallest of its component; ``component`` is that smallest node.

    Each round links larger neighbours, then smaller ones, to the smallest
    node in sight.  That keeps the components and never adds links, so a node
    with very many links costs no more than those links.  It ends when
    nothing changes; the number of rounds grows with the logarithm of the
    longest chain.  Each round is stored, so a lost executor costs one round.
    """
    ordered = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    now = stored(ordered.distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if tuple(seen) == state or seen[0] == 0:
            return now.select("node", F.col("other").alias("component"))
        state = tuple(seen)
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _linked_to_smallest(both, keep_all=False)
        now = stored(_linked_to_smallest(large, keep_all=True), "links")
