"""Moving spare capacity from regions that receive more than they send to regions that send more.

Spark computes the imbalance of every region and the hops between regions from the orders.  What is left
has one row per pair of a spare and a lacking region, whatever the number of orders.  Each group of connected regions is
balanced on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.operators.graph import region_components, region_hop_distances
from freightlanes.operators.regions import region_flows
from freightlanes.schema import Dataset
from freightlanes.session import checkpointed


def cheapest_moves(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The amounts from each supplier to each taker that use up ``supply``, meet ``demand`` and cost least.

    Goods go along the cheapest way that is left, which may also take back earlier moves.  Both totals must be equal.
    """
    supply, demand = supply.copy(), demand.copy()
    moved = np.zeros(cost.shape, np.int64)
    far = int(cost.sum()) + 1
    while supply.any():
        at_supply, at_demand = np.where(supply > 0, 0, far), np.full(len(demand), far)
        from_supply, from_demand = np.zeros(len(demand), int), np.full(len(supply), -1)
        while True:
            way = at_supply[:, None] + cost
            closer = way.min(axis=0) < at_demand
            at_demand[closer], from_supply[closer] = way.min(axis=0)[closer], way.argmin(axis=0)[closer]
            back = np.where(moved > 0, at_demand[None, :] - cost, far)
            better = back.min(axis=1) < at_supply
            if not better.any():
                break
            at_supply[better], from_demand[better] = back.min(axis=1)[better], back.argmin(axis=1)[better]
        taker = int(np.where(demand > 0, at_demand, far + 1).argmin())
        steps, column = [], taker
        while column >= 0:
            row = from_supply[column]
            steps.append((row, column))
            column = from_demand[row]
            if column >= 0:
                steps.append((row, column))
        amount = min([supply[row], demand[taker], *(moved[step] for step in steps[1::2])])
        for i, step in enumerate(steps):
            moved[step] += amount if i % 2 == 0 else -amount
        supply[row] -= amount
        demand[taker] -= amount
    return moved


def _balanced(pairs: pd.DataFrame) -> pd.DataFrame:
    """The moves within one group of connected regions."""
    hops = pairs.pivot(index="from_region", columns="to_region", values="hops").sort_index()
    supply = pairs.groupby("from_region")["spare"].first().sort_index().to_numpy()
    demand = pairs.groupby("to_region")["lacking"].first().sort_index().to_numpy()
    moved = cheapest_moves(supply, demand, hops.to_numpy(np.int64))
    row, column = np.nonzero(moved)
    return pd.DataFrame({
        "from_region": hops.index[row], "to_region": hops.columns[column], "weight": moved[row, column],
        "hops": hops.to_numpy()[row, column].astype(np.int32),
    })


def capacity_moves(ds: Dataset) -> DataFrame:
    """Moves ``(from_region, to_region, weight, hops)`` that even out all regions with the least ``weight * hops`` in total.

    A region that receives more than it sends has the difference to spare; one that sends more lacks it.  ``hops`` is the
    fewest inter-region lanes between the two, each usable both ways.  Regions whose totals don't fit a bigint take no part.
    """
    net = checkpointed(region_flows(ds).where("net_weight <> 0").select("region", "net_weight"))
    spare = net.where("net_weight < 0").select(F.col("region").alias("from_region"), (-F.col("net_weight")).alias("spare"))
    lacking = net.where("net_weight > 0").select(F.col("region").alias("to_region"), F.col("net_weight").alias("lacking"))
    distance = region_hop_distances(ds, both_ways=True).select(F.col("source").alias("from_region"), F.col("target").alias("to_region"), "hops")
    group = region_components(ds).select(F.col("region").alias("from_region"), "component")
    pairs = distance.join(spare, "from_region").join(lacking, "to_region").join(group, "from_region")
    return pairs.groupBy("component").applyInPandas(_balanced, "from_region string, to_region string, weight long, hops int")
