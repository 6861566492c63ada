"""Days on which a lane's daily weight moved to a new level and stayed there."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.operators.lookup import RegionLookup
from freightlanes.operators.trends import LANE, daily_lane_series


def level_starts(weights: list[int], min_days: int, k: int) -> list[int]:
    """Positions at which a new run starts when ``weights`` are cut into runs of at least ``min_days`` so that the squared
    differences from the means of the runs, plus ``k`` variances of the whole series per cut, are least.

    Of equal costs the fewest runs win, then the earlier first difference between the cuts.

    The sum of all squares is the same for every cut, so the best cuts have the largest sum of ``total^2 / length`` over
    their runs, less the price of the cuts.  Both are multiplied by a common denominator: Python's whole numbers have no
    rounding error."""
    n = len(weights)
    if n < 2 * min_days:
        return []
    sums = [0]
    for w in weights:
        sums.append(sums[-1] + w)
    scale = math.lcm(n * n, *range(min_days, n + 1))
    share = [0] + [scale // length if length >= min_days else 0 for length in range(1, n + 1)]
    price = k * (n * sum(w * w for w in weights) - sums[n] ** 2) * (scale // (n * n))
    # The best way to cut the first `end` days, as (cost, number of cuts, cuts), so that the smallest one wins.
    best: dict[int, tuple[int, int, tuple[int, ...]]] = {}
    for end in range(min_days, n + 1):
        options = [(-(sums[end] ** 2) * share[end], 0, ())]
        for start in range(min_days, end - min_days + 1):
            cost, cuts, places = best[start]
            gain = (sums[end] - sums[start]) ** 2 * share[end - start]
            options.append((cost - gain + price, cuts + 1, (*places, start)))
        best[end] = min(options)
    return list(best[n][2])


def lane_level_shifts(order_lines: DataFrame, lookup: RegionLookup, min_days: int = 3, k: int = 4) -> DataFrame:
    """One row per lasting change of a lane's daily weight: its first day and the mean weights before and after.

    A lane's days are those of :func:`~freightlanes.operators.trends.daily_lane_series`; how they are cut is told by
    :func:`level_starts`.  A lane is one row with a list of days, never its orders."""
    by_day = F.sort_array(F.collect_list(F.struct("day", "weight")))
    lanes = daily_lane_series(order_lines, lookup).groupBy(*LANE).agg(by_day.alias("series"))

    def shifts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for region_a, region_b, days, weights in part.itertuples(index=False):
                weights = [int(w) for w in weights]
                edges = [0, *level_starts(weights, min_days, k), len(weights)]
                means = [sum(weights[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
                found += [
                    (region_a, region_b, days[start], old, new) for start, old, new in zip(edges[1:], means, means[1:])
                ]
            yield pd.DataFrame(found, columns=[*LANE, "day", "old_level", "new_level"])

    return lanes.select(*LANE, "series.day", "series.weight").mapInPandas(
        shifts, "region_a string, region_b string, day date, old_level double, new_level double"
    )
