"""Lane reports computed from a lane-balance table.

The input has one row per lane (``region_a, region_b, forward_weight,
reverse_weight, is_intra``), so it is bounded by the square of the number of
regions, a fixed dimension.  Global bounds are a one-row aggregate joined
back with a broadcast nested-loop join; top-k uses Spark's bounded
``TakeOrderedAndProject``.  Rankings over all lanes use a window without a
partition key, which one task can hold because the lane count is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.operators.ordered import row_numbers, running_sum
DEFAULT_MIN_RATIO = 0.33
DEFAULT_TOP_UNBALANCED = 60
DEFAULT_HIGH_BAND = 0.37
DEFAULT_LOW_BAND = 0.016


def inter_region(lanes: DataFrame) -> DataFrame:
    return lanes.where(F.col("region_a") != F.col("region_b"))


def lane_totals(lanes: DataFrame) -> DataFrame:
    """Inter-region lanes with ``total_weight`` = both directions, NULL if that doesn't fit a bigint."""
    return inter_region(lanes).select(
        "region_a",
        "region_b",
        F.try_add("forward_weight", "reverse_weight").alias("total_weight"),
    )


def _imbalance(lanes: DataFrame) -> DataFrame:
    f, r = F.col("forward_weight"), F.col("reverse_weight")
    imbalance = F.abs(f - r)
    ratio = F.try_divide(imbalance.cast("double"), F.greatest(f, r).cast("double"))
    return inter_region(lanes).select(
        "region_a", "region_b", "forward_weight", "reverse_weight",
        imbalance.alias("imbalance"), ratio.alias("ratio"),
    )


def imbalance_scores(lanes: DataFrame, min_ratio: float = DEFAULT_MIN_RATIO) -> DataFrame:
    """Every inter-region lane with its imbalance, its ratio to the heavier
    direction (NULL when both are 0) and whether the ratio reaches
    ``min_ratio``."""
    return _imbalance(lanes).withColumn(
        "qualifies", F.coalesce(F.col("ratio") >= F.lit(min_ratio), F.lit(False))
    )


def unbalanced_lanes(
    lanes: DataFrame, min_ratio: float = DEFAULT_MIN_RATIO, k: int = DEFAULT_TOP_UNBALANCED
) -> DataFrame:
    """The ``k`` qualifying lanes with the largest absolute imbalance; ties by
    ``region_a, region_b``.  The ratio divides by the heavier direction, so a
    one-way lane always qualifies and an all-zero lane never does."""
    return (
        _imbalance(lanes)
        .where(F.col("ratio") >= F.lit(min_ratio))
        .orderBy(F.desc("imbalance"), "region_a", "region_b")
        .limit(k)
        .drop("ratio")
    )


def lane_bounds(
    lanes: DataFrame, high_band: float = DEFAULT_HIGH_BAND, low_band: float = DEFAULT_LOW_BAND
) -> DataFrame:
    """Minimum, maximum and range of inter-region totals with the two
    thresholds; no row without inter-region lanes."""
    totals = lane_totals(lanes)
    b = totals.agg(
        F.min("total_weight").alias("min_total"), F.max("total_weight").alias("max_total")
    ).where(F.col("min_total").isNotNull())
    lo, hi = F.col("min_total").cast("double"), F.col("max_total").cast("double")
    return b.select(
        "min_total",
        "max_total",
        (F.col("max_total") - F.col("min_total")).alias("total_range"),
        (hi - (hi - lo) * F.lit(high_band)).alias("high_threshold"),
        (lo + (hi - lo) * F.lit(low_band)).alias("low_threshold"),
    )


def _with_bounds(lanes: DataFrame, high_band: float, low_band: float) -> DataFrame:
    bounds = lane_bounds(lanes, high_band, low_band).select("high_threshold", "low_threshold")
    return lane_totals(lanes).crossJoin(F.broadcast(bounds))


def high_traffic_lanes(
    lanes: DataFrame, band: float = DEFAULT_HIGH_BAND
) -> DataFrame:
    """Lanes whose total lies in the top ``band`` of the min-to-max range,
    boundary included."""
    return (
        _with_bounds(lanes, band, DEFAULT_LOW_BAND)
        .where(F.col("total_weight") >= F.col("high_threshold"))
        .select("region_a", "region_b", "total_weight")
    )


def low_traffic_lanes(lanes: DataFrame, band: float = DEFAULT_LOW_BAND) -> DataFrame:
    """Lanes whose total lies in the bottom ``band`` of the range, boundary
    excluded."""
    return (
        _with_bounds(lanes, DEFAULT_HIGH_BAND, band)
        .where(F.col("total_weight") < F.col("low_threshold"))
        .select("region_a", "region_b", "total_weight")
    )


def intra_region_traffic(lanes: DataFrame) -> DataFrame:
    """Weight of the orders whose two ends lie in the same region."""
    return lanes.where(F.col("region_a") == F.col("region_b")).select(
        F.col("region_a").alias("region"), F.col("forward_weight").alias("weight")
    )


def _busiest_first():
    return [F.desc("total_weight"), F.asc("region_a"), F.asc("region_b")]


def ranked_lanes(lanes: DataFrame) -> DataFrame:
    """Inter-region lanes by total, busiest first; distinct ranks."""
    ranked = row_numbers(lane_totals(lanes), _busiest_first(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def cumulative_lane_share(lanes: DataFrame) -> DataFrame:
    """Running total and share of all inter-region weight, busiest first."""
    ranked = ranked_lanes(lanes)
    grand = ranked.agg(F.try_sum("total_weight").alias("_grand"))
    return (
        running_sum(ranked, ["rank"], "total_weight", "cumulative_weight")
        .withColumn("cumulative_weight", F.col("cumulative_weight").cast("bigint"))
        .crossJoin(F.broadcast(grand))
        .withColumn(
            "cumulative_share",
            F.try_divide(F.col("cumulative_weight").cast("double"), F.col("_grand").cast("double")),
        )
        .drop("_grand")
    )


def _partners(lanes: DataFrame) -> DataFrame:
    """Every inter-region lane from both of its ends: ``region, partner, total_weight``."""
    a, b = F.col("region_a"), F.col("region_b")
    ends = F.array(
        F.struct(a.alias("region"), b.alias("partner"), "total_weight"),
        F.struct(b.alias("region"), a.alias("partner"), "total_weight"),
    )
    return lane_totals(lanes).select(F.inline(ends))


def top_partners_per_region(lanes: DataFrame, k: int = 3) -> DataFrame:
    """Each region's ``k`` partners with the largest lane total."""
    w = Window.partitionBy("region").orderBy(F.desc("total_weight"), F.asc("partner"))
    return _partners(lanes).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def preview_lanes(lanes: DataFrame, n: int = 2) -> DataFrame:
    """Any ``n`` lanes; the first by region codes, so it is repeatable."""
    return lanes.orderBy("region_a", "region_b").limit(n)


def relay_advice(lanes: DataFrame, band: float = DEFAULT_LOW_BAND) -> DataFrame:
    """For every nearly idle lane, the third region through which parcels could go on busier lanes.

    A relay is worth the smaller total of its two lanes, which must exceed the lane's own; the best one wins,
    ties going to the smaller region code.  Both columns are NULL for a lane without a relay."""
    quiet = low_traffic_lanes(lanes, band)
    partners = _partners(lanes)
    first = partners.toDF("region_a", "relay", "first_weight")
    second = partners.toDF("region_b", "relay", "second_weight")
    relay_weight = F.least("first_weight", "second_weight")
    best = (
        quiet.join(first, "region_a")
        .join(second, ["region_b", "relay"])
        .where(relay_weight > F.col("total_weight"))
        .groupBy("region_a", "region_b")
        .agg(F.min(F.struct((-relay_weight).alias("rank"), "relay")).alias("best"))
    )
    return quiet.join(best, ["region_a", "region_b"], "left").select(
        "region_a", "region_b", "total_weight", F.col("best.relay").alias("relay"),
        (-F.col("best.rank")).alias("relay_weight"),
    )
