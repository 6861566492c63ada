"""The location-to-region lookup and checks of the dimension relations.

A location's region comes from its locations line with the largest
``line_no`` whose region is not NULL.  Codes are compared exactly: case,
white space and accents all count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.lines import CODE_PATTERN
from freightlanes.schema import DEFAULT_BROADCAST_MAX_ROWS


def location_lookup(locations: DataFrame) -> DataFrame:
    """One row per location code with a non-NULL region: the region and
    ``line_no`` of its latest such line.

    One hash aggregate with a partial (map-side) step; ``max`` of a
    ``(line_no, region)`` struct picks the latest line deterministically, and
    exact repeated lines change nothing.
    """
    latest = (
        locations.where(F.col("region").isNotNull() & F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.max(F.struct("line_no", "region")).alias("latest"))
    )
    return latest.select(
        "location",
        F.col("latest.region").alias("region"),
        F.col("latest.line_no").alias("line_no"),
    )


@dataclass
class RegionLookup:
    """The lookup table plus whether it is small enough to broadcast.

    ``broadcastable`` is decided from the row count of the locations
    relation, an upper bound of the lookup size.  Counting a Parquet scan
    decodes no column data, and every task counts its own split, so the
    check stays cheap and distributed at any size.
    """

    table: DataFrame
    broadcastable: bool


def region_lookup(
    locations: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> RegionLookup:
    rows = locations.count()
    return RegionLookup(location_lookup(locations), rows <= broadcast_max_rows)


def conflicting_locations(locations: DataFrame) -> DataFrame:
    """Locations listed in at least two distinct regions, with the first and
    the final (in force) region by ``line_no``."""
    listed = locations.where(F.col("region").isNotNull())
    return (
        listed.groupBy("location")
        .agg(
            F.count("*").alias("n_lines"),
            F.countDistinct("region").alias("n_regions"),
            F.min(F.struct("line_no", "region")).alias("first"),
            F.max(F.struct("line_no", "region")).alias("final"),
        )
        .where(F.col("n_regions") >= 2)
        .select(
            "location",
            "n_lines",
            "n_regions",
            F.col("first.region").alias("first_region"),
            F.col("final.region").alias("final_region"),
        )
    )


def rejected_locations(locations: DataFrame, regions: DataFrame) -> DataFrame:
    """Location lines that cannot serve as a lookup entry or that name a
    region missing from the region list, with the first reason that applies:
    ``no_region``, ``bad_code`` or ``unlisted_region``.

    The distinct listed codes form the build side of the match; Spark
    broadcasts them when its size statistics allow.
    """
    listed = regions.select(F.col("region").alias("_listed")).distinct()
    checked = locations.join(listed, locations["region"] == listed["_listed"], "left")
    reason = (
        F.when(F.col("region").isNull(), "no_region")
        .when(~F.coalesce(F.col("location").rlike(CODE_PATTERN), F.lit(False)), "bad_code")
        .when(F.col("_listed").isNull(), "unlisted_region")
    )
    return (
        checked.select("location", "region", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def region_coverage(regions: DataFrame, locations: DataFrame) -> DataFrame:
    """Per code that is listed or used by a location: how often it is
    listed and how many distinct locations it holds."""
    listed = regions.groupBy("region").agg(F.count("*").alias("n_listed"))
    used = (
        location_lookup(locations)
        .groupBy("region")
        .agg(F.count("*").alias("n_locations"))
    )
    return (
        listed.join(used, "region", "full")
        .select(
            "region",
            F.coalesce("n_listed", F.lit(0)).cast("bigint").alias("n_listed"),
            F.coalesce("n_locations", F.lit(0)).cast("bigint").alias("n_locations"),
        )
    )
