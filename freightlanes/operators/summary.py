"""The dataset summary: counts of locations, regions, orders and packages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.orders import package_count

SUMMARY_LABELS = [
    ("n_locations", "Number of locations"),
    ("n_regions", "Number of regions"),
    ("n_orders", "Number of orders"),
    ("n_packages", "Number of packages"),
]


def dataset_summary(regions: DataFrame, locations: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row of four counts; repeats and bad rows count, empty tables give 0.

    Three one-row aggregates joined by broadcast nested-loop joins; counting
    a Parquet table reads only its footers."""
    n_loc = locations.agg(F.count(F.lit(1)).alias("n_locations"))
    n_reg = regions.agg(F.count(F.lit(1)).alias("n_regions"))
    orders = shipments.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum(package_count().cast("bigint")), F.lit(0).cast("bigint")).alias("n_packages"),
    )
    return n_loc.crossJoin(n_reg).crossJoin(orders)


def summary_lines(summary: DataFrame) -> DataFrame:
    """The four counts as labelled lines at positions 1 to 4."""
    lines = F.array(
        *[F.format_string(f"{label}: %d", F.col(col)) for col, label in SUMMARY_LABELS]
    )
    return summary.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "line"
    )
