"""Whole jobs: read a dataset, compute, and store the outcome as a result.

Each job writes below a results root with :mod:`freightlanes.sources.results`
(never overwriting an id) and returns the new result id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlanes.functions import lanes as L
from freightlanes.functions.orders import order_weight, package_count, total
from freightlanes.operators import reports
from freightlanes.operators.lanes import lanes_from_routed
from freightlanes.operators.lookup import region_lookup
from freightlanes.operators.quality import classified_lines
from freightlanes.operators.summary import summary_lines
from freightlanes.schema import Dataset
from freightlanes.session import matching_paths
from freightlanes.sources.ingest import parse_order_lines
from freightlanes.sources.results import new_result_id, write_result
from freightlanes.sources.text import export_dataset, read_text_dataset


def summary_from_lines(regions: DataFrame, locations: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The four summary counts, counting good order lines and their packages."""
    good = parse_order_lines(order_lines).where(F.col("order.ok"))
    counts = (
        locations.agg(F.count(F.lit(1)).alias("n_locations"))
        .crossJoin(regions.agg(F.count(F.lit(1)).alias("n_regions")))
        .crossJoin(
            good.agg(
                F.count(F.lit(1)).alias("n_orders"),
                F.coalesce(
                    F.sum(package_count("order.packages").cast("bigint")), F.lit(0).cast("bigint")
                ).alias("n_packages"),
            )
        )
    )
    return summary_lines(counts)


def summary_job(
    regions: DataFrame,
    locations: DataFrame,
    order_lines: DataFrame,
    results_root: str,
    result_id: str | None = None,
) -> str:
    """Count a dataset and store the four labelled lines; returns the id."""
    rid = result_id or new_result_id()
    write_result(summary_from_lines(regions, locations, order_lines), results_root, rid)
    return rid


def text_dataset_job(spark: SparkSession, folder: str, results_root: str, result_id: str | None = None) -> str:
    """Count a dataset folder in the text format and balance its lanes, over all its order parts together.

    Stores the four summary lines under ``<id>-count``, a tab-separated line for each lane under ``<id>-lanes``, both as
    text, and the lines set aside with their reason under ``<id>-rejects``; returns the id.  None of
    the three may exist."""
    rid = result_id or new_result_id()
    if taken := matching_paths(spark, f"{results_root}/{rid}-*"):
        raise FileExistsError(f"result {rid} exists: {taken[0]}")
    ds = read_text_dataset(spark, folder)
    summary = summary_from_lines(ds.regions, ds.locations, ds.order_lines)
    write_result(summary.select("line"), results_root, f"{rid}-count", fmt="text")
    lines = classified_lines(ds.order_lines, ds.lookup)
    lanes = lanes_from_routed(
        lines.where(F.col("reason").isNull()).select(
            "origin_region", "dest_region", order_weight("order.packages").alias("weight")
        )
    )
    fields = ["region_a", "region_b", "forward_weight", "reverse_weight"]
    write_result(lanes.select(F.concat_ws("\t", *fields).alias("line")), results_root, f"{rid}-lanes", fmt="text")
    rejects = lines.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    write_result(rejects, results_root, f"{rid}-rejects")
    return rid


def lane_reports(lanes: DataFrame) -> DataFrame:
    """The unbalanced, high, low and hidden reports as one table ranked
    within each report by value, then by region codes."""
    zero = F.lit(0).cast("bigint")
    unbalanced = reports.unbalanced_lanes(lanes).select(
        F.lit("unbalanced").alias("report"), "region_a", "region_b",
        "forward_weight", "reverse_weight", F.col("imbalance").alias("value"),
    )
    weights = lanes.select("region_a", "region_b", "forward_weight", "reverse_weight")
    high = reports.high_traffic_lanes(lanes).join(weights, ["region_a", "region_b"]).select(
        F.lit("high").alias("report"), "region_a", "region_b",
        "forward_weight", "reverse_weight", F.col("total_weight").alias("value"),
    )
    low = reports.low_traffic_lanes(lanes).join(weights, ["region_a", "region_b"]).select(
        F.lit("low").alias("report"), "region_a", "region_b",
        "forward_weight", "reverse_weight", F.col("total_weight").alias("value"),
    )
    hidden = reports.intra_region_traffic(lanes).select(
        F.lit("hidden").alias("report"), F.col("region").alias("region_a"),
        F.col("region").alias("region_b"), F.col("weight").alias("forward_weight"),
        zero.alias("reverse_weight"), F.col("weight").alias("value"),
    )
    rows = unbalanced.unionByName(high).unionByName(low).unionByName(hidden)
    # Each report is bounded by the number of lanes.
    w = Window.partitionBy("report").orderBy(F.desc("value"), "region_a", "region_b")
    return rows.select(
        "report", F.row_number().over(w).alias("rank"), "region_a", "region_b",
        "forward_weight", "reverse_weight", "value",
    )


class RejectedInput(ValueError):
    """The input has lines the lane reports cannot use."""


def lane_report_job(
    locations: DataFrame,
    order_lines: DataFrame,
    results_root: str,
    result_id: str | None = None,
    on_error: str = "set_aside",
) -> str:
    """Parse and check order lines, set aside bad lines and unknown
    locations, and store the four lane reports plus the set-aside lines
    (under ``<id>`` and ``<id>-rejects``); returns the id.

    With ``on_error="fail"`` the job stores nothing and raises
    :class:`RejectedInput` when any line is malformed or names an unknown
    location."""
    if on_error not in ("set_aside", "fail"):
        raise ValueError(f"on_error must be 'set_aside' or 'fail', not {on_error!r}")
    rid = result_id or new_result_id()
    lookup = region_lookup(locations)
    lines = classified_lines(order_lines, lookup)
    # One pass gives the lane table and the number of set-aside lines per
    # reason: accepted lines group by lane, the others by reason alone.
    accepted = F.col("reason").isNull()
    weight = F.when(accepted, order_weight("order.packages"))
    summary = (
        lines.select(
            F.when(accepted, L.region_a()).alias("region_a"),
            F.when(accepted, L.region_b()).alias("region_b"),
            "reason",
            F.when(accepted & L.is_forward(), weight).alias("_fw"),
            F.when(accepted & ~L.is_forward(), weight).alias("_rw"),
        )
        .groupBy("region_a", "region_b", "reason")
        .agg(
            total(F.coalesce("_fw", F.lit(0))).alias("forward_weight"),
            total(F.coalesce("_rw", F.lit(0))).alias("reverse_weight"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .persist()
    )
    try:
        n_rejected = summary.where(F.col("reason").isNotNull()).agg(F.sum("n_lines")).first()[0] or 0
        if n_rejected and on_error == "fail":
            raise RejectedInput(f"{n_rejected} order lines are malformed or name unknown locations")
        lanes = summary.where(F.col("reason").isNull()).select(
            "region_a", "region_b", "forward_weight", "reverse_weight",
            (F.col("region_a") == F.col("region_b")).alias("is_intra"),
        )
        write_result(lane_reports(lanes), results_root, rid)
        rejects = lines.where(F.col("reason").isNotNull()).select(
            "file_path", "line_no", "line", "reason"
        )
        write_result(rejects, results_root, f"{rid}-rejects")
    finally:
        summary.unpersist()
    return rid


def custom_analysis(
    ds: Dataset,
    analysis: Callable[[Dataset], DataFrame],
    results_root: str,
    result_id: str | None = None,
) -> str:
    """Apply a user's analysis (a function from a dataset to a DataFrame)
    and store its output as a new result; returns the id."""
    rid = result_id or new_result_id()
    write_result(analysis(ds), results_root, rid)
    return rid


def weight_by_duration(ds: Dataset) -> DataFrame:
    """An example user analysis: orders and weight per requested duration."""
    return ds.shipments.groupBy("duration").agg(
        F.count(F.lit(1)).alias("n_orders"), F.try_sum(order_weight()).alias("weight")
    )


def generate_dataset_job(
    spark,
    n_regions: int,
    n_locations: int,
    n_orders: int,
    root: str,
    seed: int = 42,
) -> str:
    """Generate a seeded dataset of the requested size and write it in the
    text format under ``root`` (which must not exist); returns ``root``."""
    from freightlanes.operators.generate import generate_dataset

    export_dataset(generate_dataset(spark, n_regions, n_locations, n_orders, seed), root)
    return root
