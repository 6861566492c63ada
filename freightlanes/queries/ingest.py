"""Queries over raw order lines, and whole jobs that store results.

Jobs that write (ingest, export, results) do so below the session's shared
checkpoint folder (``spark.checkpoint.dir``), in a fresh folder per call,
and return what they stored, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from freightlanes.operators import lanes as lane_ops
from freightlanes.operators import history, levels, quality, trends, vehicles
from freightlanes.operators.lookup import region_lookup
from freightlanes.operators.summary import dataset_summary, summary_lines
from freightlanes.plans import jobs
from freightlanes.schema import LOCATIONS, ORDER_LINES, REGIONS
from freightlanes.session import scratch_path
from freightlanes.sources import daily_weights, results, stored, text
from freightlanes.sources.ingest import read_ingested, write_ingested
from freightlanes.sources.tables import load_dataset, read_table, spread, table_path


def _order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed order lines, read with their declared schema."""
    return spread(spark.read.schema(ORDER_LINES).parquet(table_path(root, "order_lines")))


def _locations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOCATIONS).parquet(table_path(root, "locations"))


def _regions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REGIONS).parquet(table_path(root, "regions"))


def ingest_order_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse the order lines, store typed orders and the quarantine, and
    return the stored typed orders."""
    out = scratch_path(spark, "ingest")
    write_ingested(_order_lines(spark, root), out)
    accepted, _ = read_ingested(spark, out)
    return accepted


def rejected_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store the quarantine of bad lines and unknown locations and return it."""
    rejects = quality.rejected_orders(_order_lines(spark, root), region_lookup(_locations(spark, root)))
    out = scratch_path(spark, "rejected-orders")
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def daily_lane_balance(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_lane_balance(_order_lines(spark, root), region_lookup(_locations(spark, root)))


def late_file_impact(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_file_impact(_order_lines(spark, root), region_lookup(_locations(spark, root)))


def file_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_ingest_audit(_order_lines(spark, root), region_lookup(_locations(spark, root)))


def unknown_location_weight_by_file(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_location_weight_by_file(_order_lines(spark, root), region_lookup(_locations(spark, root)))


def lane_balance_as_landed(spark: SparkSession, root: str) -> DataFrame:
    return history.lane_balance_as_landed(_order_lines(spark, root), read_table(spark, root, "location_changes"))


def lane_weight_jumps(spark: SparkSession, root: str) -> DataFrame:
    return trends.lane_weight_jumps(_order_lines(spark, root), region_lookup(_locations(spark, root)))


def lane_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return levels.lane_level_shifts(_order_lines(spark, root), region_lookup(_locations(spark, root)))


def lane_weight_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries of all landed orders and ask them for two weeks of March 2026."""
    store = scratch_path(spark, "daily-weights")
    daily_weights.add_daily_weights(_order_lines(spark, root), region_lookup(_locations(spark, root)), store)
    return daily_weights.lane_weight_quantiles(
        spark, store, first_day=datetime.date(2026, 3, 8), last_day=datetime.date(2026, 3, 21)
    )


def compare_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The typed shipments against the order lines that landed since."""
    ds = load_dataset(spark, root)
    return trends.compare_datasets(ds.shipments, ds.order_lines, ds.lookup)


def retry_unknown_location_orders(spark: SparkSession, root: str) -> DataFrame:
    """Route and store all landed orders, and return those that had to wait for a region."""
    table = scratch_path(spark, "orders-over-time")
    stored.route_orders(_order_lines(spark, root), read_table(spark, root, "location_changes"), table)
    return stored.routed_orders(spark, table).where("routed_at > file_time").selectExpr(
        "file_path", "line_no", "routed_at AS recovered_at", "origin_region", "dest_region"
    )


def summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the count job and return the four stored lines."""
    store = scratch_path(spark, "results")
    rid = jobs.summary_job(_regions(spark, root), _locations(spark, root), _order_lines(spark, root), store)
    return results.read_result(spark, store, rid)


def lane_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the lane job and return its four stored reports."""
    store = scratch_path(spark, "results")
    rid = jobs.lane_report_job(_locations(spark, root), _order_lines(spark, root), store)
    return results.read_result(spark, store, rid)


def write_result(spark: SparkSession, root: str) -> DataFrame:
    """Store the lane balance under a new result id and read it back."""
    ds = load_dataset(spark, root, with_order_lines=False)
    store = scratch_path(spark, "results")
    rid = results.new_result_id()
    results.write_result(lane_ops.lane_balance(ds), store, rid)
    return results.read_result(spark, store, rid)


def read_result(spark: SparkSession, root: str) -> DataFrame:
    """Store the dataset summary lines as a result and load that result."""
    ds = load_dataset(spark, root, with_order_lines=False)
    store = scratch_path(spark, "results")
    rid = results.new_result_id()
    lines = summary_lines(dataset_summary(ds.regions, ds.locations, ds.shipments))
    results.write_result(lines, store, rid)
    return results.read_result(spark, store, rid)


def export_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write the dataset in the text format and return the written lines."""
    ds = load_dataset(spark, root, with_order_lines=False)
    return text.export_dataset(ds, scratch_path(spark, "dataset"))


def custom_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Apply :func:`freightlanes.plans.jobs.weight_by_duration` as a user analysis, store its
    output and return the stored rows."""
    ds = load_dataset(spark, root, with_order_lines=False)
    store = scratch_path(spark, "results")
    rid = jobs.custom_analysis(ds, jobs.weight_by_duration, store)
    return results.read_result(spark, store, rid)


def append_ingested_orders(spark: SparkSession, root: str) -> DataFrame:
    """Start a stored order table from the typed shipments, merge the
    accepted order lines into it twice (the second merge adds nothing) and
    return the stored table."""
    from freightlanes.streaming.ingest import append_ingested, init_order_store, stored_orders

    store = scratch_path(spark, "orders-store")
    quarantine = scratch_path(spark, "orders-quarantine")
    init_order_store(spark.read.parquet(table_path(root, "shipments")), store)
    lines = _order_lines(spark, root)
    append_ingested(lines, store, "first", quarantine)
    append_ingested(lines, store, "rerun", quarantine)
    return stored_orders(spark, store)


def generate_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Generate a dataset as large as the given one (its region, location
    and order counts), write it in the text format, read it back and return
    its summary counts."""
    from pyspark.sql import functions as F

    ds = load_dataset(spark, root, with_order_lines=False)
    sizes = dataset_summary(ds.regions.select("region").distinct(), ds.locations, ds.shipments).first()
    target = scratch_path(spark, "generated")
    jobs.generate_dataset_job(
        spark, sizes["n_regions"], sizes["n_locations"], sizes["n_orders"], target
    )
    back = text.read_text_dataset(spark, target)
    return dataset_summary(back.regions, back.locations, back.shipments).withColumn(
        "n_distinct_locations", F.lit(back.locations.select("location").distinct().count())
    )


def vehicle_load_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan and store the loads of all landed orders, and return the vehicle of each package."""
    out = scratch_path(spark, "loads")
    vehicles.plan_loads(_order_lines(spark, root), region_lookup(_locations(spark, root)), out)
    return spark.read.parquet(f"{out}/plan")


def resent_order_files(spark: SparkSession, root: str) -> DataFrame:
    return quality.resent_order_files(_order_lines(spark, root))
