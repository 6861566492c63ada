"""Stored tables that later batches of lines bring up to date.

Each update writes a new version of the table, so readers see the old rows or the new ones and a failed update
changes nothing.  An update with rows that are already in leaves the table as it was.
One writer at a time may update a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlanes.operators.history import CHANGE_COLUMNS, changes_in_force, orders_over_time, region_history
from freightlanes.operators.lookup import location_lookup
from freightlanes.schema import ORDER_LINES
from freightlanes.streaming import versions


def _with_stored(rows: DataFrame, root: str) -> DataFrame:
    stored = versions.latest(rows.sparkSession, root)
    return rows if stored is None else rows.unionByName(stored.select(*rows.columns))


def upsert_lookup(locations: DataFrame, root: str) -> None:
    """Add location lines to the stored lookup; of the lines of a location the one with the largest ``line_no`` holds."""
    lines = _with_stored(locations.select("location", "region", "line_no"), root)
    versions.write_next(location_lookup(lines), root)


def update_history(changes: DataFrame, root: str) -> None:
    """Add dated changes, also ones recorded late, to the stored history of regions (see :func:`stored_history`)."""
    log = f"{root}/changes"
    versions.write_next(changes_in_force(_with_stored(changes.select(*CHANGE_COLUMNS), log)), log)
    versions.write_next(region_history(versions.latest(changes.sparkSession, log)), f"{root}/periods")


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest(spark, f"{root}/periods")


def route_orders(order_lines: DataFrame, changes: DataFrame, root: str) -> None:
    """Route new order lines, and retry those still waiting from earlier runs, by the dated ``changes`` of regions.

    Orders whose ends both have a region join the stored routed orders, each once, and stay as they are.  The other good
    lines are set aside until a later run.  A run that stopped half-way may be repeated: what it had routed is known."""
    spark = order_lines.sparkSession
    columns, key = ORDER_LINES.fieldNames(), ["file_path", "line_no"]
    lines, waiting = order_lines.select(*columns), versions.latest(spark, f"{root}/set-aside")
    if waiting is not None:
        lines = lines.join(waiting.select(*key), key, "left_anti").select(*columns).unionByName(waiting)
    routed = versions.every(spark, f"{root}/routed")
    if routed is not None:
        lines = lines.join(routed.select(*key), key, "left_anti").select(*columns)
    orders = orders_over_time(lines, changes)
    versions.write_next(orders.where(F.col("routed_at").isNotNull()).drop("line"), f"{root}/routed")
    versions.write_next(orders.where(F.col("routed_at").isNull()).select(*columns), f"{root}/set-aside")


def routed_orders(spark: SparkSession, root: str) -> DataFrame:
    """The stored routed orders; those that had to wait have a ``routed_at`` after their ``file_time``."""
    return versions.every(spark, f"{root}/routed")


def orders_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """The stored lines of orders that still wait for a region."""
    return versions.latest(spark, f"{root}/set-aside")
