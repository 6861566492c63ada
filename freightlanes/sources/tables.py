"""Reading a dataset stored as Parquet tables.

A dataset folder holds one table per relation: ``regions``, ``locations``,
``shipments`` and, when raw order files were landed, ``order_lines``.  Each
table is a Parquet file or folder named ``<relation>.parquet``.  Parquet
carries its own schema, but the relations are read with their declared
schemas, so no job is spent inferring one; scans prune columns (nested
fields included) and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlanes.schema import (
    DEFAULT_BROADCAST_MAX_ROWS,
    LOCATION_CHANGES,
    LOCATIONS,
    ORDER_LINES,
    ORDERS,
    REGIONS,
    Dataset,
)

SCHEMAS = {
    "regions": REGIONS, "locations": LOCATIONS, "location_changes": LOCATION_CHANGES,
    "shipments": ORDERS, "order_lines": ORDER_LINES,
}
RELATIONS = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One relation, read with its declared schema (nothing is inferred)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores when its scan would keep at most a
    quarter of them busy.

    A table stored as a few large row groups scans into a few tasks, which
    then also run every per-row expression and join.  Such a scan is
    spread round-robin; Spark sorts each task's rows before assigning them,
    so a retried task sends the same rows to the same partitions, and
    column pruning still reaches the scan.  A table of many files already
    has enough partitions and is left alone, so this never adds a shuffle
    at cluster scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 4 > cores:
        return df
    return df.repartition(cores)


def load_dataset(
    spark: SparkSession,
    root: str,
    with_order_lines: bool = True,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> Dataset:
    """The dataset stored under ``root``; the two growing tables are
    :func:`spread` over the cores."""
    return Dataset(
        regions=read_table(spark, root, "regions"),
        locations=read_table(spark, root, "locations"),
        shipments=spread(read_table(spark, root, "shipments")),
        order_lines=spread(read_table(spark, root, "order_lines")) if with_order_lines else None,
        broadcast_max_rows=broadcast_max_rows,
    )
