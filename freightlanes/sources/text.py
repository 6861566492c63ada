"""The headerless, tab-separated text format of datasets.

A dataset root holds ``regions/`` (one code per line), ``locations/``
(location, tab, region) and ``orders/`` (the five order fields; see
:mod:`freightlanes.functions.lines`).  Readers declare their schema (one
string column) and never infer one.  Line numbers come from the scan: the
position within a file split plus the lines of the earlier splits of the
file, so they follow the file's line order under any split size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlanes.functions.lines import format_order_line, unwritable_reason
from freightlanes.schema import DEFAULT_BROADCAST_MAX_ROWS, ORDER_COLUMNS, Dataset
from freightlanes.session import checkpointed, matching_paths, scratch_path

_TEXT = T.StructType([T.StructField("value", T.StringType())])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` (a folder or glob) as
    ``file_path, line_no, line, file_time``; ``file_time`` is the file's
    modification time.

    The lines are stored once with their place in the scan, below the session's checkpoint folder.  Two scans may split
    files differently, for example when executors have come or gone, so the places are not taken again.  A line's number
    is its distance from the first line of its split, plus the lines in the earlier splits of the file; splits are few,
    one per 128 MB by default, so lines are neither sorted nor shuffled."""
    scanned = spark.read.schema(_TEXT).text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
    )
    stored = scratch_path(spark, "lines")
    scanned.write.parquet(stored)
    placed = spark.read.schema(scanned.schema).parquet(stored)
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        placed.groupBy("file_path", "_block")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select("file_path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    splits = checkpointed(splits)
    if splits.count() <= DEFAULT_BROADCAST_MAX_ROWS:
        splits = F.broadcast(splits)
    return placed.join(splits, ["file_path", "_block"]).select(
        "file_path", (F.col("_place") + F.col("_shift")).alias("line_no"), "line", "file_time"
    )


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """``region, line_no`` from a regions text relation."""
    return read_lines(spark, path).select(F.col("line").alias("region"), "line_no")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """``location, region, line_no``; a line without exactly two fields has a NULL region."""
    fields = F.split(F.col("line"), "\t")
    region = F.when(F.size(fields) == 2, F.get(fields, 1))
    return read_lines(spark, path).select(
        F.get(fields, 0).alias("location"), region.alias("region"), "line_no"
    )


def read_text_dataset(spark: SparkSession, root: str) -> Dataset:
    """A dataset stored in the text format; ``shipments`` are the accepted
    order lines, typed.  Orders are every file matching ``orders*``: an
    ``orders/`` folder or ``orders-part-NNNNN`` files, any number of them."""
    from freightlanes.sources.ingest import accepted_orders, parse_order_lines

    base = root.rstrip("/")
    order_lines = read_lines(spark, f"{base}/orders*")
    shipments = accepted_orders(parse_order_lines(order_lines)).select(*ORDER_COLUMNS)
    return Dataset(
        regions=read_regions(spark, f"{base}/regions"),
        locations=read_locations(spark, f"{base}/locations"),
        shipments=shipments,
        order_lines=order_lines,
    )


def region_lines(regions: DataFrame) -> DataFrame:
    return regions.select(F.col("region").alias("line"))


def location_lines(locations: DataFrame) -> DataFrame:
    """``location<TAB>region``; a NULL region gives the location alone."""
    line = F.when(F.col("region").isNull(), F.col("location")).otherwise(
        F.concat_ws("\t", "location", "region")
    )
    return locations.select(line.alias("line"))


def order_lines_of(shipments: DataFrame, rejected: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)``: one text line per writable order, and the orders
    that cannot be written (NULL duration, no packages, a NULL package
    field) with the reason.  Writing the lines gives ``rejected`` the number of rejects as ``n``."""
    checked = shipments.withColumn("reason", unwritable_reason())
    counted = checked if rejected is None else checked.observe(rejected, F.count("reason").alias("n"))
    lines = counted.where(F.col("reason").isNull()).select(format_order_line().alias("line"))
    rejects = checked.where(F.col("reason").isNotNull()).select(*ORDER_COLUMNS, "reason")
    return lines, rejects


def export_dataset(ds: Dataset, root: str) -> DataFrame:
    """Write ``regions/``, ``locations/`` and ``orders/`` as text under
    ``root`` (which must not exist yet) and return the written lines as
    ``relation, line``.  Orders that cannot be written go to
    ``rejects/`` as Parquet."""
    base = root.rstrip("/")
    spark = ds.shipments.sparkSession
    if taken := matching_paths(spark, f"{base}/*"):
        raise FileExistsError(f"{root} already holds {taken[0]}")
    rejected = Observation()
    orders, rejects = order_lines_of(ds.shipments, rejected)
    parts = {
        "regions": region_lines(ds.regions),
        "locations": location_lines(ds.locations),
        "orders": orders,
    }
    for name, lines in parts.items():
        lines.write.mode("errorifexists").text(f"{base}/{name}")
    # Without rejects, the orders aren't computed a second time.
    rejects = rejects if rejected.get["n"] else spark.createDataFrame([], rejects.schema)
    rejects.write.mode("errorifexists").parquet(f"{base}/rejects")
    written = None
    for name in parts:
        part = spark.read.schema(_TEXT).text(f"{base}/{name}", lineSep="\n").select(
            F.lit(name).alias("relation"), F.col("value").alias("line")
        )
        written = part if written is None else written.unionByName(part)
    return written
