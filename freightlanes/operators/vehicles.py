"""Loading packages into vehicles with a limit for volume and one for weight.

Packages of one route and day differ little in size, so loads are planned for sizes and their counts: a vehicle takes
as many packages as fit, largest first, and its load is repeated while there are packages for it.  Each package
then finds its vehicle by its number among those of its size.  Numbers are given in slices of a size,
so a route that carries a third of all packages is still shared by many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.functions.orders import package_volume
from freightlanes.operators.lookup import RegionLookup
from freightlanes.operators.quality import classified_lines
from freightlanes.session import scratch_path

TRIP = ["origin_region", "dest_region", "day"]
SIZE = [*TRIP, "volume", "weight"]
SLICES = 64


def loads(sizes: list[tuple[int, int, int]], max_volume: int, max_weight: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(size, first package, packages per vehicle, first vehicle, vehicles)`` for sizes ``(volume, weight, count)``.

    No package that is still there when a vehicle is full fits into it.  One beyond a limit travels alone.
    """
    order = sorted(range(len(sizes)), key=lambda i: -max(sizes[i][0] / max_volume, sizes[i][1] / max_weight))
    taken, runs, vehicle = [0] * len(sizes), [], 1
    while any(taken[i] < sizes[i][2] for i in order):
        volume, weight, load = max_volume, max_weight, {}
        for i in order:
            v, w, count = sizes[i]
            left = count - taken[i]
            if not load and left and (v > max_volume or w > max_weight):
                load = {i: 1}
                break
            fits = min([left, *([volume // v] if v else []), *([weight // w] if w else [])])
            if fits > 0:
                load[i] = fits
                volume, weight = volume - fits * v, weight - fits * w
        times = min((sizes[i][2] - taken[i]) // n for i, n in load.items())
        for i, n in load.items():
            runs.append((i, taken[i], n, vehicle, times))
            taken[i] += n * times
        vehicle += times
    return runs


def plan_loads(order_lines: DataFrame, lookup: RegionLookup, out: str, max_volume: int = 10_000_000, max_weight: int = 1_000) -> None:
    """Store under ``out``: ``plan``, the vehicle of each package of every accepted order; ``vehicles``, how many
    each route needs per day; and ``rejects``, the other lines with a reason.

    A vehicle serves one day (UTC, when the line's file landed) and one directed pair of regions, and is numbered from 1
    there.  No package would fit into a vehicle with a lower number than its own.
    """
    lines = classified_lines(order_lines, lookup)
    lines.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason").write.parquet(f"{out}/rejects")

    spark = order_lines.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("file_time") / 86400).cast("int"))
    packages = lines.where(F.col("reason").isNull()).select(
        "file_path", "line_no", "origin_region", "dest_region", day.alias("day"), F.posexplode("order.packages").alias("package_no", "p")
    )
    # Beyond a limit it doesn't matter by how much.
    packages = packages.select(
        "file_path", "line_no", "package_no", *TRIP,
        F.least(package_volume(F.col("p")), F.lit(max_volume + 1)).alias("volume"), F.least(F.col("p.weight"), F.lit(max_weight + 1)).alias("weight"),
        F.pmod(F.xxhash64("file_path", "line_no", "package_no"), F.lit(SLICES)).cast("int").alias("slice"),
    )
    table = scratch_path(spark, "packages")
    packages.write.parquet(table)
    packages = spark.read.schema(packages.schema).parquet(table)

    @F.pandas_udf("array<array<long>>")
    def load(volumes: pd.Series, weights: pd.Series, counts: pd.Series) -> pd.Series:
        trips = zip(volumes, weights, counts, strict=True)
        return pd.Series([loads(list(zip(*map(np.ndarray.tolist, trip), strict=True)), max_volume, max_weight) for trip in trips])

    slices = packages.groupBy(*SIZE, "slice").agg(F.count(F.lit(1)).alias("packages"))
    runs_table = scratch_path(spark, "vehicle-runs")
    per_trip = slices.groupBy(*SIZE).agg(F.sum("packages").alias("packages")).groupBy(*TRIP).agg(F.collect_list(F.struct("volume", "weight", "packages")).alias("sizes"))
    planned = per_trip.select(*TRIP, "sizes", F.explode(load("sizes.volume", "sizes.weight", "sizes.packages")).alias("run"))
    size = F.get("sizes", F.col("run")[0].cast("int"))
    planned.select(
        *TRIP, size["volume"].alias("volume"), size["weight"].alias("weight"),
        *[F.col("run")[i].alias(name) for i, name in enumerate(("first", "each", "vehicle", "vehicles"), 1)],
    ).write.parquet(runs_table)
    runs = spark.read.parquet(runs_table)

    earlier = Window.partitionBy(*SIZE).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(*SIZE, "slice", F.coalesce(F.sum("packages").over(earlier), F.lit(0)).alias("before"))
    per_size = runs.groupBy(*SIZE).agg(F.array_sort(F.collect_list(F.struct("first", "each", "vehicle"))).alias("runs"))
    number = F.row_number().over(Window.partitionBy(*SIZE, "slice").orderBy("file_path", "line_no", "package_no")) - 1
    placed = packages.withColumn("number", number).join(before.join(per_size, SIZE), [*SIZE, "slice"])
    placed = placed.withColumn("number", F.col("number") + F.col("before"))
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("number")), -1)
    vehicle = placed.withColumn("run", run).withColumn("vehicle_no", F.expr("run.vehicle + (number - run.first) div run.each"))
    vehicle.select("file_path", "line_no", "package_no", *TRIP, "vehicle_no").write.parquet(f"{out}/plan")
    runs.groupBy(*TRIP).agg(F.max(F.col("vehicle") + F.col("vehicles") - 1).alias("n_vehicles")).write.parquet(f"{out}/vehicles")
