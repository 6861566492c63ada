"""Quantiles of order weight and heavy senders.

Quantiles use Spark's ``percentile_approx``, a mergeable summary per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.orders import order_weight

DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def approx_order_weight_quantiles(
    shipments: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """One row per quantile: an order weight whose rank is within
    ``1 / accuracy`` of ``q * n``."""
    qs = [float(q) for q in quantiles]
    approx = shipments.select(order_weight().alias("w")).agg(
        F.percentile_approx("w", qs, accuracy).alias("ws")
    )
    return approx.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("ws").alias("weight"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.weight").cast("bigint").alias("weight"))


def approx_heavy_senders(shipments: DataFrame, support: float = 0.01) -> DataFrame:
    """Origins sending at least ``support`` of all orders, with their number of orders.

    The counts are exact.  They are added up before the shuffle, so it carries one row per origin and task."""
    counts = shipments.groupBy("origin").agg(F.count(F.lit(1)).alias("est_orders"))
    total = counts.agg(F.sum("est_orders").alias("n"))
    heavy = counts.crossJoin(F.broadcast(total)).where((F.col("est_orders") >= F.lit(support) * F.col("n")) & F.col("origin").isNotNull())
    return heavy.select(F.col("origin").alias("location"), "est_orders")
