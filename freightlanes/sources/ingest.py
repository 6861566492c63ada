"""Turning raw order lines into typed orders.

The input has the shape of :data:`~freightlanes.schema.ORDER_LINES`
(``file_path, line_no, line, file_time``), either a landed table or text
files read by :mod:`freightlanes.sources.text`.  Good lines become typed,
nested orders keyed by ``(file_path, line_no)``; bad lines go to a
quarantine with the reason ``malformed``.  Accepted plus quarantined lines
are exactly the input.  Parsing is one projection of built-in expressions,
so it runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.lines import parse_order_line
from freightlanes.schema import ORDER_COLUMNS

MALFORMED = "malformed"
UNKNOWN_LOCATION = "unknown_location"


def parse_order_lines(order_lines: DataFrame) -> DataFrame:
    """The input plus a parsed ``order`` struct (``order.ok`` false when
    malformed)."""
    return order_lines.withColumn("order", parse_order_line("line"))


def accepted_orders(parsed: DataFrame) -> DataFrame:
    """Typed orders of the good lines, keyed by file and line number."""
    return parsed.where(F.col("order.ok")).select(
        "file_path", "line_no", *[F.col(f"order.{c}").alias(c) for c in ORDER_COLUMNS]
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """The bad lines, copied unchanged, with the reason ``malformed``."""
    return parsed.where(~F.col("order.ok")).select(
        "file_path", "line_no", "line", F.lit(MALFORMED).alias("reason")
    )


def ingest_order_lines(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)`` of a table of order lines."""
    parsed = parse_order_lines(order_lines)
    return accepted_orders(parsed), malformed_lines(parsed)


ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def ingested_table(order_lines: DataFrame) -> DataFrame:
    """Every line once, typed when good and raw when bad, with its
    ``status``: the layout of a stored ingest."""
    parsed = parse_order_lines(order_lines)
    ok = F.col("order.ok")
    return parsed.select(
        "file_path",
        "line_no",
        *[F.col(f"order.{c}").alias(c) for c in ORDER_COLUMNS],
        F.when(~ok, F.col("line")).alias("line"),
        F.when(~ok, F.lit(MALFORMED)).alias("reason"),
        F.when(ok, ACCEPTED).otherwise(QUARANTINED).alias("status"),
    )


def write_ingested(order_lines: DataFrame, out: str) -> None:
    """Parse once and store typed orders and the quarantine in one pass:
    one Parquet table under ``out`` partitioned by ``status``, so reading
    either part prunes the other."""
    ingested_table(order_lines).write.mode("errorifexists").partitionBy("status").parquet(out)


def read_ingested(spark, out: str) -> tuple[DataFrame, DataFrame]:
    """``(typed orders, quarantine)`` of a stored ingest."""
    table = spark.read.parquet(out)
    accepted = table.where(F.col("status") == ACCEPTED).select(
        "file_path", "line_no", *ORDER_COLUMNS
    )
    quarantine = table.where(F.col("status") == QUARANTINED).select(
        "file_path", "line_no", "line", "reason"
    )
    return accepted, quarantine
