"""The result store: one folder per result id below a results root.

Results are written with Spark's commit protocol in ``errorifexists`` mode:
an existing id is never overwritten, and a failed write commits no files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from freightlanes.session import matching_paths


class ResultNotFound(LookupError):
    """No stored result has the requested id."""


def new_result_id() -> str:
    return uuid.uuid4().hex[:16]


def result_path(results_root: str, result_id: str) -> str:
    return f"{results_root.rstrip('/')}/{result_id}"


def write_result(df: DataFrame, results_root: str, result_id: str, fmt: str = "parquet") -> str:
    """Store ``df`` under ``result_id``; fails if the id exists."""
    path = result_path(results_root, result_id)
    writer = df.write.mode("errorifexists")
    if fmt == "text":
        writer.text(path)
    else:
        writer.parquet(path)
    return path


def read_result(
    spark: SparkSession, results_root: str, result_id: str, fmt: str = "parquet"
) -> DataFrame:
    """Load the whole folder of a stored result; an id that is
    missing or whose write did not finish raises :class:`ResultNotFound`."""
    path = result_path(results_root, result_id)
    if not matching_paths(spark, f"{path}/_SUCCESS"):
        raise ResultNotFound(result_id)
    return spark.read.text(path, lineSep="\n") if fmt == "text" else spark.read.parquet(path)
